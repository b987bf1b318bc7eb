"""Preparation of text corpora and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to a
folder of tables.
"""
