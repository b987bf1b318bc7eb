"""Structured Streaming jobs over the signal collections."""
