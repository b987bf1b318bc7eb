"""The operators applied to a folder holding ``documents``, ``embeddings`` and ``pages`` as ``<table>.parquet``."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, licenses, mixing, near_vectors, nearest, packing, passages, resampling, simhash, tokens, urls

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_LAPS = 2
URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)


def reference_sql(name: str) -> str:
    """SQL that states the result of job ``name`` over views named after the tables, for tests."""
    return resources.files("tessera.llm").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, max_distance=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 13 words or more from earlier documents are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4,096 words."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes that weighs sources 3, 1 and 2 in turn and holds 150% of all words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MIX_LAPS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents by the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their coverage and spans."""
    return licenses.scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to look like the benchmark texts."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampling.resample(docs, target, percent=10, least_words=20, seed="2024", buckets=10_000)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' token ids and of what these decode to, by the ranks in the folder ``TOKENIZER_DIR`` names."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, rank_file).select("doc_id", "token_ids")
    return bpe.decode_tokens(encoded, rank_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
