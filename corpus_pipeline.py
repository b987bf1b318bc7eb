"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over everything the stage before it
kept. ``run`` applies them to ``<folder>/documents.parquet``, writing and rereading each stage's
result, so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, mixing, packing, passages, simhash
from tessera.llm.jobs import MIX_LAPS, MIX_SHARE, SOURCE_WEIGHTS
from tessera.session import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without a confident answer go.

    The model learns from the documents that carry a language. Null and letterless texts go. A text in
    two languages has its probability shared between them and stays.
    """
    docs = docs.select(*COLUMNS)
    found = language.identify(docs, language.train(docs), least_score=0.35).where("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_each_group(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 13 words or more out of every document but the first that holds them.

    Texts become their remaining words joined by one space, and may be empty.
    """
    kept = passages.remove_repeated_passages(docs.select(*COLUMNS), window=13)
    kept = kept.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")})
    return kept.select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their target weights; some come twice, some not at all."""
    return mixing.mixed_documents(docs.select(*COLUMNS), SOURCE_WEIGHTS, MIX_SHARE, MIX_LAPS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into training sequences of 512 to 4,096 words."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
