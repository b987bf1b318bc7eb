"""Streaming jobs run over the collections to the end of the available data, each in a fresh
work folder, returning their final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir
from tessera.sources.catalog import SourceSet
from tessera.streaming import jobs


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(work_dir(spark, name))


def stream_signal_ingest(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Each valid signal document once, as kept in the clean table."""
    paths = _paths(spark, "signal_ingest")
    jobs.ingest_signals(spark, tables, paths)
    return jobs.clean_documents(spark, paths).read().drop("day", "batch")


def stream_cell_upsert(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every cell's latest value, as kept in the upserted cell table."""
    paths = _paths(spark, "cell_upsert")
    jobs.upsert_cells(spark, tables, paths)
    return jobs.current_cells(spark, paths)


def stream_training_matrix(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The training matrix as maintained by the streaming job."""
    paths = _paths(spark, "matrix_stream")
    return jobs.maintain_matrix(spark, tables, paths).read()


def stream_daily_signal_counts(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Distinct documents per kind and UTC day, as kept by the streaming counter."""
    paths = _paths(spark, "daily_counts")
    jobs.count_daily_documents(spark, tables, paths)
    return jobs.daily_counts(spark, paths)


def stream_watermarked_counts(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Daily document counts of the days closed by the watermark."""
    paths = _paths(spark, "watermarked_counts")
    jobs.watermarked_daily_counts(spark, tables, paths)
    return spark.read.schema("kind string, day date, documents bigint").parquet(paths.table("closed_days"))


def stream_inference_label_join(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Inference documents joined to the purchase labels of the same pair within two weeks."""
    paths = _paths(spark, "inference_label_join")
    jobs.join_inferences_to_labels(spark, tables, paths)
    return jobs.matched_inferences(spark, paths)


def missing_label_alerts(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Scored pairs that got no purchase label within two weeks, as alerted by the streaming job."""
    paths = _paths(spark, "missing_labels")
    jobs.alert_missing_labels(spark, tables, paths)
    return jobs.missing_labels(spark, paths)
