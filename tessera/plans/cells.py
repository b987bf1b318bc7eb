"""Cell-level jobs: resolving repeated observations, auditing them, and the per-kind pivots
with the joins between them.

Pivots here work on pair numbers with no entity lookup, so orphan pairs are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as cell_ops
from tessera.operators.joins import join_pairs
from tessera.operators.pivot import listed_columns
from tessera.plans.matrix import signal_records, wide_signals
from tessera.session import work_dir
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_all_signals
from tessera.sources.schemas import FEATURE, INFERENCE, LABEL, SignalKind


def resolve_cells_earliest(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every cell (all ids, orphans included) with its earliest value, the number of distinct
    documents behind it and how many distinct non-null values they carry."""
    return cell_ops.cell_summary(read_all_signals(spark, tables), pick="earliest")


def resolve_cells_latest(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every cell with its most recent value and that record's timestamp as ``last_ts``."""
    cells = cell_ops.resolve_cells(signal_records(spark, tables), pick="latest", with_ts=True)
    return cells.withColumnRenamed("chosen_ts", "last_ts")


def resolve_cells_any(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every cell with the value of any one of its records, in no defined order."""
    return cell_ops.resolve_cells(signal_records(spark, tables), pick="any")


def conflicting_cells(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Cells whose observations disagree, with their value and time ranges."""
    return cell_ops.conflicting_cells(signal_records(spark, tables))


def dedupe_signal_documents(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """One row per stored document with its copy count, written as a table and read back."""
    docs = cell_ops.dedupe_documents(read_all_signals(spark, tables).drop("record_key"))
    docs = docs.select(
        "kind", "doc_id", "customer_id", "product_id", "signal_id", "signal_value",
        "quantity", "window_type", "ts", F.col("copies").cast("long"),
    )
    path = write_parquet(docs, work_dir(spark, "signal_documents"))
    return spark.read.parquet(path)


def cell_history(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Each cell's documents in time order, marking where the value changed."""
    signals = read_all_signals(spark, tables).select(
        "kind", "doc_id", "customer_id", "product_id", "signal_id", "signal_value", "ts"
    )
    return cell_ops.cell_history(signals)


def pivot_kind(spark: SparkSession, tables: SourceSet | str, kind: SignalKind) -> DataFrame:
    """One kind pivoted: a row per pair number with a listed id, a column per listed id."""
    columns = listed_columns([kind])
    return wide_signals(spark, tables, columns, kinds=[kind])


def pivot_features(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Features 110-139 wide, one row per pair number, earliest values, orphans included."""
    return pivot_kind(spark, tables, FEATURE)


def pivot_inferences(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Inferences 210-213 wide, one row per pair number, earliest values, orphans included."""
    return pivot_kind(spark, tables, INFERENCE)


def pivot_labels(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Labels 310-311 wide, one row per pair number, earliest values, orphans included."""
    return pivot_kind(spark, tables, LABEL)


def features_and_labels(spark: SparkSession, tables: SourceSet | str, how: str) -> DataFrame:
    """The feature pivot joined to the label pivot on the pair numbers with join type ``how``."""
    features = pivot_features(spark, tables)
    labels = pivot_labels(spark, tables)
    if how in ("left_semi", "left_anti"):
        return join_pairs(features, labels.select("customer_id", "product_id"), how)
    return join_pairs(features, labels, how)


def labelled_examples(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Pairs with both features and labels (inner join)."""
    return features_and_labels(spark, tables, "inner")


def features_labels_full(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Pairs with features, labels or both (full outer join)."""
    return features_and_labels(spark, tables, "full")


def labels_with_features(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every labelled pair with whatever features it has (right join)."""
    return features_and_labels(spark, tables, "right")


def labelled_feature_pairs(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Feature rows of pairs that have a label (semi join)."""
    return features_and_labels(spark, tables, "left_semi")


def unlabelled_pairs(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Feature rows of pairs with no label (anti join)."""
    return features_and_labels(spark, tables, "left_anti")
