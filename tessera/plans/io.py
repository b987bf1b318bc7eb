"""Reading the collections into domain tables and writing them back out: the source and sink
jobs, including how each save mode and compression codec behaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_instant
from tessera.session import work_dir
from tessera.sinks.files import PARQUET_CODECS, write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_all_signals, read_customers, read_edges, read_products, read_signals
from tessera.sources.schemas import FEATURE

# The store-side condition of scan_filtered_signals: three features observed in April 2026.
FILTERED_FEATURE_IDS = (110, 111, 112)
FILTER_START = "2026-04-01 00:00:00"
FILTER_END = "2026-05-01 00:00:00"

# Save modes in the order write_modes applies them to one folder.
MODE_SEQUENCE = ("overwrite", "append", "ignore", "error", "errorifexists", "overwrite")


def scan_customers(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Customers with their declared fields, keys and names exactly as stored."""
    return read_customers(spark, tables)


def scan_products(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Products with their declared fields, keys and names exactly as stored."""
    return read_products(spark, tables)


def scan_signals(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """All three signal collections as one long table of pair, id and value, every stored
    row included."""
    return read_all_signals(spark, tables, metadata=False)


def scan_signals_with_metadata(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """All stored signal rows with every declared field."""
    return read_all_signals(spark, tables, metadata=True).select(
        "kind", "doc_id", "record_key", "customer_id", "product_id", "signal_id", "signal_value",
        "quantity", "window_type", "ts",
    )


def scan_filtered_signals(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Feature records that a condition applied at the read selects: features 110-112
    observed in April 2026 (UTC). The condition reaches the scan as pushed filters."""
    condition = (
        F.col(FEATURE.id_field).isin(list(FILTERED_FEATURE_IDS))
        & (F.col("timestamp") >= utc_instant(FILTER_START))
        & (F.col("timestamp") < utc_instant(FILTER_END))
    )
    df = read_signals(spark, tables, FEATURE, where=condition)
    return df.select(
        "doc_id", "customer_id", "product_id",
        F.col("signal_id").alias("feature_id"), F.col("signal_value").alias("feature_value"), "ts",
    )


def scan_edges(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The edge collection with endpoints exposed as customer and product keys."""
    return read_edges(spark, tables)


def write_modes(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Write the customers into one new folder under each save mode in turn and report the
    rows read back after each step and whether the write was refused."""
    customers = read_customers(spark, tables)
    folder = work_dir(spark, "write_modes")
    steps = []
    for step, mode in enumerate(MODE_SEQUENCE, start=1):
        try:
            write_parquet(customers, folder, mode=mode)
            failed = False
        except Exception as exc:
            if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
                raise
            failed = True
        steps.append((step, mode, spark.read.parquet(folder).count(), failed))
    return spark.createDataFrame(steps, "step int, mode string, row_count bigint, failed boolean")


def _digest(rows: DataFrame) -> tuple:
    """The row count and the sums of two hashes of every row with its nulls. Equal multisets have equal
    digests in any order; others differ but for a chance of about 1 in 2**128. No rows are shuffled."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *rows.columns).cast("decimal(20,0)") for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first())


def write_compressed(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Write every feature row as Parquet under each codec, read it back, and check that the
    rows read back equal the input as a multiset (nulls and repeats included)."""
    features = SourceSet.coerce(tables).features.read(spark, FEATURE.schema(metadata=True))
    results, written = [], _digest(features)
    for codec in PARQUET_CODECS:
        path = write_parquet(features, work_dir(spark, f"features_{codec}"), compression=codec)
        back = _digest(spark.read.schema(features.schema).parquet(path))
        results.append((codec, back[0], back == written))
    return spark.createDataFrame(results, "codec string, row_count bigint, same boolean")
