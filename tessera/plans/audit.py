"""Audit jobs: schema validation, entity problems, orphans, matching, profiles and feed health.

Counts "per document" see each stored document once: copies share ``_id`` and are identical,
so documents are deduplicated on ``(kind, doc_id)`` before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import utc_day
from tessera.operators.cells import distinct_documents
from tessera.operators.entities import attach_entities, flag_known
from tessera.operators.quality import entity_problems, orphan_documents, validate_signal_rows
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_all_signals, read_customers, read_deliveries, read_products, read_signals
from tessera.sources.schemas import FEATURE, KINDS

# A document counts as late when documents stamped this much later had already arrived.
LATE_AFTER_HOURS = 6.0

# Rows per arrival block used to spread the running maximum of late_arrivals over tasks.
ARRIVAL_BLOCK_ROWS = 1 << 20


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("signal_id").isNotNull())


def orphan_signals(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Documents whose customer or product number names no known entity."""
    tables = SourceSet.coerce(tables)
    docs = distinct_documents(
        _complete(read_all_signals(spark, tables)).select("kind", "doc_id", "customer_id", "product_id", "signal_id")
    )
    orphans = orphan_documents(docs, read_customers(spark, tables), read_products(spark, tables))
    return orphans.select("kind", "doc_id", "customer_id", "product_id", "signal_id", "missing")


def _numbered_signals(spark: SparkSession, tables: SourceSet) -> DataFrame:
    """Every stored signal row with a ``position`` that stays the same however often it is read.

    Rows of Parquet files are named by file and row. Other sources may answer a second read in another
    order, so their rows are numbered and stored once.
    """
    if all(tables.signal(kind.name).format == "parquet" for kind in KINDS):
        rows = read_all_signals(spark, tables, position=True)
        place = F.xxhash64("source_file", "source_row")
        return rows.withColumn("position", place).drop("source_file_time", "source_file", "source_row")
    ensure_checkpoint_dir(spark)
    return read_all_signals(spark, tables).withColumn("position", F.monotonically_increasing_id()).checkpoint()


def validate_signals(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every stored signal row with the reason it passes (``ok``) or is quarantined.

    The rows are written once, partitioned into a clean table (``table=clean``) and a
    quarantine table (``table=quarantine``); the returned rows are both read back.
    """
    tables = SourceSet.coerce(tables)
    checked = validate_signal_rows(
        _numbered_signals(spark, tables), read_customers(spark, tables), read_products(spark, tables)
    )
    routed = checked.withColumn("table", F.when(F.col("reason") == "ok", "clean").otherwise("quarantine"))
    path = write_parquet(routed, work_dir(spark, "validated_signals"), partition_by=["table"])
    return spark.read.parquet(path).select("kind", "doc_id", "reason")


def validate_entities(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Entity documents whose key or name would break or weaken matching and training."""
    customers = entity_problems(read_customers(spark, tables), "customer")
    products = entity_problems(read_products(spark, tables), "product")
    return customers.unionByName(products)


def entity_match_report(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per kind, how many documents reach known entities and how many are lost."""
    tables = SourceSet.coerce(tables)
    docs = distinct_documents(read_all_signals(spark, tables).select("kind", "doc_id", "customer_id", "product_id"))
    flagged = flag_known(docs, read_customers(spark, tables), read_products(spark, tables))
    c, p = F.col("customer_id"), F.col("product_id")
    return flagged.groupBy("kind").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(c.isNull() | p.isNull()).alias("null_keys"),
        F.count_if(F.col("customer_known") & F.col("product_known")).alias("matched"),
        F.count_if(c.isNotNull() & ~F.col("customer_known")).alias("customer_orphans"),
        F.count_if(p.isNotNull() & ~F.col("product_known")).alias("product_orphans"),
    )


def signal_profile(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per kind and id: documents, value range, time range and null timestamps."""
    docs = distinct_documents(
        read_all_signals(spark, tables)
        .where(F.col("signal_id").isNotNull())
        .select("kind", "doc_id", "signal_id", "signal_value", "ts")
    )
    return docs.groupBy("kind", "signal_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("signal_value").alias("min_value"),
        F.max("signal_value").alias("max_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("ts").isNull()).alias("null_timestamps"),
    )


def signal_id_discovery(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Every signal id present per kind, the column it would become, its position among its
    kind's columns in string order, and the documents, pairs and null values behind it."""
    docs = distinct_documents(
        read_all_signals(spark, tables).where(F.col("signal_id").isNotNull()).select(
            "kind", "doc_id", "customer_id", "product_id", "signal_id", "signal_value"
        )
    )
    per_id = docs.groupBy("kind", "signal_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("customer_id", "product_id").alias("pairs"),
        F.count_if(F.col("signal_value").isNull()).alias("null_values"),
    )
    named = per_id.withColumn("column_name", F.concat_ws("_", "kind", F.col("signal_id").cast("string")))
    # One row per id: the window sorts a table whose size is the number of distinct ids.
    position = F.row_number().over(Window.partitionBy("kind").orderBy("column_name"))
    return named.select(
        "kind", "signal_id", "column_name", position.cast("int").alias("position"),
        F.col("records").cast("long"), F.col("pairs").cast("long"), F.col("null_values").cast("long"),
    )


def daily_signal_volume(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per kind and UTC day: documents, distinct pairs and distinct cells."""
    docs = distinct_documents(
        read_all_signals(spark, tables).where(F.col("ts").isNotNull()).select(
            "kind", "doc_id", "customer_id", "product_id", "signal_id", "ts"
        )
    ).withColumn("day", utc_day("ts"))
    return docs.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("customer_id", "product_id").alias("pairs"),
        F.count_distinct("customer_id", "product_id", "signal_id").alias("cells"),
    )


def resolve_signal_entities(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Each stored feature row (repeats included) with its customer and product entities."""
    tables = SourceSet.coerce(tables)
    features = read_signals(spark, tables, FEATURE).select(
        "customer_id", "product_id", "doc_id",
        F.col("signal_id").alias("feature_id"), F.col("signal_value").alias("feature_value"), "ts",
    )
    matched = attach_entities(features, read_customers(spark, tables), read_products(spark, tables))
    return matched.select(
        "doc_id", "customer_id", "customer_name", "product_id", "product_name", "feature_id", "feature_value", "ts"
    )


def late_arrivals(
    spark: SparkSession, tables: SourceSet | str, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Documents that arrived after documents stamped more than ``late_after_hours`` later.

    Arrival order is the stored order: files by write time then name, rows in file order.
    For each kind the
    running maximum of timestamps over arrival order is computed in blocks: a per-block
    maximum (one row per block), a running maximum over the block summaries, and a running
    maximum within each block. No task holds more than one block.

    Output: ``kind, doc_id, ts, arrival`` (position in the feed), ``newest_before`` (latest
    timestamp already arrived) and ``late_hours``; a document
    is judged by its first arrival alone, whatever copies follow.
    """
    signals = read_all_signals(spark, tables, position=True).select(
        "kind", "doc_id", "ts", F.col("source_file_time").alias("_file_time"),
        F.col("source_file").alias("_file"), F.col("source_row").alias("_row"),
    )
    # One row per stored file: numbering files is a window over the file list only.
    file_rank = signals.select("kind", "_file_time", "_file").distinct().withColumn(
        "_file_no", F.dense_rank().over(Window.partitionBy("kind").orderBy("_file_time", "_file"))
    )
    ordered = (
        signals.join(file_rank, ["kind", "_file_time", "_file"])
        .withColumn("arrival", F.col("_file_no") * F.lit(1 << 40) + F.col("_row"))
        .withColumn("_block", F.floor(F.col("arrival") / ARRIVAL_BLOCK_ROWS))
    )
    blocks = ordered.groupBy("kind", "_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.partitionBy("kind").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("kind", "_block", F.max("_block_max").over(earlier).alias("_carried"))
    within = Window.partitionBy("kind", "_block").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    running = ordered.join(carried, ["kind", "_block"]).withColumn(
        "newest_before", F.greatest(F.max("ts").over(within), F.col("_carried"))
    )
    late_hours = (F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    first = running.withColumn("late_hours", late_hours).groupBy("kind", "doc_id").agg(
        F.min_by(F.struct("ts", "arrival", "newest_before", "late_hours"), "arrival").alias("r")
    )
    late = first.where(F.col("r.late_hours") > late_after_hours)
    return late.select("kind", "doc_id", "r.ts", "r.arrival", "r.newest_before", "r.late_hours")


def late_arrivals_by_delivery(
    spark: SparkSession, tables: SourceSet | str, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Documents that, by the intake log, first came in after an earlier intake run had already
    brought documents of their kind stamped more than ``late_after_hours`` later.

    Output: ``kind, doc_id, observed_at, arrived_at`` (first delivery), ``newest_before`` (latest stamp
    of all earlier runs) and ``late_hours``. Later deliveries of a document and documents without a stamp
    are never late. The running maximum goes over one row per intake run, so it grows with time, not
    with the documents.
    """
    deliveries = read_deliveries(spark, tables)
    earlier = Window.partitionBy("kind").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = deliveries.groupBy("kind", "arrived_at").agg(F.max("observed_at").alias("newest"))
    runs = runs.select("kind", "arrived_at", F.max("newest").over(earlier).alias("newest_before"))
    first = deliveries.groupBy("kind", "doc_id").agg(F.min("observed_at").alias("observed_at"), F.min("arrived_at").alias("arrived_at"))
    late_hours = (F.unix_micros("newest_before") - F.unix_micros("observed_at")) / F.lit(3_600_000_000.0)
    late = first.join(runs, ["kind", "arrived_at"]).withColumn("late_hours", late_hours).where(F.col("late_hours") > late_after_hours)
    return late.select("kind", "doc_id", "observed_at", "arrived_at", "newest_before", "late_hours")
