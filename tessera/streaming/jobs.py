"""Structured Streaming jobs over the signal collections.

Every job reads the signal collections as streams and keeps its progress in a checkpoint
folder; restarting a job with the same checkpoint and output folders continues where it
stopped, with no row lost or counted twice:

* foreachBatch outputs are ``BatchTable`` folders named after the micro-batch, so a retried batch
  replaces itself and an unfinished one is never read;
* appended outputs use Spark's file sink, whose commit log admits each batch's files once.

Tables are the state: documents seen, current cell values and matrix rows live in the output
tables, not in an unbounded state store, so the state is as durable and as large as the
tables themselves. Entity tables are static inputs joined to each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.predicates import any_not_null
from tessera.functions.times import utc_day
from tessera.operators.cells import CELL_KEYS, resolve_cells
from tessera.operators.entities import flag_known
from tessera.operators.pivot import listed_columns, pivot_cells
from tessera.operators.quality import failed_check
from tessera.sinks.batches import BatchTable, newest_by_key
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import numbered_entities, read_customers, read_products
from tessera.sources.schemas import IDENTITY_COLUMNS, INFERENCE, KINDS, LABEL, PURCHASE_LABEL_ID
from tessera.streaming.sources import STREAM_COLUMNS, run_to_end, signal_stream

PAIR_NUMBERS = ["customer_number", "product_number"]


DOCUMENT_COLUMNS = (
    "kind string, doc_id string, customer_id int, product_id int, signal_id int, signal_value int, ts timestamp"
)
CELL_COLUMNS = "kind string, customer_id int, product_id int, signal_id int, signal_value int, ts timestamp"
DOCUMENT_KEYS = ["kind", "doc_id"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _start(
    stream: DataFrame,
    paths: StreamPaths,
    handle: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Run ``handle`` on every micro-batch, as ``prepare`` returns it; that is computed once."""

    def handle_once(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist()  # every job uses its batch several times
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(handle_once)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


# --- clean and quarantined documents -------------------------------------------------------


def clean_documents(spark: SparkSession, paths: StreamPaths) -> BatchTable:
    return BatchTable(spark, paths.table("clean"), f"{DOCUMENT_COLUMNS}, day string", ["day"])


def _with_day(docs: DataFrame) -> DataFrame:
    """Copies of a document share their timestamp, so they are looked for within its UTC day only."""
    return docs.withColumn("day", F.coalesce(utc_day("ts").cast("string"), F.lit("none")))


def ingest_signals(
    spark: SparkSession, tables: SourceSet | str, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Append every signal document once to a clean table (``clean``) when it passes every
    check, or to a quarantine table (``quarantine``) with the first failing check."""
    tables = SourceSet.coerce(tables)
    customers, products = read_customers(spark, tables), read_products(spark, tables)
    clean = clean_documents(spark, paths)
    quarantine = BatchTable(spark, paths.table("quarantine"), f"{DOCUMENT_COLUMNS}, reason string, day string", ["day"])

    def check(batch: DataFrame) -> DataFrame:
        docs = _with_day(batch.dropDuplicates(DOCUMENT_KEYS))
        checked = flag_known(docs, customers, products).withColumn("reason", failed_check())
        return checked.select(*STREAM_COLUMNS, "reason", "day")

    def handle(checked: DataFrame, batch_id: int) -> None:
        clean.append_unseen(checked.where(F.col("reason") == "ok").drop("reason"), batch_id, DOCUMENT_KEYS)
        quarantine.append_unseen(checked.where(F.col("reason") != "ok"), batch_id, DOCUMENT_KEYS)

    _start(signal_stream(spark, tables, max_files_per_trigger=max_files), paths, handle, check)


# --- current value of every cell -----------------------------------------------------------


def _cell_log(spark: SparkSession, paths: StreamPaths) -> BatchTable:
    return BatchTable(spark, paths.table("cells"), CELL_COLUMNS)


def current_cells(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest record of every cell, by the latest-pick order."""
    return resolve_cells(_cell_log(spark, paths).read(), "latest", with_ts=True).withColumnRenamed("chosen_ts", "last_ts")


def upsert_cells(
    spark: SparkSession, tables: SourceSet | str, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Keep ``cells`` current as observations stream in. Each batch adds its latest record per cell;
    `current_cells` takes the latest of all, so a late record changes nothing it is older than."""
    log = _cell_log(spark, paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(resolve_cells(batch, "latest", with_ts=True).withColumnRenamed("chosen_ts", "ts"), batch_id)

    _start(signal_stream(spark, tables, max_files_per_trigger=max_files), paths, handle)


# --- the training matrix -------------------------------------------------------------------


class MatrixTables:
    """The two tables behind a maintained matrix: each listed cell's earliest records
    (``matrix_cells``) and the rows of matched pairs (``matrix``).

    A merge adds one batch to each, cells first. Cells count only with their batch's rows, so a
    merge that stops midway changes nothing, and the next one takes its number."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, customers: DataFrame, products: DataFrame):
        self.spark = spark
        self.columns = listed_columns(KINDS)
        self.names = [name for _, _, name in self.columns]
        self.cells = BatchTable(spark, paths.table("matrix_cells"), CELL_COLUMNS)
        fields = [f"{c} int" for c in PAIR_NUMBERS] + [f"{c} string" for c in IDENTITY_COLUMNS] + [f"{n} int" for n in self.names]
        self.rows = BatchTable(spark, paths.table("matrix"), ", ".join(fields))
        self.customers = numbered_entities(customers, "customer")
        self.products = numbered_entities(products, "product")

    def merge(self, records: DataFrame, batch: int | None = None) -> None:
        """Merge new signal records: add the cells they touch, then rebuild the matrix rows of the
        pairs they touch. Other pairs keep their rows."""
        batch = self.rows.last() + 1 if batch is None else batch
        listed = F.lit(False)
        for kind in KINDS:
            listed = listed | ((F.col("kind") == kind.name) & F.col("signal_id").isin(list(kind.listed_ids)))
        earliest = resolve_cells(records.where(listed), "earliest", with_ts=True).withColumnRenamed("chosen_ts", "ts")
        self.cells.append(earliest, batch)
        touched = self.cells.read(only=[batch]).select("customer_id", "product_id").distinct()
        cells = self.cells.read().join(touched, ["customer_id", "product_id"], "left_semi")
        wide = pivot_cells(resolve_cells(cells, "earliest"), self.columns)
        numbered = wide.withColumnsRenamed({"customer_id": "customer_number", "product_id": "product_number"})
        rows = numbered.join(self.customers, "customer_number").join(self.products, "product_number")
        self.rows.append(rows.select(*PAIR_NUMBERS, *IDENTITY_COLUMNS, *self.names), batch)

    def compact(self) -> None:
        """Store each cell and each pair once, so that later merges and reads need no older batch."""
        done = self.rows.last()  # a merge that stopped midway can have left cells of a later one
        self.cells.compact(lambda cells: resolve_cells(cells, "earliest", with_ts=True).withColumnRenamed("chosen_ts", "ts"), done)
        self.rows.compact(lambda rows: newest_by_key(rows, PAIR_NUMBERS), done)

    def read(self) -> DataFrame:
        """The matrix: each pair's last rows, with at least one non-null value."""
        rows = newest_by_key(self.rows.read(), PAIR_NUMBERS)
        return rows.where(any_not_null(self.names)).select(*IDENTITY_COLUMNS, *self.names)


def maintain_matrix(
    spark: SparkSession, tables: SourceSet | str, paths: StreamPaths, max_files: int | None = None
) -> MatrixTables:
    """Keep the training matrix current as signals stream in, rebuilding only the rows of
    pairs whose cells the micro-batch touched."""
    tables = SourceSet.coerce(tables)
    matrix = MatrixTables(spark, paths, read_customers(spark, tables), read_products(spark, tables))

    def handle(batch: DataFrame, batch_id: int) -> None:
        matrix.merge(batch, batch_id)

    _start(signal_stream(spark, tables, max_files_per_trigger=max_files), paths, handle)
    return matrix


# --- daily document counts -----------------------------------------------------------------


def _daily_counts(spark: SparkSession, paths: StreamPaths) -> BatchTable:
    return BatchTable(spark, paths.table("daily_counts"), "kind string, day string, documents bigint")


def daily_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Distinct documents per kind and UTC day: the sum of what each batch added."""
    counts = _daily_counts(spark, paths).read().groupBy("kind", "day").agg(F.sum("documents").alias("documents"))
    return counts.withColumn("day", F.col("day").cast("date"))


def count_daily_documents(
    spark: SparkSession, tables: SourceSet | str, paths: StreamPaths, max_files: int | None = None
) -> None:
    """Keep counts of distinct documents per kind and UTC day, late documents included and copies
    counted once whenever they arrive.

    Seen documents are kept by day in ``daily_documents``; each batch adds those not seen before and
    their number per day.
    """
    documents = BatchTable(spark, paths.table("daily_documents"), "kind string, doc_id string, day string", ["day"])
    counts = _daily_counts(spark, paths)

    def distinct(batch: DataFrame) -> DataFrame:
        return _with_day(batch.where(F.col("ts").isNotNull())).select("kind", "doc_id", "day").distinct()

    def handle(docs: DataFrame, batch_id: int) -> None:
        added = documents.append_unseen(docs, batch_id, DOCUMENT_KEYS)
        counts.append(added.groupBy("kind", "day").agg(F.count(F.lit(1)).alias("documents")), batch_id)

    _start(signal_stream(spark, tables, max_files_per_trigger=max_files), paths, handle, distinct)


def watermarked_daily_counts(
    spark: SparkSession,
    tables: SourceSet | str,
    paths: StreamPaths,
    lateness: str = "2 days",
    max_files: int | None = None,
) -> None:
    """Daily document counts per kind that close each UTC day once the event-time watermark
    passes its end plus ``lateness``; records arriving after their day closed are dropped.

    Copies of a document are removed within the same lateness allowance. Closed days are
    appended to ``closed_days`` by the file sink, so each is written exactly once.
    """
    stream = signal_stream(spark, tables, max_files_per_trigger=max_files).where(F.col("ts").isNotNull())
    counted = (
        stream.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["kind", "doc_id"])
        .groupBy("kind", F.window("ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .select("kind", utc_day("window.start").alias("day"), "documents")
    )
    query = (
        counted.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.table("closed_days"))
    )
    run_to_end(query)


# --- inferences joined to later purchase labels --------------------------------------------


MATCH_COLUMNS = (
    "inference_doc_id string, label_doc_id string, customer_id int, product_id int, inference_id int, "
    "inference_value int, label_value int, inference_ts timestamp, label_ts timestamp"
)


def _matches(spark: SparkSession, paths: StreamPaths) -> BatchTable:
    return BatchTable(spark, paths.table("matches"), MATCH_COLUMNS)


def matched_inferences(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The matches found so far."""
    return _matches(spark, paths).read().drop("batch")


def join_inferences_to_labels(
    spark: SparkSession,
    tables: SourceSet | str,
    paths: StreamPaths,
    horizon_hours: int = 336,
    max_files: int | None = None,
) -> None:
    """Join each inference document to the purchase-label documents of the same pair stamped
    at or after it and at most ``horizon_hours`` later, as both stream in.

    Documents are kept by UTC day in ``join_documents``. A batch's new documents are joined to each
    other and to the stored days within the horizon, so the result is exact however late a document
    arrives and nothing stays in the stream's own state.
    """
    tables = SourceSet.coerce(tables)
    documents = BatchTable(spark, paths.table("join_documents"), f"{DOCUMENT_COLUMNS}, day string", ["day"])
    matches = _matches(spark, paths)
    complete = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("ts").isNotNull()
    wanted = F.when(F.col("kind") == LABEL.name, F.col("signal_id") == PURCHASE_LABEL_ID).otherwise(F.col("signal_id").isNotNull())
    horizon = F.expr(f"INTERVAL {int(horizon_hours)} HOURS")
    pair = ["customer_id", "product_id"]

    def match(inferences: DataFrame, labels: DataFrame) -> DataFrame:
        inferences = inferences.where(F.col("kind") == INFERENCE.name).select(
            *pair, F.col("doc_id").alias("inference_doc_id"), F.col("signal_id").alias("inference_id"),
            F.col("signal_value").alias("inference_value"), F.col("ts").alias("inference_ts"),
        )
        labels = labels.where(F.col("kind") == LABEL.name).select(
            *pair, F.col("doc_id").alias("label_doc_id"), F.col("signal_value").alias("label_value"), F.col("ts").alias("label_ts")
        )
        after = (F.col("label_ts") >= F.col("inference_ts")) & (F.col("label_ts") <= F.col("inference_ts") + horizon)
        return inferences.join(labels, pair).where(after)

    def distinct(batch: DataFrame) -> DataFrame:
        return _with_day(batch.where(complete & wanted).dropDuplicates(DOCUMENT_KEYS)).select(*STREAM_COLUMNS, "day")

    def handle(docs: DataFrame, batch_id: int) -> None:
        new = documents.append_unseen(docs, batch_id, DOCUMENT_KEYS)
        days = [utc_day(F.min("ts") - horizon).cast("string"), utc_day(F.max("ts") + horizon).cast("string")]
        first, last = new.agg(*days).first()
        stored = documents.read(leave_out=batch_id).where(F.col("day").between(first, last))
        found = match(new, new.unionByName(stored)).unionByName(match(stored, new))
        matches.append(found.select(*matches.read().drop("batch").columns), batch_id)

    _start(signal_stream(spark, tables, [INFERENCE, LABEL], max_files), paths, handle, distinct)


# --- scored pairs without a label ----------------------------------------------------------


def _alerts(spark: SparkSession, paths: StreamPaths) -> BatchTable:
    return BatchTable(spark, paths.table("alerts"), "customer_id int, product_id int, scored_at timestamp, missing boolean")


def missing_labels(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts that stand: scored pairs whose time for a purchase label ran out without one."""
    newest = newest_by_key(_alerts(spark, paths).read(), ["customer_id", "product_id"])
    return newest.where("missing").select("customer_id", "product_id", "scored_at")


def alert_missing_labels(
    spark: SparkSession,
    tables: SourceSet | str,
    paths: StreamPaths,
    horizon_hours: int = 336,
    max_files: int | None = None,
) -> None:
    """Alert on scored pairs that get no purchase label within ``horizon_hours`` of their first score.

    The newest record time seen is the clock. Each batch judges the pairs it touches and those whose time ran
    out since the batch before, so an alert comes as soon as it is due, and a late label or an earlier score
    corrects it. What each pair was scored and labelled at is kept in ``pair_times``.
    """
    times = BatchTable(spark, paths.table("pair_times"), "kind string, customer_id int, product_id int, ts timestamp")
    clock = BatchTable(spark, paths.table("clock"), "newest timestamp")
    alerts = _alerts(spark, paths)
    pair = ["customer_id", "product_id"]
    complete = " and ".join(f"{c} is not null" for c in (*pair, "signal_value", "ts"))
    counted = (F.col("kind") == INFERENCE.name) | (F.col("signal_id") == PURCHASE_LABEL_ID)
    horizon = int(horizon_hours) * 3_600_000_000
    is_score, micros = F.col("kind") == INFERENCE.name, F.unix_micros("ts")

    def newest(rows: DataFrame) -> int:
        return rows.agg(F.max(F.unix_micros("newest"))).first()[0] or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        times.append(batch.where(complete).where(counted).select("kind", *pair, "ts").distinct(), batch_id)
        new = times.read(only=[batch_id])
        clock.append(new.agg(F.max("ts").alias("newest")), batch_id)
        before, now = newest(clock.read(leave_out=batch_id)), newest(clock.read())
        ran_out = is_score & (micros + horizon >= before) & (micros + horizon < now)
        judged = new.select(*pair).unionByName(times.read().where(ran_out).select(*pair)).distinct()
        known = times.read().join(judged, pair, "left_semi").withColumn("at", micros)
        scored = known.where(is_score).groupBy(*pair).agg(F.min("ts").alias("scored_at"), F.min("at").alias("score"))
        labels = known.where(~is_score).select(*pair, "at").join(scored, pair)
        in_time = labels.where((F.col("at") >= F.col("score")) & (F.col("at") <= F.col("score") + horizon)).select(*pair).distinct()
        found = scored.join(in_time.withColumn("labelled", F.lit(True)), pair, "left")
        missing = F.col("labelled").isNull() & (F.col("score") + horizon < now)
        alerts.append(found.select(*pair, "scored_at", missing.alias("missing")), batch_id)

    _start(signal_stream(spark, tables, [INFERENCE, LABEL], max_files), paths, handle)
