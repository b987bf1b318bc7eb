"""Streaming jobs survive a stop: the signals arrive as two sets of files, the job runs to the
end of the first, is stopped, and is restarted on the same checkpoint for the second. The
result equals the batch answer over all records, and a rerun with nothing new changes
nothing."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from datasets import tables
from rowcompare import assert_same_rows
from tables import write_tables
from tessera.plans import cells as cell_jobs
from tessera.plans.matrix import build_training_matrix
from tessera.sources.catalog import Source, SourceSet
from tessera.streaming import jobs

SPLIT = "2026-04-01"
TABLES = ("feature_signals", "inference_signals", "label_signals")


@pytest.fixture
def arriving(spark):
    """A source set whose signal folders receive files in two steps, and a function adding
    the second step."""
    source = tables("odd")
    root = tempfile.mkdtemp(prefix="tessera-arrivals-")
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        early = df.where(F.col("timestamp") < F.lit(SPLIT).cast("timestamp"))
        late = df.where(~(F.col("timestamp") < F.lit(SPLIT).cast("timestamp")) | F.col("timestamp").isNull())
        early.coalesce(1).write.parquet(f"{root}/staged/{name}/1")
        late.coalesce(1).write.parquet(f"{root}/staged/{name}/2")
        os.makedirs(f"{root}/live/{name}")
    for name in TABLES:
        _publish(root, name, "1")
    base = SourceSet.from_folder(source)
    sources = SourceSet(
        customers=base.customers, products=base.products,
        features=Source("parquet", f"{root}/live/feature_signals"),
        inferences=Source("parquet", f"{root}/live/inference_signals"),
        labels=Source("parquet", f"{root}/live/label_signals"),
        edges=base.edges, designs=base.designs,
    )
    return sources, lambda: [_publish(root, name, "2") for name in TABLES]


def _publish(root, name, step):
    folder = f"{root}/staged/{name}/{step}"
    for f in os.listdir(folder):
        target = f"{root}/live/{name}/step{step}-{f}"
        if f.endswith(".parquet") and not os.path.exists(target):
            shutil.copy(os.path.join(folder, f), target)


def test_restart_continues_without_loss_or_double_counting(spark, arriving):
    sources, publish_rest = arriving
    folder = tables("odd")
    root = tempfile.mkdtemp(prefix="tessera-streams-")
    paths = {name: jobs.StreamPaths(f"{root}/{name}") for name in ("ingest", "cells", "matrix", "counts")}

    def run_all():
        jobs.ingest_signals(spark, sources, paths["ingest"])
        jobs.upsert_cells(spark, sources, paths["cells"])
        jobs.count_daily_documents(spark, sources, paths["counts"])
        return jobs.maintain_matrix(spark, sources, paths["matrix"])

    run_all()
    publish_rest()
    matrix = run_all()
    matrix_rows = [tuple(r) for r in matrix.read().collect()]
    assert_same_rows(matrix_rows, [tuple(r) for r in build_training_matrix(spark, folder).collect()])

    cells = jobs.current_cells(spark, paths["cells"])
    assert_same_rows([tuple(r) for r in cells.collect()], [tuple(r) for r in cell_jobs.resolve_cells_latest(spark, folder).collect()])

    counts = jobs.daily_counts(spark, paths["counts"])
    docs = spark.read.parquet(f"{folder}/feature_signals.parquet").where("timestamp IS NOT NULL").groupBy(
        F.to_date("timestamp").alias("day")).agg(F.count_distinct("_id").alias("documents"))
    feature_counts = {r.day: r.documents for r in counts.where("kind = 'feature'").collect()}
    assert feature_counts == {r.day: r.documents for r in docs.collect()}

    clean = spark.read.parquet(f"{root}/ingest/clean")
    assert clean.count() == clean.select("kind", "doc_id").distinct().count()

    again = run_all()
    assert_same_rows([tuple(r) for r in again.read().collect()], matrix_rows)


def test_every_document_is_checked_once(spark, monkeypatch):
    checked, failed_check = spark.sparkContext.accumulator(0), jobs.failed_check

    def count(reason):
        checked.add(1)
        return reason

    monkeypatch.setattr(jobs, "failed_check", lambda: F.udf(count)(failed_check()))
    root = tempfile.mkdtemp(prefix="tessera-streams-")
    jobs.ingest_signals(spark, tables("odd"), jobs.StreamPaths(root))
    assert checked.value == sum(spark.read.parquet(f"{root}/{name}").count() for name in ("clean", "quarantine"))


def test_inference_label_join_survives_a_stop(spark, arriving):
    import duckdb

    from tessera.reference_sql import TABLES, statement

    sources, publish_rest = arriving
    folder = tables("odd")
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="tessera-join-"))
    jobs.join_inferences_to_labels(spark, sources, paths)
    publish_rest()
    jobs.join_inferences_to_labels(spark, sources, paths)
    jobs.join_inferences_to_labels(spark, sources, paths)
    got = [tuple(r) for r in jobs.matched_inferences(spark, paths).collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(got, con.execute(statement("stream_inference_label_join")).fetchall())


def test_watermarked_counts_survive_a_stop(spark, arriving):
    from tessera.plans import streams

    sources, publish_rest = arriving
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="tessera-watermark-"))
    jobs.watermarked_daily_counts(spark, sources, paths)
    publish_rest()
    jobs.watermarked_daily_counts(spark, sources, paths)
    jobs.watermarked_daily_counts(spark, sources, paths)
    closed = spark.read.parquet(paths.table("closed_days")).collect()
    keys = [(r.kind, r.day) for r in closed]
    assert closed and len(keys) == len(set(keys))
    exact = {(r.kind, r.day): r.documents for r in streams.stream_daily_signal_counts(spark, tables("odd")).collect()}
    assert all(exact[(r.kind, r.day)] == r.documents for r in closed)


def test_watermarked_counts_drop_a_record_that_comes_after_its_day_closed(spark):
    customers, products = [("1", "Ann")], [("10", "Pen")]
    record = lambda doc, time: ("feature", 1, 10, 110, 1, time, doc)
    root = tempfile.mkdtemp(prefix="tessera-late-")
    paths = jobs.StreamPaths(f"{root}/job")
    arrivals = (
        [record("a", "2024-01-01 02:00:00"), record("b", "2024-01-01 03:00:00")],
        [record("c", "2024-01-01 04:00:00"), record("d", "2024-01-09 02:00:00")],  # c is in time: its day is still open
        [record("e", "2024-01-01 05:00:00"), record("f", "2024-01-20 02:00:00")],  # e comes after its day closed
    )
    for step, signals in enumerate(arrivals):
        folder = write_tables(spark, customers, products, signals)
        for name in TABLES:
            shutil.copytree(f"{folder}/{name}.parquet", f"{root}/live/{name}/{step}")
        live = [Source("parquet", f"{root}/live/{name}/*") for name in TABLES]
        base = SourceSet.from_folder(folder)
        jobs.watermarked_daily_counts(spark, SourceSet(base.customers, base.products, *live), paths)
    closed = spark.read.parquet(paths.table("closed_days")).collect()
    assert sorted((r.kind, str(r.day), r.documents) for r in closed) == [("feature", "2024-01-01", 3), ("feature", "2024-01-09", 1)]


def test_alerts_come_when_due_and_late_records_correct_them(spark):
    """Pairs are scored on one day; what comes later, or late, decides which alerts stand."""
    live = tempfile.mkdtemp(prefix="tessera-alerts-")
    steps = [
        [("inference", 1, 10, 210, 5, "2024-01-01"), ("inference", 2, 10, 210, 5, "2024-01-01"), ("label", 9, 10, 310, 0, "2024-01-10")],
        [("inference", 3, 10, 211, 5, "2024-01-10"), ("label", 9, 10, 310, 0, "2024-01-15 00:00:01")],
        [("label", 1, 10, 310, 1, "2024-01-15"), ("label", 2, 10, 311, 1, "2024-01-05"), ("inference", 2, 10, 210, 5, "2023-12-30")],
        [("label", 9, 10, 310, 0, "2024-02-15"), ("label", 3, 10, 310, None, "2024-01-11")],
    ]
    sources = SourceSet.from_folder(live)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="tessera-stream-"))
    expected = [[], [(1, "2024-01-01"), (2, "2024-01-01")], [(2, "2023-12-30")], [(2, "2023-12-30"), (3, "2024-01-10")]]
    for number, (signals, standing) in enumerate(zip(steps, expected)):
        staged = write_tables(spark, [], [], [(*s, f"{number}-{i}") for i, s in enumerate(signals)])
        for name in ("inference_signals", "label_signals"):
            folder = f"{live}/{name}.parquet"
            os.makedirs(folder, exist_ok=True)
            for f in os.listdir(f"{staged}/{name}.parquet"):
                if f.endswith(".parquet"):
                    shutil.copy(f"{staged}/{name}.parquet/{f}", f"{folder}/step{number}-{f}")
        jobs.alert_missing_labels(spark, sources, paths)
        found = jobs.missing_labels(spark, paths).withColumn("day", F.date_format("scored_at", "yyyy-MM-dd")).collect()
        assert sorted((r.customer_id, r.day) for r in found) == standing
