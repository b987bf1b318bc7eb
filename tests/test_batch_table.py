"""Batch tables: a batch counts only once it is complete, replaces only itself, and never touches others."""

import glob
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from datasets import tables
from tessera.plans.incremental import merge_signals
from tessera.sinks.batches import BatchTable, newest_by_key
from tessera.streaming.jobs import MatrixTables

SCHEMA = "k int, v string"
RECORDS = "kind string, customer_id int, product_id int, signal_id int, signal_value int, ts timestamp"


def new_table(spark, **options):
    return BatchTable(spark, os.path.join(tempfile.mkdtemp(), "t"), SCHEMA, **options)


def test_batches_resolve_by_key_and_leave_older_files_alone(spark):
    table = new_table(spark)
    assert table.read().count() == 0
    table.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/batch=0/*")}
    for _ in range(2):  # the second time is a retry
        table.append(spark.createDataFrame([(2, "B"), (3, "c")], SCHEMA), 1)
    assert {f: os.path.getmtime(f) for f in files} == files
    resolve = lambda rows: newest_by_key(rows, ["k"])
    expected = [(1, "a"), (2, "B"), (3, "c")]
    assert sorted((r.k, r.v) for r in resolve(table.read()).collect()) == expected
    table.compact(resolve)
    assert sorted((r.k, r.v) for r in table.read().collect()) == expected
    table.append(spark.createDataFrame([(1, "A")], SCHEMA), 2)
    assert sorted((r.k, r.v) for r in resolve(table.read()).collect()) == [(1, "A"), (2, "B"), (3, "c")]


def test_an_unfinished_batch_is_not_read(spark):
    table = new_table(spark, partition_by=["v"])
    table.append(spark.createDataFrame([(1, "a")], SCHEMA), 0)
    table.append(spark.createDataFrame([(2, "a")], SCHEMA), 1)
    os.rename(f"{table.path}/batch=1/_SUCCESS", f"{table.path}/batch=1/_stopped")
    assert [r.k for r in table.read().collect()] == [1]
    added = table.append_unseen(spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], SCHEMA), 1, ["k"])
    assert sorted((r.k, r.v) for r in added.collect()) == [(2, "a"), (2, "b")]


def test_a_first_batch_is_computed_once_and_written_in_few_files(spark):
    table, computed = new_table(spark, partition_by=["v"]), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 120, 1, 6).selectExpr("int(id) AS k", "string(id % 3) AS v").mapInArrow(count, SCHEMA)
    assert table.append_unseen(rows, 0, ["k"]).count() == 120
    assert computed.value == 120
    assert len(glob.glob(f"{table.path}/batch=0/v=*/*.parquet")) == 3


@pytest.mark.parametrize("stop_at", ["cells", "rows"])
def test_a_merge_stopped_midway_changes_nothing_and_can_be_repeated(spark, monkeypatch, stop_at):
    folder, root = tables("sf0.001"), tempfile.mkdtemp()
    customer, product = (
        int(spark.read.parquet(f"{folder}/{t}.parquet").where("_key rlike '^[1-9][0-9]*$'").agg(F.min("_key")).first()[0])
        for t in ("retail_customer", "retail_product")
    )
    record = lambda signal, value: spark.createDataFrame([("feature", customer, product, signal, value, None)], RECORDS)
    before = merge_signals(spark, folder, root, record(110, 5)).read().collect()
    assert [r.feature_110 for r in before] == [5]
    real = BatchTable.append

    def stops(table, rows, batch):
        if table.path.endswith("matrix_cells" if stop_at == "cells" else "matrix"):
            raise OSError("stopped")
        real(table, rows, batch)

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "append", stops)
        with pytest.raises(OSError):
            merge_signals(spark, folder, root, record(111, 6))
    matrix: MatrixTables = merge_signals(spark, folder, root, record(112, 7))
    assert [(r.feature_110, r.feature_111, r.feature_112) for r in matrix.read().collect()] == [(5, None, 7)]
    merge_signals(spark, folder, root, record(111, 6))
    assert [(r.feature_110, r.feature_111, r.feature_112) for r in matrix.read().collect()] == [(5, 6, 7)]


def test_merges_go_on_from_compacted_tables_alone(spark):
    folder, root = tables("sf0.001"), tempfile.mkdtemp()
    customer, product = (
        int(spark.read.parquet(f"{folder}/{t}.parquet").where("_key rlike '^[1-9][0-9]*$'").agg(F.min("_key")).first()[0])
        for t in ("retail_customer", "retail_product")
    )
    record = lambda signal, value, ts: spark.createDataFrame([("feature", customer, product, signal, value, ts)], RECORDS)
    merge_signals(spark, folder, root, record(110, 5, datetime(2024, 1, 2)))
    matrix = merge_signals(spark, folder, root, record(111, 6, datetime(2024, 1, 2)))
    for signal, value, ts, expected in ((112, 7, None, (5, 6, 7)), (110, 9, datetime(2024, 1, 3), (5, 6, 7)), (110, 4, datetime(2024, 1, 1), (4, 6, 7))):
        matrix.compact()
        for table in (matrix.cells, matrix.rows):
            os.rename(table.path, f"{root}/removed-{signal}-{value}-{os.path.basename(table.path)}")
        matrix = merge_signals(spark, folder, root, record(signal, value, ts))
        assert [(r.feature_110, r.feature_111, r.feature_112) for r in matrix.read().collect()] == [expected]


def test_records_without_listed_ids_make_no_rows(spark):
    record = spark.createDataFrame([("feature", 1, 2, 999, 5, None)], RECORDS)
    assert merge_signals(spark, tables("sf0.001"), tempfile.mkdtemp(), record).read().count() == 0
