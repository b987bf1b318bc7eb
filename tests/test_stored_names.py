"""Sources whose pair fields are stored under other names, and small checks of times, designs and histories."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from datasets import tables
from tables import write_tables
from tessera.functions.times import utc_instant
from tessera.operators.models import candidates
from tessera.plans import cells, design
from tessera.plans.matrix import build_training_matrix
from tessera.sources.catalog import Source, SourceSet
from tessera.sources.dumps import SignalDump

STORED = {"customer_id": "1", "product_id": "2"}


def test_pair_fields_named_1_and_2_fill_the_matrix(spark):
    folder = write_tables(spark, [("7", "a")], [("10", "p")], [("label", 7, 10, 310, 1, "2024-01-01"), ("feature", 7, 10, 110, 3, None)])
    expected = [tuple(r) for r in build_training_matrix(spark, folder).collect()]
    renamed = tempfile.mkdtemp()
    spark.read.parquet(f"{folder}/feature_signals.parquet").withColumnsRenamed(STORED).write.parquet(f"{renamed}/features")
    # Made up for the test: a dump with one document.
    with open(os.path.join(renamed, "labels.json"), "w", encoding="utf-8") as file:
        file.write('[{"1": 7, "2": 10, "_id": {"$oid": "x"}, "label_id": 310, "label_value": 1, "timestamp": {"$date": "2024-01-01T00:00:00.000Z"}}]')
    sources = replace(
        SourceSet.from_folder(folder),
        features=Source("parquet", f"{renamed}/features", fields=STORED),
        labels=SignalDump(path=f"{renamed}/labels.json", kind="label", fields=STORED),
    )
    assert len(expected) == 1 and [tuple(r) for r in build_training_matrix(spark, sources).collect()] == expected
    with pytest.raises(ValueError, match="has no field"):
        build_training_matrix(spark, replace(sources, features=Source("parquet", f"{folder}/feature_signals.parquet", fields=STORED)))


def test_cutoffs_respect_their_offset(spark):
    texts = ["2026-04-30 23:00:00-05:00", "2026-05-01 04:00:00", "2026-05-01T06:00:00+02:00", "2026-05-01 04:00:00Z"]
    row = spark.range(1).select(*[F.unix_micros(utc_instant(t)).alias(str(i)) for i, t in enumerate(texts)]).first()
    assert len(set(row)) == 1


def test_designs_are_picked_by_path(spark):
    designs = [("a.csv", "/x", None, None), ("b.csv", "/y", "customer_id = '2'", None)]
    signals = [("feature", c, 10, 110, c, None) for c in (1, 2)]
    folder = write_tables(spark, [("1", "a"), ("2", "b")], [("10", "p")], signals, designs=designs)
    found = lambda **only: sorted((r.fetch_name, r.customer_id) for r in design.matrix_from_design(spark, folder, **only).collect())
    assert found(design_path="/y") == [("b.csv", "2")]
    assert found() == [("a.csv", "1"), ("a.csv", "2"), ("b.csv", "2")]
    with pytest.raises(ValueError):
        found(design_path="/z")


def test_histories_do_not_depend_on_exchange_reuse(spark):
    expected = sorted(map(repr, cells.cell_history(spark, tables("odd")).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(repr, cells.cell_history(spark, tables("odd")).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_busy_customer_does_not_lengthen_the_lists_of_others(spark):
    from tessera.operators.models import fit_recommender

    ratings = [(1, p, 1.0) for p in range(300)] + [(c, c + i, 1.0) for c in range(2, 40) for i in range(3)]
    ratings = spark.createDataFrame(ratings, "customer_id int, product_id int, rating float")
    lists = candidates(fit_recommender(ratings, rank=4, iterations=2), ratings).groupBy("customer_id").count().collect()
    assert max(r["count"] for r in lists if r.customer_id != 1) == 14
