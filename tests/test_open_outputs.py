"""Jobs whose output is not fully fixed, checked against what their purpose does fix."""

import pytest
from pyspark.sql import functions as F

from datasets import tables
from tessera.plans import cells, streams, training
from tessera.plans.matrix import build_training_matrix, signal_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_any_pick_takes_a_value_of_the_cell(spark, folder):
    records = signal_records(spark, folder)
    values = records.groupBy("kind", "customer_id", "product_id", "signal_id").agg(
        F.collect_set("signal_value").alias("values"), F.count_if(F.col("signal_value").isNull()).alias("nulls"),
        F.count_distinct("signal_value").alias("distinct"),
    )
    got = cells.resolve_cells_any(spark, folder).join(values, ["kind", "customer_id", "product_id", "signal_id"])
    bad = got.where(
        (F.col("signal_value").isNull() & (F.col("nulls") == 0))
        | (F.col("signal_value").isNotNull() & ~F.array_contains("values", F.col("signal_value")))
        | ((F.col("distinct") == 1) & (F.col("nulls") == 0) & (F.col("signal_value") != F.col("values")[0]))
    )
    assert got.count() == values.count() and bad.count() == 0


def test_any_pick_matrix_agrees_where_cells_agree(spark, folder):
    earliest = build_training_matrix(spark, folder)
    anyone = training.training_matrix_any(spark, folder)
    assert anyone.columns == earliest.columns
    value_cols = earliest.columns[4:]
    # Pairs with a cell whose records differ at all, a null against a number included.
    records = signal_records(spark, folder)
    varied = records.groupBy("kind", "customer_id", "product_id", "signal_id").agg(
        (F.count_distinct("signal_value") + F.max(F.col("signal_value").isNull().cast("int"))).alias("n")
    )
    conflicts = varied.where("n > 1").select("customer_id", "product_id").distinct()
    left = earliest.withColumn("_c", F.col("customer_id").cast("int")).withColumn("_p", F.col("product_id").cast("int"))
    calm = left.join(conflicts.withColumnsRenamed({"customer_id": "_c", "product_id": "_p"}), ["_c", "_p"], "left_anti")
    joined = calm.drop("_c", "_p").alias("e").join(anyone.alias("a"), ["customer_id", "product_id"])
    mismatched = joined.where(" OR ".join(f"NOT (e.{c} <=> a.{c})" for c in value_cols))
    assert mismatched.count() == 0


def test_watermarked_counts_equal_exact_counts_for_closed_days(spark, folder):
    closed = {(r.kind, r.day): r.documents for r in streams.stream_watermarked_counts(spark, folder).collect()}
    exact = {(r.kind, r.day): r.documents for r in streams.stream_daily_signal_counts(spark, folder).collect()}
    assert closed and all(exact[k] == v for k, v in closed.items())
    last_day = max(day for _, day in exact)
    assert all(day < last_day for _, day in closed)


def test_discovered_matrix_has_every_found_column(spark, folder):
    found = training.training_matrix_discovered(spark, folder)
    fixed = build_training_matrix(spark, folder)
    assert set(fixed.columns) <= set(found.columns)
    features = [c for c in found.columns if c.startswith("feature_")]
    assert features == sorted(features)
    shared = fixed.columns[4:]
    joined = fixed.alias("f").join(found.alias("d"), ["customer_id", "product_id"])
    assert joined.count() == fixed.count()
    assert joined.where(" OR ".join(f"NOT (f.{c} <=> d.{c})" for c in shared)).count() == 0
