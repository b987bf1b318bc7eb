"""Plan shape: filters reach the scan, only needed columns are read, the matrix never builds a
Cartesian product and no Python runs per row."""

from datasets import tables
from tessera.plans import io
from tessera.plans.matrix import build_training_matrix


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_matrix_plan_has_no_grid_and_no_python(spark):
    text = plan(build_training_matrix(spark, tables("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_matrix_scan_reads_only_needed_columns(spark):
    text = plan(build_training_matrix(spark, tables("sf0.01")))
    assert "ReadSchema: struct<customer_id:int,product_id:int,feature_id:int,feature_value:int,timestamp:timestamp>" in text
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id), IsNotNull(feature_id)" in text


def test_store_side_condition_reaches_the_scan(spark):
    text = plan(io.scan_filtered_signals(spark, tables("sf0.01")))
    assert "In(feature_id, [110,111,112])" in text
    assert "GreaterThanOrEqual(timestamp," in text and "LessThan(timestamp," in text


def test_design_condition_reaches_the_entity_scan(spark):
    from tessera.plans import design

    text = plan(design.design_pair_grid(spark, tables("sf0.01")))
    assert "In(_key, [100000007,100000019,100000023])" in text
