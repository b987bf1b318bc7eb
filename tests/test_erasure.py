"""Erasing customers: what goes, what stays untouched, and the report."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tables import write_tables
from tessera.plans.erasure import erase_customers
from tessera.sources.catalog import Source, SourceSet
from tessera.sources.schemas import DELIVERY_SCHEMA

WHEN = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark):
    customers = [("7", "Ann"), (" 007", "Ann again"), ("7x", "Bo"), ("70", None), (None, "no key")]
    signals = [
        ("feature", 7, 10, 110, 1, None, "f1"), ("feature", 7, 10, 110, 1, None, "f1"), ("feature", 8, 10, 110, 1, None, "f2"),
        ("feature", None, 10, 110, 1, None, "f3"), ("label", 8, 10, 310, 1, None, "f1"), ("label", None, 10, 310, 1, None, "l2"),
    ]
    edges = [("1", "e/1", "a/b/07", "retail_product/10", "r", None, WHEN), ("2", "e/2", "retail_customer/8", "retail_product/7", "r", "viewed", WHEN),
             ("3", "e/3", None, "retail_product/7", "r", "viewed", WHEN)]
    path = write_tables(spark, customers, [("10", "Pen")], signals, edges=edges)
    log = [(d, kind, WHEN, WHEN) for d, kind in [("f1", "feature"), ("f1", "feature"), ("f1", "label"), ("f2", "feature"), ("f3", "feature"), ("l2", "label"), ("gone", "label")]]
    spark.createDataFrame(log, DELIVERY_SCHEMA).write.parquet(f"{path}/signal_delivery.parquet")
    # Record keys of their own, except that f3 shares that of f1; a field the schema does not declare has to survive.
    features = spark.read.parquet(f"{path}/feature_signals.parquet")
    key = F.when(F.col("_id") == "f3", "key-f1").otherwise(F.concat(F.lit("key-"), "_id"))
    features.withColumns({"record_key": key, "note": F.lit("kept")}).write.parquet(f"{path}/keyed_features.parquet")
    labels = spark.read.parquet(f"{path}/label_signals.parquet")
    labels.withColumn("record_key", F.lit(None).cast("string")).write.parquet(f"{path}/keyed_labels.parquet")
    return path


def collections(folder):
    whole = SourceSet.from_folder(folder)
    features, labels = (Source("parquet", f"{folder}/keyed_{name}.parquet") for name in ("features", "labels"))
    return SourceSet(whole.customers, whole.products, features, whole.inferences, labels, whole.edges, whole.designs, whole.deliveries)


def test_everything_of_the_customer_goes(spark, folder, tmp_path):
    report = erase_customers(spark, collections(folder), [7], str(tmp_path))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("customer_product_edge", 3, 1), ("feature_signals", 4, 3), ("inference_signals", 0, 0),
        ("label_signals", 2, 0), ("retail_customer", 5, 2), ("signal_delivery", 7, 3),
    ]
    left = lambda table, *columns: sorted((tuple(r) for r in spark.read.parquet(f"{tmp_path}/{table}.parquet").select(*columns).collect()), key=str)
    assert left("feature_signals", "_id", "record_key", "note") == [("f2", "key-f2", "kept")]
    assert left("retail_customer", "_key") == [("70",), ("7x",), (None,)]
    assert left("signal_delivery", "document_id", "kind") == [("f1", "label"), ("f2", "feature"), ("gone", "label"), ("l2", "label")]


def test_nothing_to_erase_leaves_the_tables_as_they_were(spark, folder, tmp_path):
    report = erase_customers(spark, collections(folder), [99], str(tmp_path))
    assert all(r.rows_erased == 0 for r in report.collect())
    for new, old in (("feature_signals", "keyed_features"), ("signal_delivery", "signal_delivery"), ("customer_product_edge", "customer_product_edge")):
        new, old = (spark.read.parquet(f"{base}/{name}.parquet") for base, name in ((tmp_path, new), (folder, old)))
        assert new.columns == old.columns and new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty()


def test_existing_tables_are_not_overwritten(spark, folder):
    with pytest.raises(Exception, match="(?i)exist"):
        erase_customers(spark, collections(folder), [7], folder)
