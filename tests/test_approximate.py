"""Approximate jobs stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from datasets import tables
from tessera.plans import analytics
from tessera.plans.matrix import signal_records
from tessera.operators.cells import resolve_cells
from tessera.sources.schemas import FEATURE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_distinct_customers_per_product(spark, folder):
    exact = signal_records(spark, folder, [FEATURE]).groupBy("product_id").agg(F.count_distinct("customer_id").alias("n"))
    got = analytics.approx_distinct_customers_per_product(spark, folder)
    rows = got.join(exact, "product_id", "full").collect()
    assert rows and all(abs(r.customers - r.n) <= 0.05 * r.n for r in rows)


def test_daily_active_pairs(spark, folder):
    got = analytics.approx_daily_active_pairs(spark, folder)
    exact = (
        spark.read.parquet(f"{folder}/feature_signals.parquet")
        .where("customer_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("customer_id", "product_id").alias("n"))
    )
    rows = got.where("kind = 'feature'").join(exact, "day", "full").collect()
    assert rows and all(abs(r.pairs - r.n) <= 0.05 * r.n for r in rows)


def test_feature_quantiles_are_within_rank_error(spark, folder):
    cells = resolve_cells(signal_records(spark, folder, [FEATURE], {"feature": list(FEATURE.listed_ids)}))
    values = {}
    for r in cells.where("signal_value IS NOT NULL").select("signal_id", "signal_value").collect():
        values.setdefault(r.signal_id, []).append(r.signal_value)
    for r in analytics.approx_feature_quantiles(spark, folder).collect():
        vals = sorted(values[r.feature_id])
        n = len(vals)
        assert r.value_count == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
