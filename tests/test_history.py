"""Labels see only what was known at their time, and a month's labels only models of earlier months."""

import os
import shutil
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from datasets import tables
from tables import write_tables
from tessera.plans import history


def test_each_label_sees_its_past(spark):
    signals = [
        ("feature", 1, 10, 110, 5, "2024-01-01 10:00:00"), ("feature", 1, 10, 110, 6, "2024-01-02 10:00:00"),
        ("feature", 1, 10, 110, 4, "2024-01-02 10:00:00"), ("feature", 1, 10, 111, 1, "2024-01-01 09:00:00"),
        ("feature", 1, 10, 111, None, "2024-01-01 10:00:00"), ("feature", 1, 10, 112, 9, None), ("inference", 1, 10, 210, 7, "2024-01-05 00:00:00"),
        ("feature", 2, 10, 110, 77, "2024-01-01 00:00:00"),
        ("label", 1, 10, 310, 0, "2024-01-01 08:00:00", "before"), ("label", 1, 10, 310, 1, "2024-01-02 10:00:00", "same"),
        ("label", 1, 10, 310, 1, "2024-01-02 10:00:00", "same"), ("label", 1, 10, 311, 3, "2024-01-06 00:00:00", "after"),
        ("label", 1, 10, 312, 3, "2024-01-06 00:00:00", "unlisted"), ("label", 1, 10, 310, 1, None, "timeless"),
    ]
    folder = write_tables(spark, [("1", "a"), ("01", "b")], [("10", "p")], signals)
    rows = history.matrix_as_of_each_label(spark, folder).collect()
    found = {(r.label_doc_id, r.customer_id): (r.feature_110, r.feature_111, r.feature_112, r.inference_210) for r in rows}
    values = {"before": (None,) * 4, "same": (6, None, None, None), "after": (6, None, None, 7)}
    assert len(rows) == 6 and found == {(doc, c): v for doc, v in values.items() for c in ("1", "01")}


def auc(rows):
    ranked = sorted(rows)
    ones = [i for i, (_, label) in enumerate(ranked, 1) if label]
    return (sum(ones) - len(ones) * (len(ones) + 1) / 2) / (len(ones) * (len(rows) - len(ones)))


@pytest.fixture(scope="module")
def predicted(spark):
    return history.monthly_backtest(spark, tables("sf0.01")).collect()


def test_backtest_predicts_every_later_month_well(spark, predicted):
    months = defaultdict(list)
    for row in predicted:
        months[row.month].append((row.probability, row.label))
    assert [str(m) for m in sorted(months)] == ["2026-04-01", "2026-05-01"]
    assert all(auc(rows) > 0.7 for rows in months.values())


def test_later_labels_change_no_prediction(spark, predicted):
    """May labels are deliberately turned round for the test; April's predictions stay."""
    folder = tempfile.mkdtemp(prefix="tessera-backtest-")
    for name in ("retail_customer", "retail_product", "feature_signals", "inference_signals"):
        shutil.copy(f"{tables('sf0.01')}/{name}.parquet", folder)
    labels = spark.read.parquet(f"{tables('sf0.01')}/label_signals.parquet")
    turned = F.when((F.col("label_id") == 310) & (F.col("timestamp") >= "2026-05-01"), 1 - F.col("label_value")).otherwise(F.col("label_value"))
    labels.withColumn("label_value", turned).write.parquet(os.path.join(folder, "label_signals.parquet"))
    april = lambda rows: {(r.label_doc_id, r.customer_id, r.product_id): r.probability for r in rows if r.month.month == 4}
    assert april(history.monthly_backtest(spark, folder).collect()) == pytest.approx(april(predicted), abs=1e-6)


def test_backtest_in_a_session_that_observed_rows(spark):
    seen = Observation("backtest_rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    assert history.monthly_backtest(spark, tables("sf0.001")).count() == 93
