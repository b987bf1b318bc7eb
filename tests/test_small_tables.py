"""Audit and analytics jobs over a few rows, with every expected row worked out by hand."""

from datetime import date, datetime

import pytest

from tables import write_tables
from tessera.plans import analytics, audit

CUSTOMERS = [("1", "Ann"), ("02", " Bo"), ("x", None)]
PRODUCTS = [("10", "Pen"), ("20", "Cup")]
SIGNALS = [
    ("feature", 1, 10, 110, 4, "2024-01-01 02:00:00", "f1"),
    ("feature", 1, 10, 110, 4, "2024-01-01 02:00:00", "f1"),  # delivered twice
    ("feature", 1, 10, 110, 6, "2024-01-02 02:00:00", "f2"),
    ("feature", 2, 10, 110, 8, "2024-01-02 03:00:00", "f3"),
    ("feature", 2, 20, 199, 1, "2024-01-02 03:00:00", "f4"),  # no column is listed for this id
    ("feature", 3, 10, 110, 5, "2024-01-02 04:00:00", "f5"),  # no such customer
    ("feature", 1, None, 110, 5, "2024-01-02 04:00:00", "f6"),
    ("feature", 1, 20, 110, None, None, "f7"),
    ("inference", 1, 10, 210, 900, "2024-01-02 02:00:00", "i1"),
    ("inference", 2, 10, 210, 300, "2024-01-02 05:00:00", "i2"),
    ("label", 1, 10, 310, 1, "2024-01-09 02:00:00", "l1"),
    ("label", 2, 10, 310, 0, "2024-01-10 03:00:00", "l2"),
    ("label", 2, 10, 310, 1, "2024-01-11 03:00:00", "l3"),  # corrects l2
]
EDGES = [
    ("e1", "e/e1", "retail_customer/1", "retail_product/10", "r", "purchased", datetime(2024, 1, 1)),
    ("e2", "e/e2", "retail_customer/1", "retail_product/10", "r", "viewed", datetime(2024, 1, 1)),
    ("e3", "e/e3", "retail_customer/1", "retail_product/10", "r", "viewed", datetime(2024, 1, 3)),
    ("e4", "e/e4", "retail_customer/02", "retail_product/99", "r", None, datetime(2024, 1, 2)),
]


def at(day, hour):
    return datetime(2024, 1, day, hour)


EXPECTED = {
    audit.orphan_signals: [("feature", "f5", 3, 10, 110, "customer")],
    audit.validate_signals: [
        ("feature", "f1", "ok"), ("feature", "f1", "repeated"), ("feature", "f2", "ok"), ("feature", "f3", "ok"),
        ("feature", "f4", "unknown_id"), ("feature", "f5", "orphan"), ("feature", "f6", "null_product"),
        ("feature", "f7", "null_value"), ("inference", "i1", "ok"), ("inference", "i2", "ok"),
        ("label", "l1", "ok"), ("label", "l2", "ok"), ("label", "l3", "ok"),
    ],
    audit.validate_entities: [
        ("customer", "02", "key_padded"), ("customer", "02", "name_untrimmed"),
        ("customer", "x", "key_not_integer"), ("customer", "x", "name_null"),
    ],
    audit.entity_match_report: [("feature", 7, 1, 5, 1, 0), ("inference", 2, 0, 2, 0, 0), ("label", 3, 0, 3, 0, 0)],
    audit.signal_profile: [
        ("feature", 110, 6, 4, 8, at(1, 2), at(2, 4), 1), ("feature", 199, 1, 1, 1, at(2, 3), at(2, 3), 0),
        ("inference", 210, 2, 300, 900, at(2, 2), at(2, 5), 0), ("label", 310, 3, 0, 1, at(9, 2), at(11, 3), 0),
    ],
    audit.signal_id_discovery: [
        ("feature", 110, "feature_110", 1, 6, 4, 1), ("feature", 199, "feature_199", 2, 1, 1, 0),
        ("inference", 210, "inference_210", 1, 2, 2, 0), ("label", 310, "label_310", 1, 3, 2, 0),
    ],
    audit.daily_signal_volume: [
        ("feature", date(2024, 1, 1), 1, 1, 1), ("feature", date(2024, 1, 2), 5, 4, 4),
        ("inference", date(2024, 1, 2), 2, 2, 2), ("label", date(2024, 1, 9), 1, 1, 1),
        ("label", date(2024, 1, 10), 1, 1, 1), ("label", date(2024, 1, 11), 1, 1, 1),
    ],
    audit.resolve_signal_entities: [
        *[("f1", "1", "Ann", "10", "Pen", 110, 4, at(1, 2))] * 2, ("f2", "1", "Ann", "10", "Pen", 110, 6, at(2, 2)),
        ("f3", "02", " Bo", "10", "Pen", 110, 8, at(2, 3)), ("f4", "02", " Bo", "20", "Cup", 199, 1, at(2, 3)),
        ("f7", "1", "Ann", "20", "Cup", 110, None, None),
    ],
    analytics.top_products_by_pairs: [(1, "10", "Pen", 3, 0.6), (2, "20", "Cup", 2, 0.4)],
    analytics.inference_label_agreement: [(210, 2, 1, 900.0, 300.0, 1.0, 1.0)],
    analytics.feature_label_correlation: [(110, 2, -1.0)],
    analytics.edge_interaction_counts: [("1", "10", 1, 2, 0, 0, at(3, 0)), ("02", "99", 0, 0, 0, 1, at(2, 0))],
    analytics.label_delay: [(1, 10, at(1, 2), at(9, 2), 192.0), (2, 10, at(2, 3), at(10, 3), 192.0)],
    analytics.daily_inference_scores: [(210, date(2024, 1, 2), 2, 0, 600.0, 180_000**0.5)],
    analytics.daily_label_rate: [(date(2024, 1, 9), 1, 1, 1.0), (date(2024, 1, 10), 1, 0, 0.0), (date(2024, 1, 11), 1, 1, 1.0)],
    analytics.product_pair_coverage: [("10", 3, 2, 1, 0.5), ("20", 2, 0, 0, None)],
    analytics.customer_activity: [("1", 2, 4, at(1, 2), at(9, 2)), ("02", 2, 4, at(2, 3), at(11, 3)), ("x", 0, 0, None, None)],
    analytics.label_balance: [(310, 0, 1, 0.5), (310, 1, 1, 0.5)],
    analytics.feature_value_stats: [(110, 4, 1, 4, 8, 17 / 3, (13 / 3) ** 0.5)],
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, CUSTOMERS, PRODUCTS, SIGNALS, edges=EDGES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    found = sorted((tuple(r) for r in job(spark, folder).collect()), key=repr)
    expected = sorted(EXPECTED[job], key=repr)
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected):
        for value, right in zip(row, wanted, strict=True):
            assert value == (pytest.approx(right) if isinstance(right, float) else right)


def test_lateness_by_the_intake_log(spark, tmp_path):
    """Only the first delivery counts, within a kind, against runs that ended before."""
    rows = [
        ("a", "feature", at(2, 0), at(2, 1)),
        ("b", "feature", at(1, 12), at(2, 1)),  # same run as the newer a
        ("c", "feature", at(1, 12), at(2, 2)),  # 12 hours behind a
        ("c", "feature", at(1, 12), at(2, 5)),
        ("b", "feature", at(1, 12), at(2, 6)),  # a copy of b
        ("d", "feature", at(1, 19), at(2, 6)),  # 5 hours behind
        ("e", "feature", None, at(2, 7)),
        ("f", "label", at(1, 0), at(2, 7)),  # nothing of its kind came before
    ]
    schema = "document_id string, kind string, observed_at timestamp, arrived_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/signal_delivery.parquet")
    found = [tuple(r) for r in audit.late_arrivals_by_delivery(spark, str(tmp_path)).collect()]
    assert found == [("feature", "c", at(1, 12), at(2, 2), at(2, 0), 12.0)]
