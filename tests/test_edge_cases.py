"""Matrix semantics on a small hand-built set of collections with every awkward case."""

import pytest
from pyspark.sql import functions as F

from tables import write_tables
from tessera.plans.matrix import build_discovered_matrix, build_matrix_with_empty_pairs, build_training_matrix
from tessera.sources.readers import read_customers, read_products

# Made-up customers, products and signals for the test.
CUSTOMERS = [("1", "Ann"), ("2", None), ("3", "Cy"), ("abc", "Dee")]
PRODUCTS = [("10", "Pen"), ("11", "Ink")]
SIGNALS = [
    ("feature", 1, 10, 2, 5, "2024-01-01"),
    ("feature", 1, 10, 2, 6, "2024-01-02"),  # conflicting duplicate
    ("feature", 1, 10, 10, 7, "2024-01-01"),  # feature_10 sorts before feature_2
    ("feature", 1, 11, 2, None, "2024-01-01"),  # earliest value is null
    ("feature", 1, 11, 2, 8, "2024-01-02"),
    ("feature", 9, 10, 77, 1, "2024-01-01"),  # orphan: adds a column, no row
    ("inference", 2, 10, 200, 0, "2024-01-01"),  # zero is a value
    ("label", 2, 11, 300, 1, "2024-01-01"),  # label-only pair
    ("label", None, 10, 300, 1, "2024-01-01"),  # null key never matches
]
COLUMNS = ["customer_id", "customer_name", "product_id", "product_name",
           "feature_10", "feature_2", "feature_77", "inference_200", "label_300"]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, CUSTOMERS, PRODUCTS, SIGNALS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_earliest(spark, folder):
    df = build_discovered_matrix(spark, folder)
    assert df.columns == COLUMNS
    assert rows(df) == [
        ("1", "Ann", "10", "Pen", 7, 5, None, None, None),
        ("2", None, "10", "Pen", None, None, None, 0, None),
        ("2", None, "11", "Ink", None, None, None, None, 1),
    ]


def test_latest(spark, folder):
    got = {(r[0], r[2]): r for r in rows(build_discovered_matrix(spark, folder, pick="latest"))}
    assert len(got) == 4
    assert got[("1", "10")][5] == 6
    assert got[("1", "11")][5] == 8


def test_any_pick_agrees_where_records_agree(spark, folder):
    got = {(r[0], r[2]): r for r in rows(build_discovered_matrix(spark, folder, pick="any"))}
    assert got[("1", "10")][4] == 7 and got[("1", "10")][5] in (5, 6)


def test_keep_empty_grid(spark, folder):
    customers, products = read_customers(spark, folder), read_products(spark, folder)
    columns = [("feature", 10, "feature_10"), ("feature", 2, "feature_2"), ("feature", 77, "feature_77"),
               ("inference", 200, "inference_200"), ("label", 300, "label_300")]
    df = build_matrix_with_empty_pairs(spark, folder, customers, products, columns=columns)
    assert df.count() == 8
    assert rows(df.where("customer_id = 'abc'")) == [
        ("abc", "Dee", "10", "Pen", None, None, None, None, None),
        ("abc", "Dee", "11", "Ink", None, None, None, None, None),
    ]


def test_key_spellings_and_duplicates(spark):
    # '01' and ' 1 ' spell 1, '1.5' and '+' spell nothing, '2' appears under two spellings.
    customers = [("01", "padded"), (" 1 ", "blank"), ("1.5", "decimal"), ("+", "sign"), ("2", "two"), ("002", "two again")]
    signals = [("feature", 1, 10, 110, 3, "2024-01-01"), ("feature", 2, 10, 110, 4, "2024-01-01"),
               ("feature", 1, 10, None, 9, "2024-01-01")]  # a null id is ignored
    folder = write_tables(spark, customers, [("10", "Pen")], signals)
    got = sorted((r.customer_id, r.feature_110) for r in build_training_matrix(spark, folder).collect())
    assert got == [(" 1 ", 3), ("002", 4), ("01", 3), ("2", 4)]


def test_one_kind_empty_and_all_empty(spark):
    folder = write_tables(spark, [("1", "a")], [("10", "p")], [("label", 1, 10, 310, 0, "2024-01-01")])
    df = build_discovered_matrix(spark, folder)
    assert df.columns == ["customer_id", "customer_name", "product_id", "product_name", "label_310"]
    assert rows(df) == [("1", "a", "10", "p", 0)]
    empty = write_tables(spark, [("1", "a")], [("10", "p")], [])
    df = build_discovered_matrix(spark, empty)
    assert df.columns == ["customer_id", "customer_name", "product_id", "product_name"]
    assert df.count() == 0


def test_same_time_rivals_take_the_smaller_value(spark):
    signals = [("feature", 1, 10, 110, 9, "2024-01-01 02:00:00"), ("feature", 1, 10, 110, 4, "2024-01-01 02:00:00"),
               ("feature", 1, 10, 111, None, None), ("feature", 1, 10, 111, 3, None),
               ("feature", 1, 10, 112, 5, None), ("feature", 1, 10, 112, 6, "2030-01-01")]
    folder = write_tables(spark, [("1", "a")], [("10", "p")], signals)
    r = build_training_matrix(spark, folder).first()
    assert (r.feature_110, r.feature_111, r.feature_112) == (4, 3, 6)
    latest = build_training_matrix(spark, folder, pick="latest").first()
    assert (latest.feature_110, latest.feature_111, latest.feature_112) == (9, 3, 6)


def test_history_of_a_cell_spread_over_many_partitions(spark):
    # One cell with many documents, including null values and timestamps, spread over many
    # range partitions, numbered exactly as a single ordered pass would.
    from tessera.operators.cells import cell_history

    rows = [("feature", f"d{i:04d}", 1, 10, 110, (i * 7) % 5 if i % 11 else None,
             None if i % 13 == 0 else f"2024-01-{1 + i % 28:02d} 00:00:00") for i in range(400)]
    rows += [("label", "x1", 2, 10, 310, 1, "2024-01-01 00:00:00"), ("label", "x2", 2, 10, 310, 1, "2024-01-02 00:00:00")]
    schema = "kind string, doc_id string, customer_id int, product_id int, signal_id int, signal_value int, ts string"
    df = spark.createDataFrame(rows, schema).withColumn("ts", F.col("ts").cast("timestamp"))
    got = {r.doc_id: (r.seq, r.previous_value, r.changed) for r in cell_history(df, partitions=16).collect()}
    cell = sorted((r for r in rows if r[0] == "feature"),
                  key=lambda r: (r[6] is None, r[6] or "", r[5] is None, r[5] if r[5] is not None else 0, r[1]))
    previous = None
    for seq, r in enumerate(cell, start=1):
        expected_prev = previous if seq > 1 else None
        assert got[r[1]] == (seq, expected_prev, seq > 1 and r[5] != expected_prev), r
        previous = r[5]
    assert got["x1"] == (1, None, False) and got["x2"] == (2, 1, False)


def test_days_and_cutoffs_do_not_follow_the_session_time_zone(spark):
    from tessera.plans import analytics, io
    from tessera.plans.training import training_matrix_as_of
    from datasets import tables

    folder = tables("sf0.01")
    before = sorted(map(tuple, analytics.daily_label_rate(spark, folder).collect()))
    filtered = io.scan_filtered_signals(spark, folder).count()
    as_of = training_matrix_as_of(spark, folder).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, analytics.daily_label_rate(spark, folder).collect())) == before
        assert io.scan_filtered_signals(spark, folder).count() == filtered
        assert training_matrix_as_of(spark, folder).count() == as_of
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_arrivals_flags_documents_stamped_well_before_earlier_arrivals(spark):
    from tessera.plans.audit import late_arrivals

    # Made-up feature documents in arrival order; d3 arrives a day after d4 was stamped, d5 an hour.
    signals = [
        ("feature", 1, 10, 110, 1, "2024-01-01 02:00:00", "d1"),
        ("feature", 1, 10, 111, 1, "2024-01-02 02:00:00", "d2"),
        ("feature", 1, 10, 112, 1, "2024-01-03 02:00:00", "d4"),
        ("feature", 1, 10, 113, 1, "2024-01-02 01:00:00", "d3"),
        ("feature", 1, 10, 114, 1, "2024-01-03 01:00:00", "d5"),
        ("feature", 1, 10, 113, 1, "2024-01-02 01:00:00", "d3"),  # a later copy of d3
        ("feature", 1, 10, 110, 1, "2024-01-01 02:00:00", "d1"),  # a late copy of d1, which was on time
    ]
    folder = write_tables(spark, [("1", "a")], [("10", "p")], [])
    from tessera.sources.schemas import FEATURE
    from tables import nullable
    from datetime import datetime

    rows = [(s[6], "rk", s[1], s[2], s[3], s[4], "", "1d", datetime.fromisoformat(s[5])) for s in signals]
    spark.createDataFrame(rows, nullable(FEATURE.schema(metadata=True))).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/feature_signals.parquet")
    got = {r.doc_id: r for r in late_arrivals(spark, folder).collect()}
    assert set(got) == {"d3"}
    assert got["d3"].late_hours == 25.0 and got["d3"].arrival % (1 << 40) == 3


def test_keep_empty_matrix_covers_every_pair(spark):
    signals = [("feature", 1, 10, 110, 4, "2024-01-01"), ("label", 2, 11, 310, 0, "2024-01-01"),
               ("feature", 3, 10, 110, None, "2024-01-01"), ("feature", 9, 10, 110, 1, "2024-01-01")]
    folder = write_tables(spark, [("1", "a"), ("2", "b"), ("3", "c")], [("10", "p"), ("11", "q")], signals)
    full = build_matrix_with_empty_pairs(spark, folder, read_customers(spark, folder), read_products(spark, folder))
    assert full.count() == 6
    sparse = {tuple(r) for r in build_training_matrix(spark, folder).collect()}
    value_cols = full.columns[4:]
    filled = {tuple(r) for r in full.collect() if any(r[c] is not None for c in value_cols)}
    assert len(sparse) == 2 and filled == sparse
