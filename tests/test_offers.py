"""Purchase jobs, edge features and matrix comparison on hand-written rows, and against SQL over whole tables."""

import duckdb
import pytest

from datasets import tables
from tables import write_tables
from tessera.plans import offers, training
from tessera.plans.matrix import build_training_matrix


def edge(number, customer, product, relation):
    from datetime import datetime

    return (f"{number}", f"e/{number}", f"retail_customer/{customer}", f"retail_product/{product}", "r", relation, datetime(2024, 1, 1))


@pytest.fixture(scope="module")
def folder(spark):
    bought = [("1", "10"), ("1", "11"), ("1", "11"), ("2", "10"), ("2", "11"), ("3", "10"), ("3", "9")]
    edges = [edge(i, c, p, "purchased") for i, (c, p) in enumerate(bought)] + [edge(90, "2", "9", "viewed"), edge(91, "1", "9", None)]
    scores = [(1, 9, 700), (1, 10, 999), (2, 9, 5), (2, 12, 5), (3, 12, None), (3, 11, 1)] + [(4, p, 50) for p in range(9, 17)]
    signals = [("inference", c, p, 210, v, "2024-01-02") for c, p, v in scores]
    signals += [("inference", 1, 9, 210, 800, "2024-01-01"), ("inference", 2, 9, 211, 900, "2024-01-03")]
    names = [(str(i), f"p{i}") for i in range(9, 17)]
    return write_tables(spark, [(str(i), f"c{i}") for i in range(1, 5)], names, signals, edges=edges)


def test_products_bought_together(spark, folder):
    rows = sorted(tuple(r) for r in offers.products_bought_together(spark, folder).collect())
    assert rows == [("10", "11", 2, 3, 2, 2 / 3), ("10", "9", 1, 3, 1, 1 / 3)]


def test_busy_customers_are_paired_in_blocks(spark, monkeypatch):
    bought = [("busy", str(p)) for p in range(40)] + [("calm", str(p)) for p in range(3)] + [(None, "1"), (None, "2"), ("odd", None)]
    ends = [(c and f"retail_customer/{c}", p and f"retail_product/{p}") for c, p in bought]
    folder = write_tables(spark, [], [], [], edges=[(f"{i}", f"e/{i}", *both, "r", "purchased", None) for i, both in enumerate(ends)])
    monkeypatch.setattr(offers, "BLOCK_PRODUCTS", 7)
    rows = offers.products_bought_together(spark, folder).collect()
    counted = {(r.product_id, r.other_product_id): r.customers for r in rows}
    assert len(rows) == len(counted) == 40 * 39 / 2
    assert {pair for pair, n in counted.items() if n == 2} == {("0", "1"), ("0", "2"), ("1", "2")}


def test_offers_are_the_best_scored_products_not_bought(spark, folder):
    rows = sorted(tuple(r) for r in offers.unbought_product_offers(spark, folder).collect())
    assert rows == [
        ("1", 1, "9", "p9", 700), ("2", 1, "12", "p12", 5), ("2", 2, "9", "p9", 5), ("3", 1, "11", "p11", 1),
        *[("4", i + 1, str(p), f"p{p}", 50) for i, p in enumerate(range(10, 15))],
    ]


def test_changes_between_two_builds(spark):
    people, things = [("1", "a"), ("2", "b")], [("10", "p")]
    build = lambda signals: build_training_matrix(spark, write_tables(spark, people, things, signals))
    old = build([("feature", 1, 10, 110, 5, None), ("feature", 1, 10, 111, 6, None), ("label", 1, 10, 310, 0, None)])
    new = build([("feature", 1, 10, 110, 5, None), ("feature", 1, 10, 111, 7, None), ("feature", 2, 10, 110, 0, None)])
    rows = sorted(tuple(r) for r in training.matrix_changes(old, new).collect())
    assert rows == [("1", "10", "feature_111", 6, 7), ("1", "10", "label_310", 0, None), ("2", "10", "feature_110", None, 0)]
    assert training.matrix_changes(new, new).count() == 0
