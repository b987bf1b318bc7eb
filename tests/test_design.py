"""Design fetch requests: conditions filter the entity tables before pairing."""

import pytest

from tables import write_tables
from tessera.plans import design
from tessera.plans.matrix import build_training_matrix

# Made-up customers, products, signals and fetch requests for the test.
CUSTOMERS = [("1", "Ann"), ("2", None), ("3", "Cyrus the Great"), ("04", "ann")]
PRODUCTS = [("10", "Red Mug"), ("11", "Ink"), ("12", None)]
SIGNALS = [("feature", c, p, 110, c * 10 + p, "2024-01-01") for c in (1, 2, 3, 4) for p in (10, 11, 12)]
DESIGNS = [
    ("named", "/d", "customer_name IS NOT NULL", None),
    ("mugs", "/d", None, "product_name LIKE '%Mug%'"),
    ("short", "/d", "length(customer_name) <= 3", "product_id = '11'"),
    ("all", "/d", None, None),
    ("vip_segment", "/d", "customer_id IN ('1', '04')", None),
    ("customer_product.csv", "/d", "upper(customer_name) = 'ANN'", None),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, CUSTOMERS, PRODUCTS, SIGNALS, designs=DESIGNS)


def test_each_fetch_admits_its_entities(spark, folder):
    got = design.matrix_from_design(spark, folder)
    pairs = {}
    for r in got.collect():
        pairs.setdefault(r.fetch_name, set()).add((r.customer_id, r.product_id))
    assert pairs["named"] == {(c, p) for c in ("1", "3", "04") for p in ("10", "11", "12")}
    assert pairs["mugs"] == {(c, "10") for c in ("1", "2", "3", "04")}
    assert pairs["short"] == {("1", "11"), ("04", "11")}
    assert len(pairs["all"]) == 12
    assert got.columns[:5] == ["fetch_name", "customer_id", "customer_name", "product_id", "product_name"]


def test_fetch_rows_equal_matrix_rows(spark, folder):
    matrix = {tuple(r) for r in build_training_matrix(spark, folder).collect()}
    got = {tuple(r)[1:] for r in design.matrix_from_design(spark, folder).collect()}
    assert got <= matrix


def test_scoring_grid_keeps_pairs_without_signals(spark, folder):
    grid = design.design_pair_grid(spark, folder)
    assert {(r.customer_id, r.product_id) for r in grid.collect()} == {(c, p) for c in ("1", "04") for p in ("10", "11", "12")}
    filled = design.design_matrix_with_empty_pairs(spark, folder)
    assert filled.count() == 6
    assert {r.feature_110 for r in filled.collect()} == {c * 10 + p for c in (1, 4) for p in (10, 11, 12)}


def test_csv_export_of_one_fetch(spark, folder):
    rows = design.design_fetch_csv_export(spark, folder).collect()
    assert {(r.customer_id, r.product_id, r.feature_110) for r in rows} == {
        (c, p, str(int(c) * 10 + int(p))) for c in ("1", "04") for p in ("10", "11", "12")
    }


def test_unknown_fetch_is_an_error(spark, folder):
    with pytest.raises(ValueError):
        design.fetch_requests(spark, folder, "missing")
