"""Best-scored products: the same as scoring every product, though most products are never scored."""

import numpy as np
import pytest

from tessera.operators.best_scored import best_scored, block_pairs

RANK = 6
SIZES = {"block_rows": 16, "first_products": 32}


@pytest.fixture(scope="module")
def factors(spark):
    """Few long products and many short ones; one customer and one product of zeros, one customer with tiny factors,
    one that wants more products than are looked at first."""
    draw = np.random.default_rng(4)
    customers = draw.normal(size=(120, RANK)).astype(np.float32)
    products = (draw.normal(size=(640, RANK)) / np.arange(1, 641)[:, None] ** 0.8).astype(np.float32)
    customers[5], products[7], customers[9] = 0, 0, customers[9] * 1e-25
    wanted = [40 if i == 3 else 5 + i % 3 for i in range(len(customers))]
    people = spark.createDataFrame(
        [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(customers, wanted))], "id int, features array<float>, wanted int"
    )
    goods = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(products)], "id int, features array<float>")
    return customers.astype(float), products.astype(float), wanted, people, goods


def test_equals_scoring_every_product(factors):
    customers, products, wanted, people, goods = factors
    found = {}
    for row in best_scored(people, goods, RANK, **SIZES).collect():
        assert found.setdefault(row.customer_id, {}).setdefault(row.product_id, row.score) == row.score
    for i, count in enumerate(wanted):
        expected = np.sort(products @ customers[i])[::-1][:count]
        got = sorted(found[i].values(), reverse=True)[:count]
        assert got == pytest.approx(expected, rel=1e-4, abs=1e-35)


def test_most_products_are_never_scored(factors):
    _, _, _, people, goods = factors
    few = people.where("id != 3")
    assert block_pairs(few, goods, RANK, **SIZES).count() < 0.3 * (120 / 16) * (640 / 16)
