"""Sampled negatives are products never bought, drawn by popularity."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from datasets import tables
from tables import write_tables
from tessera.plans.negatives import sampled_negatives
from tessera.plans.offers import purchases


def edges_of(bought):
    return [(str(i), f"e/{i}", f"retail_customer/{c}", f"retail_product/{p}", "r", "purchased", datetime(2024, 1, 1)) for i, (c, p) in enumerate(bought)]


def check(bought, rows):
    own, buyers = defaultdict(set), Counter(p for _, p in bought)
    for c, p in bought:
        own[c].add(p)
    assert sorted((c, p) for c, p, _ in rows) == sorted((c, p) for c, p in bought if len(own[c]) < len(buyers))
    assert all(negative not in own[c] for c, _, negative in rows)
    expected, drawn = Counter(), Counter(negative for _, _, negative in rows)
    for c, products in own.items():
        left = sum(n for p, n in buyers.items() if p not in products)
        for p, n in buyers.items():
            if p not in products:
                expected[p] += len(products) * n / left
    assert all(abs(drawn[p] - expected[p]) <= 5 + 5 * expected[p] ** 0.5 for p in buyers)


def test_draws_follow_popularity_among_products_not_bought(spark):
    rng = random.Random(3)
    bought = {(f"c{c}", f"p{min(int(rng.expovariate(0.3)), 19)}") for c in range(400) for _ in range(rng.randint(1, 6))}
    products = sorted({p for _, p in bought})
    bought |= {("all", p) for p in products} | {("most", p) for p in products[:-1]}
    folder = write_tables(spark, [], [], [], edges=edges_of([*sorted(bought), *sorted(bought)[:50]]))
    check(sorted(bought), [tuple(r) for r in sampled_negatives(spark, folder).collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draws_over_whole_tables(spark, scale):
    bought = [tuple(r) for r in purchases(spark, tables(scale)).collect()]
    check(bought, [tuple(r) for r in sampled_negatives(spark, tables(scale)).collect()])


def test_no_purchases(spark):
    assert sampled_negatives(spark, write_tables(spark, [], [], [])).count() == 0
