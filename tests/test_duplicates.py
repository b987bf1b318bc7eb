"""Duplicate products against a comparison of all names. The names are made up for the test."""

import random
import re

import pytest

from datasets import tables
from tables import write_tables
from tessera.plans.duplicates import duplicate_products
from tessera.sources.readers import read_products


def alike(a, b):
    if abs(len(a) - len(b)) > 1 or re.findall("[0-9]+", a) != re.findall("[0-9]+", b):
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[start + 1 :] == b[start + 1 :] or a[start + 1 :] == b[start:] or a[start:] == b[start + 1 :]


def expected(products):
    named = [(key, name, re.sub(r"[ \t\r\n]+", " ", name.lower()).strip()) for key, name in products if name]
    named = [p for p in named if p[2]]
    group = {key: key for key, _, _ in named}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for i, (a, _, x) in enumerate(named):
        for b, _, y in named[:i]:
            if alike(x, y):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    tops = [top(key) for key, _, _ in named]
    return sorted((key, name, top(key)) for key, name, _ in named if tops.count(top(key)) > 1)


def test_groups_equal_a_full_comparison(spark):
    rng = random.Random(9)
    names = ["Size 8", "size 9", "sizes 8", " size\t8 ", "Size 88", "", " ", None, "é", "è", "a", "ab", "cab", "漢字 1", "漢子 1", "漢 1"]
    names += ["".join(rng.choices("ab1 ", k=rng.randint(1, 9))) for _ in range(120)]
    names += ["long " * 60 + end for end in ("name", "nane", "game")]
    products = [(f"{rng.choice(['', '0', 'legacy-'])}{i}", name) for i, name in enumerate(names)]
    found = duplicate_products(spark, write_tables(spark, [], products, [])).collect()
    assert sorted(tuple(r) for r in found) == expected(products)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_whole_tables(spark, scale):
    products = [tuple(r) for r in read_products(spark, tables(scale)).collect()]
    assert sorted(tuple(r) for r in duplicate_products(spark, tables(scale)).collect()) == expected(products)
