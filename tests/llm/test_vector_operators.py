"""Vector operators against full comparisons, with repeated, null, zero and non-finite vectors."""

import numpy as np
import pytest

from tessera.llm import near_vectors, nearest
from tessera.llm import vectors as V
from tessera.operators.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, id string, value string"
ODD = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [float("inf")], [1.0] * 23 + [None], [1.0] * 5]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(2)
    groups = rng.standard_normal((60, 24))
    near = groups[rng.integers(0, 60, 900)] + rng.standard_normal((900, 24)) * 0.1
    points = np.concatenate([near, near[:40], near[40:60] * 3, rng.standard_normal((1000, 24))]).astype(np.float32)
    return points[rng.permutation(len(points))].astype(np.float64)


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i * 2, p.tolist(), "x", "y") for i, p in enumerate(points)]
    return spark.createDataFrame(rows + [(100_001 + i, v, None, None) for i, v in enumerate(ODD)], SCHEMA)


def test_links_and_groups_equal_a_full_comparison(table, points, monkeypatch):
    monkeypatch.setattr(near_vectors, "ROWS_PER_LIST", 60)
    monkeypatch.setattr(V, "BLOCK_MEMBERS", 50)
    monkeypatch.setattr(V, "BLOCK_QUERIES", 90)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(points))
    while True:
        lower = np.array([min(group[i], group[linked[i]].min(initial=len(points))) for i in range(len(points))])
        if (lower == group).all():
            break
        group = lower
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == len(points) + len(ODD)
    links = np.array([found[i * 2].n_links for i in range(len(points))])
    assert (links == linked.sum(axis=1)).all()
    assert all(found[i * 2].component_id == group[i] * 2 for i in range(len(points)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[100_001 + i].n_links, found[100_001 + i].kept) == (0, True) for i in range(len(ODD)))


def test_a_group_that_fills_many_lists_keeps_all_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "ROWS_PER_LIST", 10)
    rng = np.random.default_rng(5)
    copies = rng.standard_normal(24) + rng.standard_normal((600, 24)) * 0.05
    rows = [(i, p.tolist()) for i, p in enumerate(copies)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(599, 0)}


def test_nearest_vectors_reach_the_wanted_recall(table, points, monkeypatch):
    monkeypatch.setattr(V, "ROWS_PER_LIST", 60)
    monkeypatch.setattr(V, "BLOCK_MEMBERS", 50)
    found = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0 or vec_id > 100000"), k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == [i * 2 for i in range(0, len(points), 10)]
    hits = 0
    for query, rows in found.items():
        scores = points @ points[query // 2]
        scores[query // 2] = -np.inf
        best = np.lexsort((np.arange(len(points)), -scores))[:10]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (-r[1], r[0]))
        assert all(score == pytest.approx(scores[i // 2], rel=1e-12) for _, i, score in rows)
        hits += len({i // 2 for _, i, _ in rows} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(4, [1.0, 0.0]), (2, [1.0, 0.0]), (7, [0.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest.nearest_vectors(few, few, k=20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in rows) == [(2, 1, 4), (2, 2, 7), (4, 1, 2), (4, 2, 7), (7, 1, 2), (7, 2, 4)]
    groups = near_vectors.near_duplicate_vectors(few).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in groups) == [(2, 1, 2, True), (4, 1, 2, False), (7, 0, 7, True)]
    none = few.where("false")
    assert nearest.nearest_vectors(none, none).count() == near_vectors.near_duplicate_vectors(none).count() == 0


def test_each_length_is_compared_by_itself(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0])]
    mixed = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    groups = near_vectors.near_duplicate_vectors(mixed).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in groups) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5)]
    found = nearest.nearest_vectors(mixed, mixed.where("vec_id in (1, 3)"), k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 2), (3, 1, 4), (3, 2, 5)]


def test_copies_of_the_query_take_no_place(spark):
    rows = [(1, [1.0, 0.0])] * 9 + [(i, [1.0, 0.0]) for i in (2, 3, 4)] + [(5, [0.1, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_vectors(table, table.where("vec_id = 1"), k=3).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 2), (2, 3), (3, 4)]


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(200, 240)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (2, 3), (3, 2), (3, 1)], "node long, other long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 200 for i in (*range(201, 240), 500)}, 2: 1, 3: 1}
