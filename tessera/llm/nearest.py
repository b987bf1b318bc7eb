"""Nearest neighbours by largest inner product, with an adaptive scan of the dimensions.

Vectors are rotated at random, so the first few coordinates already tell how close two vectors
are. Within each probed list a query reads the coordinates in blocks; after each block a
hypothesis test drops the members whose partial distance makes a place among the nearest
implausible, and only the survivors are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import vectors as V
from tessera.session import ensure_checkpoint_dir

SCHEMA = "query_id long, rank int, vec_id long, score double"
FIRST_DIMENSIONS = 32
BLOCK_DIMENSIONS = 16
TEST_WIDTH = 2.33  # standard deviations a partial distance may lie above its bound: 1% of true neighbours fail a test
MISSED_SHARE = 0.05  # of the expected hits, how many the lists not probed may hold


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _tail(z: np.ndarray) -> np.ndarray:
    """Close approximation of the normal distribution's upper tail."""
    upper = 0.5 * np.exp(-0.717 * np.abs(z) - 0.416 * z**2)
    return np.where(z > 0, upper, 1 - upper)


def _allowance(read: int, size: int) -> float:
    """How far above the full squared distance one scaled up from ``read`` of ``size`` dimensions may lie."""
    return 1 + TEST_WIDTH * np.sqrt(2 / read * (1 - read / size)) + 1e-9


def _bounds(queries: np.ndarray, seen: np.ndarray, k: int) -> np.ndarray:
    """For each query a product that its ``k`` true neighbours exceed, from sampled vectors.

    The place taken is twice ``k``, so that a few neighbours missed by the tests leave ``k`` others,
    and one more, as the query itself may be in the sample.
    """
    place = 2 * k + 1
    if len(seen) < place:
        return np.full(len(queries), -np.inf)
    parts = [np.partition(queries[i : i + 256] @ seen.T, -place, axis=1)[:, -place] for i in range(0, len(queries), 256)]
    return np.concatenate([np.empty(0), *parts])


def _scan(queries: np.ndarray, members: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) whose product may reach the query's bound, after the tests on rotated blocks."""
    size = members.shape[1]
    # The squared distance at which a pair's product equals the bound.
    most = (queries**2).sum(axis=1)[:, None] + (members**2).sum(axis=1) - 2 * bounds[:, None]
    most = np.where(np.isnan(most), np.inf, np.maximum(most, 0)) + 1e-9
    read = min(FIRST_DIMENSIONS, size)
    a, b = queries[:, :read], members[:, :read]
    partial = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    query, member = np.nonzero(partial * (size / read) <= most * _allowance(read, size))
    partial, most = partial[query, member], most[query, member]
    while read < size:
        block = slice(read, read + BLOCK_DIMENSIONS)
        apart = queries[query, block] - members[member, block]
        partial = partial + np.einsum("ij,ij->i", apart, apart)
        read = min(block.stop, size)
        stays = partial * (size / read) <= most * _allowance(read, size)
        query, member, partial, most = query[stays], member[stays], partial[stays], most[stays]
    return query, member


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, nearest first.

    Both take ``vec_id`` and ``embedding``; a query's own ``vec_id`` is never its neighbour. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product of the original vectors in
    double precision; equal scores go to the smaller id. Fewer than ``k`` vectors give all of them.
    Null and zero vectors, those with null or non-finite components and rows with a null id take no
    part. Vectors of different lengths are not compared; each length of a query is searched by itself. Repeated rows are candidates of their own; a query
    id given twice is searched once. Other columns are ignored.

    Of equal vectors only the ``k + 1`` smallest ids can be among a query's neighbours, so no more
    are compared. The search is approximate: a query leaves out lists expected to hold at most
    `MISSED_SHARE` of its hits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("embedding")]
    vectors, queries = (t.select(*columns).where(V.usable() & F.col("id").isNotNull()) for t in (vectors, queries))
    sizes = V.sizes(queries)
    found = [_nearest_of_size(vectors, queries, size, k) for size in sizes]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], SCHEMA)


def _nearest_of_size(vectors: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """The search among usable vectors of one length."""
    vectors, queries = (t.where(F.size("embedding") == size) for t in (vectors, queries))
    # Repeated rows of one id, such as the query's own, take no other id's place.
    ids, copies = Window.partitionBy("embedding").orderBy("id"), Window.partitionBy("embedding", "id").orderBy("id")
    held = vectors.withColumns({"nth": F.dense_rank().over(ids), "copy": F.row_number().over(copies)}).where((F.col("nth") <= k + 1) & (F.col("copy") <= k))
    both = held.select("id", "embedding", F.lit(True).alias("held")).unionByName(
        queries.dropDuplicates(["id"]).select("id", "embedding", F.lit(False).alias("held"))
    )
    both = both.withColumn("asks", ~F.col("held")).checkpoint()
    total = both.where("held").count()
    if not total:
        return vectors.sparkSession.createDataFrame([], SCHEMA)

    turn = rotation(size)
    seen = V.sample(both.where("held"), total) @ turn
    seen = seen if len(seen) else np.zeros((1, size))
    centers = V.k_means(seen, max(1, min(V.MAX_LISTS, total // V.ROWS_PER_LIST)))
    own = V.nearest(seen, centers)
    spread = np.zeros(len(centers))
    np.add.at(spread, own, ((seen - centers[own]) ** 2).sum(axis=1))
    members = np.bincount(own, minlength=len(centers))
    spread = np.sqrt(spread / np.maximum(members, 1) / size) + 1e-9

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks, values = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False)), np.zeros(batch.num_rows)
            if len(asks):
                values[asks] = _bounds(V.matrix(batch.column("embedding").take(pa.array(asks))) @ turn, seen, k)
            yield batch.append_column("value", pa.array(values))

    def probe(points: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The fewest lists expected to hold all but a small share of the products above the sample's bound."""
        if not np.isfinite(bound).all():
            return np.ones((len(points), len(centers)), bool)
        lengths = np.linalg.norm(points, axis=1)[:, None]
        hits = members * _tail((bound[:, None] - points @ centers.T) / (spread * lengths)) + 1e-12
        order = np.argsort(-hits, axis=1)
        ranked = np.take_along_axis(hits, order, axis=1)
        before = np.cumsum(ranked, axis=1) - ranked
        probed = np.zeros(hits.shape, bool)
        np.put_along_axis(probed, order, before < (1 - MISSED_SHARE) * hits.sum(axis=1, keepdims=True), axis=1)
        return probed

    def search(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy()
        points, ids = V.matrix(table.column("embedding")), table.column("id").to_numpy()
        held, asks = np.flatnonzero(member), np.flatnonzero(~member)
        turned, found = points @ turn, []
        bounds = table.column("value").to_numpy()[asks]
        for at in range(0, len(asks), 128):
            some = asks[at : at + 128]
            query, near = _scan(turned[some], turned[held], bounds[at : at + 128])
            query, near = some[query], held[near]
            other = ids[query] != ids[near]
            query, near = query[other], near[other]
            scores = np.einsum("ij,ij->i", points[query], points[near])
            order = np.lexsort((ids[near], -scores, query))
            query, near, scores = query[order], near[order], scores[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((ids[query[best]], ids[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    bounded = both.mapInArrow(bound, "id long, embedding array<float>, held boolean, asks boolean, value double")
    filed = V.spread_over_lists(bounded, centers, probe, lambda points: points @ turn)
    found = filed.groupBy("list", "part", "slice").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
