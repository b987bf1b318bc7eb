"""Near-duplicate embeddings by product quantisation.

Vectors are filed in coarse inverted lists and coded by the nearest codewords of their residual's
subspaces. A query compares its lookup tables with the codes and computes exact cosines only for
members that the approximate distance cannot rule out. Both steps use proven bounds, not guesses:
a query probes every list that can hold a vector within the threshold, and each code carries its
own error, so the links found are those an exhaustive comparison finds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import vectors as V
from tessera.llm.components import local_components
from tessera.operators.components import connected_components
from tessera.session import ensure_checkpoint_dir

ROWS_PER_LIST = 4_000  # sending a query to one more list costs about as much as comparing it with thousands of codes
SUBSPACES = 8
CODEWORDS = 256
QUERIES_AT_ONCE = 128
SLACK = 1e-5  # far above the rounding of unit vectors in single precision


def _unit(points: np.ndarray) -> np.ndarray:
    if not len(points):
        return points
    points = points / np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _codebooks(residuals: np.ndarray) -> list[np.ndarray]:
    """Codewords of each subspace's residuals."""
    return [V.k_means(part, CODEWORDS, rounds=5) for part in np.array_split(residuals, min(SUBSPACES, residuals.shape[1]), axis=1)]


def _links_in_group(members: np.ndarray, queries: np.ndarray, center: np.ndarray, books: list[np.ndarray], cosine: float):
    """Yield index pairs (query, member) with at least the wanted cosine."""
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    pieces = np.array_split(members - center, len(books), axis=1)
    codes = [V.nearest(piece, book) for piece, book in zip(pieces, books)]
    error = np.sqrt(sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(pieces, books, codes)))
    most = ((reach + error + SLACK) ** 2 + SLACK).astype(np.float32)[:, None]
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = np.array_split(queries[at : at + QUERIES_AT_ONCE] - center, len(books), axis=1)
        distance = np.zeros((len(members), len(some[0])), np.float32)
        looked_up = np.empty_like(distance)
        for piece, book, code in zip(some, books, codes):
            table = ((book**2).sum(axis=1)[:, None] + (piece**2).sum(axis=1) - 2 * book @ piece.T).astype(np.float32)
            distance += np.take(table, code, axis=0, out=looked_up, mode="clip")
        member, query = np.divmod(np.flatnonzero(distance <= most), distance.shape[1])
        for i in range(0, len(query), 1 << 16):
            a, b = query[i : i + (1 << 16)] + at, member[i : i + (1 << 16)]
            near = np.einsum("ij,ij->i", queries[a], members[b]) >= cosine
            yield a[near], b[near]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what links connect.

    Takes ``vec_id`` and ``embedding``; returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept`` (whether it is that smallest one). Cosines are computed in double precision. Null and
    zero vectors, those with null or non-finite components and rows with a null id link with nothing
    and stand alone. Vectors of different lengths never link; each length is compared by itself. Rows that repeat an id count as vectors of their own in ``n_links``. Other columns are ignored.

    Equal vectors are collapsed first. At most `vectors.SAMPLE_ROWS` vectors fit the lists and
    codes; every vector is filed and searched, and no link is missed.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    fit = V.usable() & F.col("vec_id").isNotNull()
    alone = vectors.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    vectors = vectors.where(fit)
    return reduce(DataFrame.unionByName, [_linked_of_size(vectors.where(F.size("embedding") == size), size, cosine) for size in V.sizes(vectors)], alone)


def _linked_of_size(vectors: DataFrame, size: int, cosine: float) -> DataFrame:
    """The links and groups of usable vectors of one length."""
    classes = vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").cast("double").alias("value"))
    classes = classes.withColumns({"held": F.lit(True), "asks": F.lit(True)}).checkpoint()
    total = classes.count()

    seen = _unit(V.sample(classes, total))
    seen = seen if len(seen) else np.zeros((1, size))
    centers = V.k_means(seen, max(1, min(V.MAX_LISTS, total // ROWS_PER_LIST)))
    books = _codebooks(seen - centers[V.nearest(seen, centers)])

    norms, reach = (centers**2).sum(axis=1), np.sqrt(max(0.0, 2 - 2 * cosine))

    def probe(points: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Lists that can hold a vector within reach: it would have to lie nearer to their center than to the query's own."""
        distance = norms - 2 * points @ centers.T
        own = np.argmin(distance, axis=1)
        apart = np.sqrt(np.maximum(0.0, norms[own][:, None] + norms - 2 * centers[own] @ centers.T))
        return distance - distance[np.arange(len(own)), own][:, None] <= 2 * reach * apart + SLACK

    def links(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy()
        points, ids, weight = _unit(V.matrix(table.column("embedding"))), table.column("id").to_numpy(), table.column("value").to_numpy().astype(np.int64)
        held, asks = np.flatnonzero(member), np.flatnonzero(~member)
        center = centers[table.column("list")[0].as_py()]
        counts, left, right = np.zeros(len(ids), np.int64), [], []
        for a, b in _links_in_group(points[held], points[asks], center, books, cosine):
            other = ids[asks[a]] != ids[held[b]]
            a, b = asks[a[other]], held[b[other]]
            np.add.at(counts, a, weight[b])
            nodes, lowest = local_components(ids[a], ids[b])
            left.append(nodes)
            right.append(lowest)
        found = np.flatnonzero(counts)
        node = np.concatenate([ids[found], *left]).astype(np.int64)
        other = np.concatenate([ids[found], *right]).astype(np.int64)
        tally = np.concatenate([counts[found], np.zeros(len(node) - len(found), np.int64)])
        return pa.table({"node": node, "other": other, "links": tally})

    filed = V.spread_over_lists(classes, centers, probe, _unit)
    found = filed.groupBy("list", "part", "slice").applyInArrow(links, "node long, other long, links long").checkpoint()
    roots = connected_components(found.select("node", "other")).select(F.col("node").alias("id"), "component")
    tallies = found.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links"))
    known = classes.join(tallies, "id", "left").join(roots, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("value").cast("long") - 1).alias("links"), F.coalesce("component", "id").alias("root")
    )
    return vectors.join(known, "embedding").select(
        "vec_id", "links", F.col("root").alias("component_id"), (F.col("vec_id") == F.col("root")).alias("kept")
    ).withColumnRenamed("links", "n_links")
