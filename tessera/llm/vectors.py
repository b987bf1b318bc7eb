"""Shared parts of the vector operators: usable vectors, k-means, and inverted lists spread over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
ROWS_PER_LIST = 500
MAX_LISTS = 4_096
BLOCK_MEMBERS = 4_096
BLOCK_QUERIES = 16_384

Probe = Callable[[np.ndarray, np.ndarray], np.ndarray]


def usable(column: str = "embedding"):
    """True for a vector that has components, all finite and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sizes(vectors: DataFrame) -> list[int]:
    """The different lengths of the vectors."""
    return sorted(row["size"] for row in vectors.select(F.size("embedding").alias("size")).distinct().collect())


def sample(vectors: DataFrame, total: int, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """About ``rows`` vectors for fitting, chosen by a hash of the id, the same on each run."""
    share = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 20)) < int((1 << 20) * min(1.0, rows / max(total, 1)))
    table = vectors.where(share).select("id", "embedding").toArrow()
    return matrix(table.column("embedding"))[np.argsort(table.column("id").to_numpy(), kind="stable")]


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The index of the nearest center of each point."""
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """Cluster centers by Lloyd's rounds from a seeded choice of points; fewer if there are fewer points."""
    rng = np.random.default_rng(seed)
    centers = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centers))
        centers[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centers


def spread_over_lists(vectors: DataFrame, centers: np.ndarray, probe: Probe, view: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """File vectors in inverted lists and send queries to the lists they probe.

    Takes ``id, embedding, value, held, asks``, where ``value`` is a number that travels with the vector.
    A held vector is a member of its nearest center's list. An asking one goes to every list for which
    ``probe``, called with vectors and their values, is true (rows x lists). Both look at vectors
    through ``view``, such as their directions; the rows carry the vectors as they are. Long lists are cut
    into blocks of members and blocks of queries, each pair of which meets in one group, so a group
    named by ``list, part, slice`` stays small however uneven the lists are.
    """
    schema = "list int, part int, slice int, member boolean, id long, value double, embedding array<float>"
    lists = len(centers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, queries = np.zeros(lists, np.int64), np.zeros(lists, np.int64)
        for batch in batches:
            held, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("held", "asks"))
            points = view(matrix(batch.column("embedding")))
            members += np.bincount(nearest(points[held], centers), minlength=lists)
            if asks.any():
                queries += probe(points[asks], batch.column("value").to_numpy()[asks]).sum(axis=0)
        yield pa.record_batch([pa.array(range(lists), pa.int32()), members, queries], names=["list", "members", "queries"])

    counted = vectors.mapInArrow(count, "list int, members long, queries long").groupBy("list").sum("members", "queries").collect()
    parts, slices = np.ones(lists, np.int64), np.ones(lists, np.int64)
    for row in counted:
        parts[row[0]] = max(1, -(-row[1] // BLOCK_MEMBERS))
        slices[row[0]] = max(1, -(-row[2] // BLOCK_QUERIES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                held, asks = (np.flatnonzero(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("held", "asks"))
                points, ids = view(matrix(batch.column("embedding"))), batch.column("id").to_numpy()
                spot = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                own = nearest(points[held], centers)
                values = batch.column("value").to_numpy()[asks]
                asking, probed = np.nonzero(probe(points[asks], values)) if len(asks) else (asks, asks)
                for member, rows, where, fixed, copies in (
                    (True, held, own, parts, slices),
                    (False, asks[asking], probed, slices, parts),
                ):
                    times = copies[where]
                    rows, where = np.repeat(rows, times), np.repeat(where, times)
                    each = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                    mine = spot[rows] % fixed[where]
                    part, slice_ = (mine, each) if member else (each, mine)
                    kept = batch.select(["id", "value", "embedding"]).take(pa.array(rows))
                    numbers = [pa.array(x, pa.int32()) for x in (where, part, slice_)]
                    flags = pa.array(np.full(len(rows), member))
                    yield pa.record_batch(
                        [*numbers, flags, *kept.columns],
                        names=["list", "part", "slice", "member", "id", "value", "embedding"],
                    )

    return vectors.mapInArrow(place, schema)
