"""Best-scored products of each customer, from the factors of a fitted recommender.

A score is the inner product of a customer's and a product's factors, so a product can only score as high as its
factors are long. Each customer is first scored against the longest products. The weakest score worth keeping among
those tells how long any other product has to be, and only blocks that hold such products are scored. The outcome is
the same as if every product were scored, while the work per customer hardly grows with the number of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Customers or products that are scored at once, and the number of longest products every customer meets first.
BLOCK_ROWS = 2048
FIRST_PRODUCTS = 4096

# Single-precision scores of the same pair may differ by this share of the product's length.
ROUNDING = 1e-5


def _vectors(column: pa.Array, rank: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, rank).astype(np.float32, copy=False)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length one. To a vector of zeros all products are equal, so it may point anywhere."""
    wide = vectors.astype(np.float64)
    lengths = np.linalg.norm(wide, axis=1)
    wide[lengths == 0, 0] = 1.0
    return (wide / np.where(lengths == 0, 1.0, lengths)[:, None]).astype(np.float32)


def _needed_lengths(units: np.ndarray, wanted: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per customer the ``wanted``-th best score among the ``first`` products: no shorter product can beat it.
    Customers that want more products than these need all others too."""
    scores = units @ first.T
    needed = np.full(len(units), -np.inf)
    for count in np.unique(wanted[wanted <= len(first)]):
        rows = wanted == count
        needed[rows] = np.partition(scores[rows], -count, axis=1)[:, -count]
    return needed - ROUNDING * np.linalg.norm(first, axis=1).max(initial=0.0)


def _packed(rows: DataFrame, bound: str, block_rows: int) -> DataFrame:
    """Consecutive rows of each partition in blocks: every column as the bytes of its values, and the first
    value of ``bound``. Blocks are spread over the tasks anew, as neighbours take similar work."""
    names = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                values = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                cells = [pa.array([v.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for v in values]
                yield pa.record_batch([*cells, part.column(bound).slice(0, 1)], names=[*names, f"{bound}_bound"])

    schema = ", ".join(f"{name} binary" for name in names)
    return rows.mapInArrow(pack, f"{schema}, {bound}_bound double").repartition(names[0])


def _best_in_block(
    scores: np.ndarray, needed: np.ndarray, wanted: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that reaches what its customer needs, at most ``wanted`` per customer."""
    row, column = np.divmod(np.flatnonzero(scores >= needed[:, None].astype(np.float32)), scores.shape[1])
    order = np.lexsort((products[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < wanted[row]
    return row[kept], column[kept]


def block_pairs(
    customers: DataFrame, products: DataFrame, rank: int, block_rows: int = BLOCK_ROWS, first_products: int = FIRST_PRODUCTS
) -> DataFrame:
    """Pairs of a block of customers and a block of products in which some score may be worth keeping."""
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    products = products.select(F.col("id").alias("product_id"), F.col("features").alias("product"), F.sqrt(squares).alias("length"))
    longest = products.orderBy(F.desc("length")).limit(first_products).select("product").collect()
    first = np.array([row["product"] for row in longest], np.float32).reshape(-1, rank)

    def look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                units = _directions(_vectors(part.column("customer"), rank))
                needed = _needed_lengths(units, part.column("wanted").to_numpy(), first)
                yield pa.record_batch([*part.columns, pa.array(needed)], names=[*part.schema.names, "needed"])

    customers = customers.select(F.col("id").alias("customer_id"), F.col("features").alias("customer"), "wanted")
    fields = "customer_id int, customer array<float>, wanted int, needed double"
    customers = customers.mapInArrow(look_ahead, fields).sortWithinPartitions("needed")
    products = products.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    customer_blocks, product_blocks = _packed(customers, "needed", block_rows), _packed(products, "length", block_rows)
    return customer_blocks.join(product_blocks, F.col("length_bound") >= F.col("needed_bound"))


def best_scored(customers: DataFrame, products: DataFrame, rank: int, **sizes: int) -> DataFrame:
    """At least the ``wanted`` best-scored products of each customer, or all if there are fewer.

    ``customers`` holds ``id, features, wanted`` and ``products`` holds ``id, features``, the features being arrays
    of ``rank`` floats. ``sizes`` are those of `block_pairs`. Returns ``customer_id, product_id, score``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                customer_ids, product_ids = cell("customer_id", np.int32), cell("product_id", np.int32)
                people, goods = cell("customer", np.float32).reshape(-1, rank), cell("product", np.float32).reshape(-1, rank)
                scores = _directions(people) @ goods.T
                row, column = _best_in_block(scores, cell("needed", np.float64), cell("wanted", np.int32), product_ids)
                exact = np.einsum("ij,ij->i", people[row].astype(np.float64), goods[column].astype(np.float64))
                found = [customer_ids[row], product_ids[column], exact.astype(np.float32)]
                yield pa.record_batch(found, names=["customer_id", "product_id", "score"])

    return block_pairs(customers, products, rank, **sizes).mapInArrow(score, "customer_id int, product_id int, score float")
