"""The training matrix: one wide row per known customer-product pair that has a value.

Plan (signals first, never the customer x product grid):

1. read each signal kind with its declared schema, keeping complete cells of listed ids
   (both filters reach the scan);
2. resolve each cell to one value with a hash aggregate (``resolve_cells``);
3. pivot cells to one row per pair number with a second hash aggregate;
4. keep pairs with at least one non-null value;
5. match pair numbers to entity keys with two equi-joins.

Starting from the grid and left-joining the signals gives the same rows, because step 4
discards every pair no signal reached; here the work follows the observed pairs instead of
``customers x products``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.predicates import any_not_null
from tessera.functions.times import utc_instant
from tessera.operators.cells import resolve_cells
from tessera.operators.entities import attach_entities
from tessera.operators.joins import join_pairs, pair_grid
from tessera.operators.pivot import ColumnSpec, discover_signal_columns, listed_columns, pivot_cells
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_customers, read_products, read_signals
from tessera.sources.schemas import IDENTITY_COLUMNS, KINDS, SignalKind

SIGNAL_COLUMNS = ["kind", "customer_id", "product_id", "signal_id", "signal_value", "ts"]


def signal_records(
    spark: SparkSession,
    tables: SourceSet | str,
    kinds: Sequence[SignalKind] = KINDS,
    ids_by_kind: dict[str, list[int]] | None = None,
    as_of=None,
) -> DataFrame:
    """Long-form records of complete cells, optionally limited to some ids per kind and to
    timestamps at or before ``as_of`` (a UTC time text). Filters are on stored fields so they
    reach the scan."""
    frames = []
    for kind in kinds:
        cond = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col(kind.id_field).isNotNull()
        if ids_by_kind is not None:
            ids = ids_by_kind.get(kind.name, [])
            if not ids:
                continue
            cond = cond & F.col(kind.id_field).isin(ids)
        if as_of is not None:
            cond = cond & F.col("timestamp").isNotNull() & (F.col("timestamp") <= utc_instant(as_of))
        frames.append(read_signals(spark, tables, kind, metadata=True, where=cond).select(*SIGNAL_COLUMNS))
    if not frames:
        schema = "kind string, customer_id int, product_id int, signal_id int, signal_value int, ts timestamp"
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ids_by_kind(columns: ColumnSpec) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {}
    for kind, sid, _ in columns:
        out.setdefault(kind, []).append(sid)
    return out


def wide_signals(
    spark: SparkSession,
    tables: SourceSet | str,
    columns: ColumnSpec | None = None,
    pick: str = "earliest",
    as_of=None,
    kinds: Sequence[SignalKind] = KINDS,
) -> DataFrame:
    """Pair numbers with one column per ``(kind, id, name)``; pairs with no value kept."""
    columns = listed_columns(kinds) if columns is None else columns
    signals = signal_records(spark, tables, kinds, _ids_by_kind(columns), as_of)
    return pivot_cells(resolve_cells(signals, pick), columns)


def build_training_matrix(
    spark: SparkSession,
    tables: SourceSet | str,
    pick: str = "earliest",
    columns: ColumnSpec | None = None,
    as_of=None,
    kinds: Sequence[SignalKind] = KINDS,
) -> DataFrame:
    """The training matrix: ``customer_id, customer_name, product_id, product_name`` (keys
    and names as stored) then one int column per listed signal id, for every matched pair
    with at least one non-null value. Zero is a value.
    """
    tables = SourceSet.coerce(tables)
    columns = listed_columns(kinds) if columns is None else columns
    names = [name for _, _, name in columns]
    wide = wide_signals(spark, tables, columns, pick, as_of, kinds).where(any_not_null(names))
    matrix = attach_entities(wide, read_customers(spark, tables), read_products(spark, tables))
    return matrix.select(*IDENTITY_COLUMNS, *names)


def build_discovered_matrix(spark: SparkSession, tables: SourceSet | str, pick: str = "earliest") -> DataFrame:
    """The schema-on-read form: one column per signal id present in the data (orphans and
    unlisted ids included), named ``kind_id``, kinds in order and columns in string order."""
    tables = SourceSet.coerce(tables)
    found = discover_signal_columns(signal_records(spark, tables))
    return build_training_matrix(spark, tables, pick=pick, columns=found)


def build_matrix_with_empty_pairs(
    spark: SparkSession,
    tables: SourceSet | str,
    customers: DataFrame,
    products: DataFrame,
    pick: str = "earliest",
    columns: ColumnSpec | None = None,
    as_of=None,
) -> DataFrame:
    """Every given customer with every given product, with signal values where present and
    nulls elsewhere (a scoring grid), for entities already narrowed to those to score."""
    columns = listed_columns() if columns is None else columns
    names = [name for _, _, name in columns]
    grid = pair_grid(customers, products)
    values = wide_signals(spark, tables, columns, pick, as_of)
    matched = attach_entities(values, customers, products).drop("customer_name", "product_name")
    joined = join_pairs(grid, matched, "left", keys=["customer_id", "product_id"])
    return joined.select(*IDENTITY_COLUMNS, *names)


def matrix_value_columns(matrix: DataFrame) -> list[str]:
    """Value columns of a matrix: everything but the identity columns, ignoring case."""
    identity = {c.lower() for c in IDENTITY_COLUMNS}
    return [c for c in matrix.columns if c.lower() not in identity]
