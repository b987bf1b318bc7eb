"""Running totals in a given order over keys of any size.

Rows are cut into ranges of the order, so the rows of one busy key spread over many tasks. Each
range is summed by itself, and what came before it is carried over from one summary row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

RANGE = "range__"
# Each total: how rows are summed up, and how two sums are combined, the second of which may be null.
_TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "max": (F.max, F.greatest),
}


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read back: later steps never repeat earlier ones."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Store the rows in ranges of ``keys`` and ``order``, numbered by the column ``range__``."""
    return stored(rows.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def running(
    ranges: DataFrame, keys: Sequence[str], order: Sequence[Column], own: bool = True, **totals: tuple[str, Column]
) -> DataFrame:
    """Add running totals per key to rows from `in_ranges`.

    ``totals`` maps a column name to ``("sum", "xor" or "max", value)``. ``own`` says whether a row's own
    value is in its total. ``<name>_all`` is the key's total over all its rows. Rows that tie in ``order``
    are taken in any order.
    """
    local = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(RANGE, *keys).agg(*[_TOTALS[how][0](value).alias(name) for name, (how, value) in totals.items()])
    here, carried, columns = {}, [], {}
    for name, (how, value) in totals.items():
        total, combine = _TOTALS[how]
        here[f"{name}_here__"] = total(value).over(local)
        carried += [total(name).over(before).alias(f"{name}_before__"), total(name).over(Window.partitionBy(*keys)).alias(f"{name}_all")]
        columns[name] = combine(F.col(f"{name}_here__"), F.col(f"{name}_before__"))
    joined = ranges.withColumns(here).join(sums.select(RANGE, *keys, *carried), [RANGE, *keys]).withColumns(columns)
    return joined.select(*ranges.columns, *totals, *[f"{name}_all" for name in totals])
