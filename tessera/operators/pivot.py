"""Long-to-wide pivot of resolved cells: one row per pair, one column per signal id.

Columns are given up front (the listed ids), so the output schema is stable and the pivot is
a single hash aggregate of conditional ``max`` expressions grouped by pair, combined map-side
before the shuffle. ``discover_signal_columns`` finds the ids present in the data for the
schema-on-read form.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import PAIR_KEYS
from tessera.sources.schemas import KINDS, SignalKind

ColumnSpec = Sequence[tuple[str, int, str]]  # (kind, signal id, column name)


def listed_columns(kinds: Iterable[SignalKind] = KINDS) -> list[tuple[str, int, str]]:
    """(kind, id, column) for every listed id, kinds in order and ids in listed order."""
    return [(kind.name, i, kind.column_name(i)) for kind in kinds for i in kind.listed_ids]


def pivot_cells(cells: DataFrame, columns: ColumnSpec, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Wide table of ``keys`` plus one column per ``(kind, id, name)``, null where the pair has
    no such cell or its chosen value is null. Cells of other ids are ignored; a pair whose
    cells are all ignored does not appear."""
    wanted = cells.where(_in_columns(columns))
    aggregates = [
        F.max(F.when((F.col("kind") == kind) & (F.col("signal_id") == sid), F.col("signal_value"))).alias(name)
        for kind, sid, name in columns
    ]
    if not aggregates:
        return wanted.select(*keys).distinct()
    return wanted.groupBy(*keys).agg(*aggregates)


def _in_columns(columns: ColumnSpec):
    by_kind: dict[str, list[int]] = {}
    for kind, sid, _ in columns:
        by_kind.setdefault(kind, []).append(sid)
    if not by_kind:
        return F.lit(False)
    cond = None
    for kind, ids in by_kind.items():
        c = (F.col("kind") == kind) & F.col("signal_id").isin(ids)
        cond = c if cond is None else cond | c
    return cond


def discover_signal_columns(signals: DataFrame, kinds: Iterable[SignalKind] = KINDS) -> list[tuple[str, int, str]]:
    """Every non-null signal id in the data as ``(kind, id, kind_id)``, kinds in the given
    order and columns within a kind in string order (``feature_10`` before ``feature_2``).

    Only the distinct ids reach the driver. More than ``spark.sql.pivotMaxValues`` is an error, as it
    is for Spark's own pivot.
    """
    most = int(signals.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    order = {kind.name: n for n, kind in enumerate(kinds)}
    ids = (
        signals.where(F.col("signal_id").isNotNull() & F.col("kind").isin(list(order)))
        .select("kind", "signal_id")
        .distinct()
        .limit(most + 1)
        .collect()
    )
    if len(ids) > most:
        raise ValueError(f"more than {most} signal ids (spark.sql.pivotMaxValues); pass the ids to keep instead")
    named = [(r["kind"], r["signal_id"], f"{r['kind']}_{r['signal_id']}") for r in ids]
    return sorted(named, key=lambda t: (order[t[0]], t[2].encode("utf-8")))
