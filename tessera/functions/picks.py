"""Ordering keys that choose one record per cell inside a plain hash aggregate.

A cell's records are ordered by timestamp and then by value, with nulls placed by the pick.
Ordering by a struct forces a sort-based aggregate. Instead both parts are packed into one
decimal(38,0), ``timestamp_key * 2**33 + value_key``, whose ``min`` or ``max`` Spark keeps in
a hash-aggregate buffer and combines map-side before the shuffle. The chosen value and
timestamp are unpacked afterwards.

Timestamp keys are epoch microseconds; a null timestamp maps past every real one (earliest
pick: nulls last) or below every real one (latest pick: nulls only when no timestamp exists).
Value keys fill 33 bits: ``value + 2**31`` with null mapped to the end that loses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 2**33
_VALUE_OFFSET = 2**31
_NULL_TS_HIGH = 2**62
_NULL_TS_LOW = -(2**62)
_DEC = "decimal(38,0)"

PICKS = ("earliest", "latest", "any")


def _packed(ts_key: Column, value_key: Column) -> Column:
    return ts_key.cast(_DEC) * F.lit(_SHIFT).cast(_DEC) + value_key.cast(_DEC)


def earliest_key(ts: Column, value: Column) -> Column:
    """Smallest for the earliest record: smallest timestamp (nulls last), then smallest value
    (nulls last)."""
    ts_key = F.coalesce(F.unix_micros(ts), F.lit(_NULL_TS_HIGH))
    value_key = F.coalesce(value.cast("long") + F.lit(_VALUE_OFFSET), F.lit(2**32))
    return _packed(ts_key, value_key)


def latest_key(ts: Column, value: Column) -> Column:
    """Largest for the latest record: largest timestamp (nulls only if none), then largest
    value (nulls last)."""
    ts_key = F.coalesce(F.unix_micros(ts), F.lit(_NULL_TS_LOW))
    value_key = F.coalesce(value.cast("long") + F.lit(_VALUE_OFFSET + 1), F.lit(0))
    return _packed(ts_key, value_key)


def pick_aggregate(pick: str, ts: Column, value: Column) -> Column:
    """The aggregate over a cell's records that yields the packed key of the chosen record."""
    if pick == "earliest":
        return F.min(earliest_key(ts, value))
    if pick == "latest":
        return F.max(latest_key(ts, value))
    raise ValueError(f"pick must be one of {PICKS}, got {pick!r}")


def _split(packed: Column) -> tuple[Column, Column]:
    shift = F.lit(_SHIFT).cast(_DEC)
    value_key = F.pmod(packed, shift)
    ts_key = ((packed - value_key) / shift).cast("long")
    return ts_key, value_key.cast("long")


def unpack_value(pick: str, packed: Column) -> Column:
    """The chosen record's value (null when it was null)."""
    _, value_key = _split(packed)
    if pick == "earliest":
        return F.when(value_key != F.lit(2**32), (value_key - F.lit(_VALUE_OFFSET)).cast("int"))
    return F.when(value_key != F.lit(0), (value_key - F.lit(_VALUE_OFFSET + 1)).cast("int"))


def unpack_ts(pick: str, packed: Column) -> Column:
    """The chosen record's timestamp (null when it was null)."""
    ts_key, _ = _split(packed)
    null_key = _NULL_TS_HIGH if pick == "earliest" else _NULL_TS_LOW
    return F.when(ts_key != F.lit(null_key), F.timestamp_micros(ts_key))
