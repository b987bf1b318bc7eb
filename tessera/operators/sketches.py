"""Approximate distinct counts per group from one pass of mergeable sketches.

A theta sketch keeps the smallest hashes it has seen. It is exact while a group has fewer distinct
values than it keeps, and within about 1% beyond, so small and large groups share one plan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch keeps up to 2**14 hashes.
LOG_KEPT_HASHES = 14


def approx_distinct(df: DataFrame, groups: Sequence[str], values: Sequence[str], name: str) -> DataFrame:
    """Per group of ``groups``: an estimate of the distinct non-null tuples of ``values``, as a
    double column ``name``."""
    value = F.xxhash64(*values) if len(values) > 1 else F.col(values[0])
    present = df.where(F.expr(" AND ".join(f"`{v}` IS NOT NULL" for v in values)))
    sketches = present.groupBy(*groups).agg(F.theta_sketch_agg(value, LOG_KEPT_HASHES).alias("_sketch"))
    return sketches.select(*groups, F.theta_sketch_estimate("_sketch").cast("double").alias(name))
