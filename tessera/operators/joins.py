"""Joins of wide signal tables on the pair key, and the pair grid.

Every join type the matrix job names is a plain Spark equi-join on both pair keys; the join
algorithm is left to the optimizer and adaptive execution. The pair grid is the one Cartesian
product, for callers that want every admitted pair; the training matrix never needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.cells import PAIR_KEYS

# Accepted join names and their Spark spelling.
JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "left_outer": "left",
    "right": "right",
    "right_outer": "right",
    "full": "full",
    "full_outer": "full",
    "left_semi": "left_semi",
    "left_anti": "left_anti",
}


def join_pairs(left: DataFrame, right: DataFrame, how: str = "inner", keys=PAIR_KEYS) -> DataFrame:
    """Join two pair-keyed tables on ``keys``, keeping one copy of the keys.

    For outer joins the keys are coalesced from whichever side has them, so they are never
    null for a row present on either side.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    return left.join(right, list(keys), JOIN_TYPES[how])


def pair_grid(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer with every product. The result has as many rows as both counts multiplied."""
    return customers.crossJoin(products)
