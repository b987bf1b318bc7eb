"""Boolean helpers shared by the matrix operators."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_not_null(columns: list[str]) -> Column:
    """True when at least one column is non-null. Zero counts as a value; with no columns the
    answer is false, so an empty value set keeps no rows instead of failing."""
    if not columns:
        return F.lit(False)
    return reduce(or_, [F.col(c).isNotNull() for c in columns])


def sql_condition(text: str | None) -> Column:
    """A stored SQL boolean expression as a column; null text admits everything.

    A condition that evaluates to null excludes the row, as in a SQL WHERE clause.
    """
    if text is None or not text.strip():
        return F.lit(True)
    return F.coalesce(F.expr(text), F.lit(False))


def sql_filter(text: str | None) -> Column:
    """A stored SQL boolean expression for a WHERE clause, where null already excludes; kept
    bare so that conditions on stored fields can be pushed to the scan."""
    if text is None or not text.strip():
        return F.lit(True)
    return F.expr(text)
