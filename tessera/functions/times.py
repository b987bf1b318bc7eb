"""Time expressions that do not depend on the session time zone.

Signal times are instants. Calendar days and cutoffs are defined in UTC, so days are derived
from epoch microseconds and cutoff texts carry an explicit UTC offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone, e.g.
    ``utc_instant("2026-04-30 23:59:59.999999")``; a UTC offset at its end is respected."""
    stamp = text.strip().replace(" ", "T", 1)
    if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", stamp[10:]):
        stamp += "Z"
    return F.lit(stamp).cast("timestamp")
