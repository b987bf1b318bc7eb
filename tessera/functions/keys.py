"""Column expressions for keys: entity keys read as signal numbers, and padded keys.

Entity keys are text; signals refer to entities by 32-bit integer. A key matches the number
it spells as a plain optionally signed decimal integer with surrounding white space ignored
and leading zeros allowed. Anything else (``'1.5'``, ``'1e3'``, ``'legacy-…'``, out of range)
matches nothing. The rule is stated as a pattern so the result does not depend on the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer with optional sign, surrounded by optional white space.
INTEGER_KEY_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# An integer written with a redundant leading zero, such as 0100004217 or -07.
PADDED_KEY_PATTERN = r"^\s*[+-]?0[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_number(key: Column | str) -> Column:
    """The 32-bit integer a text key spells, or null when it spells none."""
    digits = F.regexp_extract(_col(key), INTEGER_KEY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_padded_key(key: Column | str) -> Column:
    """True for integer keys written with a leading zero."""
    return _col(key).rlike(PADDED_KEY_PATTERN)


def key_after_slash(ref: Column | str) -> Column:
    """The text after the last ``/`` of a document reference such as ``retail_customer/42``."""
    return F.substring_index(_col(ref), "/", -1)
