"""Column expressions: key parsing, pick ordering keys, predicates and UTC time helpers."""

from tessera.functions.keys import entity_number, is_padded_key, key_after_slash
from tessera.functions.picks import pick_aggregate, unpack_ts, unpack_value
from tessera.functions.predicates import any_not_null, sql_condition, sql_filter
from tessera.functions.times import utc_day, utc_instant

__all__ = [
    "any_not_null",
    "entity_number",
    "is_padded_key",
    "key_after_slash",
    "pick_aggregate",
    "sql_condition",
    "sql_filter",
    "unpack_ts",
    "unpack_value",
    "utc_day",
    "utc_instant",
]
