"""Row comparison for job results against reference rows."""

from datetime import datetime, timezone
from decimal import Decimal


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, repr(v) if not isinstance(v, float) else "") for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two row collections as multisets, with a tolerance on floating values."""
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert abs(va - ve) <= max(abs_tol, rel * max(abs(va), abs(ve))), (ra, re_)
            else:
                assert va == ve, (ra, re_)
