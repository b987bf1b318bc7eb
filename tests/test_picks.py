"""The packed ordering keys choose the same record as a plain sort, at the extremes too."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.cells import resolve_cells

TIMES = [None, datetime(1900, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1),
         datetime(2026, 4, 1, 2, 0, 0, 1), datetime(2026, 4, 1, 2, 0, 0, 2), datetime(9999, 12, 31, 23, 59, 59)]
VALUES = [None, -(2**31), -1, 0, 1, 2**31 - 1]
RECORD = st.tuples(st.integers(0, 2), st.sampled_from(TIMES), st.sampled_from(VALUES))


def expected(records, pick):
    cells = {}
    for cell, ts, value in records:
        cells.setdefault(cell, []).append((ts, value))
    out = {}
    for cell, rows in cells.items():
        if pick == "earliest":
            key = lambda r: (r[0] is None, r[0] or datetime.min, r[1] is None, r[1] if r[1] is not None else 0)
            chosen = min(rows, key=key)
        else:
            key = lambda r: (r[0] is not None, r[0] or datetime.min, r[1] is not None, r[1] if r[1] is not None else 0)
            chosen = max(rows, key=key)
        out[cell] = chosen
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(RECORD, min_size=1, max_size=30), pick=st.sampled_from(["earliest", "latest"]))
def test_packed_pick_matches_a_sort(spark, records, pick):
    df = spark.createDataFrame(
        [("feature", 1, 1, cell, value, ts) for cell, ts, value in records],
        "kind string, customer_id int, product_id int, signal_id int, signal_value int, ts timestamp",
    )
    got = {r.signal_id: (r.chosen_ts, r.signal_value) for r in resolve_cells(df, pick, with_ts=True).collect()}
    assert got == expected(records, pick)
