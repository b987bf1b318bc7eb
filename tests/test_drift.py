"""Feature drift from daily summaries against exact counts."""

import random
from collections import defaultdict

import pytest

from tables import write_tables
from tessera.plans.drift import compare_periods, feature_drift, summarize_feature_days

rng = random.Random(6)
DAYS = {"old": ["2026-04-01", "2026-04-30"], "new": ["2026-05-01", "2026-05-09"]}
VALUES = {  # feature: values of the old and of the new period
    110: ([rng.gauss(0, 1000) for _ in range(4000)], [rng.gauss(300, 1000) for _ in range(3000)]),
    111: ([rng.randint(0, 3) for _ in range(3000)], [rng.randint(0, 2) for _ in range(2000)]),
    112: ([1, 2, 3], [10]),
    113: ([5], []),
    114: ([], [-7, -8]),
    115: ([4] * 10, [4] * 3),
}


@pytest.fixture(scope="module")
def folder(spark):
    signals = [
        ("feature", 1, 10, feature, int(v), f"{DAYS[period][i % 2]} 23:59:59")
        for feature, periods in VALUES.items() for period, values in zip(DAYS, periods) for i, v in enumerate(values)
    ]
    signals += [("feature", 1, 10, 112, 99, "2026-04-01 01:00:00", "twice")] * 2
    signals += [("feature", 1, 10, 112, None, "2026-04-01 01:00:00"), ("feature", 1, 10, 112, 5, None)]
    return write_tables(spark, [], [], signals)


def test_drift_is_near_the_exact_one(spark, folder):
    rows = {r.feature_id: r for r in feature_drift(spark, folder).collect()}
    assert rows.keys() == VALUES.keys()
    for feature, periods in VALUES.items():
        old, new = ([int(v) for v in values] for values in periods)
        old += [99] if feature == 112 else []
        row = rows[feature]
        assert (row.old_values, row.new_values) == (len(old), len(new))
        for values, median in ((old, row.old_median), (new, row.new_median)):
            if not values:
                assert median is None
                continue
            assert sum(v <= median for v in values) >= 0.49 * len(values) and sum(v >= median for v in values) >= 0.49 * len(values)
        if not old or not new:
            assert row.drift is None
            continue
        share = lambda values, v: sum(x <= v for x in values) / len(values)
        exact = max(abs(share(old, v) - share(new, v)) for v in {*old, *new})
        assert abs(row.drift - exact) <= 0.01


def test_stored_summaries_serve_other_periods(spark, folder, tmp_path):
    days = spark.read.parquet(summarize_feature_days(spark, folder, str(tmp_path / "days")))
    counts = defaultdict(int)
    for row in days.collect():
        counts[row.feature_id] += row.n
    first = {r.feature_id: (r.old_values, r.new_values) for r in compare_periods(days, "2026-04-01").collect()}
    assert first[115] == (5, 8) and {f: sum(n) for f, n in first.items()} == dict(counts)
