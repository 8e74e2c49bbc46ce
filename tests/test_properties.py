"""Properties of the increment operators on generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus.operators.increments import weekly_increments

SATURDAY = dt.date(2020, 1, 25)

series = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=0, max_value=9), st.integers(-50, 500)),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


def _daily(spark, rows, dense: bool):
    data = []
    for key, week, value in rows:
        data.append((key, SATURDAY + dt.timedelta(days=7 * week), value, value // 2, value // 3))
    if dense:
        weeks = {}
        for key, week, _ in rows:
            weeks.setdefault(key, set()).add(week)
        for key, present in weeks.items():
            for w in range(max(present) + 1):
                if w not in present:
                    data.append((key, SATURDAY + dt.timedelta(days=7 * w), 0, 0, 0))
    return spark.createDataFrame(
        data, "country_region string, observation_date date, confirmed long, deaths long, recovered long"
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series)
def test_increments_sum_to_last_snapshot(spark, rows):
    daily = _daily(spark, rows, dense=False)
    sums = {
        r["country_region"]: r["s"]
        for r in weekly_increments(daily).groupBy("country_region").agg(F.sum("new_cases").alias("s")).collect()
    }
    last = {}
    for key, week, value in rows:
        if key not in last or week > last[key][0]:
            last[key] = (week, value)
    assert sums == {k: v for k, (_, v) in last.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, parts=st.integers(min_value=1, max_value=5))
def test_variants_agree_without_gaps_and_ignore_partitioning(spark, rows, parts):
    daily = _daily(spark, rows, dense=True).repartition(parts)
    results = [
        sorted(tuple(r) for r in weekly_increments(daily, baseline=b, method=m).collect())
        for b, m in (
            ("previous_row", "window"),
            ("exact_offset", "window"),
            ("exact_offset", "join"),
            ("exact_offset", "broadcast"),
        )
    ]
    assert all(r == results[0] for r in results[1:])
    single = sorted(tuple(r) for r in weekly_increments(daily.coalesce(1)).collect())
    assert single == results[0]
