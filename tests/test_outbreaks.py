"""Repaired counters, outbreaks, seasons by latitude and the lag of deaths."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from compare import assert_same_rows

from cumulus.operators.counters import corrected, never_falling
from cumulus.plans.lags import DEATH_LAG_SQL, best_lag, death_lag, lagged_fatality
from cumulus.plans.outbreaks import clusters, outbreak_clusters

DAY = dt.date(2020, 3, 7)


def test_repaired_counters_are_the_highest_of_the_nearest():
    rng = random.Random(1)
    assert never_falling([5, 9, 3, 9]) == [5, 9, 9, 9]
    assert never_falling([]) == []
    for _ in range(300):
        values = [rng.randint(0, 5) for _ in range(rng.randint(1, 6))]
        options = list(itertools.combinations_with_replacement(sorted(set(values)), len(values)))
        cost = [sum(abs(x - y) for x, y in zip(option, values, strict=True)) for option in options]
        nearest = [option for option, own in zip(options, cost, strict=True) if own == min(cost)]
        assert never_falling(values) == [max(x) for x in zip(*nearest, strict=True)]


def test_unknown_counts_take_no_part_in_the_repair(spark):
    large = (1 << 60) + 1
    series = {("A", None): [(None, 1), (large, None), (5, 1), (large, 3)], ("A", "N"): [(None, None)]}
    rows = [(*key, DAY + dt.timedelta(k), *x) for key, values in series.items() for k, x in enumerate(values)]
    panel = spark.createDataFrame(rows, "country_region string, province_state string, observation_date date, confirmed bigint, deaths bigint")
    got = corrected(panel, ["country_region", "province_state"], ["confirmed", "deaths"]).orderBy("province_state", "observation_date").collect()
    assert [(x.confirmed, x.deaths, x.changed) for x in got] == [(None, 1, False), (large, None, False), (large, 1, True), (large, 3, False), (None, None, False)]


def expected_clusters(hot, reach):
    def point(row):
        lat, long = math.radians(row[2]), math.radians(row[3])
        return np.array([math.cos(lat) * math.cos(long), math.cos(lat) * math.sin(long), math.sin(lat)])

    group = {(x[0], x[1]): (x[0], x[1]) for x in hot}
    for a, b in itertools.combinations([x for x in hot if x[2] is not None and x[3] is not None], 2):
        if a[0] == b[0] and 2 * 6371 * math.asin(min(1, np.linalg.norm(point(a) - point(b)) / 2)) <= reach:
            old, new = sorted((group[a[0], a[1]], group[b[0], b[1]]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    sums = {}
    for row in hot:
        areas, cases, people = sums.get(group[row[0], row[1]], (0, 0, 0))
        sums[group[row[0], row[1]]] = areas + 1, cases + row[4], people + row[5]
    return sorted((*k, *v) for k, v in sums.items())


def test_clusters_equal_a_direct_search(spark):
    rng = random.Random(2)
    centres = [(50.0, 10.0), (-1.0, 179.9), (89.7, 0.0)]
    hot = []
    for k in range(240):
        lat, long = rng.choice(centres)
        spread = 180 if lat > 80 else 3
        hot.append((DAY + dt.timedelta(7 * (k % 2)), str(k), min(90.0, lat + rng.uniform(-3, 3)), long + rng.uniform(-spread, spread), k, 100))
    hot += [(DAY, "x1", None, 10.0, 1, 1), (DAY, "x2", None, None, 1, 1), (DAY, "x3", 50.0, 10.0, 1, 1), (DAY, "x4", 50.0, 10.0, 1, 1)]
    table = spark.createDataFrame(hot, "date date, uid string, lat double, long double, new_cases bigint, population bigint")
    expected = expected_clusters(hot, 60)
    assert sorted(map(tuple, clusters(table, 60).collect())) == expected
    assert 20 < len(expected) < 200


def test_every_hot_area_is_in_one_outbreak(spark, data_dir):
    found = outbreak_clusters(spark, data_dir).collect()
    assert len({(x.date, x.cluster) for x in found}) == len(found)
    assert all(x.date.isoweekday() == 6 and x.new_cases * 100_000 >= 200 * x.population for x in found)


def test_death_lag(spark, data_dir):
    assert_same_rows(death_lag(spark, data_dir), data_dir, DEATH_LAG_SQL)


def test_lag_of_a_shifted_series():
    rng = np.random.default_rng(3)
    cases = rng.integers(0, 1000, 120)
    assert best_lag(cases, np.roll(cases, 17)) == 17
    assert best_lag(np.tile([0, 5], 60), np.tile([0, 1], 60)) == 0
    assert best_lag(cases, np.full(120, 4)) is None


def test_series_reach_python_as_plain_numbers(spark):
    days = ", ".join(f"'{k * k}' AS d_2020_0{1 + k // 28}_{1 + k % 28:02d}" for k in range(22, 60))
    wide = spark.sql(f"SELECT 'A' AS country_region, {days}")
    plan = lagged_fatality(wide, wide)._jdf.queryExecution().optimizedPlan().toString()
    assert "days#" in plan and ".day, " in plan and ".cases, " in plan and ".deaths)" in plan
