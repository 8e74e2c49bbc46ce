"""Gaps, ties and corrections in the region panel and the reports built on it, with rows written by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics
import uuid

import numpy as np
import pytest
from cumulus.operators.reshape import day_columns
from cumulus.plans.history import as_published, report_history
from cumulus.plans.increments import add_new_days, increment_quantiles
from cumulus.sources.feeds import GLOBAL_FEEDS, feed

REPORTS = "sno bigint, observation_date string, province_state string, country_region string, last_update string, confirmed string, deaths string, recovered string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def reports(spark, *rows):
    return spark.createDataFrame([(k, *x) for k, x in enumerate(rows, 1)], REPORTS)


def rows(df, *columns) -> list[tuple]:
    return sorted((tuple(x) for x in (df.select(*columns) if columns else df).collect()), key=str)


def weeks(spark, **series):
    first = day("2020-01-25")
    found = [(name, first + dt.timedelta(7 * k), x) for name, values in series.items() for k, x in enumerate(values)]
    return spark.createDataFrame(found, "country_region string, date date, new_cases bigint")


def test_later_reports_leave_earlier_dates_alone(spark):
    first = [("3/1/2020", None, "A", None, "1", "1", None), ("3/1/2020", None, "A", "3/2/20 8:00", "2", "1", None), ("3/1/2020", None, "A", "2020-03-02 08:00:00", "3", "1", None), ("3/1/2020", "N", "A", "2020-03-04T23:59:59", "10", "x", None)]
    late = [("3/1/2020", None, "A", "2020-03-05 00:00:00", "50", "2", None)]
    dates = [day("2020-03-01"), day("2020-03-02"), day("2020-03-04"), day("2020-03-05")]
    got = rows(as_published(report_history(reports(spark, *first, *late)), dates))
    assert got == [(x, "A", day("2020-03-01"), *y, None) for x, y in zip(dates, [(1, 1), (3, 1), (13, 1), (60, 2)], strict=True)]
    assert rows(as_published(report_history(reports(spark, *first)), dates[:3])) == got[:3]


@pytest.mark.parametrize("known", [[], [9, 10, 200]])
def test_quantiles_hold_however_the_days_arrive(spark, scratch, data_dir, known):
    state = os.path.join(scratch, f"increments-{uuid.uuid4().hex}")
    wide = feed(spark, data_dir, GLOBAL_FEEDS["confirmed"])
    names = [name for name, _ in day_columns(wide)]
    for size in [*known, len(names), len(names)]:
        add_new_days(spark, {"confirmed": wide.drop(*names[size:])}, state)
    got = {x.month: x for x in increment_quantiles(spark, ["confirmed"], state).collect()}

    held: dict = {}
    for row in wide.select(*names).collect():
        # Cells of these tables are whole numbers, blank or NULL.
        cells = [0, *(int(float(x)) if x and x.strip() else None for x in row)]
        for name, before, now in zip(names, cells[:-1], cells[1:], strict=True):
            if before is not None and now is not None:
                held.setdefault(day(name[2:].replace("_", "-")).replace(day=1), []).append(now - before)
    assert set(got) == set(held)
    for month, own in held.items():
        values, found = np.array(own), got[month]
        assert found.increments == len(values)
        for q, value in ((0.5, found.p50), (0.9, found.p90), (0.99, found.p99)):
            assert value in values
            assert (values < value).sum() <= (q + 0.005) * len(values) and (values <= value).sum() >= (q - 0.005) * len(values)
