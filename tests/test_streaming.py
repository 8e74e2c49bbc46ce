"""The batch merge equals a full rebuild however the reports are split or replayed."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from cumulus.operators.cleaning import daily_table
from cumulus.operators.increments import weekly_increments
from cumulus.sources.feeds import daily_reports
from cumulus.streaming import (
    merge_reports,
    read_daily,
    read_rejected,
    read_weekly,
    refresh_weekly,
    run_until_caught_up,
    update_weekly,
)

SCHEMA = (
    "sno long, observation_date string, province_state string, country_region string, "
    "last_update string, confirmed string, deaths string, recovered string"
)

# Made-up reports for the test: a repeat under a new serial number in a
# later batch, a correction, a late report, a bad date and junk counts.
ROWS = [
    (1, "01/25/2020", "P1", "A", "1/25/20 10:00", "5.0", "0", "0"),
    (2, "01/25/2020", "P2", "A", "1/25/20 11:00", "3", "1.0", None),
    (3, "1/26/20", None, "B", "1/26/20 9:00", "7.9", "x", "0"),
    (4, "02/30/2020", "P1", "A", "2/1/20 9:00", "1", "1", "1"),
    (5, "02/01/2020", "P1", "A", "2/1/20 9:00", "9.0", "1", "0"),
    (6, "01/25/2020", "P1", "A", "1/25/20 10:00", "5.0", "0", "0"),
    (7, "01/25/2020", "P1", "A", "1/27/20 10:00", "6.0", "0", "0"),
    (8, "1/25/2020", "P3", "A", None, " 2", "NaN", ""),
    (9, "02/01/2020", "P2", "A", "2/2/20 9:00", "4", "0", "0"),
]


def _state(scratch):
    return os.path.join(scratch, f"merge-{uuid.uuid4().hex[:8]}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("splits", [[9], [3, 6], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_batches_equal_full_rebuild(spark, scratch, splits):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = _state(scratch)
    lo = 0
    for hi in splits + [len(ROWS)]:
        if hi > lo:
            merge_reports(spark, raw.where((F.col("sno") > lo) & (F.col("sno") <= hi)), state)
        lo = hi
    assert _sorted(read_daily(spark, state)) == _sorted(daily_table(raw).select(*read_daily(spark, state).columns))


def test_replayed_batch_changes_nothing(spark, scratch):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = _state(scratch)
    first, second = raw.where("sno <= 5"), raw.where("sno > 5")
    merge_reports(spark, first, state)
    merge_reports(spark, second, state)
    before = _sorted(read_daily(spark, state))
    merge_reports(spark, second, state)
    merge_reports(spark, first, state)
    assert _sorted(read_daily(spark, state)) == before
    refresh_weekly(spark, state)
    expected = weekly_increments(daily_table(raw)).select("country_region", "date", "new_cases", "new_deaths", "new_recovered")
    assert _sorted(read_weekly(spark, state)) == _sorted(expected)


def test_replay_after_a_stop_inside_a_partition_swap_loses_nothing(spark, scratch):
    """A stop can leave a month or a country bucket deleted and not yet replaced."""
    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = _state(scratch)
    merge_reports(spark, raw.where("sno <= 5"), state)
    refresh_weekly(spark, state)
    days = merge_reports(spark, raw.where("sno > 5"), state)
    update_weekly(spark, state, days)
    daily, weekly = _sorted(read_daily(spark, state)), _sorted(read_weekly(spark, state))
    for table, part in (("daily", "_month=2020-01"), ("weekly", "")):
        for folder, _, files in os.walk(os.path.join(state, table, part)):
            for name in files:
                os.remove(os.path.join(folder, name))
    update_weekly(spark, state, merge_reports(spark, raw.where("sno > 5"), state))
    assert (_sorted(read_daily(spark, state)), _sorted(read_weekly(spark, state))) == (daily, weekly)


def test_only_bad_dates_give_an_empty_table(spark, scratch):
    state = _state(scratch)
    merge_reports(spark, spark.createDataFrame(ROWS, SCHEMA).where("sno = 4"), state)
    assert _sorted(read_daily(spark, state)) == _sorted(read_weekly(spark, state)) == []
    assert _sorted(read_rejected(spark, state)) == [(4, "bad_date")]


def test_stream_restart_resumes(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = daily_reports(spark, data_dir)
    root = _state(scratch)
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))
    kwargs = dict(landing_dir=landing, schema=raw.schema, state_dir=state, checkpoint_dir=checkpoint)
    raw.where("sno % 2 = 0").repartition(2).write.parquet(landing)
    run_until_caught_up(spark, **kwargs)
    raw.where("sno % 2 = 1").repartition(2).write.mode("append").parquet(landing)
    run_until_caught_up(spark, **kwargs)
    expected = daily_table(raw).select("country_region", "observation_date", "confirmed", "deaths", "recovered")
    assert _sorted(read_daily(spark, state)) == _sorted(expected)


def test_stream_steps_read_only_their_columns(spark, scratch, monkeypatch):
    """Also for a file whose name looks like a pattern."""
    from cumulus.streaming import daily_merge

    root = _state(scratch)
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))
    raw = spark.createDataFrame(ROWS, SCHEMA)
    raw.coalesce(1).write.parquet(landing)
    (name,) = [x for x in os.listdir(landing) if x.endswith(".parquet") and x.startswith("part-")]
    with open(os.path.join(landing, name), "rb") as one, open(os.path.join(landing, "sent again [1] 5%20.parquet"), "wb") as two:
        two.write(one.read())
    plans, merge = [], daily_merge.merge_reports

    def watched(spark, batch, state_dir):
        plans.append(batch.select("observation_date")._jdf.queryExecution().executedPlan().toString())
        return merge(spark, batch, state_dir)

    monkeypatch.setattr(daily_merge, "merge_reports", watched)
    run_until_caught_up(spark, landing_dir=landing, schema=raw.schema, state_dir=state, checkpoint_dir=checkpoint)
    assert plans and all("ReadSchema: struct<observation_date:string>" in x for x in plans)
    assert _sorted(read_daily(spark, state)) == _sorted(daily_table(raw).select(*read_daily(spark, state).columns))


@pytest.mark.parametrize("splits", [[9], [2, 5, 7]])
def test_weekly_updates_per_batch_equal_full_rebuild(spark, scratch, splits):
    from cumulus.streaming import update_weekly

    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = _state(scratch)
    lo = 0
    for hi in splits + [len(ROWS)]:
        if hi > lo:
            days = merge_reports(spark, raw.where((F.col("sno") > lo) & (F.col("sno") <= hi)), state)
            update_weekly(spark, state, days)
        lo = hi
    expected = weekly_increments(daily_table(raw)).select(
        "country_region", "date", "new_cases", "new_deaths", "new_recovered"
    )
    assert _sorted(read_weekly(spark, state)) == _sorted(expected)


def test_store_reads_prune_to_touched_months(spark, scratch):
    import datetime as dt

    from cumulus.sources.tables import read_table
    from cumulus.streaming import state_paths

    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = _state(scratch)
    merge_reports(spark, raw, state)
    days = [dt.date(2020, 2, 1)]
    pruned = read_table(spark, state_paths(state)["reports"]).where(
        F.col("_month").isin(["2020-02"]) & F.col("_day").isin(days)
    )
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_month" in plan and "2020-02" in plan
    assert re.search(r"PushedFilters: \[[^\]]*_day", plan)
    assert pruned.count() == 2


def test_years_before_1000_reach_the_daily_table(spark, scratch):
    state = _state(scratch)
    raw = spark.createDataFrame([(1, "1/25/0020", None, "A", None, "5", "0", "0")], SCHEMA)  # a made-up typing error
    merge_reports(spark, raw, state)
    assert _sorted(read_daily(spark, state)) == _sorted(daily_table(raw)) != []


def test_new_reports_are_found_in_one_shuffle(spark):
    from cumulus.streaming.daily_merge import DAY, _unseen

    raw = spark.createDataFrame(ROWS, SCHEMA)
    fresh = _unseen(raw.where("sno > 5"), _unseen(raw.where("sno <= 5"), None).localCheckpoint())
    assert _sorted(fresh.select("country_region", "province_state", "confirmed")) == [("A", "P1", "6.0"), ("A", "P2", "4"), ("A", "P3", " 2")]
    plan = fresh._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and DAY in fresh.columns


def test_a_batch_parses_each_date_text_once(spark):
    from cumulus.streaming.daily_merge import DAY, _reports_per_day

    per_day = _reports_per_day(spark.createDataFrame(ROWS, SCHEMA))
    assert {str(r[DAY]): r["reports"] for r in per_day.collect()} == {"2020-01-25": 5, "2020-01-26": 1, "2020-02-01": 2, "None": 1}
    counted_per_text = per_day._jdf.queryExecution().optimizedPlan().toString().splitlines()[-2:]
    assert any("Aggregate [observation_date" in x or "Project [observation_date" in x for x in counted_per_text)
    assert not any("gettimestamp" in x.lower() or "RLIKE" in x for x in counted_per_text)
