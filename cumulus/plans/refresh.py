"""Rebuild the daily table and then every report table, resuming after a stop.

Each step writes one result table; reports that store a table themselves
write it into the run's folder under the step's name.  After a step
commits, a row naming it is appended to a progress log kept beside the
tables; a rerun with the same run name skips the steps already logged, so a
refresh interrupted halfway continues where it stopped instead of starting
over.
"""

from __future__ import annotations

import inspect
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.increments import counter_decreases, daily_increments
from cumulus.plans import areas, daily, feeds, latitude, mortality, names, quality, seasons, waves, weekly
from cumulus.sources.tables import output_root, read_table, table_exists, unique_name, write_table

Step = tuple[str, Callable[..., DataFrame], str]

# Inputs a step can read: the feed folder, tables built earlier in the run
# (their names, separated by spaces), or the daily table and the feeds.
FROM_FEEDS = "feeds"
FROM_DAILY = "daily_table"
FROM_PROVINCE_DAILY = "province_daily_table"
FROM_PANEL = "region_daily_panel"
FROM_DAILY_AND_FEEDS = "daily_table+feeds"

# After the daily table, every report table in this order.  Reports derived
# from other tables read the ones this run stored, so the raw reports and the
# wide feeds are worked through once per table rather than once per report.
REFRESH_STEPS: tuple[Step, ...] = (
    ("daily_table", daily.daily_rollup, FROM_FEEDS),
    ("province_daily_table", daily.province_daily_rollup, FROM_FEEDS),
    ("daily_table_latest", daily.daily_rollup_latest, FROM_FEEDS),
    ("rejected_reports", quality.rejected_reports, FROM_FEEDS),
    ("duplicate_reports", quality.duplicate_reports, FROM_FEEDS),
    ("report_quality_summary", quality.report_quality_summary, FROM_FEEDS),
    ("country_list", daily.countries, FROM_DAILY),
    ("first_case_from_reports", daily.first_cases, FROM_DAILY),
    ("daily_increments", daily_increments, FROM_DAILY),
    ("counter_decreases", counter_decreases, FROM_DAILY),
    ("weekly_death_rates", weekly.weekly_rates, FROM_DAILY),
    ("weekly_exact_offset", weekly.exact_offset_weeks, FROM_DAILY),
    ("chart_series", weekly.daily_chart_points, FROM_DAILY),
    ("province_weekly_increments", weekly.province_weeks, FROM_PROVINCE_DAILY),
    ("location_weekly_increments", weekly.location_weekly_increments, FROM_FEEDS),
    ("country_totals", mortality.country_totals, FROM_FEEDS),
    ("series_first_nonzero_date", mortality.series_first_nonzero_date, FROM_FEEDS),
    ("first_case_dates", mortality.first_cases_of_series, "series_first_nonzero_date"),
    ("first_death_dates", mortality.first_death_dates, FROM_FEEDS),
    ("mortality_ranking", mortality.rank_totals, "country_totals first_case_dates"),
    ("mortality_top_100", mortality.highest_ranks, "mortality_ranking"),
    ("case_ranking_by_increments", mortality.increment_ranking, FROM_DAILY),
    ("location_season_totals", seasons.location_season_totals, FROM_FEEDS),
    ("seasonal_totals", seasons.sum_season_totals, "location_season_totals"),
    ("seasonal_top_k", seasons.leaders_of_totals, "seasonal_totals"),
    ("seasonal_top_k_deaths", seasons.seasonal_top_k_deaths, FROM_FEEDS),
    ("location_range_total", seasons.location_range_total, FROM_FEEDS),
    ("numbered_rows", seasons.numbered_rows, FROM_FEEDS),
    ("location_bands", latitude.location_bands, FROM_FEEDS),
    ("band_death_rate", latitude.band_death_rate, FROM_FEEDS),
    ("band_death_rate_legacy", latitude.band_death_rate_legacy, FROM_FEEDS),
    ("band_summary", latitude.band_summary, FROM_FEEDS),
    ("global_series_long", feeds.global_series_long, FROM_FEEDS),
    ("us_series_long", feeds.us_series_long, FROM_FEEDS),
    ("global_country_daily", feeds.country_daily_from_long, "global_series_long"),
    ("us_province_daily", feeds.province_daily_from_long, "us_series_long"),
    ("feed_reconciliation", feeds.reconcile_daily_with_feed, FROM_DAILY_AND_FEEDS),
    ("detail_reconciliation", feeds.detail_reconciliation, FROM_FEEDS),
    ("region_daily_panel", waves.region_daily_panel, FROM_FEEDS),
    ("wave_peaks", waves.panel_peaks, FROM_PANEL),
    ("growth_rates", waves.panel_growth, FROM_PANEL),
    ("reporting_breaks", waves.panel_levels, FROM_PANEL),
    ("country_name_repairs", names.country_name_repairs, FROM_FEEDS),
    ("area_incidence", areas.area_incidence, FROM_FEEDS),
)


def _logged_steps(spark: SparkSession, log_path: str, run: str) -> DataFrame:
    return read_table(spark, log_path).where(F.col("run") == run)


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    run: str | None = None,
    output_dir: str | None = None,
    steps: tuple[Step, ...] = REFRESH_STEPS,
) -> DataFrame:
    """Refresh every report table of ``data_dir``; returns the progress log (run, step, path, rows, data_dir).

    Without ``run`` a new run is started.  Passing the name of an interrupted
    run resumes it, for the data it was started with only.
    """
    run = run or unique_name("run")
    root = posixpath.join(output_root(spark, output_dir), "refresh", run)
    log_path = posixpath.join(root, "_progress")
    done: set[str] = set()
    if table_exists(spark, log_path):
        logged = _logged_steps(spark, log_path, run).select("step", "data_dir").collect()
        if other := {r["data_dir"] for r in logged} - {data_dir}:
            raise ValueError(f"run {run!r} was started with other data: {sorted(other)}")
        done = {r["step"] for r in logged}

    for name, build, source in steps:
        if name in done:
            continue
        path = posixpath.join(root, name)
        if source == FROM_FEEDS and "output_dir" in inspect.signature(build).parameters:
            # Reports that store their own table write it straight into this run.
            build(spark, data_dir, output_dir=root)
        elif source == FROM_FEEDS:
            write_table(build(spark, data_dir), path)
        elif source == FROM_DAILY_AND_FEEDS:
            stored = read_table(spark, posixpath.join(root, FROM_DAILY))
            write_table(build(stored, spark, data_dir), path)
        else:
            write_table(build(*[read_table(spark, posixpath.join(root, x)) for x in source.split()]), path)
        rows = read_table(spark, path).count()
        entry = spark.createDataFrame([(run, name, path, rows, data_dir)], "run string, step string, path string, rows long, data_dir string")
        write_table(entry, log_path, mode="append")
    return _logged_steps(spark, log_path, run)


def report_refresh(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Refresh the daily table and every report table of ``data_dir``.

    Without ``run`` a new run is started; passing the name of an
    interrupted run resumes it.
    """
    return refresh_reports(spark, data_dir, run=run)
