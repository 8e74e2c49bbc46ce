"""The daily table as it stood on past dates.

Sources correct reports long after the day they describe, so a figure quoted in
July can't be found in the table any more. The history table keeps every
version of a region's day with the time span in which it was the current one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.parsing import count_value, report_date, update_time
from cumulus.operators.cleaning import sum_counts
from cumulus.plans import duck
from cumulus.sources.feeds import COUNT_COLUMNS, daily_reports
from cumulus.sources.tables import read_table, table_path, write_table

HISTORY_TABLE = "daily_report_history"
REGION_DAY = ["country_region", "province_state", "observation_date"]
PAST_DATES = (dt.date(2020, 6, 30), dt.date(2020, 12, 31), dt.date(2021, 4, 30))


def report_history(raw: DataFrame) -> DataFrame:
    """Every report that was once the current one for its region and day, with its time span.

    A report is current from its publication (``valid_from``, NULL if unknown:
    since ever) until the next one is published (``valid_to``, NULL if it still
    is). Of reports published at the same time, the one with the largest serial
    number counts and the others never were current. Reports with a bad
    observation date are left out.
    """
    typed = raw.select(
        "country_region", "province_state", report_date("observation_date").alias("observation_date"),
        update_time("last_update").alias("valid_from"), "sno", *[count_value(c).alias(c) for c in COUNT_COLUMNS],
    ).where(F.col("observation_date").isNotNull())
    versions = typed.groupBy(*REGION_DAY, "valid_from").agg(F.max("sno").alias("sno"), *[F.max_by(c, "sno").alias(c) for c in COUNT_COLUMNS])
    w = Window.partitionBy(*REGION_DAY).orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select(*REGION_DAY, "sno", *COUNT_COLUMNS, "valid_from", F.lead("valid_from").over(w).alias("valid_to"))


def as_published(history: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The daily table at the end of each of the given dates.

    Every version finds the dates within its time span itself, so the history
    is read once, however many dates are asked for, and never joined.
    """
    end = lambda day: F.date_add(day, 1).cast("timestamp_ntz")
    within = F.filter(
        F.lit(sorted(set(dates))).cast("array<date>"),
        lambda day: (F.col("valid_from").isNull() | (F.col("valid_from") < end(day))) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end(day))),
    )
    current = history.select(F.explode(within).alias("as_of"), "country_region", "observation_date", *COUNT_COLUMNS)
    return sum_counts(current, ["as_of", "country_region", "observation_date"])


def table_as_published(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = PAST_DATES, output_dir: str | None = None) -> DataFrame:
    """Store the history of all reports, and return the daily table as it stood on past dates."""
    path = table_path(spark, HISTORY_TABLE, output_dir)
    write_table(report_history(daily_reports(spark, data_dir)), path)
    return as_published(read_table(spark, path), dates)


TABLE_AS_PUBLISHED_SQL = f"""
WITH dates AS (SELECT unnest([{', '.join(f"DATE '{x}'" for x in PAST_DATES)}]) AS as_of),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, country_region, province_state, observation_date ORDER BY published DESC NULLS LAST, sno DESC) AS rn
  FROM {duck.typed_reports()}, dates WHERE published IS NULL OR CAST(published AS DATE) <= as_of
)
SELECT as_of, country_region, observation_date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
  CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered
FROM ranked WHERE rn = 1 GROUP BY as_of, country_region, observation_date
"""
