"""Cleaning the long daily reports into daily tables.

The rules, in order:

1. Repeats: reports equal in every column except the serial number count
   once.  The comparison is on the raw text, so a report re-sent with a later
   publication time, or with 7 written as 7.0, still counts twice.
2. Dates: observation_date is parsed as month/day/year; reports whose date
   does not parse are set aside (see :func:`bad_date_reports`).
3. Counts are parsed as truncated decimals, junk becoming NULL.
4. Sums per key and day skip NULLs and are NULL only when all values are.

The repeat removal shuffles on the whole report, so a country holding a
large share of the rows is still spread over many tasks; the per-day sums
that follow are partially aggregated before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.parsing import count_value, report_date, update_time
from cumulus.sources.feeds import COUNT_COLUMNS, REPORT_COLUMNS

COUNTRY = "country_region"
PROVINCE = "province_state"
DATE = "observation_date"


def distinct_reports(raw: DataFrame) -> DataFrame:
    """Reports with the serial number dropped and exact repeats removed."""
    return raw.select(*REPORT_COLUMNS).distinct()


def typed_reports(reports: DataFrame) -> DataFrame:
    """Parse date and counts; drop reports whose date does not parse."""
    return reports.select(
        F.col(COUNTRY),
        F.col(PROVINCE),
        report_date(DATE).alias(DATE),
        F.col("last_update"),
        *[count_value(c).alias(c) for c in COUNT_COLUMNS],
    ).where(F.col(DATE).isNotNull())


def clean_reports(raw: DataFrame) -> DataFrame:
    """Distinct, typed reports with a valid observation date."""
    return typed_reports(distinct_reports(raw))


def sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the three counters per ``keys``."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def daily_table(raw: DataFrame) -> DataFrame:
    """One row per country and day: counters summed over provinces and repeats."""
    return sum_counts(clean_reports(raw), [COUNTRY, DATE])


def province_daily_table(raw: DataFrame) -> DataFrame:
    """One row per country, province (NULL being a province of its own) and day."""
    return sum_counts(clean_reports(raw), [COUNTRY, PROVINCE, DATE])


def bad_date_reports(raw: DataFrame) -> DataFrame:
    """Reports set aside because observation_date does not parse: (sno, reason)."""
    return raw.where(report_date(DATE).isNull()).select(
        F.col("sno"), F.lit("bad_date").alias("reason")
    )


# Rank of a report without a parsed publication time: older than any parsed time.
_UNPUBLISHED = -(2**62)


def latest_reports(raw: DataFrame) -> DataFrame:
    """For each region and day, the most recently published report only.

    A region is (country_region, province_state) with NULL a province of its
    own.  Publication times that do not parse rank below every parsed time,
    and ties go to the larger serial number.  Both make up one number per
    report, so a single hash aggregation, combined map-side, does the choice.
    """
    keys = [COUNTRY, PROVINCE, DATE]
    typed = raw.select(
        F.col(COUNTRY),
        F.col(PROVINCE),
        report_date(DATE).alias(DATE),
        _published_key_of_text("last_update").alias("_published"),
        F.col("sno"),
        *[count_value(c).alias(c) for c in COUNT_COLUMNS],
    ).where(F.col(DATE).isNotNull())
    order = F.col("_published").cast("decimal(19,0)") * F.lit(str(10**19)).cast("decimal(20,0)") + F.coalesce("sno", F.lit(0))
    ordered = typed.withColumn("_order", order.cast("decimal(38,0)"))
    return ordered.groupBy(*keys).agg(*[F.max_by(c, "_order").alias(c) for c in COUNT_COLUMNS])


def _published_key_of_text(c: str) -> F.Column:
    """Wall-clock seconds of a publication time, as a long; minimal when it does not parse."""
    parsed = update_time(c)
    seconds = (
        F.unix_date(F.to_date(parsed)).cast("long") * 86400
        + F.hour(parsed) * 3600
        + F.minute(parsed) * 60
        + F.second(parsed)
    )
    return F.coalesce(seconds, F.lit(_UNPUBLISHED).cast("long"))


def latest_daily_table(raw: DataFrame) -> DataFrame:
    """Daily table in which corrections replace earlier figures."""
    return sum_counts(latest_reports(raw), [COUNTRY, DATE])
