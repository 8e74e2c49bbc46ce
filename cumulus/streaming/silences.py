"""Watch a stream of reports for regions that stop reporting.

The stream keeps the set of days on which each region reported, at most one
entry per day of the covered period, in Spark's checkpointed state. When a
region reports, all its silences are worked out again from that set, so a late
report shortens, splits or removes a silence found earlier. Each micro-batch
writes the regions it heard from to a folder of its own; a batch that runs
again after a stop replaces its folder. A region's silences are those of the
latest batch that heard from it.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cumulus.functions.parsing import report_date
from cumulus.operators.panel import FIRST_DAY, LAST_DAY
from cumulus.plans import duck
from cumulus.plans.names import plain_name
from cumulus.sources.tables import read_table, table_exists, write_table

REGION = ["country_region", "province_state"]
SILENCES = "country_region string, province_state string, silent_from date, silent_to date, days int, ongoing boolean"


def reported_days(reports: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """The days on which each region reported; country names are compared without outer white space and case."""
    named = reports.select(plain_name("country_region").alias("country_region"), "province_state", report_date("observation_date").alias("day"))
    return named.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy(*REGION).agg(F.collect_set("day").alias("days"))


def silences(days: Column, last_day: dt.date = LAST_DAY, least: int = 2) -> Column:
    """Runs of at least ``least`` days without a report, after the first of ``days`` and up to ``last_day``."""
    known = F.array_sort(F.concat(days, F.array(F.date_add(F.lit(last_day), 1))))
    gaps = F.zip_with(F.slice(known, 1, F.size(days)), F.slice(known, 2, F.size(days)), lambda a, b: F.struct(F.date_add(a, 1).alias("silent_from"), F.date_sub(b, 1).alias("silent_to")))
    long = F.filter(gaps, lambda x: F.datediff(x["silent_to"], x["silent_from"]) + 1 >= least)
    return F.transform(long, lambda x: F.struct(x["silent_from"].alias("silent_from"), x["silent_to"].alias("silent_to"), (F.datediff(x["silent_to"], x["silent_from"]) + 1).alias("days"), (x["silent_to"] == F.lit(last_day)).alias("ongoing")))


def start_silence_stream(spark: SparkSession, landing_dir: str, schema: StructType, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Process all report files that have landed so far, then stop; a later start goes on from there."""

    def store(heard: DataFrame, batch: int) -> None:
        write_table(heard.select(*REGION, silences(F.col("days")).alias("silences")), posixpath.join(state_dir, f"batch={batch}"))

    reports = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = reported_days(reports).writeStream.outputMode("update").foreachBatch(store)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def read_silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """All silences known so far, one row per region and silence; empty before the first batch."""
    if not table_exists(spark, state_dir):
        return spark.createDataFrame([], SILENCES)
    latest = read_table(spark, state_dir).groupBy(*REGION).agg(F.max_by("silences", "batch").alias("silences"))
    return latest.select(*REGION, F.inline("silences"))


SILENT_REGIONS_SQL = f"""
WITH days AS (
  SELECT DISTINCT lower(regexp_replace(country_region, '^\\s+|\\s+$', '', 'g')) AS country_region, province_state, {duck.report_date('observation_date')} AS day
  FROM daily_reports WHERE {duck.report_date('observation_date')} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'
), gaps AS (
  SELECT country_region, province_state, day + 1 AS silent_from,
    coalesce(lead(day) OVER (PARTITION BY country_region, province_state ORDER BY day), DATE '{LAST_DAY}' + 1) - 1 AS silent_to
  FROM days
)
SELECT country_region, province_state, silent_from, silent_to, CAST(silent_to - silent_from + 1 AS INTEGER) AS days, silent_to = DATE '{LAST_DAY}' AS ongoing
FROM gaps WHERE silent_to - silent_from >= 1
"""
