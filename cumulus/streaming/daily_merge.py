"""Keeping the daily table current from batches of raw reports.

State lives in a folder on shared storage:

- ``reports``: every distinct report seen so far (raw text, serial number
  dropped) with its parsed observation day, partitioned by month and
  sorted by day within each file, so that a filter on the day skips other
  days' row groups through Parquet statistics.
- ``daily``: the daily table, partitioned by month.

New reports are written from the tasks that compared them, without another
shuffle; adaptive execution merges these when a batch is small, so that it
adds few files.  The daily and weekly tables go through Spark's ``rebalance``
hint, which merges small outputs and splits large ones.
- ``rejected``: serial numbers of reports that fail validation, with the reason.
- ``weekly``: weekly increments, partitioned by the same country bucket.

Each batch is merged in steps that can all be repeated safely:

1. Reports that fail validation are added to ``rejected`` unless their serial
   number is already there.
2. The batch's distinct valid reports that ``reports`` does not hold yet
   are appended to it, so a report re-sent in a later batch counts once.
3. The months the batch touches are rebuilt from ``reports`` and replace
   their partitions.  Nothing is kept from the old daily rows, so a stop at
   any point, even while a partition is being replaced, loses nothing: the
   replayed batch builds the whole month again.

Every read is limited to the months the batch touches: the work of a batch
grows with them, not with the history stored.  The batch itself is read once
per step, each time only the columns that the step needs; keeping all its text
in memory would cost more.  One aggregation over the batch and the stored
reports both removes repeats and finds out which reports are new.
Replaying a batch after a failure adds nothing in steps 1-2 and rewrites
the same rows in step 3.  Structured Streaming's checkpoint records which
input files were processed, so a restarted run neither skips nor repeats
a batch; because merging is idempotent, a batch replayed after a crash
mid-merge is harmless too.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.functions.parsing import count_value, report_date
from cumulus.operators.cleaning import sum_counts
from cumulus.operators.increments import weekly_increments
from cumulus.operators.quality import rejected
from cumulus.sources.feeds import COUNT_COLUMNS, REPORT_COLUMNS
from cumulus.sources.tables import read_table, table_exists, write_table

DAY = "_day"
MONTH = "_month"
BUCKET = "_bucket"
DAILY_COLUMNS = ["country_region", "observation_date", "confirmed", "deaths", "recovered"]
WEEKLY_COLUMNS = ["country_region", "date", "new_cases", "new_deaths", "new_recovered"]


COUNTRY_BUCKETS = 16
# Characters that Spark takes for a pattern in a path.
PATTERN = re.compile(r"([\\{}\[\]*?])")


def state_paths(state_dir: str) -> dict[str, str]:
    """Locations of the state tables under ``state_dir``."""
    names = ("reports", "daily", "rejected", "weekly")
    return {name: posixpath.join(state_dir, name) for name in names}


def _country_bucket() -> F.Column:
    return F.pmod(F.xxhash64("country_region"), F.lit(COUNTRY_BUCKETS)).cast("int")


def _reports_per_day(reports: DataFrame) -> DataFrame:
    """How many reports each observation day has.

    They are counted per date text first, so that each text is parsed once.  A
    plain distinct there would be dropped by Spark, which would parse every report's.
    """
    texts = reports.groupBy("observation_date").agg(F.count(F.lit(1)).alias("_n"))
    return texts.groupBy(report_date("observation_date").alias(DAY)).agg(F.sum("_n").alias("reports"))


def _unseen(reports: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The distinct ``reports`` that ``seen`` does not hold, with their day; those without a valid day are left out."""
    marked = reports.select(*REPORT_COLUMNS, report_date("observation_date").alias(DAY), F.lit(False).alias("_seen"))
    if seen is not None:
        marked = marked.unionByName(seen.select(*REPORT_COLUMNS, DAY, F.lit(True).alias("_seen")))
    found = marked.groupBy(*REPORT_COLUMNS).agg(F.max(DAY).alias(DAY), F.max("_seen").alias("_seen"))
    return found.where(F.col(DAY).isNotNull() & ~F.col("_seen")).drop("_seen")


def merge_reports(spark: SparkSession, batch: DataFrame, state_dir: str) -> list:
    """Merge one batch of raw reports (with ``sno``) into the daily table under ``state_dir``.

    Returns the observation days the batch touched.
    """
    paths = state_paths(state_dir)
    refused = rejected(batch)
    if table_exists(spark, paths["rejected"]):
        refused = refused.join(read_table(spark, paths["rejected"]).select("sno"), "sno", "left_anti")
    write_table(refused, paths["rejected"], mode="append")

    # The days a batch touches are values of a fixed calendar (at most one
    # per day of the covered range), so the list is small; filtering on it
    # prunes month partitions and, through file statistics, other days.
    days = [r[DAY] for r in _reports_per_day(batch).collect() if r[DAY]]
    if not days:
        return []
    months = sorted({d.isoformat()[:7] for d in days})

    seen = None
    if table_exists(spark, paths["reports"]):
        seen = read_table(spark, paths["reports"]).where(F.col(MONTH).isin(months) & F.col(DAY).isin(days))
    fresh = _unseen(batch, seen).withColumn(MONTH, F.date_format(DAY, "yyyy-MM"))
    write_table(
        fresh.sortWithinPartitions(MONTH, DAY),
        paths["reports"],
        partition_by=[MONTH],
        mode="append",
    )

    stored = read_table(spark, paths["reports"]).where(F.col(MONTH).isin(months))
    counts = stored.select("country_region", F.col(DAY).alias("observation_date"), *[count_value(c).alias(c) for c in COUNT_COLUMNS])
    merged = sum_counts(counts, ["country_region", "observation_date"])
    merged = merged.select(*DAILY_COLUMNS, F.date_format("observation_date", "yyyy-MM").alias(MONTH))
    write_table(
        merged.hint("rebalance", MONTH),
        paths["daily"],
        partition_by=[MONTH],
        mode="overwrite",
        dynamic_partitions=True,
    )
    return days


def read_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained daily table, in its usual column order; empty before the first valid report."""
    path = state_paths(state_dir)["daily"]
    if table_exists(spark, path):
        return read_table(spark, path, DAILY_COLUMNS)
    return spark.createDataFrame([], "country_region string, observation_date date, confirmed long, deaths long, recovered long")


def read_rejected(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantine: (sno, reason) of every report that failed validation so far."""
    path = state_paths(state_dir)["rejected"]
    return read_table(spark, path, ["sno", "reason"]) if table_exists(spark, path) else spark.createDataFrame([], "sno long, reason string")


def refresh_weekly(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> None:
    """Rebuild the weekly rows of some country buckets, or of all, from the daily table."""
    saturdays = read_daily(spark, state_dir).where(F.dayofweek("observation_date") == 7)
    if buckets is not None:
        saturdays = saturdays.where(_country_bucket().isin(buckets))
    weekly = weekly_increments(saturdays).select(*WEEKLY_COLUMNS).withColumn(BUCKET, _country_bucket())
    write_table(
        weekly.hint("rebalance", BUCKET),
        state_paths(state_dir)["weekly"],
        partition_by=[BUCKET],
        mode="overwrite",
        dynamic_partitions=True,
    )


def update_weekly(spark: SparkSession, state_dir: str, days: list) -> None:
    """Bring the weekly table up to date after a batch that touched ``days``.

    Weekly rows depend only on Saturday snapshots, so nothing happens unless
    a Saturday was touched.  The country buckets with rows on those Saturdays
    are then rebuilt from the daily table.
    """
    saturdays = [d for d in days if d.isoweekday() == 6]
    if not saturdays:
        return
    touched = read_daily(spark, state_dir).where(F.col("observation_date").isin(saturdays))
    # At most COUNTRY_BUCKETS values.
    buckets = [r[BUCKET] for r in touched.select(_country_bucket().alias(BUCKET)).distinct().collect()]
    if buckets:
        refresh_weekly(spark, state_dir, buckets)


def read_weekly(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained weekly increments; empty before the first Saturday."""
    path = state_paths(state_dir)["weekly"]
    if table_exists(spark, path):
        return read_table(spark, path, WEEKLY_COLUMNS)
    return spark.createDataFrame([], "country_region string, date date, new_cases long, new_deaths long, new_recovered long")


def start_report_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    with_weekly: bool = False,
    files_per_batch: int = 1000,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a stream of report files from ``landing_dir`` merged into the daily table.

    ``available_now`` processes everything landed so far and stops (the
    incremental-batch mode); otherwise the stream keeps running on a
    ``processing_time`` trigger.  Returns the streaming query handle.

    The stream itself carries only the names of the landed files.  A batch handed
    over row by row would be read with all its columns at every step; files
    named to a normal read give each step just the columns it asks for.
    """

    def merge(landed: DataFrame, batch_id: int) -> None:
        files = [PATTERN.sub(r"\\\1", r["path"]) for r in landed.collect()]  # at most files_per_batch
        if not files:
            return
        reader = spark.read.schema(schema)
        if not PATTERN.search(landing_dir):
            reader = reader.option("basePath", landing_dir)
        days = merge_reports(spark, reader.parquet(*files), state_dir)
        if with_weekly:
            update_weekly(spark, state_dir, days)

    source = (
        spark.readStream.schema("path string, modificationTime timestamp, length long, content binary")
        .format("binaryFile")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("path")
    )
    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, **kwargs) -> None:
    """Process every report file landed so far, then stop."""
    query = start_report_stream(spark, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
