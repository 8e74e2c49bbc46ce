"""What a usual and an extreme daily increase is, month by month.

The wide feeds grow by one column a day. Each run reads only the new columns
and the last one before them, and stores a small quantile sketch per month.
Sketches of different runs merge without a second look at the data, so the
figures stay current however the days arrive.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.parsing import count_value
from cumulus.operators.reshape import day_columns
from cumulus.sources.tables import read_table, table_exists, write_table

#: Size of the sketches. Ranks are off by a thousandth of all increments at most, nearly always by less.
SKETCH_SIZE = 4000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def month_sketches(wide: DataFrame, after: dt.date | None) -> DataFrame:
    """Increments of the days later than ``after``, per month: their number and a sketch of them.

    An increment is the change from the row's cell of the day before; the very
    first day counts whole. Increments with a NULL on either side are left out.
    Without ``after`` all days count.
    """
    days = [(name, day) for name, day in day_columns(wide) if after is None or day >= after]
    new = [day for _, day in days if after is None or day > after]
    cells = wide.select(F.transform(F.array(*[F.col(f"`{name}`") for name, _ in days]), count_value).alias("_now"))
    earlier = F.concat(F.array(F.lit(0).cast("long")), "_now") if after is None else F.col("_now")
    changes = F.zip_with(F.slice("_now", len(days) - len(new) + 1, len(new)), F.slice(earlier, 1, len(new)), lambda now, before: now - before)
    dated = cells.select(F.posexplode(changes).alias("_pos", "change")).where("change IS NOT NULL")
    month = F.element_at(F.lit([day.replace(day=1) for day in new]), F.col("_pos") + 1)
    return dated.groupBy(month.alias("month")).agg(F.count("*").alias("increments"), F.kll_sketch_agg_bigint("change", SKETCH_SIZE).alias("sketch"))


def add_new_days(spark: SparkSession, feeds: dict[str, DataFrame], state_dir: str) -> None:
    """Take in the day columns that each measure's wide feed has got since the last run.

    A run that is repeated after a stop replaces what it had written.
    """
    for measure, wide in feeds.items():
        path = posixpath.join(state_dir, measure)
        after = read_table(spark, path).agg(F.max("last_day")).first()[0] if table_exists(spark, path) else None
        last = max((day for _, day in day_columns(wide)), default=None)
        if last is not None and (after is None or last > after):
            write_table(month_sketches(wide, after), posixpath.join(path, f"last_day={last}"))


def increment_quantiles(spark: SparkSession, measures: list[str], state_dir: str) -> DataFrame:
    """Number and quantiles of the daily increments per measure and month, from the stored sketches alone."""
    parts = None
    for measure in measures:
        own = read_table(spark, posixpath.join(state_dir, measure)).select(F.lit(measure).alias("measure"), "month", "increments", "sketch")
        parts = own if parts is None else parts.unionByName(own)
    merged = parts.groupBy("measure", "month").agg(F.sum("increments").alias("increments"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("measure", "month", "increments", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
