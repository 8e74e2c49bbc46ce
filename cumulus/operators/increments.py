"""Turning running totals into increments.

Two meanings of "the previous snapshot" are offered, because they differ
when snapshots are missing:

- ``previous_row``: the previous row present for the same key, however far
  back (gaps are bridged).  A NULL previous value gives NULL.
- ``exact_offset``: the row exactly ``days`` earlier.  A missing row or a
  NULL there counts as 0, so the increment is the whole current value.

Both subtract 0 on the first row, give NULL when the current value is NULL,
and give negative numbers when a source revised its counter down.

Windows are partitioned by the entity key, so each window partition holds
one entity's series (at most one row per day of the fixed date range).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.tables import checkpointed

SATURDAY = 7  # dayofweek numbering: Sunday 1 ... Saturday 7

WEEKLY_MEASURES = {"new_cases": "confirmed", "new_deaths": "deaths", "new_recovered": "recovered"}


def on_weekday(df: DataFrame, date_col: str, weekday: int = SATURDAY) -> DataFrame:
    """Rows whose date falls on ``weekday`` (dayofweek numbering, Saturday = 7)."""
    return df.where(F.dayofweek(date_col) == weekday)


def iso_weekday(date_col: str):
    """Day number with Monday = 1 ... Sunday = 7."""
    return F.weekday(date_col) + 1


def diff_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Each measure minus its value on the key's previous row present.

    ``measures`` maps output names to input columns.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.select(
        *keys,
        order_col,
        *[(F.col(src) - F.lag(src, 1, 0).over(w)).alias(out) for out, src in measures.items()],
    )


def diff_exact_offset(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, str],
    days: int = 7,
    method: str = "window",
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Each measure minus its value on the key's row exactly ``days`` earlier.

    ``method="window"`` reads the earlier row through a range frame of
    exactly ``days`` days, in the same partitioning as any other per-key
    window and without a join.  ``method="join"`` is the equivalent left
    self-join on (keys, date shifted by ``days``); Spark chooses its join
    strategy by the measured size of the earlier side.  ``method="broadcast"``
    stores ``df`` in the checkpoint folder, so that it is computed once, and
    broadcasts the earlier side only when it has at most ``max_broadcast_rows``
    rows, falling back to the plain join beyond that.
    """
    if method == "broadcast":
        df = checkpointed(df)
    if method == "window":
        w = (
            Window.partitionBy(*keys)
            .orderBy(F.unix_date(F.col(date_col)))
            .rangeBetween(-days, -days)
        )
        return df.select(
            *keys,
            date_col,
            *[
                (F.col(src) - F.coalesce(F.max(src).over(w), F.lit(0).cast("long"))).alias(out)
                for out, src in measures.items()
            ],
        )
    if method in ("join", "broadcast"):
        prev = df.select(
            *[F.col(k).alias(f"_prev_{k}") for k in keys],
            F.date_add(F.col(date_col), days).alias("_prev_date"),
            *[F.col(src).alias(f"_prev_{src}") for src in measures.values()],
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_prev_{k}")) for k in keys] + [
            F.col(date_col) == F.col("_prev_date")
        ]
        if method == "broadcast" and df.count() <= max_broadcast_rows:
            prev = F.broadcast(prev)
        joined = df.join(prev, on=cond, how="left")
        return joined.select(
            *keys,
            date_col,
            *[
                (F.col(src) - F.coalesce(F.col(f"_prev_{src}"), F.lit(0).cast("long"))).alias(out)
                for out, src in measures.items()
            ],
        )
    raise ValueError(f"unknown method {method!r}; use 'window', 'join' or 'broadcast'")


def weekly_increments(
    daily: DataFrame,
    keys: Sequence[str] = ("country_region",),
    date_col: str = "observation_date",
    baseline: str = "previous_row",
    weekday: int = SATURDAY,
    method: str = "window",
) -> DataFrame:
    """Weekly new cases, deaths and recoveries from one weekday's snapshots.

    The snapshot day is kept and differenced (it samples one day a week; it
    does not total the week).  Output columns: keys, ``date``, new_cases,
    new_deaths, new_recovered.
    """
    snapshots = on_weekday(daily, date_col, weekday)
    if baseline == "previous_row":
        out = diff_previous_row(snapshots, list(keys), date_col, WEEKLY_MEASURES)
    elif baseline == "exact_offset":
        out = diff_exact_offset(snapshots, list(keys), date_col, WEEKLY_MEASURES, 7, method)
    else:
        raise ValueError(f"unknown baseline {baseline!r}; use 'previous_row' or 'exact_offset'")
    return out.withColumnRenamed(date_col, "date")


def daily_increments(daily: DataFrame, keys: Sequence[str] = ("country_region",)) -> DataFrame:
    """Daily new cases, deaths and recoveries: change from the previous day present."""
    return diff_previous_row(daily, list(keys), "observation_date", WEEKLY_MEASURES)


def counter_decreases(
    daily: DataFrame,
    keys: Sequence[str] = ("country_region",),
    date_col: str = "observation_date",
    measures: Sequence[str] = ("confirmed", "deaths", "recovered"),
) -> DataFrame:
    """Days on which a counter fell below its value on the key's previous row.

    Both values must be non-NULL; the first row never qualifies.  One row
    per key, date and measure: measure, previous_value, value.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    with_prev = daily.select(
        *keys,
        date_col,
        *[F.col(m) for m in measures],
        *[F.lag(m, 1).over(w).alias(f"_prev_{m}") for m in measures],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"_prev_{m}").alias("previous_value"),
                    F.col(m).alias("value"),
                )
                for m in measures
            ]
        )
    )
    return with_prev.select(*keys, date_col, stacked).where(F.col("value") < F.col("previous_value"))
