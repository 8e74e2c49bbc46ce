"""Wide-feed reshaping: day columns, long form, and per-row arithmetic.

A wide feed has identity columns and then one text column per day, named
d_yyyy_MM_dd.  Column names are metadata, so the day list is read from the
schema on the driver; all values are handled by Spark.

Each row's day cells are gathered into one array in date order.  Long form
is a ``posexplode`` of that array, with the date computed from the
position; per-row arithmetic (range totals, first non-zero day, weekly
deltas) uses array functions.  Compared with one expression per day column,
this keeps plans small, so hundreds of day columns cost little planning or
code-generation time.  Row-wise operations need no shuffle, and repeated
input rows simply give repeated output rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.parsing import count_decimal, count_value, day_column_date

Parser = Callable[[Column | str], Column]


def day_columns(df: DataFrame) -> list[tuple[str, _dt.date]]:
    """(name, date) of every day column, in date order."""
    days = [(name, day_column_date(name)) for name in df.columns]
    return sorted(((n, d) for n, d in days if d is not None), key=lambda nd: nd[1])


def days_between(df: DataFrame, start: _dt.date, end: _dt.date) -> list[str]:
    """Names of the day columns from ``start`` to ``end``, both inclusive."""
    return [n for n, d in day_columns(df) if start <= d <= end]


def project_by_position(df: DataFrame, positions: Sequence[int] | range) -> DataFrame:
    """Columns picked by zero-based position (a list or an inclusive-exclusive range)."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`") for i in positions])


def _cells(days: list[tuple[str, _dt.date]]) -> Column:
    return F.array(*[F.col(f"`{n}`") for n, _ in days])


def _date_at(days: list[tuple[str, _dt.date]], pos: Column) -> Column:
    """Date of the zero-based position ``pos`` in ``days``."""
    dates = [d for _, d in days]
    step = (dates[1] - dates[0]).days if len(dates) > 1 else 1
    regular = all((b - a).days == step for a, b in zip(dates, dates[1:]))
    if regular:
        return F.date_add(F.lit(dates[0]), (pos * step).cast("int"))
    return F.element_at(F.array(*[F.lit(d) for d in dates]), (pos + 1).cast("int"))


def exploded_days(
    df: DataFrame,
    ids: Sequence[str | Column],
    value_name: str = "value",
    date_name: str = "observation_date",
    parse: Parser = count_value,
    days: list[tuple[str, _dt.date]] | None = None,
) -> DataFrame:
    """One row per input row and day column: ids, the day's date and the parsed cell."""
    days = day_columns(df) if days is None else days
    id_cols = [F.col(i) if isinstance(i, str) else i for i in ids]
    if not days:
        empty = df.select(*id_cols).limit(0)
        return empty.select(
            "*", F.lit(None).cast("date").alias(date_name), parse(F.lit(None).cast("string")).alias(value_name)
        )
    exploded = df.select(*id_cols, F.posexplode(_cells(days)).alias("_pos", "_cell"))
    id_names = exploded.columns[: len(id_cols)]
    return exploded.select(
        *id_names,
        _date_at(days, F.col("_pos")).alias(date_name),
        parse(F.col("_cell")).alias(value_name),
    )


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str | Column],
    value_name: str = "value",
    date_name: str = "observation_date",
    parse: Parser = count_value,
) -> DataFrame:
    """Long form of a wide feed: (ids..., date, value) for every row and day column.

    Identity columns may be expressions (already aliased).
    """
    return exploded_days(df, ids, value_name, date_name, parse)


def sum_days_by(
    df: DataFrame,
    keys: Sequence[str],
    value_name: str = "value",
    parse: Parser = count_value,
) -> DataFrame:
    """Per group of ``keys`` and day: the sum of the parsed cells.

    The group-by is partially aggregated before its shuffle, so each task
    sends at most one row per group and day, however many rows a hot
    country has.  Sums skip NULL cells and are NULL when all are NULL.
    """
    long = exploded_days(df, keys, value_name, parse=parse)
    return long.groupBy(*keys, "observation_date").agg(F.sum(value_name).alias(value_name))


def day_array(df: DataFrame) -> Column:
    """All day cells of a row as one array, in date order."""
    return _cells(day_columns(df))


def range_total(
    df: DataFrame,
    start: _dt.date,
    end: _dt.date,
    parse: Parser = count_value,
    cells: Column | None = None,
) -> Column:
    """Per-row total of the day cells from ``start`` to ``end`` (inclusive).

    NULL and unparseable cells count as 0, and the total is 0 when no day
    falls in the range.  Sums are 64-bit, so long seasons of large running
    totals do not overflow.  ``cells`` may name a column already holding
    :func:`day_array` of ``df``, so several ranges share one array.
    """
    days = day_columns(df)
    inside = [i for i, (_, d) in enumerate(days) if start <= d <= end]
    zero = F.lit(0).cast("long")
    if not inside:
        return zero
    # Without a shared array, only the range's own columns are read.
    window = _cells([days[i] for i in inside]) if cells is None else F.slice(cells, inside[0] + 1, len(inside))
    return F.aggregate(window, zero, lambda acc, x: acc + F.coalesce(parse(x), zero))


def known_totals(df: DataFrame, ids: Sequence[str | Column], days: Sequence[_dt.date], name: str) -> DataFrame:
    """Every row's ids and, as array ``name``, its running total on each of ``days``.

    A cell that is NULL or not a number repeats the row's latest earlier
    number, or 0 without one. So does a day after the last column.
    """
    dates = [d for _, d in day_columns(df)]
    # Each cell is parsed once, in a projection of its own.
    cells = df.select(*ids, F.transform(day_array(df), count_value).alias("_cells"))
    latest = [F.try_element_at(F.filter(F.slice("_cells", 1, sum(d <= day for d in dates)), lambda x: x.isNotNull()), F.lit(-1)) for day in days]
    return cells.select(*cells.columns[:-1], F.array(*[F.coalesce(x, F.lit(0).cast("long")) for x in latest]).alias(name))


def known_changes(df: DataFrame, ids: Sequence[str | Column], date_name: str = "observation_date", value_name: str = "change") -> DataFrame:
    """One row per input row and day with a number: its change from the row's previous number, or from 0.

    Summed over days, the changes give the running total with gaps filled by
    the last known number. A row without any number gives one row with NULLs.
    """
    days = day_columns(df)
    cells = df.select(*ids, F.transform(_cells(days), lambda x, k: F.struct(k.alias("k"), count_value(x).alias("v"))).alias("_cells"))
    known = cells.withColumn("_cells", F.filter("_cells", lambda x: x["v"].isNotNull()))
    before = F.concat(F.array(F.lit(0).cast("long")), F.col("_cells")["v"])
    changes = F.transform("_cells", lambda x, k: F.struct(x["k"].alias("k"), (x["v"] - F.get(F.col("_before"), k)).alias("v")))
    exploded = known.withColumn("_before", before).select(*cells.columns[:-1], F.explode_outer(changes).alias("_change"))
    return exploded.select(*cells.columns[:-1], _date_at(days, F.col("_change")["k"]).alias(date_name), F.col("_change")["v"].alias(value_name))


def first_nonzero_day(df: DataFrame) -> Column:
    """Per-row date of the earliest day cell that is numerically non-zero.

    Negative values count; NULL, empty and non-numeric cells are skipped and
    "0.0" is zero.  NULL when no cell counts.
    """
    days = day_columns(df)
    if not days:
        return F.lit(None).cast("date")
    flags = F.transform(_cells(days), lambda x: F.coalesce(count_decimal(x) != 0, F.lit(False)))
    position = F.array_position(flags, True)
    return F.when(position > 0, _date_at(days, position - 1))


def weekday_deltas(
    df: DataFrame,
    ids: Sequence[str],
    weekday: int = 7,
    date_name: str = "date",
    value_name: str = "new_cases",
    parse: Parser = count_value,
) -> DataFrame:
    """Per-row change between consecutive day columns falling on ``weekday``.

    ``weekday`` follows ``dayofweek`` (Sunday 1 ... Saturday 7).  The first
    such day subtracts 0; a NULL on either side gives NULL.  One output row
    per input row and kept day, without any shuffle.
    """
    kept = [(n, d) for n, d in day_columns(df) if d.isoweekday() % 7 + 1 == weekday]
    id_cols = [F.col(i) for i in ids]
    if not kept:
        return df.select(
            *id_cols, F.lit(None).cast("date").alias(date_name), F.lit(None).cast("long").alias(value_name)
        ).limit(0)
    # Each cell is parsed once, in a projection of its own.
    parsed = df.select(*id_cols, F.transform(_cells(kept), lambda x: parse(x)).alias("_values"))
    before = F.concat(F.array(F.lit(0).cast("long")), F.slice("_values", 1, len(kept) - 1))
    deltas = F.zip_with("_values", before, lambda now, earlier: now - earlier)
    exploded = parsed.select(*id_cols, F.posexplode(deltas).alias("_pos", value_name))
    return exploded.select(*ids, _date_at(kept, F.col("_pos")).alias(date_name), value_name)
