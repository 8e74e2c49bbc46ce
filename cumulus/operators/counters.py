"""Repair running totals that fall."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappush, heapreplace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.cleaning import DATE


def never_falling(values: Sequence[int]) -> list[int]:
    """The series that never falls and is nearest to ``values`` by the sum of absolute differences.

    Of several equally near ones it is the highest on every day. The heap
    holds the points at which the cost of the last value changes its slope;
    above the largest of them, a higher value costs nothing so far.
    """
    highest, slopes = [], []
    for value in values:
        top = -slopes[0] if slopes else value
        highest.append(max(value, top))
        heappush(slopes, -value)
        if value < top:
            heapreplace(slopes, -value)
    for k in range(len(highest) - 2, -1, -1):
        highest[k] = min(highest[k], highest[k + 1])
    return highest


def corrected(panel: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``measures`` of every key as the nearest series that never fall; ``changed`` tells rows that differ.

    ``panel`` has at most one row per key and day. NULLs stay and take no part.
    While it is corrected, a key's series is one row, as long as the calendar.
    """

    @F.pandas_udf("array<bigint>")
    def repair(series: pd.Series) -> pd.Series:
        def one(values: Sequence[str | None]) -> list[int | None]:
            found = iter(never_falling([int(x) for x in values if x is not None]))
            return [None if x is None else next(found) for x in values]

        return series.map(one)

    days = F.array_sort(F.collect_list(F.struct(DATE, *measures)))
    series = panel.groupBy(*keys).agg(days.alias("_days"))
    # Numbers travel as text: beside a NULL, pandas would turn them into floats.
    fixed = series.select(*keys, "_days", *[repair(F.transform(F.col("_days")[m], lambda x: x.cast("string"))).alias(f"_{m}") for m in measures])
    rows = fixed.select(*keys, F.inline(F.arrays_zip("_days", *[f"_{m}" for m in measures])))
    differs = [~F.col(f"_days.{m}").eqNullSafe(F.col(f"_{m}")) for m in measures]
    return rows.select(*keys, F.col(f"_days.{DATE}").alias(DATE), *[F.col(f"_{m}").alias(m) for m in measures], F.greatest(*differs, F.lit(False)).alias("changed"))
