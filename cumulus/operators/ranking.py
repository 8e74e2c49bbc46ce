"""Ranking, numbering and top-k.

A global numbering 1..n must not pull every row through one task.
:func:`number_rows` sorts with a range-partitioned shuffle, counts the rows
of each sorted partition, turns the counts into offsets (one row per
partition, so that side is bounded by the partition count and is safe to
broadcast) and adds each row's position within its partition.  The sorted
data is checkpointed first, so the counts and the positions come from the
same materialised partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.tables import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, with no gaps.

    Rows tied on ``order`` are numbered in an arbitrary but consistent order,
    so ``order`` should be a total order unless tied rows are identical.  A
    unique scan-position tiebreaker lets the range partitioner split a large
    group of tied rows across tasks.
    """
    tiebreak = "_tiebreak"
    with_tb = df.withColumn(tiebreak, F.monotonically_increasing_id())
    ordered = with_tb.orderBy(*order, F.col(tiebreak)).drop(tiebreak)
    positioned = checkpointed(ordered.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_offset"),
    )
    mask = (1 << _POSITION_BITS) - 1
    numbered = positioned.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(mask)) + 1).alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def rank_by_ratio(
    df: DataFrame,
    ratio: str,
    key: str,
    name: str = "rank",
) -> DataFrame:
    """Number rows 1..n by ``ratio`` descending, NULLs last, ties by ``key`` ascending."""
    ranked = number_rows(df, [F.col(ratio).desc_nulls_last(), F.col(key).asc()], name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Spark plans a per-group limit before the shuffle, so each task sends at
    most ``k`` rows per group onward.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
