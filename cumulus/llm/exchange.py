"""Ask all other documents about a fingerprint without moving whole postings.

Documents are dealt into blocks by id. Each block sends every distinct
fingerprint once to the shard that owns it; the shard judges it over all
blocks and sends back the ones that a block has to know about. A fingerprint
of a third of all documents therefore costs one entry per block, not one per
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS = "shard int, block int, prints binary, labels binary"
ANSWERS = "asked int, prints binary"
LAST_ID = (1 << 63) - 1


def parts(spark: SparkSession) -> int:
    """Blocks and shards follow the session's shuffle partitions, which are sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def post(block: int, prints: np.ndarray, shards: int, labels: np.ndarray | None = None, kind: type = np.uint64) -> Iterator[dict]:
    """One row per shard with the block's sorted fingerprints.

    With kind uint32 only their low halves are sent. An answer then also fits
    a few other fingerprints of the block, at most about one in ten thousand.
    """
    width = (1 << 64) // shards + 1
    edges = np.searchsorted(prints, np.array([k * width for k in range(1, shards)], np.uint64))
    for shard, (low, high) in enumerate(zip([0, *edges], [*edges, len(prints)], strict=True)):
        if low < high:
            held = labels[low:high].tobytes() if labels is not None else None
            yield {"shard": shard, "block": block, "prints": prints[low:high].astype(kind).tobytes(), "labels": held}


def rows(found: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(found, schema=schema)


POSTS_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("prints", pa.binary()), ("labels", pa.binary())])
ANSWERS_ARROW = pa.schema([("asked", pa.int32()), ("prints", pa.binary())])


def unpack(column: pa.ChunkedArray, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def answer(posts: DataFrame, judge: Callable[[np.ndarray, np.ndarray | None], np.ndarray], kind: type = np.uint64) -> DataFrame:
    """For each block, the fingerprints it posted that the judge accepts.

    judge gets all entries of a shard, fingerprints and labels, and returns a
    mask over them.
    """

    def judged(table: pa.Table) -> pa.Table:
        prints = unpack(table["prints"], kind)
        labels = None if table["labels"].null_count else np.concatenate(unpack(table["labels"], np.int64))
        accepted = judge(np.concatenate(prints), labels)
        found, low = [], 0
        for block, own in zip(table["block"].to_pylist(), prints, strict=True):
            if (kept := own[accepted[low : low + len(own)]]).size:
                found.append({"asked": block, "prints": kept.tobytes()})
            low += len(own)
        return rows(found, ANSWERS_ARROW)

    return posts.groupBy("shard").applyInArrow(judged, ANSWERS)


def answer_labels(posts: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], nothing: int) -> DataFrame:
    """Like answer, but the judge gives each entry a label to send back, or `nothing`."""

    def judged(table: pa.Table) -> pa.Table:
        prints, labels = unpack(table["prints"]), unpack(table["labels"], np.int64)
        told = np.split(judge(np.concatenate(prints), np.concatenate(labels)), np.cumsum([len(x) for x in prints])[:-1])
        found = [{"asked": block, "prints": own[x != nothing].tobytes(), "labels": x[x != nothing].tobytes()} for block, own, x in zip(table["block"].to_pylist(), prints, told, strict=True)]
        return rows(found, ANSWERS_ARROW.append(pa.field("labels", pa.binary())))

    return posts.groupBy("shard").applyInArrow(judged, f"{ANSWERS}, labels binary")


def answers_of(table: pa.Table, kind: type = np.uint64) -> np.ndarray:
    """All answers that one block got, sorted."""
    return np.sort(np.concatenate([np.zeros(0, kind), *unpack(table["prints"], kind)]))


def among(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Mask of the values that occur in the sorted array `held`."""
    if not len(held):
        return np.zeros(len(values), bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


def groups(prints: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints with their smallest and largest label, and each entry's place among them."""
    order = np.argsort(prints, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], prints[order][1:] != prints[order][:-1]])) if len(prints) else np.zeros(0, np.int64)
    place = np.zeros(len(prints), np.int64)
    if not len(prints):
        return prints, labels, labels, place
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(prints))))
    sorted_labels = labels[order]
    return prints[order][first], np.minimum.reduceat(sorted_labels, first), np.maximum.reduceat(sorted_labels, first), place
