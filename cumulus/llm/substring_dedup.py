"""Remove word passages that an earlier document already holds.

A window is a run of consecutive words. Nearly all windows of a corpus occur
once, so counting each exactly would shuffle the whole corpus several times
over. A count-min sketch of all windows comes first: every block of documents
sends short hashes of its distinct windows, the shard that owns them counts
them in the cells of its sketch, and the estimate never falls below the true number of blocks.
Only windows estimated as repeated are then grouped exactly. The sketch is cut
into shards by fingerprint and grows with the corpus, so its error rate stays
the same at every size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import exchange
from cumulus.llm.text import ANY_WORD, cover, find_words, in_chunks, mix, runs

SKETCH_ROWS = 2
CELLS_PER_ENTRY = 8
RESULT = "id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept string"
RESULT_ARROW = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.string()),
    ]
)


def estimated_repeated(cells: np.ndarray, _labels: np.ndarray | None = None) -> np.ndarray:
    """Merge partial sketches and mark the entries whose estimated count is two or more.

    Each entry adds one to its cell in every sketch row; the estimate is the
    least of its cells. Counters stop at two. An entry that truly occurs twice
    finds two in every row, so none is lost.
    """
    width = 1 << max(4, int(CELLS_PER_ENTRY * len(cells)).bit_length())
    repeated = np.ones(len(cells), bool)
    for row in range(SKETCH_ROWS):
        cell = (mix(cells.astype(np.uint64) + np.uint64(row << 40)) & np.uint64(width - 1)).astype(np.int64)
        last = np.zeros(width, np.int32)
        last[cell] = np.arange(len(cells))
        twice = np.zeros(width, bool)
        twice[cell[last[cell] != np.arange(len(cells))]] = True
        repeated &= twice[cell]
    return repeated


def earlier_elsewhere(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Entries whose window starts in a document with a smaller id in another block."""
    _, smallest, _, place = exchange.groups(prints, ids)
    return smallest[place] < ids


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: id, n_words, n_removed, spans (removed runs
    as word positions, end exclusive) and kept (the remaining words joined by
    one space). Windows are judged on the input texts, so the result doesn't
    depend on any order. Null and empty texts have no words; a text shorter
    than the window loses nothing. Rows that repeat an id count as one
    document and don't erase each other. Rows with a null id come after all
    others. Other columns are ignored.
    """
    count = exchange.parts(docs.sparkSession)
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(exchange.LAST_ID))
    blocks = docs.select(key.alias("id"), F.col(text_column).alias("text")).withColumn("block", exchange.block_of(F.col("id"), count))

    def windows(table: pa.Table):
        for chunk in in_chunks(table):
            words = find_words(chunk["text"], ANY_WORD)
            ids = chunk["id"].to_numpy()
            first, prints = words.windows(window)
            yield words, ids, first, prints, ids[words.text_of()[first]]

    def sketch(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(x[3]) for x in windows(table))]))
        return exchange.rows(list(exchange.post(table["block"][0].as_py(), found, count, kind=np.uint32)), exchange.POSTS_ARROW)

    def exact(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.rows([], exchange.POSTS_ARROW)
        cells = exchange.answers_of(answers, np.uint32)
        prints, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, own, owners in windows(table):
            repeated = exchange.among(own.astype(np.uint32), cells)
            prints.append(own[repeated])
            ids.append(owners[repeated])
        distinct, smallest, _, _ = exchange.groups(np.concatenate(prints), np.concatenate(ids))
        return exchange.rows(list(exchange.post(table["block"][0].as_py(), distinct, count, smallest)), exchange.POSTS_ARROW)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.rows([], RESULT_ARROW)
        elsewhere = exchange.answers_of(answers)
        distinct, smallest = _first_owners(windows(table))
        found = []
        for words, ids, first, prints, owners in windows(table):
            known = exchange.among(prints, distinct)
            at = np.searchsorted(distinct, prints[known])
            earlier = exchange.among(prints, elsewhere)
            earlier[known] |= smallest[at] < owners[known]
            gone = cover(len(words.prints), first[earlier], first[earlier] + window)
            raw = words.data.tobytes()
            for text, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                own = gone[low:high]
                starts, ends = runs(own)
                kept = np.flatnonzero(~own) + low
                found.append(
                    {
                        "id": int(ids[text]),
                        "n_words": int(high - low),
                        "n_removed": int(own.sum()),
                        "spans": [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)],
                        "kept": b" ".join([raw[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)]).decode(),
                    }
                )
        return exchange.rows(found, RESULT_ARROW)

    by_block = blocks.groupBy("block")
    sketched = exchange.answer(by_block.applyInArrow(sketch, exchange.POSTS), estimated_repeated, np.uint32)
    owned = by_block.cogroup(sketched.groupBy("asked")).applyInArrow(exact, exchange.POSTS)
    earlier = exchange.answer(owned, earlier_elsewhere)
    result = by_block.cogroup(earlier.groupBy("asked")).applyInArrow(cut, RESULT)
    return result.withColumn("id", F.nullif("id", F.lit(exchange.LAST_ID))).withColumnRenamed("id", id_column)


def _first_owners(found) -> tuple[np.ndarray, np.ndarray]:
    """Windows that several documents of one block hold, with the smallest id of each."""
    prints, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, _, own, owners in found:
        prints.append(own)
        ids.append(owners)
    distinct, smallest, largest, _ = exchange.groups(np.concatenate(prints), np.concatenate(ids))
    several = smallest < largest
    return distinct[several], smallest[several]
