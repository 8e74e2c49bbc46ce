"""Find benchmark passages in training documents with a positional inverted index.

The index is built once from all documents and can be searched for any
number of benchmarks. It is cut by document: a segment holds, for each word of
a few hundred documents, the ascending positions where the word stands, so
the lists of one phrase always meet in one segment.

A benchmark window is searched from its rarest word in the whole corpus. The
positions of that word, shifted by its place in the window, are intersected
with the shifted lists of the other words, from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID, among
from cumulus.llm.text import ALPHANUMERIC_FOLDED, cover, find_words, in_chunks, runs
from cumulus.sources.tables import checkpointed

BENCHMARK_PART_BYTES = 32 << 20
MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
SEGMENT = pa.schema([*((x, pa.binary()) for x in ("ids", "bounds", "terms", "starts", "positions")), ("matches", pa.list_(MATCH))])
SEGMENT_DDL = "ids binary, bounds binary, terms binary, starts binary, positions binary, matches array<struct<item:string,start:bigint,end:bigint,exact:boolean>>"
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
RESULT_DDL = "id bigint, n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>, near_items array<string>"


def positional_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Segments with the positions of every word of every document, written to the shared checkpoint folder."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                words = find_words(chunk["text"], ALPHANUMERIC_FOLDED)
                order = np.argsort(words.prints, kind="stable")
                terms, starts = np.unique(words.prints[order], return_index=True)
                row = {"ids": chunk["id"].to_numpy(), "bounds": words.bounds, "terms": terms, "starts": starts.astype(np.uint32), "positions": order.astype(np.uint32)}
                yield pa.RecordBatch.from_pylist([{k: v.tobytes() for k, v in row.items()} | {"matches": []}], schema=SEGMENT)

    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    return checkpointed(docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(segments, SEGMENT_DDL))


class _Segment:
    def __init__(self, row: dict):
        self.ids, self.bounds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        self.terms, self.positions = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.starts = np.append(np.frombuffer(row["starts"], np.uint32).astype(np.int64), len(self.positions))

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """Number of each term's list, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


class _Windows:
    """The windows of some benchmark items, with their words ordered from rare to frequent."""

    def __init__(self, items: pa.Table, size: int):
        words = find_words(items["text"], ALPHANUMERIC_FOLDED)
        first, _ = words.windows(size)
        lengths = np.diff(words.bounds)
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        self.first = np.concatenate([first, words.bounds[:-1][short]])
        self.length = np.concatenate([np.full(len(first), size), lengths[short]])
        self.item = np.array(items["item"].to_pylist(), object)[words.text_of()[self.first]] if len(self.first) else np.zeros(0, object)
        self.vocabulary, self.word = np.unique(words.prints, return_inverse=True)

    def by_rarity(self, counts: np.ndarray, size: int) -> None:
        """order[w, k]: place inside window w of its k-th rarest word; places beyond a short window come last."""
        place = np.minimum(np.arange(size)[None, :], self.length[:, None] - 1)
        frequency = counts[self.word[self.first[:, None] + place]] if len(self.first) else np.zeros((0, size))
        frequency = np.where(np.arange(size)[None, :] < self.length[:, None], frequency, np.inf)
        self.order = np.argsort(frequency, axis=1, kind="stable")


def find_benchmark_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 10, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Exact phrase and proximity matches of benchmark items in indexed documents.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, with A-Z folded. Each run of `window` item words is searched;
    an item with fewer words is one window. Returns one row per document: id,
    n_words, n_hit (words inside exact matches), spans (those words, end
    exclusive), items (ids of items with exact matches, as sorted strings) and
    near_items (items of which all words of a window, in any order, stand
    within `slop` words of its rarest word). Null and empty texts and items
    match nothing. Items that repeat an id count once. Large benchmarks are
    searched in parts, so that what each task holds stays bounded.
    """
    spark = index.sparkSession
    wanted = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = -(-size // BENCHMARK_PART_BYTES) or 1
    for piece in range(pieces):
        part = wanted if pieces == 1 else wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(pieces)) == piece)
        windows = _Windows(part.toArrow(), window)
        counts = np.zeros(len(windows.vocabulary), np.int64)
        for term, count in _corpus_counts(index, spark.sparkContext.broadcast(windows.vocabulary)).collect():
            counts[term] = count
        windows.by_rarity(counts, window)
        find = _finder(spark.sparkContext.broadcast(windows), slop)
        if piece < pieces - 1:
            # Stored, so that the next part doesn't repeat this search.
            index = checkpointed(index.mapInArrow(find, SEGMENT_DDL))
    # One step for the last search and the summaries, as each step would need Python workers of its own.
    return index.mapInArrow(lambda batches: _summaries(find(batches)), RESULT_DDL).withColumn("id", F.nullif("id", F.lit(LAST_ID)))


def _corpus_counts(index: DataFrame, vocabulary) -> DataFrame:
    """How often each benchmark word stands in the whole corpus; at most one row per word and partition is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, ends = np.frombuffer(row["terms"], np.uint64), np.append(np.frombuffer(row["starts"], np.uint32), len(row["positions"]) // 4)
                held = among(vocabulary.value, terms)
                at = np.searchsorted(terms, vocabulary.value[held])
                total[held] += ends[at + 1].astype(np.int64) - ends[at]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["term", "n"])

    return index.select("terms", "starts", "positions").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))


def _finder(windows, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that adds the matches of some windows to each segment."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["matches"] += _matches(_Segment(row), windows.value, slop)
                yield pa.RecordBatch.from_pylist([row], schema=SEGMENT)

    return find


def _matches(segment: _Segment, windows: _Windows, slop: int) -> list[dict]:
    own = segment.lists(windows.vocabulary)
    words, total = len(segment.positions), max(1, len(segment.positions))
    if not words or not len(windows.first):
        return []
    rows = np.arange(len(windows.first))
    lists = [own[windows.word[np.minimum(windows.first + place, windows.first + windows.length - 1)]] for place in windows.order.T]
    rows = rows[np.all([(x >= 0) | (k >= windows.length) for k, x in enumerate(lists)], axis=0)]
    if not len(rows):
        return []
    keys = np.repeat(np.arange(len(segment.terms)), np.diff(segment.starts)) * total + segment.positions
    rarest = lists[0][rows]
    lengths = segment.starts[rarest + 1] - segment.starts[rarest]
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    anchor = segment.positions[np.repeat(segment.starts[rarest], lengths) + steps]
    rows = np.repeat(rows, lengths)
    text = np.searchsorted(segment.bounds, anchor, side="right") - 1
    low, high = segment.bounds[text], segment.bounds[text + 1]

    start = anchor - windows.order[rows, 0]
    exact = (start >= low) & (start + windows.length[rows] <= high)
    near = np.ones(len(rows), bool)
    for k in range(1, len(lists)):
        used = k < windows.length[rows]
        at = np.flatnonzero(exact & used)
        exact[at] = among(lists[k][rows[at]] * total + start[at] + windows.order[rows[at], k], keys)
        at = np.flatnonzero(near & used)
        least = np.maximum(anchor[at] - slop, low[at])
        following = np.minimum(np.searchsorted(keys, lists[k][rows[at]] * total + least), len(keys) - 1)
        near[at] = (keys[following] // total == lists[k][rows[at]]) & (keys[following] % total < np.minimum(anchor[at] + slop + 1, high[at]))
    found = [{"item": windows.item[rows[k]], "start": int(start[k]), "end": int(start[k] + windows.length[rows[k]]), "exact": True} for k in np.flatnonzero(exact)]
    return found + [{"item": windows.item[rows[k]], "start": int(anchor[k]), "end": int(anchor[k] + 1), "exact": False} for k in np.flatnonzero(near & ~exact)]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, bounds, matches in zip(batch["ids"].to_pylist(), batch["bounds"].to_pylist(), batch["matches"].to_pylist(), strict=True):
            ids, bounds = np.frombuffer(ids, np.int64), np.frombuffer(bounds, np.int64)
            exact = [x for x in matches if x["exact"]]
            hit = cover(int(bounds[-1]), np.array([x["start"] for x in exact], np.int64), np.array([x["end"] for x in exact], np.int64))
            items: list[tuple[set, set]] = [(set(), set()) for _ in ids]
            for match in matches:
                items[np.searchsorted(bounds, match["start"], side="right") - 1][not match["exact"]].add(match["item"])
            found = []
            for text, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(*runs(hit[low:high]), strict=True)] if items[text][0] else []
                found.append({"id": int(ids[text]), "n_words": int(high - low), "n_hit": int(hit[low:high].sum()), "spans": spans, "items": sorted(items[text][0]), "near_items": sorted(items[text][1] | items[text][0])})
            yield pa.RecordBatch.from_pylist(found, schema=RESULT)
