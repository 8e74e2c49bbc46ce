"""Find and collapse loops: stretches of words that repeat themselves with a fixed period.

Short periods are found by comparing every word with the one a period later.
For longer ones that would take time quadratic in the text, so anchors are
compared instead. At each scale, a window slides over the fingerprints of
word groups and picks the smallest. Inside a run, windows a period apart hold
the same groups and pick the same one, so two equal anchors at a distance
within the scale's range suggest a run, which is then extended on both sides
as far as the words agree. The next scale doubles periods, groups and windows.

Groups that repeat themselves inside are never picked: a window full of them
would have more equal pairs than words. They lie in runs of a smaller scale,
and a longer period made of two such runs shows where one ends and the next
begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID
from cumulus.llm.text import ANY_WORD, BASE, Words, cover, find_words, in_chunks, mix

LEAST_LENGTH = 12
#: Periods below this are compared directly. Groups of half as many words must be longer than any unreported run.
FIRST_SCALE = 32
NEVER = np.uint64((1 << 64) - 1)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def pair_up(prints: np.ndarray, distance: int) -> np.ndarray:
    """Fingerprints of groups twice as long; those past the end hold the last value, which occurs once."""
    return mix(prints * np.uint64(BASE) + np.roll(prints, -distance))


class Matches:
    """How far the words after and before two equal places agree.

    Sums are taken over groups of four words, as sums over single words can't
    tell some texts of two words from each other.
    """

    def __init__(self, line: np.ndarray):
        steps = np.full((2, len(line) + 1), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(pair_up(pair_up(line, 1), 2) * up[:-1])])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the `length` groups from each place on are equal."""
        return (self.sums[a + length] - self.sums[a]) * self.down[a] == (self.sums[b + length] - self.sums[b]) * self.down[b]

    def reach(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal words before and from a and b on, where b > a; 0 from places that differ in their first four."""
        before = self._longest(a, lambda n: self.same(a - n, b - n, n))
        after = self._longest(len(self.sums) - 1 - b, lambda n: self.same(a, b, n))
        return before, np.where(after > 0, after + 3, 0)

    @staticmethod
    def _longest(most: np.ndarray, fits) -> np.ndarray:
        low, high = np.zeros(len(most), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = fits(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def distinct_runs(found: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period; rows are start, length, period."""
    found = found[np.lexsort(found.T[::-1])]
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]


def direct_runs(line: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Runs whose period is below the first scale."""
    for period in range(1, min(FIRST_SCALE, len(line))):
        same = np.zeros(len(line) - period + 2, bool)
        np.equal(line[period:], line[:-period], out=same[1:-1])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        long = length >= max(least, 2 * period)
        yield np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1)


def anchor_pairs(groups: np.ndarray, repetitive: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal window minima whose distance is at least `period` and below twice that."""
    order = np.where(repetitive, NEVER, groups)
    least = order
    widths = [1 << k for k in range((period // 2).bit_length() - 1)]
    for width in widths:
        least = np.minimum(least, np.roll(least, -width))
    for width in widths:
        least = np.maximum(least, np.roll(least, width))
    anchors = np.flatnonzero((order == least) & ~repetitive)
    anchors = anchors[np.argsort(groups[anchors], kind="stable")]
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Groups that don't repeat themselves are at least a quarter of their length apart, so this ends after a few steps.
    for step in range(1, len(anchors)):
        a, b = anchors[:-step], anchors[step:]
        near = (groups[a] == groups[b]) & (b - a < 2 * period)
        if not near.any():
            break
        far = near & (b - a >= period)
        first.append(a[far])
        second.append(b[far])
    return np.concatenate(first), np.concatenate(second)


def meeting_pairs(known: np.ndarray, matches: Matches, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Places a longer period apart where one run of a small period passes into another of the same period."""
    long = known[(known[:, 1] >= period) & (known[:, 2] <= period // 4)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    meet = np.flatnonzero((long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 0] + long[:-1, 1]))
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in meet:
        (a, _, small), (b, length, _) = long[k], long[k + 1]
        shift = np.arange(small)
        phase = shift[matches.same(a + shift, np.full(small, b), np.full(small, small))]
        starts = np.concatenate([np.arange(a + x, b, small) for x in phase[:1]] or [shift[:0]])
        starts = starts[(b - starts >= period) & (b - starts < 2 * period) & (b - starts <= length)]
        ends = b + shift[matches.same(b + shift, np.full(small, a), np.full(small, small))]
        ends = ends[(ends - a >= period) & (ends - a < 2 * period)]
        first += [starts, np.full(len(ends), a)]
        second += [np.full(len(starts), b), ends]
    return np.concatenate(first), np.concatenate(second)


def find_runs(words: Words, least: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, as (start, length, period) with word numbers over all texts, and the text of each."""
    texts = len(words.bounds) - 1
    # A value of its own after each text keeps runs inside it.
    whole = np.insert(words.prints, words.bounds[1:], mix(np.arange(texts, dtype=np.uint64) + np.uint64(BASE)))
    found = distinct_runs(np.concatenate([np.zeros((0, 3), np.int64), *direct_runs(whole, least)]))
    place, sizes, groups, length, matches = np.arange(len(whole)), np.diff(words.bounds) + 1, whole, 1, None
    period = FIRST_SCALE
    while (long := sizes > 2 * period).any():
        held = np.repeat(long, sizes)
        place, sizes, groups = place[held], sizes[long], groups[held]
        while length < period // 2:
            groups, length = pair_up(groups, length), 2 * length
        matches = matches or Matches(whole)
        known = found[np.isin(found[:, 0], place, assume_unique=False)] if len(found) else found
        inner = known[(known[:, 2] <= length // 2) & (known[:, 1] >= length)]
        start = np.searchsorted(place, inner[:, 0])
        a, b = anchor_pairs(groups, cover(len(place), start, start + inner[:, 1] - length + 1), period)
        c, d = meeting_pairs(known, matches, period)
        a, b = np.concatenate([place[a], c]), np.concatenate([place[b], d])
        before, after = matches.reach(a, b)
        new = np.stack([a - before, b - a + before + after, b - a], axis=1)
        found = distinct_runs(np.concatenate([found, new[(after > 0) & (before + after >= b - a)]]))
        period *= 2
    text = np.searchsorted(words.bounds[1:] + np.arange(1, texts + 1), found[:, 0], side="right")
    return found - np.stack([text, 0 * text, 0 * text], axis=1), text


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Per text, the kept words joined by one space."""
    at, text = np.flatnonzero(kept), words.text_of()[kept]
    last = np.append(text[1:] != text[:-1], True)[: len(at)]
    spaced = np.append(words.data, np.uint8(32))
    spaced[words.end[at[~last]]] = 32
    ends = words.end[at] + ~last
    sizes = np.bincount(text, ends - words.start[at], len(words.bounds) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(spaced[cover(len(spaced), words.start[at], ends)]))


def collapse_periodic_runs(docs: DataFrame, least: int = LEAST_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of each text and keep only its first period.

    A run is a stretch of at least `least` words and two periods in which
    words a period apart are equal, as long as possible; its period is the
    smallest that fits. Returns one row per input row: id, n_words, runs
    (start, length and period in words, by start and then period) and
    collapsed (the words that no run repeats, joined by one space). Runs may
    overlap. Null and empty texts have no words and no runs. Rows that repeat
    an id are judged one by one. Other columns are ignored. Nothing is
    shuffled, and a text of any length takes time in proportion to it, times
    the number of scales.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                words = find_words(chunk["text"], ANY_WORD)
                found, text = find_runs(words, least)
                repeats = cover(len(words.prints), found[:, 0] + found[:, 2], found[:, 0] + found[:, 1])
                bounds = np.searchsorted(text, np.arange(chunk.num_rows + 1)).astype(np.int32)
                columns = [pa.array(found[:, 0] - words.bounds[text]), pa.array(found[:, 1]), pa.array(found[:, 2])]
                runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(RUN)))
                yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(np.diff(words.bounds)), runs, joined_words(words, ~repeats)], ["id", "n_words", "runs", "collapsed"])

    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    found = docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(collapse, RESULT)
    return found.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)
