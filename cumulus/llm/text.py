"""Words, windows and fingerprints of whole texts, for a batch of texts at once.

All positions are byte offsets into the UTF-8 text, so a batch is read
straight from its Arrow buffers. A fingerprint is a 64-bit polynomial over
the bytes (or over the word fingerprints), followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACES = frozenset([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value of each byte in fingerprints."""

    member: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, members, fold_case: bool) -> Alphabet:
        codes = np.arange(256)
        if fold_case:
            codes[ord("A") : ord("Z") + 1] += 32
        return cls(np.isin(np.arange(256), list(members)), mix(codes.astype(np.uint64) + np.uint64(1)))


NOT_SPACE = set(range(256)) - SPACES
ANY_WORD = Alphabet.of(NOT_SPACE, fold_case=False)
ANY_WORD_FOLDED = Alphabet.of(NOT_SPACE, fold_case=True)
ALPHANUMERIC_FOLDED = Alphabet.of([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)], fold_case=True)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), CHUNK_BYTES + 1)
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def span_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of values[start:end] for each pair; equal spans have equal ones."""
    up, down = _Powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts, one after the other.

    data holds the bytes of all texts; word i spans data[start[i]:end[i]].
    Text t has the words bounds[t]:bounds[t + 1] and the bytes
    offsets[t]:offsets[t + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    prints: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each run of `size` words inside one text."""
        first = np.arange(max(0, len(self.prints) - size + 1))
        first = first[self.bounds[1:][self.text_of()[: len(first)]] - first >= size]
        return first, span_fingerprints(self.prints, first, first + size)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def find_words(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = alphabet.member[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    prints = span_fingerprints(alphabet.value[data], start, end)
    return Words(data, offsets, prints, start, end, np.searchsorted(start, offsets))


def in_chunks(batch: pa.RecordBatch | pa.Table, column: str = "text") -> Iterator[pa.RecordBatch | pa.Table]:
    """Slices of whole rows with about CHUNK_BYTES of text each; a longer text is a slice of its own."""
    _, offsets = text_bytes(batch[column])
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each text are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def cover(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions below `length` that lie in any of the spans."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
