"""Token ids of whole texts from a public tokenizer file.

A tokenizer first cuts a text into pieces, such as words, and then encodes each
on its own. Here the pieces of many texts are found at once in their Arrow
buffer, and only those not seen before are handed to the tokenizer. Texts with
characters outside the common ones below are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa

from cumulus.llm.text import ANY_WORD, per_text, span_fingerprints, text_bytes

#: How the two known kinds of tokenizer cut texts: one keeps white space, the other drops it and ignores case.
BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Known pieces are forgotten beyond this number, and longer ones are never kept.
MOST_PIECES = 1_000_000
LONGEST_PIECE = 64

INSIDE, LETTER, DIGIT, SIGN, SPACE, FOREIGN = range(6)


def byte_kinds() -> np.ndarray:
    """What kind of character each byte begins; INSIDE for bytes that only continue one."""
    kinds = np.full(256, FOREIGN, np.uint8)
    kinds[0x21:0x7F] = SIGN
    kinds[0x30:0x3A] = DIGIT
    kinds[0x41:0x5B] = kinds[0x61:0x7B] = LETTER
    kinds[[0x20, 0x0A]] = SPACE
    kinds[0x80:0xC0] = INSIDE
    # The Latin letters À to ʯ, then the blocks of ¡ and of dashes and quotes.
    kinds[0xC3:0xCB] = LETTER
    kinds[[0xC2, 0xE2]] = SIGN
    return kinds


KINDS = byte_kinds()
SIGNS = {0xC2: [x.encode()[1:] for x in "¡«»¿"], 0xE2: [x.encode()[1:] for x in "–—‘’“”…"]}
#: × and ÷ are no letters, and the lower case of İ is a letter with a mark of its own.
NO_LETTERS = [x.encode() for x in "×÷İ"]


def find_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = KINDS[data]
    at = np.flatnonzero(data >= 0xC2)
    lead, second, third = data[at], *(data[np.minimum(at + k, len(data) - 1)] for k in (1, 2))
    foreign = (lead == 0xCA) & (second >= 0xB0)
    for pair in NO_LETTERS:
        foreign |= (lead == pair[0]) & (second == pair[1])
    foreign |= (lead == 0xC2) & ~np.isin(second, [x[0] for x in SIGNS[0xC2]])
    foreign |= (lead == 0xE2) & ~((second == 0x80) & np.isin(third, [x[1] for x in SIGNS[0xE2]]))
    kinds[at[foreign]] = FOREIGN
    for _ in range(3):
        inside = np.flatnonzero(kinds == INSIDE)
        if not len(inside):
            break
        kinds[inside] = kinds[inside - 1]
    return kinds


def find_pieces(data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray, drop_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pieces; none crosses from one text into the next."""
    size = len(data)
    edge = np.ones(size + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[offsets] = True
    text_edge = np.zeros(size + 1, bool)
    text_edge[offsets] = True
    begins = edge.copy()
    run = np.flatnonzero(edge[:-1])
    run_end = np.append(run[1:], size)
    spaces = kinds[run] == SPACE
    if not drop_spaces:
        # The last of several spaces goes to what follows: a blank joins it, a line break stands alone.
        last = run_end[spaces & ~text_edge[run_end]] - 1
        begins[last] = True
        begins[last[data[last] == 0x20] + 1] = False
    # An apostrophe that stands alone takes a short ending with it, unless a blank before it was joined.
    mark = run[(data[run] == 0x27) & (run_end - run == 1) & ~text_edge[run_end]]
    if not drop_spaces:
        mark = mark[text_edge[mark] | (data[mark - 1] != 0x20)]
    first, second = data[mark + 1], data[np.minimum(mark + 2, size - 1)]
    if drop_spaces:
        first, second = first | 0x20, second | 0x20
    short = np.isin(first, list(b"stmd"))
    long = np.zeros(len(mark), bool)
    for a, b in (b"re", b"ve", b"ll"):
        long |= (first == a) & (second == b)
    long &= ~edge[np.minimum(mark + 2, size)]
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True
    begins[size] = True
    start = np.flatnonzero(begins)
    start, end = start[:-1], start[1:]
    return (start[kept], end[kept]) if drop_spaces and len(kept := np.flatnonzero(kinds[start] != SPACE)) < len(start) else (start, end)


class Encoder:
    """Encodes texts to unsigned 32-bit ids, each text followed by an end id."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        cut = rules["pre_tokenizer"]
        words = [x.get("pattern", {}).get("Regex") for x in cut.get("pretokenizers", [])]
        self.drops_spaces = words[:1] == [WORD_PATTERN]
        self.cuts = self.drops_spaces or (not rules["normalizer"] and BYTE_LEVEL.items() <= cut.items())
        self.special = [x["content"].encode() for x in rules["added_tokens"]]
        self.end = np.array([end_id], np.uint32)
        self.forget()

    def forget(self) -> None:
        """Empty the store of known pieces: their sorted fingerprints, and where the ids of each lie."""
        self.prints, self.place, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, raw: bytes, prints: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode pieces that are not known yet."""
        prints, one_each = np.unique(prints, return_index=True)
        found = self.encode_whole([raw[a:b].decode() for a, b in zip(start[one_each].tolist(), end[one_each].tolist(), strict=True)])
        count = np.fromiter(map(len, found), np.int64, len(found))
        place = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.prints, prints)
        self.prints, self.place, self.count = (np.insert(old, at, new) for old, new in ((self.prints, prints), (self.place, place), (self.count, count)))
        self.ids = np.concatenate([self.ids, np.fromiter((y for x in found for y in x), np.uint32, int(count.sum()))])

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece lie, their number, and whether the piece is known."""
        if not len(self.prints):
            return np.zeros(len(prints), np.int64), np.zeros(len(prints), np.int64), np.zeros(len(prints), bool)
        # In ascending order, one search finds the store's next entries still in the processor's cache.
        order = np.argsort(prints)
        at = np.empty(len(prints), np.int64)
        at[order] = np.minimum(np.searchsorted(self.prints, prints[order]), len(self.prints) - 1)
        return self.place[at], self.count[at], self.prints[at] == prints

    def encode_column(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin; a null text is empty."""
        data, offsets = text_bytes(texts)
        count, raw = len(offsets) - 1, data.tobytes()
        kinds = find_kinds(data)
        whole = (per_text(kinds == FOREIGN, offsets) > 0) | np.full(count, not self.cuts)
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                whole[np.searchsorted(offsets, at, side="right") - 1] = True
                at = raw.find(token, at + 1)
        start, end = find_pieces(data, kinds, offsets, self.drops_spaces)
        text = np.searchsorted(offsets, start, side="right") - 1
        whole[text[end - start > LONGEST_PIECE]] = True
        if whole.any():
            cut = ~whole[text]
            start, end, text = start[cut], end[cut], text[cut]

        prints = span_fingerprints(ANY_WORD.value[data], start, end)
        if len(self.prints) > MOST_PIECES:
            self.forget()
        lies, holds, known = self.find(prints)
        if not known.all():
            self.learn(raw, prints[~known], start[~known], end[~known])
            lies[~known], holds[~known], _ = self.find(prints[~known])

        # Entries to write in order: the pieces of a text or all of it, then its end.
        numbers = np.flatnonzero(whole)
        others = self.encode_whole([raw[offsets[k] : offsets[k + 1]].decode() for k in numbers])
        other_count = np.fromiter(map(len, others), np.int64, len(others))
        other_ids = np.fromiter((y for x in others for y in x), np.uint32, int(other_count.sum()))
        source = np.concatenate([self.ids, other_ids, self.end])
        pieces = np.bincount(text, minlength=count) + whole
        first = np.cumsum(pieces + 1) - pieces - 1
        place, size = np.full(len(text) + len(numbers) + count, len(source) - 1), np.ones(len(text) + len(numbers) + count, np.int64)
        own = np.arange(len(text)) - (np.cumsum(pieces - whole) - (pieces - whole))[text] + first[text]
        place[own], size[own] = lies, holds
        place[first[numbers]], size[first[numbers]] = len(self.ids) + np.cumsum(other_count) - other_count, other_count
        ends = np.cumsum(size)
        ids = source[np.repeat(place - (ends - size), size) + np.arange(ends[-1] if count else 0)]
        return ids, np.concatenate([[0], ends[first + pieces]]) if count else np.zeros(1, np.int64)

    def encode(self, texts: list[str | None] | pa.Array | pa.ChunkedArray) -> list[bytes]:
        """Ids of each text as little-endian bytes; a null text is empty."""
        ids, offsets = self.encode_column(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        raw = ids.astype("<u4").tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


@cache
def encoder(path: str, end_id: int) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path, end_id)
