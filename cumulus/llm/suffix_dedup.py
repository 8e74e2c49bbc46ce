"""Remove byte strings that occur earlier in the corpus, with suffix arrays.

All suffixes of a corpus don't fit one array, so the text is cut into shards
that can be sorted alone. Every string of the given length has a least k-gram,
and equal strings have the same one; neighbouring strings mostly share it and
form a context. Contexts whose k-gram occurs once in the corpus can hold no
repeat. The others go to the shard of their k-gram, where all equal strings
meet.

A shard's suffix array is built by induced sorting. Suffixes are classified
as smaller or larger than their successor; the leftmost smaller ones are
sorted first, by the ranks of ever longer runs of them, and they induce
the order of all others in two linear passes over the character buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import exchange
from cumulus.llm.jaccard_join import held_by_several
from cumulus.llm.text import cover, in_chunks, mix, runs, span_fingerprints, text_bytes

GRAM = 32
#: A shard is sorted in parts of about this much text.
PART_BYTES = 1 << 20
BYTE_VALUES = mix(np.arange(256).astype(np.uint64) + np.uint64(1))
PLACES = ("ids", "rows", "starts", "sizes", "grams", "prints")
CONTEXTS = f"shard int, block int, {' binary, '.join(PLACES)} binary, bytes binary"
CONTEXTS_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), *((x, pa.binary()) for x in (*PLACES, "bytes"))])
SPANS_ARROW = pa.schema([("asked", pa.int32()), *((x, pa.binary()) for x in ("rows", "starts", "ends"))])
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(SPAN)), ("kept", pa.binary())])
RESULT_DDL = "id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Suffix array from the leftmost smaller suffixes in the given order."""
    letters = int(text.max()) + 1
    heads: list[list[np.ndarray]] = [[] for _ in range(letters)]
    tails: list[list[np.ndarray]] = [[] for _ in range(letters)]

    def spread(now: np.ndarray, kind: np.ndarray, piles: list[list[np.ndarray]]) -> None:
        """Put the predecessors of one kind onto the piles of their letters, in the order of `now`."""
        before = now[now > 0] - 1
        before = before[kind[before]]
        if not len(before):
            return
        found = text[before]
        order = found.argsort(kind="stable")
        before, found = before[order], found[order]
        cuts = [0, *((found[1:] != found[:-1]).nonzero()[0] + 1).tolist(), len(before)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            piles[found[low]].append(before[low:high])

    def visit(letter: int, kind: np.ndarray, piles: list[list[np.ndarray]]) -> None:
        """Spread a whole pile at once, then what it has put onto itself: one step for each letter of the longest run."""
        waves = piles[letter] = [np.concatenate([seeds[:0], *piles[letter]])]
        for now in waves:
            spread(now, kind, piles)

    seed_letters, larger = text[seeds], ~smaller
    order = seed_letters.argsort(kind="stable")
    edges = np.searchsorted(seed_letters[order], np.arange(letters + 1))
    for letter in range(letters):
        # The larger suffixes of a bucket come before its seeds.
        visit(letter, larger, heads)
        spread(seeds[order[edges[letter] : edges[letter + 1]]], larger, heads)
    for letter in reversed(range(letters)):
        # The smaller suffixes of a bucket are found from its end, before the larger ones are visited.
        visit(letter, smaller, tails)
        spread(np.concatenate(heads[letter])[::-1], smaller, tails)
    return np.concatenate([[len(text) - 1], *(x for letter in range(letters) for x in [*heads[letter], *[y[::-1] for y in reversed(tails[letter])]])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in lexicographic order. The last value must be the only least one."""
    rises = np.sign(np.diff(text.astype(np.int64)))
    following = np.where(rises != 0, np.arange(len(rises)), len(rises) - 1)
    following = np.minimum.accumulate(following[::-1])[::-1]
    smaller = np.append(rises[following] > 0, True)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) < 2:
        return _induce(text, smaller, seeds)
    # Induced sorting of unsorted seeds orders the substrings between neighbouring seeds.
    rough = _induce(text, smaller, seeds)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    ordered = rough[is_seed[rough]]
    size = np.append(np.diff(seeds) + 1, 1)
    number = np.searchsorted(seeds, ordered)
    prints = span_fingerprints(mix(text.astype(np.uint64) + np.uint64(1)), seeds, np.minimum(seeds + size, len(text)))[number]
    names = np.zeros(len(seeds), np.int64)
    names[number] = np.cumsum(np.append(0, prints[1:] != prints[:-1]))
    reach = 1
    while names.max() < len(seeds) - 1:
        # Double the stretch of substrings that a rank takes into account.
        after = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))[: len(names)]
        pair = names * (len(names) + 1) + after
        names = np.unique(pair, return_inverse=True)[1]
        reach *= 2
    return _induce(text, smaller, seeds[np.argsort(names)])


def repeated_earlier(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Mask of the usable places whose `length` values also stand at an earlier usable place.

    Equal strings are neighbours in the suffix array. Fingerprints of `length`
    values tell which neighbours are equal, and chains of them are the classes.
    """
    array = suffix_array(text)
    previous = np.full(len(text), -1)
    previous[array[1:]] = array[:-1]
    at = np.flatnonzero(usable & (previous >= 0) & usable[previous])
    whole = np.zeros(len(text), np.uint64)
    places = np.flatnonzero(usable)
    whole[places] = span_fingerprints(mix(text.astype(np.uint64) + np.uint64(1)), places, places + length)
    joined = np.zeros(len(text), bool)
    joined[at] = whole[at] == whole[previous[at]]
    first = np.flatnonzero(~joined[array])
    earliest = np.repeat(np.minimum.reduceat(array, first), np.diff(np.append(first, len(array))))
    found = np.zeros(len(text), bool)
    found[array] = array > earliest
    return found & usable


def repeats_among(data: np.ndarray, source: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the contexts data[source : source + sizes] covered by strings that also start earlier in them.

    Returns each stretch's context, and its start and end there.
    """
    target = np.cumsum(sizes + 1) - sizes - 1
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = np.ones(int(target[-1] + sizes[-1]) + 2, np.uint16)
    text[np.repeat(target, sizes) + steps] = data[np.repeat(source, sizes) + steps].astype(np.uint16) + 2
    text[-1] = 0
    usable = cover(len(text), target, target + sizes - length + 1)
    low, high = runs(repeated_earlier(text, usable, length))
    context = np.searchsorted(target, low, side="right") - 1
    return context, low - target[context], high - target[context] + length - 1


def least_grams(data: np.ndarray, offsets: np.ndarray, length: int, count: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Starts of all strings of `length` bytes inside one text, the least k-gram of each, and whether it
    stands at two places of the string and the next one with the same least k-gram (only with count)."""
    gram = min(GRAM, length)
    starts = np.arange(max(0, len(data) - gram + 1))
    prints = span_fingerprints(BYTE_VALUES[data], starts, starts + gram)
    level = prints, np.zeros(len(starts), bool)

    def joined(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], step: int) -> tuple[np.ndarray, np.ndarray]:
        """Least of two neighbouring stretches, the second `step` places on."""
        size = max(0, min(len(left[0]), len(right[0]) - step))
        (a, twice_a), (b, twice_b) = (x[:size] for x in left), (x[step : step + size] for x in right)
        return np.minimum(a, b), (a == b) | np.where(a < b, twice_a, twice_b) if count else twice_a

    # Stretches of 1, 2, 4, ... k-grams make up the wanted number without overlap.
    wanted, width, done, found = length - gram + 1, 1, 0, None
    while width <= wanted:
        if wanted & width:
            found = level if found is None else joined(found, level, done)
            done += width
        level, width = joined(level, level, width), 2 * width
    starts = np.flatnonzero(cover(len(data), offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)))
    least = found[0][starts]
    if not count:
        return starts, least, None
    twice = found[1][starts]
    # The next string lacks the first k-gram of this one. If that was the least, an equal one has come in at the end.
    twice[:-1] |= (prints[starts[:-1]] == least[:-1]) & (least[1:] == least[:-1]) & (starts[1:] == starts[:-1] + 1)
    return starts, least, twice


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or in the same document
    before. Returns one row per input row: id, n_bytes, n_removed, spans
    (maximal removed runs, end exclusive) and kept (the remaining UTF-8 bytes,
    which may begin or end inside a character). Matches never cross documents
    and are judged on the input texts. Null texts are empty; shorter texts lose
    nothing. Rows that repeat an id are compared in the order of their texts.
    Rows with a null id come last. Other columns are ignored.
    """
    count = exchange.parts(docs.sparkSession)
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(exchange.LAST_ID))
    blocks = docs.select(key.alias("id"), F.col(text_column).alias("text")).withColumn("block", exchange.block_of(F.col("id"), count)).groupBy("block")

    def contexts(table: pa.Table, count: bool = False):
        """For each chunk: bytes, offsets, ids; and row, start, end, least k-gram and fingerprint of
        its contexts, and with count whether the k-gram stands at two places of the context.

        The order of rows is the same each time, so a row's number identifies it.
        """
        for chunk in in_chunks(table.sort_by([("id", "ascending"), ("text", "ascending")])):
            data, offsets = text_bytes(chunk["text"])
            starts, least, twice = least_grams(data, offsets, length, count)
            row = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - length + 1))
            new = np.append(True, (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1) | (row[1:] != row[:-1]))[: len(starts)]
            first = np.flatnonzero(new)
            begin, end = starts[first], starts[np.append(first[1:], len(starts))[: len(first)] - 1] + length
            yield data, offsets, chunk["id"].to_numpy(), row[first], begin, end, least[first], span_fingerprints(BYTE_VALUES[data], begin, end), np.logical_or.reduceat(twice, first) if count and len(first) else twice

    def post_grams(table: pa.Table) -> pa.Table:
        held = [np.zeros(0, np.uint64)]
        for chunk in in_chunks(table):
            least = least_grams(*text_bytes(chunk["text"]), length, count=False)[1]
            held.append(least[np.append(True, least[1:] != least[:-1])[: len(least)]])
        found = np.unique(np.concatenate(held))
        return exchange.rows(list(exchange.post(table["block"][0].as_py(), found, count, kind=np.uint32)), exchange.POSTS_ARROW)

    def seen_before(prints: np.ndarray, seen: set) -> np.ndarray:
        """Contexts that an earlier one of the block equals: all their strings are repeats."""
        again = np.zeros(len(prints), bool)
        for k, x in enumerate(prints.tolist()):
            again[k] = x in seen
            seen.add(x)
        return again

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.rows([], CONTEXTS_ARROW)
        elsewhere, seen, parts, done = exchange.answers_of(answers, np.uint32), set(), list(contexts(table, count=True)), 0
        distinct, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[6] for x in parts)]), return_counts=True)
        here, out = distinct[times > 1], {}
        for data, offsets, ids, row, begin, end, least, prints, inside in parts:
            wanted = (exchange.among(least.astype(np.uint32), elsewhere) | exchange.among(least, here) | inside) & ~seen_before(prints, seen)
            raw, gram, whole = data.tobytes(), least.view(np.int64), prints.view(np.int64)
            for k, shard in zip(np.flatnonzero(wanted).tolist(), (least[wanted] % np.uint64(count)).tolist(), strict=True):
                own = out.setdefault(shard, ([], [], [], [], [], [], []))
                for held, x in zip(own, (ids[row[k]], done + row[k], begin[k] - offsets[row[k]], end[k] - begin[k], gram[k], whole[k], raw[begin[k] : end[k]]), strict=True):
                    held.append(x)
            done += len(ids)
        block = table["block"][0].as_py()
        return exchange.rows([{"shard": shard, "block": block, "bytes": b"".join(x[-1]), **{n: np.array(y, np.int64).tobytes() for n, y in zip(PLACES, x, strict=False)}} for shard, x in out.items()], CONTEXTS_ARROW)

    def judge(table: pa.Table) -> pa.Table:
        ids, rows, starts, sizes, grams, prints = (np.concatenate(exchange.unpack(table[x], np.int64)) for x in PLACES)
        data = np.concatenate(exchange.unpack(table["bytes"], np.uint8))
        block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["ids"].to_pylist()])
        # In the order of documents, the earliest place in the shard's text is the earliest in the corpus.
        order = np.lexsort((starts, rows, ids))
        source = (np.cumsum(sizes) - sizes)[order]
        rows, starts, sizes, block, grams = rows[order], starts[order], sizes[order], block[order], grams[order]
        # A context that equals an earlier one holds nothing but repeats and needs no sorting.
        first = np.zeros(len(rows), bool)
        first[np.unique(prints[order], return_index=True)[1]] = True
        found = [tuple(x[~first] for x in (block, rows, starts, starts + sizes))]
        rows, starts, sizes, block, source, grams = (x[first] for x in (rows, starts, sizes, block, source, grams))
        # Equal strings share their least k-gram, so contexts with different ones can be sorted apart.
        kind = np.unique(grams, return_inverse=True)[1]
        held = np.bincount(kind, sizes).astype(np.int64)
        part = ((np.cumsum(held) - held) // PART_BYTES)[kind]
        for number in np.unique(part):
            own = np.flatnonzero(part == number)
            context, low, high = repeats_among(data, source[own], sizes[own], length)
            context = own[context]
            found.append((block[context], rows[context], starts[context] + low, starts[context] + high))
        asked, *spans = (np.concatenate(x) for x in zip(*found, strict=True))
        return exchange.rows([{"asked": int(x), **{name: y[asked == x].tobytes() for name, y in zip(("rows", "starts", "ends"), spans, strict=True)}} for x in np.unique(asked)], SPANS_ARROW)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.rows([], RESULT)
        owner, low, high = (np.concatenate([np.zeros(0, np.int64), *exchange.unpack(spans[x], np.int64)]) for x in ("rows", "starts", "ends"))
        order = np.argsort(owner, kind="stable")
        owner, low, high, seen, found, done = owner[order], low[order], high[order], set(), [], 0
        for data, offsets, ids, row, begin, end, _, prints, _ in contexts(table):
            again = seen_before(prints, seen)
            gone = cover(len(data), begin[again], end[again])
            edges = np.searchsorted(owner, np.arange(done, done + len(ids) + 1))
            for k, (doc, a, b) in enumerate(zip(ids.tolist(), edges[:-1], edges[1:], strict=True)):
                own = gone[offsets[k] : offsets[k + 1]] | cover(int(offsets[k + 1] - offsets[k]), low[a:b], high[a:b])
                found.append({"id": doc, "n_bytes": len(own), "n_removed": int(own.sum()), "spans": [{"start": int(x), "end": int(y)} for x, y in zip(*runs(own), strict=True)], "kept": data[offsets[k] : offsets[k + 1]][~own].tobytes()})
            done += len(ids)
        return exchange.rows(found, RESULT)

    answers = exchange.answer(blocks.applyInArrow(post_grams, exchange.POSTS), held_by_several, np.uint32)
    sent = blocks.cogroup(answers.groupBy("asked")).applyInArrow(send, CONTEXTS)
    spans = sent.groupBy("shard").applyInArrow(judge, "asked int, rows binary, starts binary, ends binary")
    result = blocks.cogroup(spans.groupBy("asked")).applyInArrow(cut, RESULT_DDL)
    return result.withColumn("id", F.nullif("id", F.lit(exchange.LAST_ID))).withColumnRenamed("id", id_column)
