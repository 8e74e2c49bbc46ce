"""Link documents whose word shingles overlap, and name their connected groups.

The search is a T-occurrence problem: a document similar to a query holds at
least T of the query's shingles, so it appears in at least T of their inverted
lists. DivideSkip merges the short lists only and probes the few long ones,
which belong to common phrases, by binary search.

Three steps keep the work in proportion to the corpus:

1. A document can have a partner only if enough of its shingles occur in other
   documents. Counting that sets aside nearly all documents.
2. The rest are searched inside their block, and only the head of each group
   found there travels on to meet the heads of other blocks. A group of any
   size thus ends as a star of links, never as all its pairs.
3. What remains are links between groups. Only documents that other groups
   cover to the required share can have one. Each shingle belongs to the
   smallest group that holds it, and documents meet at the groups that own
   their prefix shingles. Near copies of one text thus meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import exchange
from cumulus.operators.components import connected_components
from cumulus.llm.text import ANY_WORD_FOLDED, Words, find_words, in_chunks, span_fingerprints
from cumulus.sources.tables import checkpointed

LONG_LIST_WEIGHT = 0.02
SETS = "id bigint, n_shingles bigint, heads array<bigint>, shingles binary, block int"
SETS_ARROW = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("heads", pa.list_(pa.int64())), ("shingles", pa.binary()), ("block", pa.int32())])
ALONE = -(1 << 63)
LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer words is one shingle, one without words has none."""
    first, prints = words.windows(size)
    edges = np.searchsorted(first, words.bounds)
    for text, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if low < high:
            yield np.unique(prints[low:high])
        else:
            span = words.bounds[text : text + 2]
            yield span_fingerprints(words.prints, span[:1], span[1:]) if span[0] < span[1] else np.zeros(0, np.uint64)


class InvertedLists:
    """For each shingle, the documents that hold it, in ascending order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        prints = np.concatenate(sets)
        order = np.argsort(prints, kind="stable")
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        prints = prints[order]
        self.starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
        self.terms = prints[self.starts]

    def similar(self, query: np.ndarray, percent: int, allowed: np.ndarray) -> np.ndarray:
        """Allowed documents whose Jaccard similarity to the query reaches percent."""
        needed = -(-percent * len(query) // 100)
        at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        at = at[self.terms[at] == query]
        if len(at) < needed:
            return np.zeros(0, np.int64)
        starts = self.starts[at]
        lengths = np.where(at + 1 < len(self.starts), self.starts[np.minimum(at + 1, len(self.starts) - 1)], len(self.holders)) - starts
        order = np.argsort(lengths)
        long_lists = int(min(needed - 1, needed / (LONG_LIST_WEIGHT * np.log2(lengths.max() + 1) * 100 + 1)))
        short, long = order[: len(order) - long_lists], order[len(order) - long_lists :]
        total = lengths[short].sum()
        steps = np.arange(total) - np.repeat(np.cumsum(lengths[short]) - lengths[short], lengths[short])
        merged = np.bincount(self.holders[np.repeat(starts[short], lengths[short]) + steps], minlength=len(self.sizes))
        found = np.flatnonzero((merged >= needed - long_lists) & allowed)
        counts = merged[found]
        for k in long:
            counts = counts + exchange.among(found.astype(np.int32), self.holders[starts[k] : starts[k] + lengths[k]])
        return found[(100 + percent) * counts >= percent * (len(query) + self.sizes[found])]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (places in `ids`) that connect what belongs together among these documents.

    Without groups, a document that an earlier search has linked isn't searched
    itself; links between such documents may be missing. With groups, every
    document outside the largest group is searched against all documents of
    other groups, and groups merge as links are found: no two groups that any
    link joins stay apart.
    """
    if len(sets) < 2:
        return []
    index, found = InvertedLists(sets), []
    member = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1]
    largest = None if groups is None else member == np.bincount(member).argmax()
    for k in np.argsort(ids, kind="stable").tolist():
        if member[k] != k if groups is None else largest[k]:
            continue
        near = index.similar(sets[k], percent, member != member[k])
        if groups is not None:
            _, one_each = np.unique(member[near], return_index=True)
            member[np.isin(member, member[near])] = member[k]
            near = near[one_each]
        member[near] = member[k]
        found += [(int(x), k) for x in near]
    return found


def search_table(table: pa.Table, percent: int, groups: np.ndarray | None = None) -> pa.Table:
    """Links between the documents of a table with id and shingles."""
    ids = table["id"].to_numpy()
    found = np.array(spanning_links(ids, exchange.unpack(table["shingles"]), percent, groups), np.int64).reshape(-1, 2)
    return pa.Table.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], schema=LINKS_ARROW)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of shingles of each document and the smallest id it is linked with, directly or not.

    Two documents link when their sets of `words`-word shingles (letters A-Z
    folded) have a Jaccard similarity of at least `percent`. A document of
    fewer words is one shingle. Null, empty and blank texts have none and link
    with nothing. Returns one row per input row: id, n_shingles, component_id.
    Rows that repeat an id are one document in the links. Rows with a null id
    count as one document after all others. Other columns are ignored.
    """
    count = exchange.parts(docs.sparkSession)
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(exchange.LAST_ID))
    blocks = docs.select(key.alias("id"), F.col(text_column).alias("text")).withColumn("block", exchange.block_of(F.col("id"), count)).groupBy("block")

    def sets_of(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in in_chunks(table):
            yield from zip(chunk["id"].to_pylist(), shingle_sets(find_words(chunk["text"], ANY_WORD_FOLDED), words), strict=True)

    def post_shingles(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for _, x in sets_of(table))]))
        return exchange.rows(list(exchange.post(table["block"][0].as_py(), found, count, kind=np.uint32)), exchange.POSTS_ARROW)

    def profile(table: pa.Table, answers: pa.Table) -> pa.Table:
        elsewhere, held = exchange.answers_of(answers, np.uint32), list(sets_of(table))
        here = held_twice([x for _, x in held])

        def may_link(own: np.ndarray) -> bool:
            shared = exchange.among(own.astype(np.uint32), elsewhere) | exchange.among(own, here)
            return len(own) > 0 and 100 * int(shared.sum()) >= percent * len(own)

        open_ends = [k for k, (_, own) in enumerate(held) if may_link(own)]
        heads: dict[int, list[int]] = {k: [] for k in open_ends}
        for a, b in spanning_links(np.array([held[k][0] for k in open_ends]), [held[k][1] for k in open_ends], percent):
            heads[open_ends[a]].append(open_ends[b])
        found = []
        for k, (doc, own) in enumerate(held):
            # A copy of its head has the same partners, so the head alone goes on.
            goes_on = k in heads and not any(np.array_equal(own, held[x][1]) for x in heads[k])
            found.append({"id": doc, "n_shingles": len(own), "heads": [held[x][0] for x in heads.get(k, [])], "shingles": own.tobytes() if goes_on else None, "block": table["block"][0].as_py()})
        return exchange.rows(found, SETS_ARROW)

    answers = exchange.answer(blocks.applyInArrow(post_shingles, exchange.POSTS), held_by_several, np.uint32)
    sets = checkpointed(blocks.cogroup(answers.groupBy("asked")).applyInArrow(profile, SETS))

    groups = _link_groups(sets, percent, count)
    result = sets.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
    restored = [F.nullif(x, F.lit(exchange.LAST_ID)) for x in (F.col("id"), F.coalesce("component", "id"))]
    return result.select(restored[0].alias(id_column), "n_shingles", restored[1].alias("component_id"))


def held_twice(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles of more than one of the sets, in ascending order."""
    ordered = np.concatenate([np.zeros(0, np.uint64), *sets])
    ordered.sort()
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def held_by_several(prints: np.ndarray, _labels: np.ndarray | None) -> np.ndarray:
    """Entries that more than one block has posted."""
    ordered = np.sort(prints)
    return exchange.among(prints, ordered[1:][ordered[1:] == ordered[:-1]])


def owning_group(prints: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each entry (shingle, group): the smallest group with the shingle, or ALONE if there is no other."""
    _, smallest, largest, place = exchange.groups(prints, labels)
    return np.where(smallest == largest, ALONE, smallest)[place]


def _link_groups(sets: DataFrame, percent: int, count: int) -> DataFrame:
    """Component of each document that has a link."""

    def among_heads(table: pa.Table) -> pa.Table:
        return search_table(table, percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The least shingle fingerprint: similar sets mostly have it in common."""
        for batch in batches:
            least = [int(x[0] >> np.uint64(1)) for x in exchange.unpack(batch["shingles"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["shingles"], pa.array(least, pa.int64())], ["id", "shingles", "signature"])

    held = sets.where("shingles IS NOT NULL")
    signed = held.where("size(heads) = 0").select("id", "shingles").mapInArrow(sign, "id bigint, shingles binary, signature bigint")
    links = sets.select(F.col("id").alias("a"), F.explode("heads").alias("b")).union(signed.groupBy("signature").applyInArrow(among_heads, "a bigint, b bigint"))
    first = checkpointed(connected_components(links))

    blocks = held.select("id", "shingles", "block").groupBy("block")
    nothing = [F.lit(None).cast("binary").alias(x) for x in ("prints", "labels")]
    named = first.select(exchange.block_of(F.col("node"), count).alias("asked"), *nothing, "node", "component")

    def components_of(table: pa.Table, mail: pa.Table) -> list[int]:
        known = dict(zip(mail["node"].to_pylist(), mail["component"].to_pylist(), strict=True))
        return [known.get(x, x) for x in table["id"].to_pylist()]

    def post_groups(table: pa.Table, mail: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.rows([], exchange.POSTS_ARROW)
        sets = exchange.unpack(table["shingles"])
        prints, labels = np.concatenate(sets), np.repeat(components_of(table, mail), [len(x) for x in sets])
        order = np.lexsort((labels, prints))
        prints, labels = prints[order], labels[order]
        new = np.append(True, (prints[1:] != prints[:-1]) | (labels[1:] != labels[:-1]))
        return exchange.rows(list(exchange.post(table["block"][0].as_py(), prints[new], count, labels[new])), exchange.POSTS_ARROW)

    def route(table: pa.Table, mail: pa.Table) -> pa.Table:
        """Send a document to the groups that own its first shared shingles.

        Two linked documents share so many that one of these is common to both.
        """
        found = []
        answers = mail.filter(pc.is_valid(mail["prints"]))
        shared, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *exchange.unpack(answers["prints"])]), return_index=True)
        owners = np.concatenate([np.zeros(0, np.int64), *exchange.unpack(answers["labels"], np.int64)])[at]
        for doc, packed, component in zip(table["id"].to_pylist(), table["shingles"].to_pylist(), components_of(table, mail), strict=True):
            own = np.frombuffer(packed, np.uint64)
            common = own[exchange.among(own, shared)]
            spare = len(common) - -(-percent * len(own) // 100)
            if spare >= 0:
                meetings = np.unique(owners[np.searchsorted(shared, common[: spare + 1])])
                found += [{"meeting": x, "id": doc, "component": component, "shingles": packed} for x in meetings.tolist()]
        return pa.Table.from_pylist(found, schema=pa.schema([("meeting", pa.int64()), ("id", pa.int64()), ("component", pa.int64()), ("shingles", pa.binary())]))

    def across(table: pa.Table) -> pa.Table:
        return search_table(table, percent, table["component"].to_numpy())

    posts = blocks.cogroup(named.groupBy("asked")).applyInArrow(post_groups, exchange.POSTS)
    answers = exchange.answer_labels(posts, owning_group, ALONE).withColumns({"node": F.lit(None).cast("bigint"), "component": F.lit(None).cast("bigint")})
    routed = blocks.cogroup(named.union(answers).groupBy("asked")).applyInArrow(route, "meeting bigint, id bigint, component bigint, shingles binary")
    last = routed.groupBy("meeting").applyInArrow(across, "a bigint, b bigint")
    return connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(last))
