"""Shingle groups and repeated passages against a direct comparison of all rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cumulus.operators.components import connected_components
from cumulus.llm.jaccard_join import jaccard_groups, spanning_links
from cumulus.llm.substring_dedup import estimated_repeated, remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
FOLD = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
SCHEMA = "doc_id bigint, text string, shingles string, block string"


def rows_of_all_kinds(seed):
    """Copies, near copies around the threshold, shared passages, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "É"]) if rng.random() < 0.3 else f"w{rng.randint(0, 5000)}"
    base = [[word() for _ in range(rng.choice([3, 5, 20, 60, 200]))] for _ in range(25)]
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(260):
        own = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
            own[rng.randrange(len(own))] = word()
        if rng.random() < 0.2:
            own[len(own) // 2 : len(own) // 2] = passage[rng.randint(0, 20) :]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    texts += ["", " \n", "One", "one", "a b c d e", "A B C D E", "x " * 4000]
    rows = [(k * 3, x, "clash", "clash") for k, x in enumerate(texts)] + [(5_000, None, None, None)]
    rng.shuffle(rows)
    return rows


def test_groups_equal_all_pairs(spark):
    rows = rows_of_all_kinds(1)
    sets = {}
    for doc, text, _, _ in rows:
        words = WORD.findall((text or "").translate(FOLD))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {x: x for x in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == {x: (len(sets[x]), group[x]) for x in sets}


def test_search_across_groups_misses_no_pair_of_groups():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(80)]
    ids = np.arange(80)
    found = connected(ids, spanning_links(ids, sets, 60, ids))
    expected = connected(ids, [(a, b) for a in ids for b in ids if a < b and 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))])
    assert found == expected and len(set(found)) > 1


def connected(ids, links):
    group = list(ids)
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_long_chain_is_one_component(spark):
    got = connected_components(spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (7, 7)], "a bigint, b bigint")).collect()
    assert {x.node: x.component for x in got} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_repeated_passages_equal_a_direct_scan(spark):
    rows = rows_of_all_kinds(2) + [(3, "twice", None, None), (None, rows_of_all_kinds(2)[0][1], None, None)]
    first = {}
    for doc, text, _, _ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            key, own = tuple(words[k : k + 13]), 1 << 62 if doc is None else doc
            first[key] = min(first.get(key, own), own)
    expected = []
    for doc, text, _, _ in rows:
        words = WORD.findall(text or "")
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < (1 << 62 if doc is None else doc) for j in range(k, k + 13)}
        expected.append((doc, len(words), len(gone), " ".join(x for k, x in enumerate(words) if k not in gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter((x.doc_id, x.n_words, x.n_removed, x.kept) for x in got) == Counter(expected)
    assert all(x.n_removed == sum(y.end - y.start for y in x.spans) for x in got)


def test_sketch_never_misses_a_repeat():
    cells = np.random.default_rng(1).integers(0, 1 << 32, 20_000).astype(np.uint32)
    marked = estimated_repeated(np.concatenate([cells, cells[:500]]))
    assert marked[:500].all() and marked[-500:].all() and marked.mean() < 0.1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_groups(empty).collect() == [] and remove_repeated_passages(empty).collect() == []
