"""Positional index: exact matches against a direct scan, and proximity matches by hand."""

from __future__ import annotations

import random
import re

from cumulus.llm.decontamination import find_benchmark_passages, positional_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FOLD = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def split(text):
    return WORD.findall((text or "").translate(FOLD))


def brute_force(docs, items, size):
    found = {}
    for doc, text in docs:
        words = split(text)
        hit, names = set(), set()
        for item, passage in items:
            wanted = split(passage)
            for k in range(max(1, len(wanted) - size + 1) if wanted else 0):
                window = wanted[k : k + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        found[doc] = (len(words), len(hit), sorted(names))
    return found


def search(spark, docs, items, **options):
    index = positional_index(spark.createDataFrame(docs, "doc_id bigint, text string, matches string").repartition(3))
    return find_benchmark_passages(index, spark.createDataFrame(items, "item_id bigint, text string"), **options).collect()


def test_exact_matches_equal_a_direct_scan(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "a", "of", "É", "é", "x1", "rare", "b", "c"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 1, 3, 30, 200]))) for k in range(60)] + [(100, None), (101, ""), (102, " ... "), (7000000000, text(3000))]
    items = [(k, text(rng.choice([1, 2, 4, 9]))) for k in range(12)] + [(50, None), (51, ""), (52, "--")]
    got = search(spark, [(*x, "clash") for x in docs], items, window=4)
    assert {x.id: (x.n_words, x.n_hit, x["items"]) for x in got} == brute_force(docs, items, 4)


def test_parts_of_a_benchmark_find_what_the_whole_finds(spark, monkeypatch):
    docs = [(1, "a b c d e", None), (2, "c d e f", None), (3, "f a b c", None)]
    items = [(k, x) for k, x in enumerate(["a b c", "c d e", "d e f", "b c d e", "x y z"])]
    found = lambda: sorted((x.id, x.n_hit, x["items"], x.near_items) for x in search(spark, docs, items, window=3))
    whole = found()
    monkeypatch.setattr("cumulus.llm.decontamination.BENCHMARK_PART_BYTES", 9)
    assert found() == whole and whole[0][1:3] == (5, ["0", "1", "3"])


def test_phrase_does_not_cross_documents_and_repeats_count_once(spark):
    docs = [(1, "one two", None), (2, "three four", None), (3, "ONE two three four", None), (3, "ONE two three four", None), (None, "one two three four", None)]
    got = search(spark, docs, [(9, "one two three four"), (9, "one two three four")], window=4)
    assert sorted((x.id or 0, x.n_hit, x["items"]) for x in got) == [(0, 4, ["9"]), (1, 0, []), (2, 0, []), (3, 4, ["9"]), (3, 4, ["9"])]


def test_proximity_match_takes_any_order_within_reach(spark):
    docs = [(1, "gamma x x alpha y beta", None), (2, "gamma " + "x " * 30 + "alpha beta", None), (3, "alpha beta", None)]
    got = {x.id: (x["items"], x.near_items) for x in search(spark, docs, [(4, "alpha beta gamma")], window=3, slop=6)}
    assert got == {1: ([], ["4"]), 2: ([], []), 3: ([], [])}


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a b")]) == []
    assert [x.n_hit for x in search(spark, [(1, "a b", None)], [])] == [0]
