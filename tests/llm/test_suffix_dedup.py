"""Suffix arrays against plain sorting; removed strings against a direct scan."""

from __future__ import annotations

import cProfile
import random

import numpy as np
import pytest

from cumulus.llm.suffix_dedup import PART_BYTES, remove_repeated_strings, suffix_array

SCHEMA = "doc_id bigint, text string, spans string"


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint16)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


def test_sorting_takes_steps_by_letter_not_by_suffix():
    text = np.append(np.random.default_rng(3).integers(1, 60, 100_000), 0)
    profile = cProfile.Profile()
    profile.runcall(suffix_array, text)
    assert sum(x.callcount for x in profile.getstats()) < 50_000


def expected(rows, length):
    seen, found = set(), {}
    for doc, text, _ in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(data[k : k + length])
        found[doc] = (len(data), sum(gone), bytes(x for x, y in zip(data, gone, strict=True) if not y))
    return found


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 500])
def test_removed_strings_equal_a_direct_scan(spark, monkeypatch, part_bytes):
    monkeypatch.setattr("cumulus.llm.suffix_dedup.PART_BYTES", part_bytes)
    rng = random.Random(9)
    piece = lambda n: "".join(rng.choice("abcdé \n\0") for _ in range(n))
    shared = [piece(n) for n in (99, 100, 101, 150, 400)]
    rows = [(k, "".join(rng.choice([piece(rng.randint(0, 80)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 60) :]]) for _ in range(rng.randint(0, 8))), None) for k in range(150)]
    rows += [(500, None, None), (501, "", None), (502, "ab" * 3000, None), (503, rows[7][1], None), (504, rows[7][1], None), (None, rows[9][1], None)]
    rows += [(600 + k, "x" * k + piece(k) * (170 // k + 1) + "y", None) for k in range(1, 90, 4)]
    rng.shuffle(rows)
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, bytes(x.kept)) for x in got} == expected(rows, 100)
    assert all(x.n_removed == sum(y.end - y.start for y in x.spans) for x in got)


def test_lines_repeated_at_any_distance(spark):
    rng = random.Random(4)
    line = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n - 1)) + "\n"
    rows = [(k, line(k) * 4 + "end", None) for k in range(60, 111)] + [(200, line(69) * 4, None)]
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, bytes(x.kept)) for x in got} == expected(rows, 100)
    assert next(x.n_removed for x in got if x.doc_id == 200) == 3 * 69


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []
