"""Periodic runs against a direct search that tries every period at every place."""

from __future__ import annotations

import random
import re

from cumulus.llm.periodic_runs import collapse_periodic_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(12, 2 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Repeats of repeats over few words, cut at any place."""
    if not depth:
        return [rng.choice("ab" if rng.random() < 0.7 else "abcdefgh") for _ in range(rng.randint(1, 6))]
    line = []
    for _ in range(rng.randint(1, 3)):
        part = nested_repeats(rng, depth - 1)
        line += part * rng.choice([1, 1, 2, 3, 7, 20]) + part[: rng.randint(0, len(part))]
    return line


def test_runs_equal_a_direct_search(spark):
    rng = random.Random(3)
    lines = [nested_repeats(rng, rng.randint(0, 3))[:700] for _ in range(150)]
    fibonacci, thue_morse = ["a", "ab"], "a"
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    while len(thue_morse) < 4096:
        thue_morse += thue_morse.translate(str.maketrans("ab", "ba"))
    # Runs of one small period that meet make many runs of longer ones.
    meeting = "ab" * 50 + "a" + "ab" * 50 + "a"
    lines += [list(x) for x in (fibonacci[-1], thue_morse[:2500], meeting, "b" + meeting, meeting + "zz", "x" * 500)]
    lines += [[f"w{k % 260}" for k in range(1500)], ["É", "é"] * 8, ["A", "a"] * 5]
    texts = [rng.choice([" ", "\n", " \t"]).join(x) for x in lines] + [None, "", " \n"]
    rows = [(k // 2 if k < 20 else None if k == 20 else k, x, "clash", "clash") for k, x in enumerate(texts)]
    got = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string, id string").repartition(4)).collect()

    expected = []
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc, len(words), runs, " ".join(x for k, x in enumerate(words) if k not in repeated)))
    assert sorted(((x.doc_id, x.n_words, [tuple(y) for y in x.runs], x.collapsed) for x in got), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
