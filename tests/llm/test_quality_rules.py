"""Text counts against plain Python; learned rules on texts that they have not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm.quality_rules import COUNTS, first_rule, learn_from_labels, learn_rules, shortest_between, text_counts, with_features

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, n_words string, is_poor string"


def prose(rng: random.Random, size: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tu"]) for _ in range(rng.randint(1, 4))) for _ in range(size))


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    lines = [prose(rng, rng.choice([0, 1, 4, 9])) for _ in range(12)] + ["# É <b>*", "Ça 12 $%", " ", "A\tB\r"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))) for _ in range(200)] + [None, "", "\n\n", "a\na\n", "\na", "x " * 3000]
    got = text_counts(spark.createDataFrame([(k // 2, x, "clash", "clash") for k, x in enumerate(texts)], SCHEMA).repartition(3)).collect()

    def count(text: str) -> tuple:
        words, filled = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(5)}
        marks = [x for x in "".join(words) if x.isascii() and not x.isalnum()]
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated), len(filled), len(marks), len(re.findall("[A-Z]", text)), len(re.findall("[0-9]", text)))

    assert sorted((x.doc_id, *(x[y] for y in COUNTS)) for x in got) == sorted((k // 2, *count(x or "")) for k, x in enumerate(texts))


def test_rules_judge_unseen_texts(spark):
    rng = random.Random(6)

    def text(kind: int) -> str:
        words = prose(rng, rng.randint(20, 90)).split()
        if kind == 1:
            words = [f"{x}{rng.choice(['***', '$$$'])}" for x in words]
        if kind == 2:
            words = [x.upper() if rng.random() < 0.9 else x for x in words]
        return " ".join(words)

    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    docs = spark.createDataFrame([(k, text(x), "clash", "clash") for k, x in enumerate(kinds)], SCHEMA)
    labels = spark.createDataFrame([(k, None if k % 50 == 0 else int(x == 0)) for k, x in enumerate(kinds[:500])], "doc_id bigint, quality int")
    counts = text_counts(docs)
    rules = learn_from_labels(counts, labels, F.col("quality") == 0)
    assert 2 <= len(rules) <= 4
    judged = with_features(counts).select("doc_id", first_rule(rules).alias("rule")).where("doc_id >= 500").collect()
    assert np.mean([(x.rule is not None) == (kinds[x.doc_id] > 0) for x in judged]) > 0.98


def test_no_rules_without_both_kinds(spark):
    counts = text_counts(spark.createDataFrame([(1, "a b", "", ""), (2, None, "", "")], SCHEMA))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    for table in (labels, labels.limit(0)):
        rules = learn_from_labels(counts, table, F.col("quality") == 0)
        assert rules == [] and with_features(counts).select(first_rule(rules)).distinct().collect() == [(None,)]


def test_pruning_drops_what_does_not_hold_up():
    rng = np.random.default_rng(1)
    signal, noise = rng.random(2_000), rng.random(2_000)
    poor = np.where(rng.random(2_000) < 0.03, rng.random(2_000) < 0.5, signal >= 0.7)
    rules = learn_rules({"signal": signal, "noise": noise}, poor, np.arange(2_000) % 3 == 0)
    assert rules[0].conditions[0].feature == "signal" and len(rules[0].conditions) == 1


def test_thresholds_are_short():
    assert shortest_between(0.1234, 0.3) == 0.2
    assert shortest_between(1.0, np.nextafter(1.0, 2)) == np.nextafter(1.0, 2)
