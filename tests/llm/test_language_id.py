"""Language models: probabilities against a plain Kneser-Ney, and accuracy on texts not learned from."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from cumulus.llm.language_id import ALPHABET_SIZE, DISCOUNT, ORDER, LanguageModels, find_letters, identify, train

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "é"], "bb": ["str", "ug", "ent", "ich", "ü"], "cc": ["qua", "zio", "ne", "del", "ñ"], "dd": ["kla", "tin", "mer", "lo", "est"]}
SCHEMA = "doc_id bigint, text string, lang string, language string"


def plain_cost(words, word):
    """Textbook interpolated Kneser-Ney, one n-gram at a time."""
    pad = " " * (ORDER - 1)
    counts = [Counter() for _ in range(ORDER + 1)]
    for w, n in words.items():
        line = pad + w + " "
        for k in range(ORDER - 1, len(line)):
            counts[ORDER][line[k - ORDER + 1 : k + 1]] += n
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(x[1:] for x in counts[size + 1])
    total, kinds = defaultdict(float), Counter()
    for size in range(1, ORDER + 1):
        for x, n in counts[size].items():
            total[size, x[:-1]] += n
            kinds[size, x[:-1]] += 1
    cost, line = 0.0, pad + word + " "
    for k in range(ORDER - 1, len(line)):
        p = 1 / ALPHABET_SIZE
        for size in range(1, ORDER + 1):
            x = line[k - size + 1 : k + 1]
            if total[size, x[:-1]]:
                p = max(counts[size][x] - DISCOUNT, 0) / total[size, x[:-1]] + DISCOUNT * kinds[size, x[:-1]] / total[size, x[:-1]] * p
        cost -= math.log(p)
    return cost


def prose(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_costs_equal_plain_kneser_ney():
    words = {"banana": 3, "ban": 1, "é": 2, "nab": 1}
    models = LanguageModels({"x": (list(words), np.array(list(words.values()))), "y": (["zzz"], np.array([1]))})
    for word in ["banana", "nana", "é", "q", "zzz"]:
        codes, start, end, _ = find_letters([word])
        assert np.isclose(models.surprise(codes, start, end)[0, 0], plain_cost(words, word))


def test_accuracy_on_held_out_texts_and_rejection(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, x, rng.choice([5, 50, 400])), x, "clash") for k, x in enumerate(list(SYLLABLES) * 60)]
    models = train(spark.createDataFrame(rows[:120], SCHEMA))
    odd = [(900, None, None, None), (901, "", "aa", None), (902, "12 -- !", "aa", None), (903, "wxyjf " * 400, "aa", None), (None, rows[0][1].upper(), None, None)]
    got = {x.doc_id: x for x in identify(spark.createDataFrame(rows[120:] + odd, SCHEMA), models).collect()}
    assert all(got[k].language == x and got[k].accepted and 0 <= got[k].score <= 1 for k, _, x, _ in rows[120:])
    assert [(got[k].language, got[k].score, got[k].accepted) for k in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert not got[903].accepted and got[None].language == rows[0][2]


def test_a_language_that_was_not_learned_is_rejected(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, x, rng.choice([50, 200])), x, None) for k, x in enumerate(["aa", "bb", "cc", "dd"] * 60)]
    for left_out in SYLLABLES:
        models = train(spark.createDataFrame([x for x in rows[:160] if x[2] != left_out], SCHEMA))
        got = identify(spark.createDataFrame(rows[160:], SCHEMA), models).collect()
        accepted = {x: [y.accepted for y in got if rows[y.doc_id][2] == x] for x in SYLLABLES}
        assert sum(accepted.pop(left_out)) <= 1 and all(all(x) for x in accepted.values())


def test_empty_tables(spark):
    models = train(spark.createDataFrame([(1, "abc", None, None)], SCHEMA))
    assert [x.language for x in identify(spark.createDataFrame([(1, "abc", "aa", None)], SCHEMA), models).collect()] == ["und"]
    assert identify(spark.createDataFrame([], SCHEMA), models).collect() == []
