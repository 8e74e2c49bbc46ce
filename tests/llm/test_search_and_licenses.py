"""Nearest vectors against all pairs; license notices by hand."""

from __future__ import annotations

import numpy as np

from cumulus.llm.license_scan import align, find_licenses, known_templates, longest_increasing
from cumulus.llm.permutation_index import nearest_by_inner_product

VECTORS = "vec_id bigint, embedding array<float>, near int"
TEXTS = "doc_id bigint, text string, licenses string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    own = rng.normal(size=(6000, 32)).astype(np.float32) * rng.uniform(0.5, 2, (6000, 1)).astype(np.float32)
    rows = [(k, x.tolist(), 0) for k, x in enumerate(own)]
    table = spark.createDataFrame(rows, VECTORS)
    got = nearest_by_inner_product(table, table.where("vec_id % 100 = 0"), k=20).collect()
    hits = 0
    for query in range(0, 6000, 100):
        scores = own.astype(float) @ own[query].astype(float)
        scores[query] = -np.inf
        mine = sorted((x for x in got if x.query_id == query), key=lambda x: x["rank"])
        assert [x["rank"] for x in mine] == list(range(1, 21))
        assert np.allclose([x.score for x in mine], scores[[x.vec_id for x in mine]], rtol=1e-12)
        hits += len({x.vec_id for x in mine} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 60


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 0), (1, [0.5, 1.0], 0), (2, [0.5, -1.0], 0), (2, [0.5, -1.0], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [nan, 1.0], 0), (6, [None, 1.0], 0), (7, [float("inf"), 1.0], 0), (8, [1.0], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    got = nearest_by_inner_product(table, table, k=2).where("query_id = 0").orderBy("rank").collect()
    assert [(x.vec_id, x.score) for x in got] == [(1, 0.5), (2, 0.5)]
    assert {x.query_id for x in nearest_by_inner_product(table, table).collect()} == {0, 1, 2}
    assert nearest_by_inner_product(table.limit(0), table).collect() == []


def test_alignment():
    assert longest_increasing([(0, 3), (1, 0), (2, 1), (3, 4), (4, 2)]) == [(1, 0), (2, 1), (4, 2)]
    assert align(list("xabyc"), list("abc")) == [(1, 0), (2, 1), (4, 2)]
    assert align(list("aa"), list("aaa")) == [(0, 0), (1, 1)] and align([], list("a")) == []


def test_notices(spark):
    mit = "Released under the MIT License."
    rows = [
        (1, f"É prose under the sun. {mit} More {mit.upper()}", None),
        (2, "This work is  licensed\nunder the terms of the GNU General Public License -- version 3", None),
        (3, "the license of this work", None),
        (4, None, None),
        (5, "", None),
        (6, mit, None),
        (6, mit, None),
        (None, mit + " x" * 20_000, None),
    ]
    got = sorted(((x.doc_id or 0, [(y.license, y.start, y.end, round(y.coverage, 2)) for y in x.licenses]) for x in find_licenses(spark.createDataFrame(rows, TEXTS)).collect()))
    one = ("MIT notice", 0, 5, 1.0)
    assert got == [(0, [one]), (1, [("MIT notice", 5, 10, 1.0), ("MIT notice", 11, 16, 1.0)]), (2, [("GPL-3.0 notice", 0, 15, 1.0)]), (3, []), (4, []), (5, []), (6, [one]), (6, [one])]
    assert find_licenses(spark.createDataFrame([], TEXTS)).collect() == []


def test_licenses_are_told_apart(spark):
    cases = {
        "Licensed under CC BY 4.0": ["CC-BY-4.0 notice"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0 notice"],
        "Licensed under CC BY-NC 3.0": [],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0 notice"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0 notice"],
        "Released under the Foo License": [],
        "Licensed under the Eclipse Public License, Version 2.0": [],
    }
    cases |= {f"Some words before. {x['text']} And after.": [x["license"]] for x in known_templates()}
    rows = [(k, x, None) for k, x in enumerate(cases)]
    got = {x.doc_id: [y.license for y in x.licenses] for x in find_licenses(spark.createDataFrame(rows, TEXTS)).collect()}
    assert [got[k] for k in range(len(rows))] == list(cases.values())
