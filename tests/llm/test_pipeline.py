"""Pipeline: each stage drops what it must and nothing else."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rng = random.Random(8)
    words = {"aa": ["ka", "lomi", "tu", "milo", "kalo"], "bb": ["strug", "ent", "ichug", "gent", "ugstr"]}
    prose = lambda lang, n: " ".join("".join(rng.choice(words[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))
    passage = prose("aa", 30)
    clean = [(k, prose(lang, 80), lang, f"s{k % 7}") for k, lang in enumerate(["aa", "bb"] * 60)]
    changed = clean[4][1].split()
    changed[3] = "milo"
    # The key is made up for the test.
    planted = [(200, clean[4][1], "aa", "s1"), (201, " ".join(changed), "aa", "s1"), (202, f"{prose('aa', 40)} {passage} {prose('aa', 40)}", "aa", "s2"), (203, f"{clean[5][1][:200]} token = q7Zr2LmX9vB4tK8sWd3H", "bb", "s3"), (204, "12 34 --", None, None), (205, None, None, None)]
    path = os.path.join(scratch, "corpus")
    spark.createDataFrame([(*x, len(x[1] or "")) for x in clean + planted], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {x.doc_id for x in docs.collect()}
    expected = [{204, 205}, {200, 201}, {202}, set()]
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        rows = {x.doc_id: x for x in kept.collect()}
        assert everything - set(rows) == gone
        everything, docs = set(rows), spark.createDataFrame(list(rows.values()), docs.schema)
    assert rows[203].text.endswith("token = [SECRET]") and rows[203].n_chars == len(rows[203].text)


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_texts(spark, folder):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["ka", "lomi", "tu", "milo", "kalo", "mika"]) + rng.choice("abcdefgh") for _ in range(60))
    first, *others = (prose() for _ in range(7))
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    rows = [(1, first), (None, first), (None, others[0]), (None, others[1]), (7, others[2]), (7, others[3]), (8, others[4]), (8, others[4]), (9, ""), (9, ""), (None, None)]
    table = lambda rows: spark.createDataFrame([(*x, "aa", "s1", len(x[1] or "")) for x in rows], SCHEMA)
    got = corpus_pipeline.keep_one_of_each_group(spark, table(rows), folder).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((x.doc_id, x.text) for x in got) == order([rows[0], *rows[2:7], *rows[8:]])

    clean = [(None, others[0]), (7, others[1])]
    marked = [(None, f"{others[2]} {passage}"), (7, f"{others[3]} {passage}")]
    got = corpus_pipeline.drop_contaminated(spark, table(clean + marked), folder).collect()
    assert order((x.doc_id, x.text) for x in got) == order(clean)


def test_columns_with_names_used_inside_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["row_key", "n_shingles", "copy", "live", "id", "component_id", "block", "kept"]
    wide = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    for (_, stage), left in zip(corpus_pipeline.STAGES[:-1], (124, 124, 125, 126), strict=True):
        kept = stage(spark, wide, folder)
        assert kept.columns == wide.columns
        rows = kept.collect()
        assert len(rows) == left and all(x[name] == f"{name} {x.doc_id}" for x in rows for name in names)


def test_run_packs_what_is_left(spark, folder):
    assert {x.doc_id for x in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == {*range(120), 203}


def test_empty_documents(spark, scratch):
    path = os.path.join(scratch, "no-corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, path).collect() == []
