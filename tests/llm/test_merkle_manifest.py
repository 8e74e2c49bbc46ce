"""Hash trees against a tree built directly from all rows."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from cumulus.llm.merkle_manifest import fold, merkle_manifest, row_digest

SCHEMA = "doc_id bigint, text string, source string, size string, tree string"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return hashed("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed("".join(found[-1][k : k + 16])) for k in range(0, len(found[-1]), 16)])
    return found


def siblings(tree: list[list[str]], at: int) -> str:
    found = ""
    for level in tree[:-1]:
        low = at // 16 * 16
        found += "".join(level[low:at] + level[at + 1 : low + 16])
        at //= 16
    return found


def test_manifest_equals_a_direct_tree(spark):
    rng = random.Random(4)
    # One group spans several superblocks, one is a single row, the others lie between.
    sources = ["big"] * 4_400 + ["é"] * 300 + ["z"] * 17 + ["lone"] + [None] * 16 + [f"s{k % 20}" for k in range(60)]
    rows = [(k if k else None, rng.choice(["Ab", "é\n", "", None]) if k % 3 else f"T{k}", x, "clash", "clash") for k, x in enumerate(sources)]
    rows += [(7, "other text", "big", "clash", "clash"), (9, "T9", "big", "clash", "clash")]
    received = F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = merkle_manifest(docs, ["doc_id", "source", "text"], claimed=row_digest("doc_id", "source", received), with_proof=True).collect()

    held = {}
    for doc, text, source, *_ in rows:
        held.setdefault(source, []).append((doc is not None, doc, leaf(doc, source, text), leaf(doc, source, text.lower() if text and doc and doc % 7 == 0 else text)))
    order = sorted(held, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels([y[2] for y in sorted(held[x])]) for x in order}
    top = levels([trees[x][-1][0] for x in order])
    expected = []
    for place, source in enumerate(order):
        for k, (_, doc, own, claimed) in enumerate(sorted(held[source])):
            expected.append((doc, own, trees[source][-1][0], top[-1][0], hashed(siblings(trees[source], k) + siblings(top, place)), own == claimed))
    assert sorted(((x.doc_id, x.leaf, x.subroot, x.root, x.proof_sha256, x.verified) for x in got), key=str) == sorted(expected, key=str)
    assert {x.verified for x in got} == {True, False}
    for x in got:
        assert fold(x.leaf, x.proof) == x.root and (x.folded_root == x.root) == x.verified


def test_small_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []
    one = merkle_manifest(spark.createDataFrame([(1, None, None, "", "")], SCHEMA), ["text"]).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == hashed("-") and one.proof_sha256 == hashed("") and one.verified
