"""Prove that every row of a dataset is the one that was published.

Each row has a digest, and digests are hashed together sixteen at a time, first
within a group such as a source, then over all groups, until one root is left.
Whoever knows the root can check any row with a few sibling digests.

The tree is cut into superblocks of three levels. One pass reduces every
superblock to its top node, so the nodes left are thousands of times fewer, and
the same step handles them in turn. On the way back the rows of a superblock are
cogrouped with the outer nodes that their proofs need, and one task finishes
the inner levels, joins the proofs and folds each row's digest up to the root.
No task sees more than one superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.ranking import number_rows
from cumulus.sources.tables import checkpointed

FANOUT = 16
LEVELS = 3
SUPERBLOCK = FANOUT**LEVELS
NODES = "tree bigint, position bigint, size bigint, digest string"


def combined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its byte count, a colon and the value, or as - if null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def inner_levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, for a tree with `size` nodes at the lowest of them."""
    levels = [digests]
    while len(levels) <= LEVELS if size > SUPERBLOCK else len(levels[-1]) > 1:
        levels.append([combined(levels[-1][k : k + FANOUT]) for k in range(0, len(levels[-1]), FANOUT)])
    return levels


def inner_proof(levels: list[list[str]], at: int) -> list[str]:
    """The siblings on the way from a node to the top of its superblock: per level those before it and those after it."""
    proof = []
    for level in levels[:-1]:
        low = at - at % FANOUT
        proof += ["".join(level[low:at]), "".join(level[at + 1 : low + FANOUT])]
        at //= FANOUT
    return proof


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that follows from a row's digest and its proof."""
    for before, after in zip(proof[::2], proof[1::2], strict=True):
        digest = combined([before, digest, after])
    return digest


def superblock() -> Column:
    return F.floor(F.col("position") / SUPERBLOCK).alias("superblock")


def top_nodes(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as nodes of the next smaller trees."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        top = inner_levels(block["digest"].tolist(), first["size"])[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // SUPERBLOCK], "size": [-(-first["size"] // SUPERBLOCK)], "digest": [top]})

    return checkpointed(nodes.groupBy("tree", superblock()).applyInPandas(reduce, NODES))


def proofs(nodes: DataFrame) -> DataFrame:
    """For each node its proof within its tree and the tree's root: (tree, position, proof, root)."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "position", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        levels = inner_levels(block["digest"].tolist(), block["size"][0])
        found = [[*inner_proof(levels, k), *outer["proof"][0]] for k in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "proof": found, "root": outer["root"][0]})

    outer = proofs(top_nodes(nodes))
    return nodes.groupBy("tree", superblock()).cogroup(outer.groupBy("tree", "position")).applyInPandas(finish, "tree bigint, position bigint, proof array<string>, root string")


def merkle_manifest(docs: DataFrame, values: Sequence[Column | str], group_column: str = "source", id_column: str = "doc_id", claimed: Column | None = None, with_proof: bool = False) -> DataFrame:
    """Build the hash tree over all rows and check every row against its root.

    `values` are hashed into a row's leaf. Leaves stand in order of id within
    their group, and groups in order of their name's bytes, null first. A level
    takes sixteen nodes together, the last ones fewer, while more than one node
    is left. `claimed` is the leaf that a row is said to have, such as the
    digest of a received copy; without it, its own.

    Returns one row per input row: id, leaf, subroot (of its group), root,
    proof_sha256 (of all siblings, from the leaf up), folded_root (what follows
    from the claimed leaf and the proof) and verified (whether that is the
    root); with `with_proof` also proof (per level the siblings before and those
    after, each joined). Null ids come first, and rows that share an id stand
    in order of their leaves. Values that are null count as such. An empty
    table has no rows and no root. Other columns are ignored.
    """
    leaf = row_digest(*values)
    leaves = checkpointed(docs.select(F.col(id_column).alias("id"), F.col(group_column).cast("string").alias("group"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed")))
    rows = number_rows(leaves, [F.col(x).asc_nulls_first() for x in ("group", "id", "leaf", "claimed")], "number")
    # A group is known by the number of its first row, which also keeps the groups in order.
    groups = checkpointed(rows.groupBy(F.col("group").alias("name")).agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    placed = rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("tree", (F.col("number") - F.col("tree")).alias("position"), "size", F.col("leaf").alias("digest"), "id", "claimed")

    tops = top_nodes(placed.select("tree", "position", "size", "digest"))
    within = proofs(tops).withColumnRenamed("root", "subroot")
    ordered = number_rows(within.where("position = 0").select("tree", "subroot"), [F.col("tree")], "number")
    subroots = checkpointed(ordered.select(F.lit(0).cast("bigint").alias("tree"), (F.col("number") - 1).alias("position"), F.lit(groups.count()).cast("bigint").alias("size"), F.col("subroot").alias("digest"), F.col("tree").alias("own")))
    above = proofs(subroots.drop("own")).select("position", F.col("proof").alias("above"), "root").join(subroots.select("position", F.col("own").alias("tree")), "position").drop("position")
    outer = within.join(above, "tree").select("tree", "position", F.concat("proof", "above").alias("proof"), "subroot", "root")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        levels = inner_levels(block["digest"].tolist(), block["size"][0])
        subroot, root, rest = outer["subroot"][0], outer["root"][0], list(outer["proof"][0])
        found = [[*inner_proof(levels, k), *rest] for k in range(len(block))]
        folded = [fold(own, proof) for own, proof in zip(block["claimed"], found, strict=True)]
        checked = {"id": block["id"], "leaf": block["digest"], "subroot": subroot, "root": root, "proof_sha256": [combined(x) for x in found], "folded_root": folded, "verified": [x == root for x in folded]}
        return pd.DataFrame(checked | ({"proof": found} if with_proof else {}))

    result = f"id {docs.schema[id_column].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    checked = placed.groupBy("tree", superblock()).cogroup(outer.groupBy("tree", "position")).applyInPandas(finish, result + (", proof array<string>" if with_proof else ""))
    return checked.withColumnRenamed("id", id_column)
