"""Approximate nearest neighbours from the order in which vectors see a few pivots.

Each vector is represented by its permutation: the pivots, nearest first. Close
vectors see the pivots in nearly the same order. The inverted file of a pivot
holds its rank for every vector, so the footrule distance between a query and
all vectors is the sum of rank differences over the pivots' files. The vectors
with the smallest distance are then ranked by their true inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.exchange import block_of

PIVOTS = 64
RERANKED_SHARE = 0.25
LEAST_RERANKED = 1000
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
NEAR = pa.schema([("query_id", pa.int64()), ("near", pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())])))])


def usable(vector: Column) -> Column:
    """Neither null nor zero, and free of null and non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lift(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Bring all vectors to the length `reach` with one more component.

    A query gets a zero there: inner products stay as they are, and the
    largest one then belongs to the nearest vector.
    """
    return np.column_stack([vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))])


def permutation_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot a row with its rank for every vector."""
    nearness = vectors @ pivots.T
    return np.argsort(np.argsort(-nearness, axis=1, kind="stable"), axis=1, kind="stable").T.astype(np.int16)


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS, reranked_share: float = RERANKED_SHARE) -> DataFrame:
    """The k vectors with the largest inner product found for each query.

    Both tables hold vec_id and embedding; a query's own id is no candidate.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. Vectors that are null, zero, of an unusual length or hold null or
    non-finite components take no part. Rows that repeat an id are candidates
    each; a repeated query is answered once. The pivots are a bounded sample,
    but every vector is indexed. Vectors and queries meet block by block, so a
    task's memory doesn't grow with either table.
    """
    spark = vectors.sparkSession

    def clean(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))

    held = clean(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = held.groupBy(F.size("embedding").alias("dimension")).agg(F.count("*").alias("n"), F.max(length).alias("reach")).orderBy(F.desc("n"), "dimension").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimension, count, reach = sizes
    held = held.where(F.size("embedding") == dimension)
    asked = clean(queries).where(F.size("embedding") == dimension).dropDuplicates(["vec_id"])
    sample = np.array([x[0] for x in held.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(pivots).collect()])
    index = spark.sparkContext.broadcast(lift(sample, reach))
    vector_blocks, query_blocks = -(-count // VECTORS_PER_BLOCK), -(-max(1, asked.count()) // QUERIES_PER_BLOCK)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(-1, dimension)

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not table.num_rows or not wanted.num_rows:
            return pa.Table.from_pylist([], schema=NEAR)
        own, ids, questions = matrix(table["embedding"]), table["vec_id"].to_numpy(), matrix(wanted["embedding"])
        files = permutation_ranks(lift(own, reach), index.value)
        asked_ranks = permutation_ranks(np.column_stack([questions, np.zeros(len(questions))]), index.value)
        kept = min(len(ids), max(int(reranked_share * len(ids)), LEAST_RERANKED, k + 1))
        found = []
        for number, (query, question) in enumerate(zip(wanted["vec_id"].to_pylist(), questions, strict=True)):
            footrule = np.zeros(len(ids), np.int16)
            for file, rank in zip(files, asked_ranks[:, number], strict=True):
                footrule += np.abs(file - rank)
            near = np.argpartition(footrule, kept - 1)[:kept]
            near = near[ids[near] != query]
            score = own[near] @ question
            best = np.lexsort((ids[near], -score))[:k]
            found.append({"query_id": query, "near": [{"vec_id": int(a), "score": float(b)} for a, b in zip(ids[near[best]], score[best], strict=True)]})
        return pa.Table.from_pylist(found, schema=NEAR)

    def grid(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, block_of(F.col("vec_id"), own_blocks)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left = grid(held, "vector_block", vector_blocks, "query_block", query_blocks).groupBy("vector_block", "query_block")
    right = grid(asked, "query_block", query_blocks, "vector_block", vector_blocks).groupBy("vector_block", "query_block")
    near = left.cogroup(right).applyInArrow(search, "query_id bigint, near array<struct<vec_id:bigint,score:double>>")
    each = near.select("query_id", F.inline("near"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
