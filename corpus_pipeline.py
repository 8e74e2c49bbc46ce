"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept: documents in no known
language go, one document of each group of near copies stays, documents that
hold benchmark passages go, live credentials are masked, and the rest is packed
into sequences.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.decontamination import find_benchmark_passages, positional_index
from cumulus.llm.jaccard_join import jaccard_groups
from cumulus.llm.language_id import keep_identified, train
from cumulus.llm.packing import pack_examples
from cumulus.llm.secret_scan import redact_secrets
from cumulus.sources.tables import ensure_checkpoint_dir, unique_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in a language unlike all labelled ones."""
    return keep_identified(docs, train(docs))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """A key that tells rows apart even when they share an id or have none; only equal rows share it.

    Its name is made up for the run, so no column of the documents is in its way.
    """
    name = unique_name("row_key")
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and every document without one.

    Only texts decide what is a copy: rows that share an id, or have none, all
    stay unless their texts are near copies. Texts without words have no copies.
    """
    keyed, key = with_row_key(docs)
    rows = keyed.select(F.col(key).alias("row_key"), "doc_id", "text")
    groups = jaccard_groups(rows, id_column="row_key").dropDuplicates(["row_key"])
    named = groups.join(rows.select("row_key", "doc_id").dropDuplicates(["row_key"]), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    copy = unique_name("copy")
    kept = named.groupBy("component_id").agg(first.alias(key), F.max("n_shingles").alias(copy)).select(key, copy)
    # Equal rows share a key and one of them stays; without words, each counts as a row of its own.
    number = F.when(F.col(copy) > 0, F.lit(-1)).otherwise(F.monotonically_increasing_id())
    return keyed.join(kept, key).withColumn(copy, number).dropDuplicates([key, copy]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; others that share their id stay."""
    keyed, key = with_row_key(docs)
    found = find_benchmark_passages(positional_index(keyed, id_column=key), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.col("id").alias(key))
    return keyed.join(hit, key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials but examples that many sources have copied; all documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a table in the shared checkpoint folder."""
    folder = posixpath.join(ensure_checkpoint_dir(spark), unique_name("corpus"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
