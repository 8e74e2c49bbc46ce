"""The corpus operators applied to whole tables, with results reduced to digests.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.decontamination import find_benchmark_passages, positional_index
from cumulus.llm.jaccard_join import jaccard_groups
from cumulus.llm.language_id import identify, train
from cumulus.llm.license_scan import find_licenses
from cumulus.llm.packing import pack_examples
from cumulus.llm.periodic_runs import collapse_periodic_runs
from cumulus.llm.permutation_index import nearest_by_inner_product
from cumulus.llm.quality_rules import COUNTS, first_rule, learn_from_labels, text_counts, with_features
from cumulus.llm.secret_scan import find_secrets
from cumulus.llm.substring_dedup import remove_repeated_passages
from cumulus.llm.suffix_dedup import remove_repeated_strings
from cumulus.llm.token_files import read_token_files, write_token_files
from cumulus.sources.tables import checkpointed, ensure_checkpoint_dir, unique_name


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    pieces = pack_examples(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")


def documents_held_out(key: str = "doc_id"):
    """A quarter of the documents, by the checksum of their id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from models that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, train(docs.where(~documents_held_out())))
    return found.select("doc_id", documents_held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "cross_entropy", "accepted")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents written as token files and read back: where each begins, its length and a checksum of its ids."""
    path = posixpath.join(ensure_checkpoint_dir(spark), unique_name("tokens"))
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes = [b - a for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credential findings of every document, with how many of them are no copied examples."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(test: str):
        return F.expr(f"CAST(size(filter(findings, x -> {test})) AS BIGINT)")

    def spans(test: str):
        return F.expr(f"array_join(transform(filter(findings, x -> {test}), x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    return found.select(
        "doc_id",
        *(count(f"x.kind = '{kind}'").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans("x.kind <> 'owned'"), 256).alias("base_sha256"),
        spans("true").alias("spans"),
        count("x.live").alias("n_live"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the share of their words that stand in benchmark passages."""
    index = positional_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = find_benchmark_passages(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document, with their place and how much of the template they cover."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_notices"), "licenses")


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that stand earlier in the corpus."""
    cut = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The longest loop of every document, with checksums of all loops and of the text without their repeats."""
    found = collapse_periodic_runs(docs)
    longest = F.expr("element_at(array_sort(transform(runs, x -> struct(-x.length AS rank, x.start AS start, x.period AS period, x.length AS length))), 1)")
    listed = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    rows = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"longest.{x}").alias(x) for x in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Texts of so few words, or with so many repeated ones, are dropped whatever the learned rules say.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep, by fixed limits and then by rules learned from the labelled ones."""
    counts = checkpointed(text_counts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    judged = counts.withColumn("base_failed", F.expr(BASE_FAILED))
    rules = learn_from_labels(judged.where("NOT base_failed"), spark.read.parquet(f"{sf_dir}/labels.parquet"), F.col("quality") == 0)
    found = with_features(judged).withColumn("rule", first_rule(rules))
    return found.select("doc_id", *COUNTS[:5], "base_failed", F.expr("NOT base_failed AND rule IS NULL").alias("kept"), F.expr("IF(base_failed, NULL, rule)").alias("rule"))
