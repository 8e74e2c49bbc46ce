"""Find credentials in texts and judge them by who else holds them.

A pattern can't tell a live credential from a documentation example, but the
corpus can: an example is copied into many repositories by many owners, while
a real key stays with its owner. Every candidate value is hashed, and the
distinct repositories and owners of each hash are counted over the whole
corpus. A real key also gets about, with a copied passage or between teams, so
only a value that many owners hold counts as an example. Unlabelled
random-looking strings, too weak a sign alone, are findings unless that many
hold them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID
from cumulus.llm.text import in_chunks
from cumulus.sources.tables import checkpointed, unique_name

KINDS = ("assign", "access", "hex", "owned")
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "owned": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"),
}
SECRET_GROUP = {"assign": 2}
LEAST_LENGTH = {"assign": 12, "access": 18, "hex": 16, "owned": 20}
LEAST_BITS = 3.5
#: A value that more owners hold is a copied example.
MOST_OWNERS = 10
FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret_start", pa.int64()), ("value_hash", pa.string())])
FINDINGS_DDL = "array<struct<kind:string,start:bigint,end:bigint,secret_start:bigint,value_hash:string>>"


def looks_random(value: str) -> bool:
    """Letters of both cases and digits, spread evenly enough to be generated."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_BITS


def candidates(text: str) -> list[dict]:
    """All candidate spans of a text in code points, leftmost and not overlapping within a kind."""
    found, taken = [], []
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(SECRET_GROUP.get(kind, 0))
            if end - start < LEAST_LENGTH[kind]:
                continue
            if kind == "owned" and (any(a < end and start < b for a, b in taken) or not looks_random(match[0])):
                continue
            taken.append((start, end))
            digest = blake2b(text[start:end].encode(), digest_size=16).hexdigest()
            found.append({"kind": kind, "start": match.start(), "end": match.end(), "secret_start": start, "value_hash": digest})
    return sorted(found, key=lambda x: (x["start"], KINDS.index(x["kind"])))


def row_key(docs: DataFrame, id_column: str, text_column: str):
    """Tells rows apart even when ids repeat; equal rows have equal findings."""
    return F.concat_ws(":", F.coalesce(docs[id_column].cast("bigint"), F.lit(LAST_ID)), F.xxhash64(docs[text_column]))


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "source",
    owner_column: str | None = None,
    most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """Credential findings of each document, with the reach of each value in the corpus.

    Returns one row per input row: id, row_key, and findings (kind, start, end,
    secret_start, value_hash, repositories, owners, live), ordered by start
    and then kind; positions are code points. live means that at most
    `most_owners` owners hold the value, in any number of repositories. Findings of the kinds
    assign, access and hex are always kept; those of the kind owned only while
    live. Null and empty texts have no findings. A null repository or owner
    counts as one of its own. Without an owner column each repository is its
    own owner. Other columns are ignored.
    """
    owner = F.col(owner_column or repository_column).cast("string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                found = [candidates(x or "") for x in chunk["text"].to_pylist()]
                kept = chunk.drop_columns("text")
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.list_(FINDING))], [*kept.schema.names, "findings"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), row_key(docs, id_column, text_column).alias("row_key"), F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"), F.coalesce(owner, F.lit("")).alias("owner"), F.col(text_column).alias("text"))
    scanned = checkpointed(rows.mapInArrow(scan, f"id bigint, row_key string, repository string, owner string, findings {FINDINGS_DDL}"))

    exploded = scanned.where("size(findings) > 0").select("row_key", "repository", "owner", F.explode("findings").alias("finding"))
    held = exploded.select(F.col("finding.value_hash").alias("value_hash"), "repository", "owner").distinct()
    reach = held.groupBy("value_hash").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    judged = (
        exploded.distinct()
        .withColumn("value_hash", F.col("finding.value_hash"))
        .join(reach, "value_hash")
        .withColumn("live", F.col("owners") <= most_owners)
        .where("live OR finding.kind <> 'owned'")
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("finding.kind"))
    entry = F.struct(F.col("finding.start").alias("at"), order.alias("rank"), "finding", "repositories", "owners", "live")
    plain = "transform(array_sort(collect_set(entry)), x -> named_struct('kind', x.finding.kind, 'start', x.finding.start, 'end', x.finding.end, 'secret_start', x.finding.secret_start, 'value_hash', x.finding.value_hash, 'repositories', x.repositories, 'owners', x.owners, 'live', x.live))"
    findings = judged.withColumn("entry", entry).groupBy("row_key").agg(F.expr(plain).alias("findings"))
    joined = scanned.select("id", "row_key").join(findings, "row_key", "left")
    return joined.select(F.col("id").alias(id_column), "row_key", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)).alias("findings"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents with every live credential replaced by `mask`; copied examples and all other text stay."""
    found = find_secrets(docs, id_column, text_column, **options)
    names = docs.columns
    key, spans_name = unique_name("row_key"), unique_name("live")
    live = found.select(F.col("row_key").alias(key), F.filter("findings", lambda x: x["live"]).alias(spans_name)).where(F.size(spans_name) > 0).dropDuplicates([key])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch[text_column].to_pylist(), batch[spans_name].to_pylist(), strict=True):
                end_before, parts = 0, []
                for span in sorted(spans or [], key=lambda x: x["secret_start"]):
                    if span["secret_start"] >= end_before:
                        parts += [text[end_before : span["secret_start"]], mask]
                    end_before = max(end_before, span["end"])
                texts.append(text if text is None else "".join([*parts, text[end_before:]]))
            at = batch.schema.get_field_index(text_column)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(names)

    joined = docs.withColumn(key, row_key(docs, id_column, text_column)).join(live, key, "left")
    return joined.select(*names, spans_name).mapInArrow(replace, docs.schema)
