"""Token ids of a corpus as ORC files in document order.

ORC stores the ids of a stripe with integer run-length encoding, keeps the
least and greatest document id of every stripe and row group, and a Bloom
filter of the document ids. Stripes can be read in parallel, and a lookup of
some documents skips all others by metadata alone.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.text import in_chunks
from cumulus.llm.tokens import encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
STORED_DDL = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
#: A folder inside that of the token files, which readers of the files pass over: how many ids lie before each file.
PARTS = "_parts"
STORED = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write one file per range of document ids to a new folder.

    Rows are ascending by id within a file and from file to file; rows that
    repeat an id are ordered by text, and null ids come first. A null or empty
    text is just the end id. Other columns are ignored. An empty table gives a
    folder that reads as an empty table.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in in_chunks(batch):
                found, ends = own.encode_column(chunk["text"])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int32)))
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array([part] * len(chunk), pa.int32()), pa.array(start + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int64()), ids], schema=STORED)
                start += int(ends[-1])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, STORED_DDL).write.options(**ORC_OPTIONS).orc(path)
    # One row per file, counted without reading any ids.
    sizes = docs.sparkSession.read.schema(STORED_DDL).orc(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", before.alias("before")).write.orc(posixpath.join(path, PARTS))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it) and ids.

    A filter on doc_id reaches the files' metadata, so a lookup reads only the
    stripes that may hold the document, and a small table with a row per file.
    """
    stored = spark.read.schema(STORED_DDL).orc(path)
    before = spark.read.schema("part int, before bigint").orc(posixpath.join(path, PARTS))
    return stored.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "ids")
