"""Pack tokenised examples into sequences under several limits at once.

A training sequence is limited in tokens, in the number of segments it mixes,
and in tokens that bear loss. This is vector bin packing: the open sequence
takes the example whose demands best match the room left, by their dot
product. A sequence that no example fits is closed with a cut piece, so only
the last one of a partition has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID
from cumulus.llm.text import in_chunks
from cumulus.llm.tokens import encoder

POOL = 512
PIECE = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE_DDL = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, loss_tokens bigint, sequence_id bigint, offset bigint"


class Packer:
    """Places examples from a bounded pool into one open sequence after another."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, float)
        self.sequence, self.room, self.offset = first_sequence, self.limits.copy(), 0
        self.examples: list[tuple[int, bytes, int]] = []
        self.start, self.total, self.prompt = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, examples: list[tuple[int, bytes, int]]) -> None:
        """examples: id, packed ids and how many leading tokens bear no loss."""
        self.examples += examples
        self.start = np.append(self.start, np.zeros(len(examples), np.int64))
        self.total = np.append(self.total, [len(x[1]) // 4 for x in examples]).astype(np.int64)
        self.prompt = np.append(self.prompt, [x[2] for x in examples]).astype(np.int64)

    def place(self, keep: int) -> Iterator[dict]:
        """Yield pieces until no more than `keep` examples wait."""
        while len(self.examples) > keep:
            left = self.total - self.start
            loss = self.total - np.maximum(self.start, np.minimum(self.prompt, self.total))
            demands = np.stack([left, np.ones(len(left)), loss], axis=1)
            fits = (demands <= self.room).all(axis=1)
            match = (demands / self.limits) @ (self.room / self.limits)
            k = int(np.where(fits, match, -1).argmax()) if fits.any() else int(left.argmax())
            length = int(left[k])
            if not fits[k]:
                unlearned = max(0, int(min(self.prompt[k], self.total[k]) - self.start[k]))
                length = int(min(length, self.room[0], unlearned + self.room[2]))
            if length:
                yield self._piece(k, length)
            if not length or self.room[:2].min() < 1:
                self.sequence, self.room, self.offset = self.sequence + 1, self.limits.copy(), 0

    def _piece(self, k: int, length: int) -> dict:
        doc, ids, prompt = self.examples[k]
        start = int(self.start[k])
        loss = start + length - max(start, min(prompt, start + length))
        piece = {"id": doc, "start": start, "length": length, "ids": ids[4 * start : 4 * (start + length)], "doc_tokens": len(ids) // 4, "loss_tokens": loss, "sequence_id": self.sequence, "offset": self.offset}
        self.room -= [length, 1, loss]
        self.offset += length
        self.start[k] += length
        if self.start[k] == self.total[k]:
            del self.examples[k]
            self.start, self.total, self.prompt = (np.delete(x, k) for x in (self.start, self.total, self.prompt))
        return piece


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    most_tokens: int = 2048,
    most_segments: int = 64,
    most_loss_tokens: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt: Column | None = None,
) -> DataFrame:
    """Tokenise the texts and pack them into sequences.

    Returns one row per piece: id, start (tokens of its example before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, loss_tokens,
    sequence_id and offset (place in the sequence, without gaps from 0). Each
    token lies in exactly one piece. `prompt` gives the leading text that
    bears no loss, as in instruction data; without it every token does. A null
    or empty text is just the end id. Rows that repeat an id are packed one by
    one. Each partition packs its own examples, so nothing is shuffled, and a
    task that runs again gives the same rows. Other columns are ignored.
    """
    limits = (most_tokens, most_segments, most_loss_tokens or most_tokens)
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    examples = docs.select(key.alias("id"), F.col(text_column).alias("text"), (F.lit(None).cast("string") if prompt is None else prompt).alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, end_id).encode
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for chunk in in_chunks(batch):
                prompts = chunk["prompt"].to_pylist()
                leading = [len(x) // 4 - 1 for x in encode(prompts)] if any(prompts) else [0] * len(prompts)
                packer.add(list(zip(chunk["id"].to_pylist(), encode(chunk["text"]), leading, strict=True)))
                if pieces := list(packer.place(POOL)):
                    yield pa.RecordBatch.from_pylist(pieces, schema=PIECE)
        if pieces := list(packer.place(0)):
            yield pa.RecordBatch.from_pylist(pieces, schema=PIECE)

    return examples.mapInArrow(pack, PIECE_DDL).withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)
