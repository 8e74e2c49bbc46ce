"""Tokens: cached encoding, packing and ORC files against direct encoding of each text."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm.packing import Packer, pack_examples
from cumulus.llm.token_files import read_token_files, write_token_files
from cumulus.llm.tokens import encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SCHEMA = "doc_id bigint, text string, ids string, start string"


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_of(name):
    return Tokenizer.from_file(path_of(name))


def direct(name, text):
    return [*tokenizer_of(name).encode(text or "", add_special_tokens=False).ids, 1]


def some_texts():
    rng = random.Random(2)
    parts = ["word", "DON'T", "don't", "'tis", " ", "  ", "\n", "\n\n", "\t", "É", "é", "é", "123", "4", "...", "'", "'s", "ß", " ", "Ωσ", "²", "_", "<|endoftext|>", "—", "🙂", ",", "a"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]


@pytest.mark.parametrize("name", FILES)
def test_cached_encoding_equals_direct_encoding(name):
    texts, tokenizer = some_texts(), tokenizer_of(name)
    expected = [[*x.ids, 1] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder(path_of(name), 1).encode(texts)] == expected


@pytest.mark.parametrize("name", FILES)
def test_every_latin_letter(name):
    letters = [chr(k) for k in range(0x41, 0x2B0) if chr(k).isalpha()]
    texts = [x for c in letters for x in (c, f"{c}!", f"a{c}'s {c}", f" {c}{c}'{c}")] + ["x" * 100, None]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder(path_of(name), 1).encode(texts)] == [direct(name, x) for x in texts]


def test_packing_keeps_every_token_once_and_wastes_little(spark):
    rng = random.Random(4)
    docs = [(k, " ".join(["word é"] * rng.choice([0, 1, 10, 100, 700, 3000])), None, None) for k in range(300)] + [(900, None, None, None), (901, "", None, None), (None, "x", None, None)]
    got = pack_examples(spark.createDataFrame(docs, SCHEMA).coalesce(2), path_of(FILES[0]), most_segments=32).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for x in got:
        by_doc[x.doc_id].append(x)
        by_sequence[x.sequence_id].append(x)
    for doc, text, _, _ in docs:
        pieces = sorted(by_doc[doc], key=lambda x: x.start)
        assert np.frombuffer(b"".join(x.ids for x in pieces), np.uint32).tolist() == direct(FILES[0], text)
        assert [x.start for x in pieces] == np.cumsum([0, *(x.length for x in pieces)])[:-1].tolist()
    totals = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda x: x.offset)
        assert [x.offset for x in pieces] == np.cumsum([0, *(x.length for x in pieces)])[:-1].tolist()
        assert len(pieces) <= 32
        totals.append(sum(x.length for x in pieces))
    assert max(totals) <= 2048 and sum(2048 - x for x in totals) < 0.02 * sum(totals)


def test_all_limits_hold_for_instruction_data():
    rng = random.Random(6)
    packer = Packer((100, 5, 40), 0)
    packer.add([(k, bytes(4 * rng.randint(1, 250)), rng.randint(0, 120)) for k in range(200)])
    sums = defaultdict(lambda: np.zeros(3, int))
    for x in packer.place(0):
        sums[x["sequence_id"]] += [x["length"], 1, x["loss_tokens"]]
    assert (np.array(list(sums.values())) <= [100, 5, 40]).all()


def test_files_round_trip_in_order(spark, scratch):
    docs = [(k * 7 % 400, x, None, None) for k, x in enumerate(some_texts()[:400])] + [(5, "again", None, None), (500, None, None, None)]
    path = os.path.join(scratch, "token-files")
    write_token_files(spark.createDataFrame(docs, SCHEMA).repartition(5), path, path_of(FILES[1]))
    got = sorted(read_token_files(spark, path).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in got] == sorted(x[0] for x in docs)
    assert [x.start for x in got] == np.cumsum([0, *(len(x.ids) for x in got)])[:-1].tolist()
    assert sorted((x.doc_id, x.ids) for x in got) == sorted((x[0], direct(FILES[1], x[1])) for x in docs)
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,7)" in read_token_files(spark, path).where("doc_id = 7")._jdf.queryExecution().toString()


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_examples(empty, path_of(FILES[0])).agg(F.count("*")).first()[0] == 0
    write_token_files(empty, os.path.join(scratch, "no-tokens"), path_of(FILES[0]))
    assert read_token_files(spark, os.path.join(scratch, "no-tokens")).collect() == []
