"""Tell the language of a text with character language models.

Each language has an interpolated Kneser-Ney model over the characters of its
words. The models of all languages share one table per n-gram length: hashes
in ascending order, and beside each hash one weight per language, so a single
binary search serves every language. A text goes to the language with the
lowest cross-entropy per character. It is rejected when more than half of it
fits that language clearly worse than the language's own texts do, so a text in
a language that was not learned doesn't pass as the nearest known one, while a
passage unlike the rest, such as a credential, rejects no text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID, among
from cumulus.llm.text import in_chunks, mix, span_fingerprints

ORDER = 4
DISCOUNT = 0.75
ALPHABET_SIZE = 256
SAMPLE_CHARACTERS = 2_000_000
SHARPNESS = 40.0
UNDETERMINED = "und"
#: Limits are learned for texts of 1, 2, 4, 8 and 16 characters, each from so many pieces at least. The last holds
#: for all longer texts: those vary by passages unlike the rest, which more length does not even out.
LENGTHS = 5
LEAST_PIECES = 50
#: A text is rejected when more of it fits its language badly. A credential or a list of names in a short text stays below.
MOST_FOREIGN = 0.5
RESULT = "id bigint, language string, score double, cross_entropy double, accepted boolean"


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(k).isalpha() for k in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def find_letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, starts and ends of their words, and the first word of each text."""
    lowered = [(x or "").lower() for x in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], letters()[codes], [False]])
    edges = np.diff(inside.astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.cumsum([0, *(len(x) + 1 for x in lowered)])
    return codes, start, end, np.searchsorted(start, offsets)


def padded(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words as one array, each with ORDER - 1 blanks before it and one after; and where each begins."""
    lengths = end - start + ORDER
    first = np.cumsum(lengths) - lengths
    line = np.full(lengths.sum(), 32, np.uint64)
    steps = np.arange((end - start).sum()) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
    line[np.repeat(first + ORDER - 1, end - start) + steps] = codes[np.repeat(start, end - start) + steps]
    return line, first


def grams(line: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each character with its size - 1 predecessors, and of those predecessors alone."""
    ends = np.ones(len(line), bool)
    ends[(first[:, None] + np.arange(ORDER - 1)[None, :]).ravel()] = False
    at = np.flatnonzero(ends)
    values = mix(line)
    return span_fingerprints(values, at - size + 1, at + 1), span_fingerprints(values, at - size + 1, at)


def cut_pieces(size: np.ndarray, bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut between words into pieces of about 2 ** step characters: the first word and the text of each piece."""
    before = np.cumsum(size) - size
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    piece = (before - before[bounds[text]]) >> step
    first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))[: len(piece)])
    return first, text[first]


@dataclass
class Tables:
    """For one n-gram length: sorted hashes with the share kept by each n-gram, and by each context for shorter ones."""

    grams: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    passed: np.ndarray


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages."""

    def __init__(self, words: dict[str, tuple[list[str], np.ndarray]]):
        self.languages = sorted(words)
        self.limits = np.full((len(self.languages), LENGTHS), np.inf)
        counted = [self._counts(*words[x]) for x in self.languages]
        self.tables = [self._tables([x[size] for x in counted]) for size in range(ORDER)] if counted else []

    @staticmethod
    def _counts(words: list[str], times: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per n-gram length: distinct n-grams, their contexts, and how often (longest) or after how many letters (others) they occur."""
        codes, start, end, _ = find_letters(words)
        line, first = padded(codes, start, end)
        per_character = np.repeat(times, end - start + 1)
        found, distinct = [], None
        for size in range(ORDER, 0, -1):
            gram, context = grams(line, first, size)
            if size == ORDER:
                known, at, place = np.unique(gram, return_index=True, return_inverse=True)
                count = np.bincount(place, per_character)
            else:
                # One entry per distinct longer n-gram: these are the continuation counts.
                gram, context = gram[distinct], context[distinct]
                known, at, count = np.unique(gram, return_index=True, return_counts=True)
            found.append((known, context[at], count.astype(float)))
            distinct = at if size == ORDER else distinct[at]
        return found[::-1]

    @staticmethod
    def _tables(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Tables:
        all_grams, all_contexts = (np.unique(np.concatenate([x[k] for x in found])) for k in (0, 1))
        kept, passed = np.zeros((len(all_grams), len(found))), np.ones((len(all_contexts), len(found)))
        for language, (known, context, count) in enumerate(found):
            if not len(known):
                continue
            at = np.searchsorted(all_contexts, context)
            total, kinds = np.bincount(at, count, len(all_contexts)), np.bincount(at, minlength=len(all_contexts))
            kept[np.searchsorted(all_grams, known), language] = (count - DISCOUNT) / total[at]
            seen = total > 0
            passed[seen, language] = DISCOUNT * kinds[seen] / total[seen]
        return Tables(all_grams, kept, all_contexts, passed)

    def surprise(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Nats that each word costs under each language."""
        line, first = padded(codes, start, end)
        chance = np.full((int((end - start + 1).sum()), len(self.languages)), 1 / ALPHABET_SIZE)
        for size, table in enumerate(self.tables, 1):
            gram, context = grams(line, first, size)
            seen = among(context, table.contexts)
            chance[seen] *= table.passed[np.searchsorted(table.contexts, context[seen])]
            seen = among(gram, table.grams)
            chance[seen] += table.kept[np.searchsorted(table.grams, gram[seen])]
        return np.add.reduceat(-np.log(chance), np.cumsum(end - start + 1) - (end - start + 1)) if len(start) else chance

    def costs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats of each word under each language, characters of each word, and the first word of each text; distinct words are scored once."""
        codes, start, end, bounds = find_letters(texts)
        _, one_each, place = np.unique(span_fingerprints(mix(codes.astype(np.uint64)), start, end), return_index=True, return_inverse=True)
        cost = self.surprise(codes, start[one_each], end[one_each])[place] if len(start) else np.zeros((0, len(self.languages)))
        return cost, end - start + 1, bounds

    def cross_entropies(self, cost: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters."""
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(cost, axis=0)])
        sizes = np.concatenate([[0], np.cumsum(size)])
        length = sizes[bounds[1:]] - sizes[bounds[:-1]]
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(length, 1)[:, None], length

    def calibrate(self, texts: list[str], labels: list[str]) -> None:
        """Learn how badly a language's own texts fit it, by length, from texts that the models have not seen.

        The texts are cut into pieces of each length. The limit lies twice as
        far above the median as 99 % of the pieces reach. Lengths with too few
        pieces take the limit of the next shorter one, and languages with too
        few words the loosest of the others; without any, nothing is rejected.
        """
        learned = np.full_like(self.limits, np.nan)
        for language, name in enumerate(self.languages):
            cost, size, bounds = self.costs([x for x, label in zip(texts, labels, strict=True) if label == name])
            for step in range(LENGTHS):
                first, _ = cut_pieces(size, bounds, step)
                length = np.add.reduceat(size, first) if len(first) else size
                fit = np.add.reduceat(cost[:, language], first)[length >= 1 << step] / length[length >= 1 << step] if len(first) else length
                if len(fit) < LEAST_PIECES:
                    learned[language, step:] = learned[language, step - 1] if step else np.nan
                    break
                middle, high = np.quantile(fit, [0.5, 0.99])
                learned[language, step] = 2 * high - middle
        loosest = np.where(np.isnan(learned), -np.inf, learned).max(axis=0, initial=-np.inf)
        self.limits = np.where(np.isnan(learned), np.where(np.isinf(loosest), np.inf, loosest), learned)

    def foreign_share(self, cost: np.ndarray, size: np.ndarray, bounds: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Share of each text's characters in pieces that fit its language worse than the language's own do."""
        first, text = cut_pieces(size, bounds, LENGTHS - 1)
        if not len(first):
            return np.zeros(len(language))
        own = cost[np.arange(len(cost)), np.repeat(language, np.diff(bounds))]
        length = np.add.reduceat(size, first)
        foreign = np.add.reduceat(own, first) / length > self.limit(language[text], length)
        return np.bincount(text, length * foreign, len(language)) / np.maximum(np.bincount(text, length, len(language)), 1)

    def limit(self, language: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Highest accepted cross-entropy of texts of these languages and numbers of characters."""
        return self.limits[language, np.minimum(np.log2(np.maximum(length, 1)).astype(np.int64), LENGTHS - 1)]


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample_characters: int = SAMPLE_CHARACTERS) -> LanguageModels:
    """Fit the models on labelled texts.

    About `sample_characters` characters per language are used, in whole texts
    picked by a hash, so the model and what reaches the driver stay bounded at
    any corpus size. A tenth of them calibrate the rejection. Rows without text
    or language are left out.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    known = known.select(F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text"), F.xxhash64(F.col(id_column), F.lit("sample")).alias("dice"))
    sizes = known.groupBy("language").agg(F.sum(F.length("text")).alias("size")).collect()
    if not sizes:
        return LanguageModels({})
    share: Column = F.lit(0.0)
    for language, size in sizes:
        share = F.when(F.col("language") == language, min(1.0, sample_characters / max(size, 1))).otherwise(share)
    picked = known.where(F.pmod("dice", F.lit(1 << 30)) < share * F.lit(1 << 30)).withColumn("fold", F.pmod(F.shiftright("dice", 32), F.lit(10)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                held = [x for x, own in zip(batch["text"].to_pylist(), batch["language"].to_pylist(), strict=True) if own == language]
                codes, start, end, _ = find_letters(held)
                _, one_each, times = np.unique(span_fingerprints(mix(codes.astype(np.uint64)), start, end), return_index=True, return_counts=True)
                words = [codes[start[k] : end[k]].tobytes().decode("utf-32-le") for k in one_each]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(words), pa.string()), pa.array(words, pa.string()), pa.array(times, pa.int64())], ["language", "word", "n"])

    calibration = picked.where("fold = 0")
    counted = picked.where("fold > 0").select("language", "text").mapInArrow(count, "language string, word string, n bigint")
    counted = counted.groupBy("language", "word").agg(F.sum("n").alias("n")).toPandas()
    models = LanguageModels({x: (own["word"].tolist(), own["n"].to_numpy()) for x, own in counted.sort_values("word").groupby("language")})
    held = calibration.where(F.col("language").isin(models.languages)).select("text", "language").toPandas()
    models.calibrate(held["text"].tolist(), held["language"].tolist())
    return models


def _judge(own: LanguageModels, texts: list[str | None]) -> dict[str, pa.Array]:
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    lowest, accepted = np.full(len(texts), np.nan), np.zeros(len(texts), bool)
    if own.languages:
        costs = own.costs(texts)
        entropy, length = own.cross_entropies(*costs)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        lowest = np.where(length > 0, least, np.nan)
        scores = np.where(length > 0, 1 / np.exp(SHARPNESS * (least[:, None] - entropy)).sum(axis=1), 0.0)
        accepted = (length > 0) & (own.foreign_share(*costs, best) <= MOST_FOREIGN)
        names = [own.languages[k] if n else UNDETERMINED for k, n in zip(best, length, strict=True)]
    return {"language": pa.array(names, pa.string()), "score": pa.array(scores), "cross_entropy": pa.array(lowest, from_pandas=True), "accepted": pa.array(accepted)}


def identify(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of each text.

    Returns one row per input row: id, language, score (0 to 1: confidence
    against the other languages), cross_entropy (nats per character) and
    accepted. A null text or one without letters is `und` with score 0 and not
    accepted, as is every text when no language was learned. Ties go to the
    first language in order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                yield pa.RecordBatch.from_pydict({"id": chunk["id"], **_judge(shared.value, chunk["text"].to_pylist())})

    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    found = docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(predict, RESULT)
    return found.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """The documents whose language the models accept, unchanged and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, text_column):
                yield chunk.filter(_judge(shared.value, chunk[text_column].to_pylist())["accepted"])

    return docs.mapInArrow(keep, docs.schema)
