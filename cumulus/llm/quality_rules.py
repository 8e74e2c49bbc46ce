"""Learn readable rules that tell poor texts from good ones.

Every text is reduced to a few counts. From labelled texts, sequential covering
learns an ordered list of rules: a rule grows by the threshold that best
separates poor texts from good ones until no good text fits it, loses the
thresholds that don't hold up on texts it has not seen, and then takes the
texts it covers out of the next rule's way. The list becomes one conditional
expression, so judging the whole corpus needs no model and no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID
from cumulus.llm.text import ANY_WORD, cover, find_words, in_chunks, mix, per_text, span_fingerprints

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_digits"]
#: What rules may test, in Spark SQL over the counts. A text without words has 0 everywhere. None of them
#: changes by itself as a text gets longer, as the share of distinct words would.
FEATURES = {
    "characters_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}
MOST_LABELLED = 50_000
MOST_CONDITIONS = 4
#: Of the unseen texts that a rule covers, so many must be poor.
LEAST_PRECISION = 0.9


def count_texts(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The COUNTS of each text."""
    words = find_words(texts, ANY_WORD)
    data, offsets, count = words.data, words.offsets, len(words.bounds) - 1
    owner = words.text_of()
    own = lambda prints, text: mix(prints + mix(text.astype(np.uint64)))

    first, prints = words.windows(WINDOW)
    _, place, times = np.unique(own(prints, owner[first]), return_inverse=True, return_counts=True)
    again = first[times[place] > 1]

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_text = np.concatenate([np.arange(count), np.searchsorted(offsets, breaks, side="right") - 1])
    line_text = np.sort(line_text)
    line_end = np.append(line_start[1:], len(data))
    # A line ends before its break, the last one of a text at the text's end.
    line_end = np.where(np.append(line_text[1:] == line_text[:-1], False)[: len(line_end)], line_end - 1, offsets[line_text + 1])
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    lines = own(span_fingerprints(ANY_WORD.value[data], line_start[filled], line_end[filled]), line_text[filled])
    _, one_each = np.unique(lines, return_index=True)
    in_text = np.bincount(line_text[filled], minlength=count)

    inside = ANY_WORD.member[data]
    letters = ((data >= 97) & (data <= 122)) | ((data >= 65) & (data <= 90)) | (data >= 128)
    digits = (data >= 48) & (data <= 57)
    return [
        np.diff(words.bounds),
        per_text(inside & ((data & 0xC0) != 0x80), offsets),
        per_text(np.isin(data, list(SYMBOLS)), offsets),
        in_text - np.bincount(line_text[filled][one_each], minlength=count),
        per_text(cover(len(words.prints), again, again + WINDOW), words.bounds),
        in_text,
        per_text(inside & ~letters & ~digits, offsets),
        per_text((data >= 65) & (data <= 90), offsets),
        per_text(digits, offsets),
    ]


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of each whole text, one row per input row.

    n_words; word_chars (code points in words); n_symbols (any of #*$%&|<>);
    n_dup_lines (lines with a word that equal an earlier one of the text);
    n_repeat_words (words in five-word windows that the text holds twice or
    more); n_lines (with a word); n_marks (ASCII characters in words other than
    letters and digits); n_capitals (A to Z); n_digits. Null and empty texts have
    0 everywhere. Other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                yield pa.RecordBatch.from_arrays([chunk["id"], *(pa.array(x.astype(np.int64)) for x in count_texts(chunk["text"]))], ["id", *COUNTS])

    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    found = docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(measure, ", ".join(f"{x} bigint" for x in ["id", *COUNTS]))
    return found.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def fits(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] >= self.threshold) == self.at_least

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """Texts that meet all conditions are poor; of those it covered when tested, `precision` were."""

    conditions: tuple[Condition, ...]
    precision: float

    def fits(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([x.fits(values) for x in self.conditions])

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def shortest_between(low: float, high: float) -> float:
    """The number with the fewest digits that is above `low` and at most `high`."""
    for digits in range(1, 17):
        if low < (short := float(f"{(low + high) / 2:.{digits}g}")) <= high:
            return short
    return float(high)


def best_condition(values: dict[str, np.ndarray], poor: np.ndarray) -> Condition | None:
    """The threshold that makes the covered texts purest while it keeps many poor ones; None if none helps."""
    most, best = 0.0, None
    before = np.log2(poor.mean())
    for feature, column in values.items():
        order = np.argsort(column, kind="stable")
        column, own = column[order], poor[order]
        cut = np.flatnonzero(column[1:] > column[:-1]) + 1
        below_poor, below = np.cumsum(own)[cut - 1], cut
        for at_least, hit, total in ((False, below_poor, below), (True, own.sum() - below_poor, len(own) - below)):
            gain = hit * (np.log2(np.maximum(hit, 0.5) / total) - before)
            if len(gain) and gain.max() > most + 1e-9:
                most, k = gain.max(), int(gain.argmax())
                best = Condition(feature, at_least, shortest_between(float(column[cut[k] - 1]), float(column[cut[k]])))
    return best


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, test: np.ndarray, least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """Sequential covering. `test` marks the texts on which rules are pruned and accepted; the others grow them."""
    rules, left = [], np.ones(len(poor), bool)
    select = lambda mask: {name: column[mask] for name, column in values.items()}
    while (grow := left & ~test)[poor].any():
        conditions, covered = [], grow.copy()
        while len(conditions) < MOST_CONDITIONS and not poor[covered].all() and (found := best_condition(select(covered), poor[covered])):
            conditions.append(found)
            covered &= found.fits(values)
        judged, best = left & test, None
        for size in range(len(conditions), 0, -1):
            rule = tuple(conditions[:size])
            hit = poor[judged & Rule(rule, 0).fits(values)]
            # Of the prefixes that are precise enough, the one that gets most texts right stays.
            if len(hit) and hit.mean() >= least_precision and (best is None or 2 * hit.sum() - len(hit) >= best[0]):
                best = (2 * hit.sum() - len(hit), Rule(rule, float(hit.mean())))
        if best is None:
            break
        rules.append(best[1])
        left &= ~best[1].fits(values)
    return rules


def with_features(counts: DataFrame) -> DataFrame:
    """The counts with the features beside them."""
    return counts.select("*", *(F.expr(f"CASE WHEN n_words > 0 THEN CAST({sql} AS DOUBLE) ELSE 0D END").alias(name) for name, sql in FEATURES.items()))


def learn_from_labels(counts: DataFrame, labels: DataFrame, poor: Column, most_labelled: int = MOST_LABELLED, id_column: str = "doc_id") -> list[Rule]:
    """Learn rules from the counts of labelled texts.

    `poor` is a condition on the columns of `labels`; rows where it is null
    count as unlabelled. At most about `most_labelled` labelled texts are used,
    picked by a hash of their id, so what reaches this process is bounded. A
    third of them test the rules. Without texts of both kinds there are no rules.
    """
    known = with_features(counts).join(labels.select(id_column, poor.alias("is_poor")).where("is_poor IS NOT NULL"), id_column)
    share = most_labelled / max(known.count(), 1)
    dice = F.xxhash64(F.col(id_column), F.lit("labelled"))
    held = known.where(F.pmod(dice, F.lit(1 << 30)) < share * (1 << 30)).select(*FEATURES, "is_poor", F.pmod(F.shiftright(dice, 32), F.lit(3)).alias("fold"), dice.alias("dice")).toPandas()
    held = held.sort_values(["dice", *FEATURES], ignore_index=True)
    target = held["is_poor"].to_numpy(bool)
    if target.all() or not target.any():
        return []
    return learn_rules({x: held[x].to_numpy(float) for x in FEATURES}, target, held["fold"].to_numpy() == 0)


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that a text with features meets, from 1; null where none does."""
    if not rules:
        return F.lit(None).cast("int")
    return F.expr("CASE " + " ".join(f"WHEN {rule} THEN {k}" for k, rule in enumerate(rules, 1)) + " END")
