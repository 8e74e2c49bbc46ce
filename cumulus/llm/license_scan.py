"""Find license notices in texts, also when they were reworded or rewrapped.

A notice is compared with its template by patience alignment: words that are
unique in both are anchors, the longest increasing run of anchors is kept, and
the gaps between them are aligned the same way. The share of template words
aligned is the coverage. Similar licenses differ in a few words only, so these
must be aligned whatever the coverage.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import LAST_ID, among
from cumulus.llm.text import ALPHANUMERIC_FOLDED, find_words, in_chunks

#: Whole license texts and their usual notices, each with the phrases that tell it from similar ones. The first word
#: of the first phrase is rare in other texts.
TEMPLATES = "license_templates.jsonl"
#: Versions and variants: a notice that holds one more than its template names another license.
VARIANTS = "1 2 3 4 5 nc sa nd noncommercial sharealike noderivatives noderivs lesser library affero"
LICENSE = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])
RESULT_DDL = "id bigint, licenses array<struct<license:string,start:bigint,end:bigint,coverage:double>>"


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that ascends in both places, by patience sorting. pairs ascend in the first."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for number, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            piles.append(number)
        else:
            tops[pile], piles[pile] = place, number
    run, at = [], piles[-1] if piles else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned places (text, template), ascending in both."""
    aligned, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        if a == b or c == d:
            continue
        times, wanted = Counter(text[a:b]), Counter(template[c:d])
        place = {x: k for k, x in enumerate(template[c:d], c) if wanted[x] == 1 and times[x] == 1}
        anchors = longest_increasing([(k, place[x]) for k, x in enumerate(text[a:b], a) if x in place])
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        aligned += anchors
        if anchors:
            open_gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(aligned)


def known_templates() -> list[dict]:
    """The template table of this package: license, text and distinguishing phrases."""
    return [json.loads(x) for x in files("cumulus.llm").joinpath(TEMPLATES).read_text("utf-8").splitlines()]


def find_licenses(docs: DataFrame, templates: list[dict] | None = None, least_coverage: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License texts and notices of each document.

    Returns one row per input row: id and licenses (license, start and end as
    word positions, coverage), by start and then license. Every place where
    the first distinguishing word of a template occurs is aligned with the
    whole template. It counts from `least_coverage` of the template's words, if
    each distinguishing phrase is aligned too; of overlapping ones the one with
    the most aligned words stays. Words are compared without case and
    punctuation. Null and empty texts have none. Rows that repeat an id are
    scanned each. Other columns are ignored.
    """
    table = known_templates() if templates is None else templates

    def prints_of(texts: list[str]) -> list[list[int]]:
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC_FOLDED)
        return [words.prints[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]

    names, forms = [x["license"] for x in table], prints_of([x["text"] for x in table])
    phrases = [prints_of(x["distinguishing"]) for x in table]
    variants = set(prints_of([VARIANTS])[0])
    # Where each phrase stands in its template.
    stands = [[[k for k in range(len(form)) if form[k : k + len(x)] == x] for x in own] for form, own in zip(forms, phrases, strict=True)]
    seeds_of = sorted((own[0][0], form, place) for form, own in enumerate(phrases) for place, x in enumerate(forms[form]) if x == own[0][0])
    prints = np.array([x[0] for x in seeds_of], np.uint64)
    owner, places = (np.array([x[k] for x in seeds_of], np.int64) for k in (1, 2))

    def is_named(words: list, form: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether what tells this license from others is aligned, and no variant stands between."""
        held = {y for _, y in pairs}
        if not all(any(held.issuperset(range(k, k + len(x))) for k in at) for x, at in zip(phrases[form], stands[form], strict=True)):
            return False
        aligned = {x for x, _ in pairs}
        return not names[form].endswith("notice") or not any(words[k] in variants and k not in aligned for k in range(pairs[0][0], pairs[-1][0]))

    def notices(words: list, low: int, high: int, seeds: list[tuple[int, int]]) -> list[dict]:
        """seeds: template and the word where it would begin, ascending."""
        found, done = [], {}
        for form, begin in seeds:
            length = len(forms[form])
            slack = length // 4 + 1
            if begin < done.get(form, -length):
                continue
            a, b = max(low, begin - slack), min(high, begin + length + slack)
            if b - a < least_coverage * length:
                continue
            near = words[a:b]
            pairs = align(near, forms[form])
            if len(pairs) >= least_coverage * length:
                # The seed may belong elsewhere in the template; the alignment tells where the whole of it lies.
                (x, y), (u, v) = pairs[0], pairs[-1]
                a, b = max(low, a + x - y - slack), min(high, a + u + length - v + slack)
                near = words[a:b]
                pairs = align(near, forms[form])
            if len(pairs) >= least_coverage * length and is_named(near, form, pairs):
                start, end = a + pairs[0][0], a + pairs[-1][0] + 1
                done[form] = end
                found.append((len(pairs), {"license": names[form], "start": start - low, "end": end - low, "coverage": len(pairs) / length}))
        kept: list[dict] = []
        for _, x in sorted(found, key=lambda x: (-x[0], -x[1]["coverage"], x[1]["license"])):
            if all(x["end"] <= y["start"] or y["end"] <= x["start"] for y in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: (x["start"], x["license"]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch):
                words = find_words(chunk["text"], ALPHANUMERIC_FOLDED)
                at = np.flatnonzero(among(words.prints, prints))
                seen = words.prints[at]
                low, high = np.searchsorted(prints, seen), np.searchsorted(prints, seen, side="right")
                text = np.searchsorted(words.bounds, at, side="right") - 1
                seeds: dict[int, set] = {}
                for own, place, a, b in zip(text.tolist(), at.tolist(), low.tolist(), high.tolist(), strict=True):
                    seeds.setdefault(own, set()).update((int(owner[k]), place - int(places[k])) for k in range(a, b))
                line = words.prints.tolist() if seeds else []
                found = [notices(line, int(words.bounds[k]), int(words.bounds[k + 1]), sorted(seeds[k])) if k in seeds else [] for k in range(len(chunk))]
                yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(found, pa.list_(LICENSE))], ["id", "licenses"])

    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))
    result = docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(scan, RESULT_DDL)
    return result.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)
