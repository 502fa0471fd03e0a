"""Licence scan: ordered signature rules over whole texts.

Hundreds of patterns would be slow on every text, so each is tried only where
its keyword occurs.  Detections that lie inside one another are resolved by
rank, then by length; the surviving ones name the document's licences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.license_rules import Rule, default_rules
from cabmeter.llm.text_batches import small_batches, utf8, words_of
from cabmeter.session import ship_code


class Scanner:
    """Compiled rules, found by their keywords."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        self.by_keyword = defaultdict(list)
        for number, rule in enumerate(self.rules):
            whole_words = re.compile(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])".encode())
            self.by_keyword[rule.keyword.encode()].append((number, whole_words))
        self.keywords = frozenset(self.by_keyword)

    def detections(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Surviving matches as (first word, end word, rule number), in text order."""
        present = self.keywords.intersection(words)
        if not present:
            return []
        text = b" ".join(words)
        spans = sorted(
            (*match.span(), number) for k in present for number, pattern in self.by_keyword[k] for match in pattern.finditer(text)
        )
        found, at, word = [], 0, 0
        for start, end, number in spans:
            word += text.count(b" ", at, start)
            at = start
            found.append((word, word + text.count(b" ", start, end) + 1, number))
        return self.resolve(found)

    def resolve(self, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Drop every match nested with a better one; rules that always count neither drop nor are dropped.

        Better is the lower rank, then the longer match, then the earlier
        rule.  Matches kept so far are never nested, so both their starts and
        their ends ascend, and one search finds the only ones to compare with.
        """
        always = [f for f in found if self.rules[f[2]].always]
        others = [f for f in found if not self.rules[f[2]].always]
        starts, ends, kept = [], [], []
        for start, end, number in sorted(others, key=lambda f: (self.rules[f[2]].rank, f[0] - f[1], f[2], f[0])):
            i = bisect_left(starts, start)
            inside_left = i > 0 and ends[i - 1] >= end
            nested_right = i < len(starts) and (ends[i] <= end or starts[i] == start)
            if not inside_left and not nested_right:
                starts.insert(i, start)
                ends.insert(i, end)
                kept.append((start, end, number))
        return sorted(always + kept)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find licence names, notices and texts in every whole document.

    Returns ``doc_id``, ``n_words``, ``found`` (an array of ``label``,
    ``first_word`` counted from 0, ``n_words``, ``confidence`` and ``phrase``,
    true for rules whose every match counts) and ``score``, the highest
    confidence found, or 0.  Words are runs of letters, digits and non-ASCII
    characters, compared without ASCII case.  A null text counts as empty;
    repeated rows give equal rows; other columns are ignored.
    """
    ship_code()
    rules = list(default_rules() if rules is None else rules)
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64()), ("phrase", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in small_batches(batches):
            counts, found = [], []
            for text in utf8(batch.column(1)):
                words = words_of(text)
                counts.append(len(words))
                found.append([
                    {"label": r.label, "first_word": start, "n_words": end - start, "confidence": r.confidence, "phrase": r.always}
                    for start, end, number in scanner.detections(words) for r in [rules[number]]
                ])
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()), "found": pa.array(found, pa.list_(match)),
                "score": pa.array([max((f["confidence"] for f in row), default=0.0) for row in found], pa.float64()),
            })

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(
        scan,
        "doc_id long, n_words long, found array<struct<label: string, first_word: long, n_words: long, "
        "confidence: double, phrase: boolean>>, score double",
    )
