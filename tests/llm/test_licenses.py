"""Licence scan against a plain phrase count and hand-labelled texts."""

from __future__ import annotations

import re

import pytest

from cabmeter.llm import queries
from cabmeter.llm.license_rules import Rule, default_rules
from cabmeter.llm.licenses import Scanner, scan_licenses

#: Made-up notices and the labels that a reader would give them.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "See https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
    "mit der Lizenz, by the general, a public notice": "",
}


def test_notices_get_their_labels(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    for row in scan_licenses(docs).collect():
        labels = sorted({f.label for f in row.found})
        assert ",".join(labels) == list(NOTICES.values())[row.doc_id], list(NOTICES)[row.doc_id]
        assert (row.score > 0) == bool(labels) and row.score <= 1


def test_phrases_are_counted_in_whole_texts(spark, tmp_path):
    texts = [
        None, "", " \n", "MIT\tlicense! mit-License, smit license, mit licenses", "cc_by cc by x éMIT License CC\n\nBY", "x " * 50_000 + "Apache-License",
        "GNU general public license " * 3000, "gnu general public", "ＭIT License mit license",
    ]
    rows = [(i, t, "a", 1.0) for i, t in enumerate(texts)] + [(None, "mit license", "a", 1.0)] * 2
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, labels string, score double").write.parquet(f"{folder}/documents.parquet")
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = []
    for doc_id, text, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    result = queries.document_licenses(spark, folder)
    got = [tuple(r)[:6] for r in result.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in result.collect())


def test_nested_matches_are_resolved_by_rank_then_length():
    rules = [Rule(label, "w", "w", rank, 0.5, always) for label, rank, always in (("a", 1, False), ("b", 2, False), ("c", 2, False), ("d", 9, True))]
    scanner = Scanner(rules)
    assert scanner.resolve([(0, 10, 1), (2, 4, 0)]) == [(2, 4, 0)]  # a better rank wins although it is shorter
    assert scanner.resolve([(0, 10, 1), (2, 4, 2)]) == [(0, 10, 1)]  # the longer one of equal rank
    assert scanner.resolve([(0, 10, 1), (0, 10, 2)]) == [(0, 10, 1)]  # the earlier rule of equal spans
    assert scanner.resolve([(0, 5, 1), (3, 8, 2)]) == [(0, 5, 1), (3, 8, 2)]  # overlapping, not nested
    assert scanner.resolve([(2, 3, 3), (0, 10, 1), (2, 4, 0), (5, 6, 2)]) == [(2, 3, 3), (2, 4, 0), (5, 6, 2)]


def test_rules_are_gated_by_words_that_their_patterns_hold():
    rules = default_rules()
    assert len(rules) > 250
    for rule in rules:
        re.compile(rule.pattern)
        assert re.search(rf"\b{rule.keyword}\b", rule.pattern), rule


@pytest.mark.parametrize("text", ["", None])
def test_nothing_found(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in scan_licenses(docs).collect()] == [(1, 0, [], 0.0)]
    assert scan_licenses(docs.where("false")).count() == 0
