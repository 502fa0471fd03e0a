"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cabmeter.llm import lexical_search
from cabmeter.llm.lexical_search import search_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, queries, k):
    """Every query against every document, in Python integers."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in set(queries):
        ranked = []
        for doc_id, count in counts:
            norm = 100 - 25 + (25 * sum(count.values()) * n_docs) // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 12 * norm))
                for t in terms(text)
            )
            ranked.append((-score, doc_id is None, doc_id or 0, doc_id))
        best = [r for r in sorted(ranked, key=lambda r: r[:3]) if r[0] < 0][:k]
        out += [(query, rank, r[3], -r[0]) for rank, r in enumerate(best, 1)]
    return out


def made_up(rng, n, size):
    """Texts of frequent and rare made-up words."""
    vocabulary = [f"{a}{b}é" if i % 9 == 0 else f"{a}{b}" for i, (a, b) in enumerate((a, b) for a in "bcdfgklm" for b in "aeiou")]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, size))) for _ in range(n)]


@pytest.mark.parametrize("chunk, side, words", [(2_000_000, 512, 4_000_000), (600, 5, 4_000_000), (2_000_000, 512, 40)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, chunk, side, words):
    monkeypatch.setattr(lexical_search, "CHUNK_ENTRIES", chunk)
    monkeypatch.setattr(lexical_search, "SIDE_BY_SIDE", side)
    monkeypatch.setattr(lexical_search, "PASS_WORDS", words)
    rng = random.Random(1)
    docs = list(enumerate(made_up(rng, 400, 60)))
    docs += [(1000 + i, docs[7][1]) for i in range(80)] + [(7, docs[7][1]), (None, docs[7][1]), (None, "BA be"), (2000, None), (2001, " ,"), (2002, "ba " * 20_000)]
    rng.shuffle(docs)
    queries = list(enumerate(made_up(rng, 12, 20))) + [(50, None), (51, "unknown words"), (52, "ba BA, ba"), (52, "ba BA, ba"), (53, docs[0][1])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, rank int")
    got = [tuple(r) for r in search_documents(table, asked, k=20, query_id="item_id").collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_search(docs, queries, 20)))


def test_blocks_are_skipped(monkeypatch):
    """Documents that cannot reach a query's best ones are not scored."""
    import numpy as np

    rng = np.random.default_rng(0)
    # Word 0 is in every document; words 1 to 40 mark groups of documents.
    group = rng.integers(1, 41, 4000)
    term_ids, values = np.stack([np.zeros(4000, int), group], 1).ravel(), np.stack([rng.integers(1, 50, 4000), np.full(4000, 500)], 1).ravel()
    chunk = lexical_search.Chunk(np.full(4000, 2), term_ids, values, 41)
    scored = []
    monkeypatch.setattr(chunk, "scores", lambda docs, query, score=chunk.scores: scored.append(len(docs)) or score(docs, query))
    best = lexical_search.Best(5)
    lexical_search.search_chunk(chunk, np.arange(4000), [lexical_search.Query(0, np.array([0, 3]), np.array([10, 900]))], [best])
    assert set(group[best.ids]) == {3} and sum(scored) < 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
