"""Exact ranked lexical search of a set of queries over all documents.

One pass turns every document into counts of the words that queries use; the
collection's totals come from that table.  Tasks then index the documents a
bounded chunk at a time.  Every word's posting list is cut into blocks of
similar documents, and a block's summary holds the largest value that any of
its documents has for each word.  A query skips a block only when the score of
its summary, which no document of the block can exceed, is below the query's
k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import written
from cabmeter.llm.text_batches import small_batches, utf8, words_of
from cabmeter.session import ship_code

#: Distinct words and counts (document, word) that one chunk of documents holds.
CHUNK_ENTRIES = 2_000_000
#: Words of the queries searched in one pass over the documents, and queries searched side by side in a task.
PASS_WORDS, SIDE_BY_SIDE = 4_000_000, 512
#: Width of the vectors by which documents are compared when a posting list is cut into blocks.
SKETCH = 32


class Collection(NamedTuple):
    """Totals over all documents: those with a word, and their words."""

    documents: int
    words: int


class Query(NamedTuple):
    """A query's distinct words, as numbers, and their weights times their occurrences."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def term_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(count: np.ndarray, length: np.ndarray, all_: Collection) -> np.ndarray:
    """What a word's ``count`` in documents of ``length`` words adds per weight; under a million."""
    norm = 75 + (25 * length * all_.documents) // all_.words
    return (1_000_000_000 * count) // (1000 * count + 12 * norm)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all entries of the given spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Chunk:
    """An index of some documents: their values by document and by word."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int):
        self.docs, self.terms, self.values, self.lengths = len(lengths), terms, values, lengths
        self.starts = np.cumsum(lengths) - lengths
        doc = np.repeat(np.arange(self.docs), lengths)
        self.postings = doc[np.argsort(terms, kind="stable")]
        self.ends = np.cumsum(np.bincount(terms, minlength=vocabulary))
        # Every word adds to or takes from one of a few coordinates, so similar documents get similar vectors.
        sign = np.where(terms * 2654435761 % 4294967296 >> 16 & 1, values, -values)
        flat = np.bincount(doc * SKETCH + terms * 40503 % 65536 % SKETCH, sign, self.docs * SKETCH)
        self.sketch = flat.reshape(-1, SKETCH).astype(np.float32)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        self.place = np.full(vocabulary, -1, np.int32)  # scratch
        self.weight = np.zeros(vocabulary, np.int64)  # scratch

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that hold a word, ordered by block, with their block numbers and the number of blocks."""
        docs = self.postings[self.ends[term - 1] if term else 0 : self.ends[term]]
        count = math.isqrt(len(docs))
        if count < 2:
            return docs, np.zeros(len(docs), np.int64), 1
        centres = self.sketch[docs[np.linspace(0, len(docs) - 1, count).astype(int)]]
        block = (self.sketch[docs] @ centres.T).argmax(axis=1)
        order = np.argsort(block, kind="stable")
        return docs[order], block[order], count

    def summaries(self, docs: np.ndarray, block: np.ndarray, count: int, terms: np.ndarray) -> np.ndarray:
        """Largest value in each block of each of ``terms``."""
        self.place[terms] = np.arange(len(terms))
        lengths = self.lengths[docs]
        at = _spans(self.starts[docs], lengths)
        column = self.place[self.terms[at]]
        self.place[terms] = -1
        used = column >= 0
        highest = np.zeros(count * len(terms), np.int64)
        np.maximum.at(highest, (np.repeat(block, lengths) * len(terms) + column)[used], self.values[at[used]])
        return highest.reshape(count, -1)

    def scores(self, docs: np.ndarray, query: Query) -> np.ndarray:
        self.weight[query.terms] = query.weights
        lengths = self.lengths[docs]
        at = _spans(self.starts[docs], lengths)
        total = np.add.reduceat(self.weight[self.terms[at]] * self.values[at], np.cumsum(lengths) - lengths)
        self.weight[query.terms] = 0
        return total


class Best:
    """The k best documents of a query: higher scores first, then lower ids, those without an id last."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def floor(self) -> int:
        """The least score that can still matter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor()
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]


def search_chunk(chunk: Chunk, ids: np.ndarray, queries: list[Query], best: list[Best]) -> None:
    """Bring ``best`` of every query up to date with the documents of ``chunk``."""
    users: dict[int, list[int]] = {}
    heaviest: dict[int, int] = {}
    for i, query in enumerate(queries):
        for term, weight in zip(query.terms.tolist(), query.weights.tolist()):
            users.setdefault(term, []).append(i)
            heaviest[term] = max(heaviest.get(term, 0), weight)
    seen = np.zeros((len(queries), chunk.docs), bool)
    # Rare words come first: their short lists hold the best documents, and the long lists are then mostly skipped.
    for term in sorted(users, key=lambda t: (-heaviest[t], t)):
        docs, block, count = chunk.blocks(term)
        if not len(docs):
            continue
        using = users[term]
        terms = np.unique(np.concatenate([queries[i].terms for i in using]))
        weights = np.zeros((len(terms), len(using)))
        for j, i in enumerate(using):
            weights[np.searchsorted(terms, queries[i].terms), j] = queries[i].weights
        # Whole numbers in double precision, with a margin for sums beyond its 53 bits.
        bounds = chunk.summaries(docs, block, count, terms) @ weights * (1 + 1e-9)
        edges = np.searchsorted(block, np.arange(count + 1))
        for j, i in enumerate(using):
            order = np.argsort(-bounds[:, j], kind="stable")
            done, step = 0, 1
            while done < count:
                part = order[done : done + step]
                part = part[bounds[part, j] >= best[i].floor()]
                if not len(part):
                    break
                members = docs[_spans(edges[part], edges[part + 1] - edges[part])]
                members = members[~seen[i, members]]
                if len(members):
                    seen[i, members] = True
                    best[i].add(chunk.scores(members, queries[i]), ids[members])
                done, step = done + step, step * 2


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in words, and the counts of known words, for documents with any word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths, terms, counts = [], [], []
            for text in utf8(batch.column(1)):
                words = words_of(text)
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.record_batch({
                "doc_id": batch.column(0), "length": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32())),
            })

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0")


def _search(vectors: DataFrame, queries: list[Query], vocabulary: int, all_: Collection, k: int) -> DataFrame:
    """The k best documents of every query in each partition of ``vectors``."""
    no_id = np.iinfo(np.int64).max

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= CHUNK_ENTRIES:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for table in chunks(small_batches(batches, "terms", CHUNK_ENTRIES // 4)):
            terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
            lengths = terms.value_lengths().to_numpy()
            words = np.repeat(table["length"].to_numpy(), lengths)
            values = impacts(counts.flatten().to_numpy().astype(np.int64), words, all_)
            chunk = Chunk(lengths.astype(np.int64), terms.flatten().to_numpy().astype(np.int64), values, vocabulary)
            ids = table["doc_id"].fill_null(no_id).to_numpy()
            for first in range(0, len(queries), SIDE_BY_SIDE):
                search_chunk(chunk, ids, queries[first : first + SIDE_BY_SIDE], best[first : first + SIDE_BY_SIDE])
        for query, found in zip(queries, best):
            if len(found.ids):
                yield pa.record_batch({
                    "query": pa.array(np.full(len(found.ids), query.number, np.int64)),
                    "doc_id": pa.array(found.ids, pa.int64(), mask=found.ids == no_id), "score": found.scores,
                })

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "query long, doc_id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "query_id", query_text: str = "text",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, compared
    without ASCII case.  A document scores the sum, over the query's words
    with repeats, of the word's weight (higher for rarer words) times its
    saturated count in the document, all in whole numbers.  Equal scores rank
    by ascending id; documents without any word of the query are not listed.

    Null texts hold no words.  Repeated rows of documents are ranked each;
    repeated queries count once, and different texts under one id are searched
    apart.  Queries are held in memory a part at a time, so any number can be
    searched; every part reads the documents once more.
    """
    ship_code()
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    wanted = written(queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct(), "queries")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (4 * PASS_WORDS)
    results = [
        _search_part(source, wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part), k) for part in range(parts)
    ]
    return reduce(DataFrame.unionByName, results).select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def _search_part(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = wanted.collect()
    counts = [Counter(words_of((r["text"] or "").encode())) for r in rows]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
    vectors = written(count_words(docs, vocabulary), "word-counts")
    totals = vectors.agg(F.count("*"), F.sum("length")).first()
    all_ = Collection(totals[0], totals[1] or 0)
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [term_weight(all_.documents, holding.get(i, 0)) for i in range(len(vocabulary))]
    prepared = []
    for number, words in enumerate(counts):
        terms = np.array(sorted(vocabulary[w] for w in words), np.int64)
        times = {vocabulary[w]: n for w, n in words.items()}
        if len(terms):
            prepared.append(Query(number, terms, np.array([weight[t] * times[t] for t in terms.tolist()], np.int64)))
    names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"query long, id {wanted.schema['id'].dataType.simpleString()}")
    found = _search(vectors, prepared, len(vocabulary), all_, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("id", "rank", "doc_id", "score")
