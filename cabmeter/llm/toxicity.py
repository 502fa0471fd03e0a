"""Toxic passages by maximum-scoring segments of token log-odds.

A lexicon gives each token the log-odds of appearing in toxic rather than
clean documents, smoothed by a Dirichlet prior in proportion to the token's
overall use (Monroe et al., "Fightin' Words", 2008).  One linear scan finds
every maximal-scoring passage of a text (Ruzzo and Tompa, 1999).  The chance
that clean text of the same length holds a passage as high follows an
extreme-value law (Karlin and Altschul, 1990), and a logistic curve turns
that evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.llm.common import fresh, written

TOKEN = re.compile(r"[^\W_]+")
#: Beginnings that stand for a token whose full form is rare.
STEMS = (6, 5, 4, 3)
#: Score of a token outside the lexicon.
ORDINARY = -0.1
#: Passages expected less often than this in a clean text of the same length are significant.
SIGNIFICANT = 0.05
PASSAGES = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("log_odds", T.DoubleType()),
]))


def forms(token: str) -> set[str]:
    """A token and its beginnings, which are marked so that they differ from whole tokens."""
    return {token} | {token[:n] + "*" for n in STEMS if len(token) > n}


@dataclass
class ToxicityModel:
    """Counts of the lexicon's forms in toxic and clean documents, and the calibration."""

    counts: dict[str, tuple[int, int]] = field(default_factory=dict)
    toxic_total: int = 0
    clean_total: int = 0
    prior: float = 0.1
    rate: float = 1.0  # lambda of the extreme-value law
    size: float = 1.0  # K of the extreme-value law
    full_size: float = 1.0  # K where repeated tokens count in full
    weights: tuple[float, float, float] = (-20.0, 0.0, 0.0)

    def log_odds(self, form: str, but: int | None = None) -> float:
        """Log-odds of a form; ``but`` leaves out one document of that label."""
        toxic, clean = self.counts[form]
        mass = self.prior * (toxic + clean)
        toxic, clean = toxic - (but == 1), clean - (but == 0)
        rest = self.prior * (self.toxic_total + self.clean_total) - mass
        return math.log((toxic + mass) / (self.toxic_total - toxic + rest)) - math.log((clean + mass) / (self.clean_total - clean + rest))

    def token_score(self, token: str, but: int | None = None) -> float:
        """The strongest log-odds among a token's forms, or the ordinary score."""
        return max([self.log_odds(f, but) for f in forms(token) if f in self.counts], default=ORDINARY)

    def expected(self, score: float, tokens: int, size: float | None = None) -> float:
        """Passages of at least ``score`` that clean text of this length holds by chance."""
        return (size or self.size) * tokens * math.exp(-self.rate * score)

    def evidence(self, passages: list[tuple[int, int, float]], tokens: int) -> tuple[float, float]:
        """Extreme-value evidence of the best passage, and of all significant passages together."""
        found = [
            self.rate * s - math.log(self.size * tokens) for _, _, s in passages if self.expected(s, tokens) < SIGNIFICANT
        ]
        return min(max(found, default=0.0), 50.0) / 10, math.log1p(sum(found))

    def probability(self, evidence: tuple[float, float]) -> float:
        z = self.weights[0] + self.weights[1] * evidence[0] + self.weights[2] * evidence[1]
        return 1 / (1 + math.exp(-min(max(z, -500), 500)))


def maximal_segments(scores: Iterable[tuple[int, float]], gap: float = ORDINARY) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments ``(first, last, score)`` in one linear scan.

    ``scores`` lists ``(position, score)`` by position; every position left
    out scores ``gap``, which must be negative.
    """
    found: list[list] = []  # first, last, total before, total after, latest segment with a lower total before
    total, at = 0.0, 0
    for position, score in scores:
        total += gap * (position - at)
        before, total, at = total, total + score, position + 1
        if score <= 0:
            continue
        first, k = position, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append([first, position, before, total, k])
                break
            first, _, before, _, lower = found[k]
            del found[k:]
            k = lower
    return [(a, b, after - before) for a, b, before, after, _ in found]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = 20_000, min_z: float = 4.0
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled rows (those with the lowest id hash).

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; null rows are ignored), and ``training`` picks its rows
    to learn from.  Texts that repeat count once.  The lexicon holds all
    forms of these texts that surely lean towards toxic documents.
    Without documents of both kinds the model gives every text one low score.
    """
    chosen = (
        labels.where(training & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy(F.xxhash64("text").alias("copy")).agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    train = written(rows.where("text is not null").select("toxic", "text"), "toxicity-training")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [sorted({f for w in set(TOKEN.findall(t.lower())) for f in forms(w)}) for t in batch.column(1).to_pylist()]
            toxic = np.repeat(batch.column(0).to_numpy(), [len(s) for s in seen])
            yield pa.record_batch([pa.array([f for s in seen for f in s], pa.string()), pa.array(toxic)], ["form", "toxic"])

    counted = written(
        train.mapInArrow(count, "form string, toxic int").groupBy("form")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")),
        "toxicity-counts",
    )
    toxic_total, clean_total = counted.agg(F.sum("t"), F.sum("c")).first()
    if not toxic_total or not clean_total:
        return ToxicityModel()
    model = ToxicityModel({}, toxic_total, clean_total)
    mass = model.prior * (F.col("t") + F.col("c"))
    rest = model.prior * (toxic_total + clean_total) - mass
    odds = F.log((F.col("t") + mass) / (toxic_total - F.col("t") + rest)) - F.log((F.col("c") + mass) / (clean_total - F.col("c") + rest))
    z = odds / F.sqrt(1 / (F.col("t") + mass) + 1 / (F.col("c") + mass))
    lexicon = counted.withColumn("z", z).where(F.col("z") >= min_z)
    model.counts = {r.form: (r.t, r.c) for r in lexicon.collect()}
    _fit_extremes(model)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [_scan(model, t.lower(), {}, k) for k, t in zip(kinds, texts)]
            yield pa.record_batch([
                batch.column(0), pa.array([n for n, *_ in found], pa.int64()),
                *(pa.array([[s for *_, s in f[k]] for f in found], pa.list_(pa.float64())) for k in (1, 2)),
            ], ["toxic", "tokens", "scores", "full"])

    rows = train.mapInArrow(passages, "toxic int, tokens long, scores array<double>, full array<double>").collect()
    model.full_size = _chance_size(model, [(r.tokens, r.full) for r in rows if not r.toxic])
    _calibrate(model, [(r.toxic, r.tokens, [(0, 0, s) for s in r.scores]) for r in rows])
    return model


def _fit_extremes(model: ToxicityModel) -> None:
    """Find the rate at which the mean of exp(rate * score) over clean tokens is one."""
    chances = [(c + model.prior * (t + c)) / (model.clean_total * (1 + model.prior)) for t, c in model.counts.values()]
    scores = [model.log_odds(f) for f in model.counts]
    ordinary = max(1e-9, 1 - sum(chances))
    low, high = 0.0, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = ordinary * math.exp(middle * ORDINARY) + sum(p * math.exp(min(700, middle * s)) for p, s in zip(chances, scores))
        low, high = (middle, high) if mean < 1 else (low, middle)
    model.rate = max(low, 1e-3)


def _chance_size(model: ToxicityModel, clean: list[tuple[int, list[float]]], floor: float = 1.0) -> float:
    """Size of the extreme-value law from the lengths and passage scores of clean texts."""
    seen = sum(s >= floor for _, scores in clean for s in scores)
    return (seen + 0.5) / (sum(n for n, _ in clean) * math.exp(-model.rate * floor) + 1)


def _calibrate(model: ToxicityModel, scored: list[tuple[int, int, list]]) -> None:
    """Set the size of the extreme-value law from clean texts, then fit the logistic curve."""
    model.size = _chance_size(model, [(n, [s for *_, s in p]) for y, n, p in scored if not y])
    x = np.array([(1.0, *model.evidence(p, n)) for _, n, p in scored])
    y = np.array([k for k, *_ in scored], float)
    w = np.zeros(3)
    ridge = np.diag([1e-6, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(3), x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    model.weights = tuple(float(v) for v in w)


def _scan(
    model: ToxicityModel, text: str, known: dict[str, float], but: int | None = None
) -> tuple[int, list[tuple[int, int, float]], list[tuple[int, int, float]]]:
    """Return the number of tokens and two lists of maximal passages of a lower-cased text.

    The first list is evidence on the whole text: the nth time that it repeats
    a token counts as 1/n, since words come in bursts.  In the second every
    token counts in full, so a passage scores the same wherever it stands.
    """
    tokens = TOKEN.findall(text)
    for token in set(tokens).difference(known):
        known[token] = model.token_score(token, but)
    if not any(known[t] > 0 for t in set(tokens)):
        return len(tokens), [], []
    seen: Counter[str] = Counter()
    scores, full = [], []
    for i, token in enumerate(tokens):
        if known[token] != ORDINARY:
            seen[token] += 1
            scores.append((i, known[token] / seen[token]))
            full.append((i, known[token]))
    found = maximal_segments(scores)
    return len(tokens), found, found if scores == full else maximal_segments(full)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    Whole texts are scored.  Passages give character positions and the summed
    log-odds of every significant passage.  Null, empty and wordless texts get
    the score of a text without passages.  If ``docs`` has a column of one of
    these names, the new one gets trailing underscores.
    """
    names = [fresh(docs, "toxicity"), fresh(docs, "toxic_passages")]
    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.DoubleType()), T.StructField(names[1], PASSAGES)])
    at = docs.columns.index(text)
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            values, spans = [], []
            for t in batch.column(at).to_pylist():
                if len(known) > 1_000_000:
                    known = {}
                tokens, found, full = _scan(model, (t or "").lower(), known)
                values.append(model.probability(model.evidence(found, tokens)))
                found = [f for f in full if model.expected(f[2], tokens, model.full_size) < SIGNIFICANT]
                places = [m.span() for m in TOKEN.finditer(t.lower())] if found else []
                spans.append([{"start": places[a][0], "end": places[b][1], "log_odds": s} for a, b, s in found])
            yield pa.record_batch([*batch.columns, pa.array(values, pa.float64()), pa.array(spans, passage)], [*docs_names, *names])

    docs_names = docs.columns
    return docs.mapInArrow(score, schema)
