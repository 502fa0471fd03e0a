"""Cross-entropy difference of documents between a target and a background language model.

Both models predict every character from the four before it, know all
characters of the corpus, have the same smoothing and the same total count
(Moore and Lewis, "Intelligent Selection of Language Model Training Data",
2010).  Their counts and losses are Spark tables with one row for each run of
five characters that occurs, so they grow with the corpus.  A document's score
is its mean loss under the target model minus that under the background model;
lower is closer to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import written
from cabmeter.llm.text_batches import small_batches
from cabmeter.session import ship_code

#: Characters in a run: the predicted one and those before it.
ORDER = 5
#: Different characters whose runs can be numbered in 64 bits; parts of a batch with more are halved.
ALPHABET = 7000
#: The most frequent runs, whose losses every task holds; rarer ones are joined by a shuffle.
HELD = 1_000_000
#: Bytes of text handled at once when counting and when scoring; each takes about 60 bytes of memory.
COUNTED, SCORED = 4 << 20, 1 << 20
#: Ids of target documents that are broadcast at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: How much the estimate from fewer characters weighs, in occurrences.
WEIGHT = 5.0


class Part:
    """Runs of some neighbouring characters, numbered within the characters that occur there.

    ``runs`` holds the number of the run that ends on each character and
    ``owner`` the text it lies in.
    """

    def __init__(self, codes: np.ndarray, owner: np.ndarray, alphabet: np.ndarray):
        self.alphabet = alphabet
        inside = codes[ORDER - 1 :] != 0
        self.runs = self.numbers(np.lib.stride_tricks.sliding_window_view(codes, ORDER).T)[inside]
        self.owner = owner[ORDER - 1 :][inside]

    def numbers(self, columns: np.ndarray) -> np.ndarray:
        """Numbers of runs given by their code points, one row for each place in the run."""
        place = np.zeros(0x110000, np.int64)
        place[self.alphabet] = np.arange(len(self.alphabet))
        total = place[columns[0]]
        for column in columns[1:]:
            total *= len(self.alphabet)
            total += place[column]
        return total

    def texts(self, runs: np.ndarray) -> list[str]:
        digits = [self.alphabet[runs // len(self.alphabet) ** k % len(self.alphabet)] for k in range(ORDER - 1, -1, -1)]
        characters = np.stack(digits, axis=1).astype("<u4").tobytes().decode("utf-32-le")
        return [characters[i : i + ORDER] for i in range(0, len(characters), ORDER)]


def parts(texts: list[str | None]) -> Iterator[Part]:
    """All characters of the texts, each text after NULs that stand for its start."""
    start = "\0" * (ORDER - 1)
    codes = np.frombuffer("".join(start + (t or "") for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t or "") + ORDER - 1 for t in texts])
    spans = [(ORDER - 1, len(codes))]
    while spans:
        first, end = spans.pop()
        if end <= first:
            continue
        alphabet = np.flatnonzero(np.bincount(codes[first - ORDER + 1 : end]))
        if len(alphabet) > ALPHABET and end - first > 1:
            spans += [(first, (first + end) // 2), ((first + end) // 2, end)]
        else:
            yield Part(codes[first - ORDER + 1 : end], owner[first - ORDER + 1 : end], alphabet)


def count_runs(docs: DataFrame) -> DataFrame:
    """``run``, ``n`` and ``target``: occurrences in all texts and in those with ``is_target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=COUNTED):
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in parts(batch.column(0).to_pylist()):
                runs, n = np.unique(part.runs, return_counts=True)
                seen, times = np.unique(part.runs[chosen[part.owner]], return_counts=True)
                target = np.zeros(len(runs), np.int64)
                target[np.searchsorted(runs, seen)] = times
                yield pa.record_batch([pa.array(part.texts(runs), pa.string()), pa.array(n), pa.array(target)], ["run", "n", "target"])

    counts = docs.select("text", "is_target").mapInArrow(count, "run string, n long, target long")
    return counts.groupBy("run").agg(F.sum("n").alias("n"), F.sum("target").alias("target"))


def run_losses(counts: DataFrame) -> DataFrame:
    """``run``, ``n``, and the loss of its last character under the target (``near``) and background model (``far``).

    The chance of a character after the four before it is smoothed by its
    chance after the two before it, that by its own share, and that by equal
    chances of all characters.
    """
    last = counts.groupBy(F.right("run", F.lit(1)).alias("last")).agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
    everything, chosen, alphabet = (float(x or 0) for x in last.agg(F.sum("n"), F.sum("target"), F.count("*")).first())
    # Background counts shrink to the target's total, so both models trust their counts alike.
    scale = {"target": 1.0, "n": (chosen or 1.0) / max(everything, 1.0)}

    def smoothed(count: str, context: Column, lower: Column) -> Column:
        return (F.col(count) * scale[count] + WEIGHT * lower) / (context * scale[count] + WEIGHT)

    totals = {"target": chosen, "n": everything}
    one = last.select("last", *[smoothed(c, F.lit(totals[c]), F.lit(1 / max(alphabet, 1.0))).alias(f"{c}_1") for c in scale])

    def longer(table: DataFrame, run: str, length: int, lower: DataFrame, key: str, names: tuple[str, str]) -> DataFrame:
        before = Window.partitionBy(F.left(run, F.lit(length - 1)))
        contexts = table.select("*", *[F.sum(c).over(before).alias(f"{c}_before") for c in scale])
        joined = contexts.join(lower, F.right(run, F.lit(1 if length == 3 else 3)) == F.col(key))
        return joined.select(run, *[c for c in ("n", "target") if length == ORDER], *[
            smoothed(c, F.col(f"{c}_before"), F.col(f"{c}_{names[0]}")).alias(f"{c}_{names[1]}") for c in scale
        ])

    three = counts.groupBy(F.right("run", F.lit(3)).alias("three")).agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
    three = longer(three, "three", 3, one, "last", ("1", "3"))
    five = longer(counts, "run", ORDER, three, "three", ("3", "5"))
    return five.select("run", "n", (-F.log("target_5")).alias("near"), (-F.log("n_5")).alias("far"))


def _held(losses: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The most frequent runs, ``HELD`` at most, and all others if there are any."""
    kinds = losses.count()
    if kinds <= HELD:
        return losses, None
    # Half of them, so that an inexact quantile stays within the bound.
    limit = losses.agg(F.percentile_approx("n", 1 - HELD / 2 / kinds, 10 * -(-kinds // HELD) + 10_000)).first()[0]
    frequent = F.col("n") > limit
    return losses.where(frequent), losses.where(~frequent)


def cross_entropy_scores(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``target_loss``, ``background_loss``, ``difference`` and ``symbols`` of every row.

    ``target_ids`` has the ``doc_id`` of the documents that the target model
    learns from; the background model learns from all documents.  Losses are
    means in nats per character; NULs count as the start of a text, not as
    characters.  Null and empty texts have null losses and difference.
    ``symbols`` counts the characters.  Without target documents the target
    model gives every character the same chance.  Repeated rows are scored
    each; other columns are ignored.
    """
    ship_code()
    docs = docs.select("doc_id", "text")
    chosen = target_ids.where("doc_id is not null").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    marked = docs.join(chosen, "doc_id", "left").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    losses = written(run_losses(written(count_runs(marked), "run-counts")), "run-losses")
    frequent, others = _held(losses)
    table = frequent.orderBy("run").toArrow()
    codes = np.frombuffer("".join(table["run"].to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, ORDER)
    held = docs.sparkSession.sparkContext.broadcast((codes, table["near"].to_numpy(), table["far"].to_numpy()))
    unheld = pa.list_(pa.struct([("run", pa.string()), ("times", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, near, far = held.value
        for batch in small_batches(batches, size=SCORED):
            sums, symbols = np.zeros((2, batch.num_rows)), np.zeros(batch.num_rows, np.int64)
            rare: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for part in parts(batch.column(1).to_pylist()):
                here = np.zeros(0x110000, bool)
                here[part.alphabet] = True
                usable = np.flatnonzero(here[codes].all(axis=1))
                known = np.append(part.numbers(codes[usable].T), np.iinfo(np.int64).max)
                at = np.searchsorted(known, part.runs)
                found = known[at] == part.runs
                for total, loss in zip(sums, (near, far)):
                    total += np.bincount(part.owner[found], loss[usable[at[found]]], batch.num_rows)
                symbols += np.bincount(part.owner, minlength=batch.num_rows)
                if not found.all():
                    pairs, times = np.unique(np.stack((part.owner[~found].astype(np.int64), part.runs[~found])), axis=1, return_counts=True)
                    for owner, run, n in zip(pairs[0].tolist(), part.texts(pairs[1]), times.tolist()):
                        rare[owner].append({"run": run, "times": n})
            yield pa.record_batch({
                "doc_id": batch.column(0), "near": sums[0], "far": sums[1], "symbols": symbols, "rare": pa.array(rare, unheld),
            })

    scored = docs.mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, near double, far double, symbols long, "
        "rare array<struct<run: string, times: long>>",
    )
    if others is not None:
        scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "held-losses")
        rest = scored.select("row", F.inline("rare")).join(others, "run").groupBy("row").agg(
            F.sum(F.col("times") * F.col("near")).alias("more_near"), F.sum(F.col("times") * F.col("far")).alias("more_far")
        )
        scored = scored.join(rest, "row", "left").withColumns(
            {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("near", "far")}
        )
    means = scored.select("doc_id", *[F.try_divide(c, "symbols").alias(c) for c in ("near", "far")], "symbols")
    return means.select(
        "doc_id", F.col("near").alias("target_loss"), F.col("far").alias("background_loss"),
        (F.col("near") - F.col("far")).alias("difference"), "symbols",
    )
