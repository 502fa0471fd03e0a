"""Tree-structured Parzen estimator proposals (Bergstra et al., 2011).

The best fraction ``gamma`` of the finished trials are the "good" set, the
rest the "bad" set.  Each set gives every parameter a density over its unit
range: a mixture of normal kernels cut off at the range's ends, one per trial
and one wide one for the prior.  A kernel is as wide as the gap to the farther
of its two neighbours, so densities are sharp where trials are dense.
Candidates are drawn from the good density, and the one with the largest ratio
of good to bad density is proposed; parameters are treated one by one.

Draws are seeded by the study's name and its number of trials, so they repeat
for the same history and are new after every further trial.

A study's trials reach its densities counted into bins narrower than the
narrowest kernel, so a study of any length is held in one small row.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.session import ship_code
from cabmeter.tuning.space import CONTINUOUS, LAYER_CHOICES, layers_of, scaled, to_unit
from cabmeter.tuning.trials import distinct_trials, finite

GAMMA = 0.25
BINS = 256
CANDIDATES = 64
CHOICE = "n_layers"
#: The prior's kernel on the unit range, and the narrowest share of it that a trial's kernel takes.
PRIOR_CENTRE, PRIOR_WIDTH, NARROWEST = 0.5, 1.0, 0.01
# Ranks in the threshold between good and bad trials are off by at most 1 in 10,000 of a study.
RANK_ACCURACY = 10_000


class Points(NamedTuple):
    """Sorted values on the unit range and how many trials took each."""

    values: np.ndarray
    counts: np.ndarray


def points(values: Iterable[float]) -> Points:
    found = np.sort(np.fromiter(values, float))
    return Points(found, np.ones(len(found)))


def kernel_widths(of: Points) -> np.ndarray:
    """Width of each value's kernel: the larger gap to the values beside it, the prior's centre included."""
    n = of.counts.sum()
    at = int(np.searchsorted(of.values, PRIOR_CENTRE))
    line = np.insert(of.values, at, PRIOR_CENTRE)
    gaps = np.diff(line)
    left, right = np.concatenate(([0.0], gaps)), np.concatenate((gaps, [0.0]))
    widths = np.delete(np.maximum(left, right), at)
    return np.clip(widths, PRIOR_WIDTH * max(NARROWEST, 1 / (n + 1)), PRIOR_WIDTH)


class Density:
    """A mixture of normal kernels on the unit range, cut off at its ends."""

    def __init__(self, of: Points):
        self.centres = np.append(of.values, PRIOR_CENTRE)
        self.widths = np.append(kernel_widths(of), PRIOR_WIDTH)
        self.weights = np.append(of.counts, 1.0) / (of.counts.sum() + 1.0)
        edges = np.stack([(end - self.centres) / (self.widths * math.sqrt(2)) for end in (0.0, 1.0)])
        below, above = np.vectorize(math.erf, otypes=[float])(edges)
        self.inside = (above - below) / 2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        away = (x[:, None] - self.centres) / self.widths
        return (np.exp(-0.5 * away**2) / (self.widths * math.sqrt(2 * math.pi) * self.inside)) @ self.weights

    def draw(self, n: int, rng: np.random.Generator) -> np.ndarray:
        kernel = rng.choice(len(self.centres), n, p=self.weights)
        x = np.full(n, -1.0)
        while (out := (x < 0) | (x > 1)).any():
            x[out] = rng.normal(self.centres[kernel[out]], self.widths[kernel[out]])
        return x


def suggest(good: dict, bad: dict, rng: np.random.Generator, candidates: int = CANDIDATES) -> tuple[dict, float]:
    """The next configuration in unit scale, and the log ratio of its densities.

    ``good`` and ``bad`` map every continuous parameter to its
    :class:`Points` and the number of layers to the counts of its choices.
    """
    chosen, ratio = {}, 0.0
    for name in CONTINUOUS:
        likely, unlikely = Density(good[name]), Density(bad[name])
        x = likely.draw(candidates, rng)
        score = np.log(likely(x)) - np.log(unlikely(x))
        best = int(score.argmax())
        chosen[name] = float(x[best])
        ratio += float(score[best])
    shares = [(counts + 1.0) / (counts.sum() + len(LAYER_CHOICES)) for counts in (good[CHOICE], bad[CHOICE])]
    drawn = rng.choice(len(LAYER_CHOICES), candidates, p=shares[0])
    score = np.log(shares[0] / shares[1])
    best = int(drawn[score[drawn].argmax()])
    return {**chosen, CHOICE: LAYER_CHOICES[best]}, ratio + float(score[best])


def _with(of: dict, config: dict) -> dict:
    """A set of trials with one more in it."""
    more = {}
    for name in CONTINUOUS:
        at = int(np.searchsorted(of[name].values, config[name]))
        more[name] = Points(np.insert(of[name].values, at, config[name]), np.insert(of[name].counts, at, 1.0))
    return {**more, CHOICE: of[CHOICE] + (np.array(LAYER_CHOICES) == config[CHOICE])}


def _generator(study: str, trials: int) -> np.random.Generator:
    return np.random.default_rng([zlib.crc32(study.encode()), trials])


def next_configuration(study: str, finished: Sequence[dict], running: Sequence[dict] = (), gamma: float = GAMMA) -> dict:
    """The next configuration of one search, from its finished trials and those still running.

    Trials are dicts of parameter values, finished ones with ``rmse`` and
    ``status``.  Running trials count as bad ones, so their surroundings are
    left alone until their results are known.
    """
    usable = [t for t in finished if t["status"] == "ok" and t["rmse"] is not None and math.isfinite(t["rmse"])]
    errors = sorted(t["rmse"] for t in usable)
    limit = errors[math.ceil(gamma * len(errors)) - 1] if errors else math.inf

    def collected(trials: Sequence[dict]) -> dict:
        sets = {name: points(scaled(name, t[name], inverse=True) for t in trials) for name in CONTINUOUS}
        return {**sets, CHOICE: np.array([sum(t[CHOICE] == c for t in trials) for c in LAYER_CHOICES], float)}

    good = collected([t for t in usable if t["rmse"] <= limit])
    bad = collected([t for t in usable if t["rmse"] > limit] + list(running))
    chosen, _ = suggest(good, bad, _generator(study, len(finished) + len(running)))
    return {name: x if name == CHOICE else scaled(name, x) for name, x in chosen.items()}


def labelled_history(trials: DataFrame, gamma: float = GAMMA) -> DataFrame:
    """Finished trials, each once, with ``good`` for those up to the study's ``gamma`` quantile of RMSE."""
    ok = distinct_trials(trials).where((F.col("status") == "ok") & finite("rmse"))
    limits = ok.groupBy("study").agg(F.percentile_approx("rmse", gamma, RANK_ACCURACY).alias("limit"))
    return ok.join(limits, "study").withColumn("good", F.col("rmse") <= F.col("limit"))


def binned_history(history: DataFrame, bins: int = BINS) -> DataFrame:
    """One row per study: its number of trials, and the trials of every parameter and set counted by bin."""
    values = [F.struct(F.lit(p).alias("param"), to_unit(p, F.col(p)).cast("double").alias("x")) for p in CONTINUOUS]
    values.append(F.struct(F.lit(CHOICE).alias("param"), F.col(CHOICE).cast("double").alias("x")))
    x = F.when(F.col("param") == CHOICE, F.col("x")).otherwise(F.least(F.greatest("x", F.lit(0.0)), F.lit(1.0)))
    long = history.select("study", "good", F.inline(F.array(*values))).withColumn("x", x)
    per_bin = long.groupBy("study", "param", "good", F.floor(F.col("x") * bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"), F.avg("x").alias("mean")
    )
    return per_bin.groupBy("study").agg(
        F.sum(F.when(F.col("param") == CHOICE, F.col("n"))).alias("trials"),
        F.collect_list(F.struct("param", "good", "n", "low", "high", "mean")).alias("bins"),
    )


def _sets(bins: Sequence[dict]) -> tuple[dict, dict]:
    """A study's good and bad trials from its bins.

    A bin's lowest and highest trials stay as they are; those between them
    count at its mean, where their kernels are the narrowest anyway.
    """
    result = []
    for good in (True, False):
        mine = [b for b in bins if b["good"] == good]
        sets = {CHOICE: np.array([sum(b["n"] for b in mine if b["param"] == CHOICE and b["low"] == c) for c in LAYER_CHOICES], float)}
        for name in CONTINUOUS:
            held = [b for b in mine if b["param"] == name]
            pairs = [(b["low"], 1.0) for b in held] + [(b["high"], 1.0) for b in held if b["n"] > 1]
            pairs += [((b["mean"] * b["n"] - b["low"] - b["high"]) / (b["n"] - 2), b["n"] - 2.0) for b in held if b["n"] > 2]
            found = np.array(sorted(pairs), float).reshape(-1, 2)
            sets[name] = Points(found[:, 0], found[:, 1])
        result.append(sets)
    return result[0], result[1]


def propose(
    spark: SparkSession, trials: DataFrame, n_proposals: int = 3, candidates: int = CANDIDATES, gamma: float = GAMMA
) -> DataFrame:
    """Next configurations of every study in a trial history.

    One row per (study, proposal): the parameter values and the summed log
    density ratio of the chosen values.  Earlier proposals count as running
    trials for later ones.  A study without a finished trial of finite RMSE
    gets no proposals.
    """
    ship_code()
    names = (*CONTINUOUS, CHOICE)

    def rows(batches):
        for batch in batches:
            out = []
            for study, finished, bins in zip(batch["study"], batch["trials"], batch["bins"]):
                good, bad = _sets(bins)
                for proposal in range(1, n_proposals + 1):
                    chosen, ratio = suggest(good, bad, _generator(study, int(finished) + proposal - 1), candidates)
                    bad = _with(bad, chosen)
                    out.append((study, proposal, *(chosen[n] if n == CHOICE else scaled(n, chosen[n]) for n in names), ratio))
            yield pd.DataFrame(out, columns=["study", "proposal", *names, "log_density_ratio"])

    types = {"lr": "double", "wd": "double", "dp": "double"}
    ddl = ", ".join(["study string", "proposal int", *(f"{n} {types.get(n, 'int')}" for n in names), "log_density_ratio double"])
    proposed = binned_history(labelled_history(trials, gamma)).mapInPandas(rows, ddl)
    return proposed.select(
        "study", "proposal", "lr", "wd", "dp", CHOICE, "layer_1", "layer_2", "layer_3", "log_density_ratio"
    ).withColumn("layers", layers_of(CHOICE))
