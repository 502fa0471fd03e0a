"""The search space and reproducible draws from it.

Search space (values that define the tuned network):

* lr        log-uniform on [1e-4, 1e-1]
* wd        log-uniform on [1e-4, 3e-1]
* dp        uniform on [1e-3, 0.5]
* n_layers  choice of 1, 2, 3
* layer_1, layer_2, layer_3  log-uniform on [8, 64], rounded to an integer;
  all three are always drawn and only the first n_layers are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import uniform

LR_RANGE = (1e-4, 1e-1)
WD_RANGE = (1e-4, 3e-1)
DP_RANGE = (1e-3, 0.5)
LAYER_CHOICES = (1, 2, 3)
WIDTH_RANGE = (8, 64)
WIDTH_COLS = ("layer_1", "layer_2", "layer_3")

# Parameters in unit space: name -> (kind, low, high); "log" maps through log.
CONTINUOUS = {
    "lr": ("log", *LR_RANGE),
    "wd": ("log", *WD_RANGE),
    "dp": ("linear", *DP_RANGE),
    "layer_1": ("qlog", *WIDTH_RANGE),
    "layer_2": ("qlog", *WIDTH_RANGE),
    "layer_3": ("qlog", *WIDTH_RANGE),
}


def from_unit(name: str, u: Column) -> Column:
    """Map a unit-interval value to the parameter's scale."""
    kind, lo, hi = CONTINUOUS[name]
    if kind == "linear":
        return F.lit(lo) + u * F.lit(hi - lo)
    value = F.exp(F.lit(math.log(lo)) + u * F.lit(math.log(hi) - math.log(lo)))
    return F.round(value).cast("int") if kind == "qlog" else value


def to_unit(name: str, x: Column) -> Column:
    """Map a parameter value to the unit interval (inverse of :func:`from_unit`)."""
    kind, lo, hi = CONTINUOUS[name]
    if kind == "linear":
        return (x - F.lit(lo)) / F.lit(hi - lo)
    return (F.log(x.cast("double")) - F.lit(math.log(lo))) / F.lit(math.log(hi) - math.log(lo))


def scaled(name: str, value: float, inverse: bool = False) -> float:
    """One unit-interval value on the parameter's scale; with ``inverse``, back again."""
    kind, lo, hi = CONTINUOUS[name]
    if kind != "linear":
        lo, hi = math.log(lo), math.log(hi)
    if inverse:
        return ((value if kind == "linear" else math.log(value)) - lo) / (hi - lo)
    x = lo + value * (hi - lo)
    return x if kind == "linear" else round(math.exp(x)) if kind == "qlog" else math.exp(x)


def sample_trials(spark: SparkSession, n: int, study: str = "search", first_id: int = 1) -> DataFrame:
    """n configurations drawn from the space, reproducible per (study, trial_id)."""
    ids = spark.range(first_id, first_id + n).withColumnRenamed("id", "trial_id")
    cols = {name: from_unit(name, uniform(f"trial:{study}:{name}", "trial_id")) for name in CONTINUOUS}
    n_choices = len(LAYER_CHOICES)
    cols["n_layers"] = (
        F.lit(1) + F.least(F.floor(uniform(f"trial:{study}:n_layers", "trial_id") * n_choices), F.lit(n_choices - 1))
    ).cast("int")
    return ids.withColumns(cols).select("trial_id", "lr", "wd", "dp", "n_layers", *WIDTH_COLS)


def layers_of(n_layers: Column | str = "n_layers") -> Column:
    """The first n_layers of [layer_1, layer_2, layer_3]."""
    n = F.col(n_layers) if isinstance(n_layers, str) else n_layers
    return F.slice(F.array(*[F.col(c).cast("int") for c in WIDTH_COLS]), F.lit(1), n)
