"""Train/validation splits, the tuning sample and the tuning holdout.

Random choices are made with :func:`cabmeter.functions.uniform` on the trip
id, so they do not depend on partitioning or row order and copies of a trip
always land on the same side.  Each purpose uses its own salt so the split,
the sample and the holdout are not correlated.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions import epoch_seconds, uniform
from cabmeter.operators.quantiles import approx_quantile, exact_quantile

TRAIN, VALID = "train", "valid"
# Largest small table (in rows) joined by broadcast.
BROADCAST_ROWS = 100_000
FIT, CHECK = "fit", "check"


def random_split(features: DataFrame, fraction: float = 0.95, id_col: str = "trip_id") -> DataFrame:
    """Add ``split``: 'train' when uniform('split', id) < fraction, else 'valid'."""
    u = uniform("split", id_col)
    return features.withColumn("split", F.when(u < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(VALID)))


def with_seconds_count(features_with_local: DataFrame) -> DataFrame:
    """Add ``seconds_count`` (epoch seconds of local pickup) from a ``local_pickup`` column."""
    return features_with_local.withColumn("seconds_count", epoch_seconds("local_pickup"))


def chronological_split(
    features: DataFrame, fraction: float = 0.95, exact: bool = True, rank_error: float = 0.01
):
    """Add ``split`` by time: rows before threshold t train, the rest validate.

    ``features`` must carry ``seconds_count``.  t is the exact ``fraction``
    quantile of seconds_count (or an approximate one with the given rank
    error).  Returns (DataFrame, t); t is None for empty input.
    """
    if exact:
        t, _ = exact_quantile(features, "seconds_count", fraction)
    else:
        t, _ = approx_quantile(features, "seconds_count", fraction, rank_error)
    if t is None:
        return features.withColumn("split", F.lit(VALID)).where(F.lit(False)), None
    split = F.when(F.col("seconds_count") < F.lit(int(t)), F.lit(TRAIN)).otherwise(F.lit(VALID))
    return features.withColumn("split", split), int(t)


def sample_fraction(n_rows: int, cap_rows: int) -> float:
    """Bernoulli fraction whose expected sample size is min(n_rows, cap_rows)."""
    if n_rows <= 0:
        return 0.0
    return min(1.0, cap_rows / n_rows)


def capped_sample(train: DataFrame, n_rows: int, cap_rows: int = 100_000, id_col: str = "trip_id") -> DataFrame:
    """Reproducible Bernoulli sample of expected size min(n_rows, cap_rows).

    Keeps a row when uniform('sample', id) < min(1, cap_rows / n_rows);
    copies of a trip are kept or dropped together.
    """
    fraction = sample_fraction(n_rows, cap_rows)
    return train.where(uniform("sample", id_col) < F.lit(fraction))


def ranked_by_uniform(
    df: DataFrame,
    purpose_col,
    partition_cols=(),
    id_col: str = "trip_id",
    rows_per_bucket: int = 250_000,
    total_rows: int | None = None,
    groups: int = 1,
) -> DataFrame:
    """Add ``rank`` (1-based) ordering rows by (uniform(purpose, id), id) within partition_cols.

    The uniform value is split into equal-width buckets that, because the
    value is a hash, hold about the same number of rows.  Bucket row counts
    (a fixed number of rows) are prefix-summed, and a window inside each
    bucket ranks its rows, so no single task ever orders the whole input.
    """
    parts = list(partition_cols)
    n = total_rows if total_rows is not None else df.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    keyed = df.withColumn("_u", uniform(purpose_col, id_col)).withColumn(
        "_b", F.least(F.floor(F.col("_u") * n_buckets).cast("int"), F.lit(n_buckets - 1))
    )
    sizes = keyed.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_c"))
    offset_window = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(offset_window), F.lit(0))).drop("_c")
    local = Window.partitionBy(*parts, "_b").orderBy("_u", id_col)
    if groups * n_buckets <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    ranked = keyed.join(offsets, on=[*parts, "_b"], how="inner")
    return ranked.withColumn("rank", F.col("_off") + F.row_number().over(local)).drop("_u", "_b", "_off")


def holdout_split(sample: DataFrame, fraction: float = 0.8, total_rows: int | None = None) -> DataFrame:
    """Add ``holdout``: the first floor(fraction * m) rows by (uniform('holdout', id), id) are 'fit'."""
    m = total_rows if total_rows is not None else sample.count()
    n_fit = math.floor(Fraction(str(fraction)) * m)
    ranked = ranked_by_uniform(sample, "holdout", total_rows=m)
    return ranked.withColumn(
        "holdout", F.when(F.col("rank") <= F.lit(n_fit), F.lit(FIT)).otherwise(F.lit(CHECK))
    ).drop("rank")
