"""Scaling statistics, embedding sizes, standardisation and input packing.

All statistics are computed in one aggregation pass (partial aggregation on
every task, one small final merge); only the handful of resulting numbers
reach the Spark driver, where they become literals of later plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.spec import CAT_COLS, CONT_COLS, LABEL

STDDEV_FLOOR = 1e-5


def scaling_statistics(train: DataFrame, floor: float = STDDEV_FLOOR) -> DataFrame:
    """One row per continuous feature (feature, feature_no, mean, stddev).

    stddev is the sample standard deviation raised to ``floor``, and ``floor``
    when fewer than two rows exist; mean is NULL without rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CONT_COLS:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    one = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("feature_no"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col("_n") < 2, F.lit(floor))
                .otherwise(F.greatest(F.col(f"{c}__sd"), F.lit(floor)))
                .alias("stddev"),
            )
            for i, c in enumerate(CONT_COLS)
        ]
    )
    return one.select(F.inline(rows))


def collect_scaler(stats: DataFrame) -> tuple[list[float], list[float]]:
    """Bring the six (mean, stddev) pairs to the driver in feature order."""
    rows = {r["feature"]: r for r in stats.collect()}
    means = [rows[c]["mean"] for c in CONT_COLS]
    sds = [rows[c]["stddev"] for c in CONT_COLS]
    return means, sds


def embedding_sizes(train: DataFrame) -> DataFrame:
    """One row per categorical feature: n = largest training value + 1 and
    width = min(50, floor((n + 1) / 2)); no rows when ``train`` is empty."""
    one = train.agg(*[F.max(c).alias(c) for c in CAT_COLS])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("feature_no"),
                (F.col(c) + 1).cast("int").alias("n"),
            )
            for i, c in enumerate(CAT_COLS)
        ]
    )
    return (
        one.select(F.inline(rows))
        .where(F.col("n").isNotNull())
        .withColumn("width", F.least(F.lit(50), F.floor((F.col("n") + 1) / 2)).cast("int"))
    )


def standardize(df: DataFrame, means, stddevs) -> DataFrame:
    """Scale the six continuous columns as (x - mean) / stddev with given statistics.

    A statistic that is None (there were no rows to take it from) gives NULL.
    """
    return df.withColumns(
        {
            c: (F.col(c).cast("double") - F.lit(m).cast("double")) / F.lit(s).cast("double")
            for c, m, s in zip(CONT_COLS, means, stddevs)
        }
    )


def assemble_inputs(scaled: DataFrame, keep=("trip_id",)) -> DataFrame:
    """Pack scaled rows as cats array<bigint>, conts array<double> and y."""
    return scaled.select(
        *keep,
        F.array(*[F.col(c).cast("bigint") for c in CAT_COLS]).alias("cats"),
        F.array(*[F.col(c).cast("double") for c in CONT_COLS]).alias("conts"),
        F.col(LABEL).cast("double").alias("y"),
    )
