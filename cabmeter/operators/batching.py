"""Shards and mini-batches of the training and tuning feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.splits import ranked_by_uniform


def shard_count(n_rows: int, max_rows: int) -> int:
    """Fewest shards of at most max_rows expected rows (0 for no rows)."""
    return math.ceil(n_rows / max_rows) if n_rows > 0 else 0


def assign_shards(train: DataFrame, k: int, id_col: str = "trip_id") -> DataFrame:
    """Add ``shard`` = id mod k (non-negative) and ``k``; copies share a shard."""
    if k <= 0:
        return train.withColumn("shard", F.lit(0)).withColumn("k", F.lit(0)).where(F.lit(False))
    return train.withColumns(
        {"shard": F.pmod(F.col(id_col), F.lit(k)).cast("int"), "k": F.lit(k).cast("int")}
    )


def consecutive_batches(sharded: DataFrame, size: int, id_col: str = "trip_id") -> DataFrame:
    """Add ``batch_id``: rows of each shard numbered by id from 1, cut into runs of ``size``.

    A window per shard orders that shard only; Spark's window operator spills
    to disk, so a large shard costs disk, not memory.
    """
    w = Window.partitionBy("shard").orderBy(id_col)
    return sharded.withColumn(
        "batch_id", F.floor((F.row_number().over(w) - 1) / F.lit(size)).cast("int")
    )


def epoch_batches(fit_rows: DataFrame, epochs: int, size: int, total_rows: int | None = None) -> DataFrame:
    """One row per fitting row and epoch with a per-epoch reshuffled ``batch_id``.

    Epoch e orders rows by (uniform('batch:e', id), id); batch_id is
    floor((rank - 1) / size).
    """
    n = total_rows if total_rows is not None else fit_rows.count()
    per_epoch = fit_rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    ranked = ranked_by_uniform(
        per_epoch,
        F.concat(F.lit("batch:"), F.col("epoch").cast("string")),
        partition_cols=("epoch",),
        total_rows=n,
        groups=epochs,
    )
    return ranked.withColumn("batch_id", F.floor((F.col("rank") - 1) / F.lit(size)).cast("int")).drop("rank")
