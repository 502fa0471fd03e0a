"""Data-parallel training of the fare network over shards.

The training feed carries one row per training row with its ``shard`` and
``batch_id``.  It is partitioned by shard and sorted by (shard,
batch_id, trip_id) once, and kept persisted.  Each round is one epoch:

1. the current state (weights, Adam moments, BatchNorm running statistics)
   is shipped with the task closure;
2. every task streams its shards' rows in Arrow batches and takes one
   optimiser step per mini-batch, holding at most one mini-batch in memory;
3. each shard emits its final state and row count, and the states are
   averaged position by position, weighted by rows (local SGD with periodic
   averaging).

After the last round one more pass, with the weights frozen, replaces the
BatchNorm running statistics by population statistics of the final network.

Every epoch reshuffles its rows inside the task: a mini-batch is drawn from a
buffer of the next few, so no epoch repeats another's batches and none needs a
Spark shuffle.

:func:`fit_in_turn` trains one model through all shards instead, one after the
other, for data that no single task should hold.

With one shard :func:`fit` is sequential mini-batch training.  Each task
seeds its dropout from (seed, epoch, shard), so a retried task reproduces
its result.  After every round the state is written under the run folder.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators.tables import write_table
from cabmeter.session import ship_code
from cabmeter.model.network import (
    OneCycle,
    adam_step,
    batch_norm_inputs,
    dropout_masks,
    init_params,
    loss_and_grads,
    masked_loss_and_grads,
    trainable_names,
)

# Rows that one task of fit_in_turn trains on before the next task takes over.
ROWS_PER_TURN = 1_000_000
# Threads with which that task works through a mini-batch.
TURN_THREADS = 4


@dataclass(frozen=True)
class FitConfig:
    """Hyper-parameters of one fit.

    The one-cycle rate peaks at ``lr * lr_multiplier`` (the final fit uses
    batches 8 times larger than tuning trials, so its rate is 8 times larger).
    """

    lr: float = 0.01
    wd: float = 0.01
    dp: float = 0.05
    widths: tuple = (32, 16)
    epochs: int = 3
    batch_size: int = 32768
    lr_multiplier: float = 8.0
    seed: int = 42
    recalibrate_batch_norm: bool = True
    #: Mini-batches that a task holds to draw the next one from; 0 keeps the feed's order.
    shuffle_batches: int = 4

    @property
    def lr_max(self) -> float:
        return self.lr * self.lr_multiplier


class StateCodec:
    """Flattens parameters and Adam moments to one float vector and back."""

    def __init__(self, params: dict):
        self.names = sorted(params)
        self.shapes = {n: np.shape(params[n]) for n in self.names}
        self.trainable = [n for n in sorted(trainable_names(params))]

    def size(self) -> int:
        p = sum(int(np.prod(self.shapes[n])) for n in self.names)
        m = sum(int(np.prod(self.shapes[n])) for n in self.trainable)
        return p + 2 * m

    def encode(self, params: dict, moments: dict) -> np.ndarray:
        parts = [np.ravel(params[n]) for n in self.names]
        for n in self.trainable:
            avg, sqr = moments.get(n, (np.zeros(self.shapes[n]), np.zeros(self.shapes[n])))
            parts += [np.ravel(avg), np.ravel(sqr)]
        return np.concatenate(parts).astype(np.float64)

    def decode(self, vec: np.ndarray) -> tuple[dict, dict]:
        params, moments, pos = {}, {}, 0
        for n in self.names:
            size = int(np.prod(self.shapes[n]))
            params[n] = vec[pos : pos + size].reshape(self.shapes[n]).copy()
            pos += size
        for n in self.trainable:
            size = int(np.prod(self.shapes[n]))
            avg = vec[pos : pos + size].reshape(self.shapes[n]).copy()
            sqr = vec[pos + size : pos + 2 * size].reshape(self.shapes[n]).copy()
            moments[n] = (avg, sqr)
            pos += 2 * size
        return params, moments


_ROUND_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("state", T.ArrayType(T.DoubleType())),
    ]
)


def whole_batches(record_batches, join_lone_rows: bool = True):
    """Regroup sorted feed rows into (shard, batch_id, cats, conts, y), one per mini-batch.

    ``join_lone_rows`` treats batches of a single row as :func:`lone_rows_joined` does.
    """
    batches = _mini_batches(record_batches)
    return lone_rows_joined(batches) if join_lone_rows else batches


def _mini_batches(record_batches):
    open_ = None
    for rb in record_batches:
        if rb.num_rows == 0:
            continue
        shard = rb.column(rb.schema.get_field_index("shard")).to_numpy()
        batch = rb.column(rb.schema.get_field_index("batch_id")).to_numpy()
        cats = rb.column(rb.schema.get_field_index("cats")).flatten().to_numpy().reshape(-1, 3).astype(np.int64)
        conts = rb.column(rb.schema.get_field_index("conts")).flatten().to_numpy().reshape(-1, 6)
        y = rb.column(rb.schema.get_field_index("y")).to_numpy()
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(batch) != 0)) + 1
        bounds = np.concatenate([[0], cuts, [rb.num_rows]])
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if open_ is not None and open_[:2] != (shard[lo], batch[lo]):
                yield (*open_[:2], *(np.concatenate(x) for x in zip(*open_[2])))
                open_ = None
            open_ = open_ or (shard[lo], batch[lo], [])
            open_[2].append((cats[lo:hi], conts[lo:hi], y[lo:hi]))
    if open_ is not None:
        yield (*open_[:2], *(np.concatenate(x) for x in zip(*open_[2])))


def lone_rows_joined(batches):
    """Join each mini-batch of a single row, which has no spread to normalise by, to the one before it in its shard.

    It stays alone only if the shard has no other row.
    """
    ready = None
    for batch in batches:
        if ready is not None and ready[0] == batch[0] and len(batch[4]) == 1:
            batch = (*ready[:2], *(np.concatenate(x) for x in zip(ready[2:], batch[2:])))
        elif ready is not None:
            yield ready
        ready = batch
    if ready is not None:
        yield ready


def reshuffled(batches, held: int, seed):
    """Deal the rows of each shard's mini-batches anew, from a buffer of ``held`` batches.

    Batches keep their number and sizes, and every row comes once.  ``seed``
    gives the seed for a shard.
    """

    def take(rows, size, rng):
        order = rng.permutation(len(rows[2]))
        return tuple(c[order[:size]] for c in rows), tuple(c[order[size:]] for c in rows)

    shard, rows, sizes, rng = None, None, [], None
    for next_shard, batch, *columns in batches:
        if next_shard != shard:
            while sizes:
                out, rows = take(rows, sizes[0][1], rng)
                yield (shard, sizes.pop(0)[0], *out)
            shard, rows, rng = next_shard, None, np.random.default_rng(seed(next_shard))
        rows = tuple(columns) if rows is None else tuple(np.concatenate(x) for x in zip(rows, columns))
        sizes.append((batch, len(columns[2])))
        if len(sizes) > held:
            out, rows = take(rows, sizes[0][1], rng)
            yield (shard, sizes.pop(0)[0], *out)
    while sizes:
        out, rows = take(rows, sizes[0][1], rng)
        yield (shard, sizes.pop(0)[0], *out)


def at_least_two(*columns):
    """Repeat a single row, so that a batch always has a (possibly zero) spread."""
    return columns if len(columns[0]) > 1 else tuple(np.repeat(c, 2, axis=0) for c in columns)


def _round_fn(codec: StateCodec, state: np.ndarray, config: FitConfig, epoch: int, steps_per_epoch: int):
    """Build the per-partition function of one training round."""
    schedule = OneCycle(config.lr_max, config.epochs * steps_per_epoch)
    arrow_schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("rows", pa.int64()),
            ("loss_sum", pa.float64()),
            ("state", pa.list_(pa.float64())),
        ]
    )

    def run(batches):
        learner = None

        def start(shard):
            params, moments = codec.decode(state)
            rng = np.random.default_rng([config.seed, epoch, int(shard)])
            return {"shard": int(shard), "params": params, "moments": moments, "rng": rng, "rows": 0, "loss": 0.0}

        def finish(learner):
            vec = codec.encode(learner["params"], learner["moments"])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([learner["shard"]], pa.int32()),
                    pa.array([learner["rows"]], pa.int64()),
                    pa.array([learner["loss"]], pa.float64()),
                    pa.array([vec], pa.list_(pa.float64())),
                ],
                schema=arrow_schema,
            )

        dealt = whole_batches(batches)
        if config.shuffle_batches:
            dealt = reshuffled(dealt, config.shuffle_batches, lambda shard: [config.seed, epoch, int(shard), 1])
        for shard, batch, cats, conts, y in dealt:
            if learner is not None and learner["shard"] != shard:
                yield finish(learner)
                learner = None
            learner = learner or start(shard)
            t = epoch * steps_per_epoch + int(batch)
            lr, mom = schedule.at(t)
            loss, grads = loss_and_grads(learner["params"], *at_least_two(cats, conts, y), config.dp, learner["rng"])
            adam_step(learner["params"], grads, learner["moments"], t + 1, lr, mom, config.wd)
            learner["rows"] += len(y)
            learner["loss"] += loss * len(y)
        if learner is not None:
            yield finish(learner)

    return run


def _bn_stats_fn(params: dict, mini_batches):
    """Per-partition function averaging every batch's BatchNorm input statistics."""

    def run(batches):
        total, rows = 0.0, 0
        for _, _, cats, conts, _ in lone_rows_joined(mini_batches(batches)):
            inputs = batch_norm_inputs(params, *at_least_two(cats, conts))
            total = total + len(cats) * np.concatenate([np.concatenate([m, v]) for _, m, v in inputs])
            rows += len(cats)
        if rows:
            yield _state_row(total / rows, rows, 0.0)

    return run


def _state_row(state: np.ndarray, rows: int, loss_sum: float) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([0], pa.int32()), pa.array([rows], pa.int64()), pa.array([loss_sum], pa.float64()),
         pa.array([state], pa.list_(pa.float64()))],
        ["shard", "rows", "loss_sum", "state"],
    )


def recalibrate_batch_norm(
    spark: SparkSession, ordered: DataFrame, params: dict, n_shards: int, run_dir: str, mini_batches=_mini_batches
) -> dict:
    """Set every BatchNorm's running mean and variance to population statistics.

    With the weights frozen, one pass over the training batches averages each
    batch's BatchNorm input mean and variance (training-mode forward, no
    dropout), weighted by batch size.  Few updates per epoch leave the
    momentum-averaged running statistics behind the weights; this replaces
    them with statistics of the final network.  ``mini_batches`` reads them
    from the Arrow batches of ``ordered``.
    """
    out_path = f"{run_dir}/batch_norm"
    ordered.mapInArrow(_bn_stats_fn(params, mini_batches), _ROUND_SCHEMA).write.mode("overwrite").parquet(out_path)
    vec, rows, _ = average_states(spark.read.parquet(out_path), n_shards)
    if rows == 0:
        return params
    updated = dict(params)
    pos = 0
    prefixes = ["bn_cont"] + [f"layers.{k}.bn" for k in range(sum(1 for n in params if n.endswith(".bn.weight")))]
    for prefix in prefixes:
        width = params[f"{prefix}.running_mean"].shape[0]
        updated[f"{prefix}.running_mean"] = vec[pos : pos + width].copy()
        updated[f"{prefix}.running_var"] = vec[pos + width : pos + 2 * width].copy()
        pos += 2 * width
    return updated


def average_states(states: DataFrame, n_shards: int) -> tuple[np.ndarray | None, int, float]:
    """Row-weighted average of shard states: (state vector, rows, mean loss).

    Tasks first average about as many states as there are tasks, and the Spark
    driver averages their results, so either side handles the square root of
    the number of shards.  Without rows the state is None.
    """

    def add(batches):
        total, rows, loss = 0.0, 0, 0.0
        for rb in batches:
            for n, part, state in zip(*(rb.column(c).to_pylist() for c in ("rows", "loss_sum", "state"))):
                total, rows, loss = total + n * np.array(state), rows + n, loss + part
        if rows:
            yield _state_row(total / rows, rows, loss)

    parts = states.repartition(math.isqrt(max(1, n_shards) - 1) + 1).mapInArrow(add, _ROUND_SCHEMA).collect()
    rows = sum(p["rows"] for p in parts)
    if not rows:
        return None, 0, float("nan")
    vec = sum(p["rows"] * np.array(p["state"]) for p in parts) / rows
    return vec, rows, sum(p["loss_sum"] for p in parts) / rows


def fit(
    spark: SparkSession,
    feed: DataFrame,
    n_shards: int,
    config: FitConfig,
    label_mean: float,
    run_dir: str,
    params: dict | None = None,
    grouped_by_shard: bool = False,
    on_round=None,
):
    """Train on a feed of (trip_id, shard, batch_id, cats, conts, y) rows.

    ``grouped_by_shard`` says every shard already lies whole in one partition
    (as the per-shard batch window leaves it); otherwise the feed is
    partitioned by shard first.  ``on_round(epoch, params)`` is called
    after each round's averaging.  Returns (params, history) where history
    lists (epoch, rows, mean loss).
    """
    if n_shards <= 0:
        raise ValueError("cannot train on no rows")
    ship_code()
    columns = feed.select("trip_id", "shard", "batch_id", "cats", "conts", "y")
    if grouped_by_shard:
        grouped = columns
    elif n_shards == 1:
        grouped = columns.coalesce(1)
    else:
        grouped = columns.repartitionById(n_shards, "shard")
    ordered = grouped.sortWithinPartitions("shard", "batch_id", "trip_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = ordered.agg(F.max("batch_id").alias("b"), F.count(F.lit(1)).alias("n")).first()
        if not top["n"]:
            raise ValueError("cannot train on no rows")
        steps_per_epoch = int(top["b"]) + 1
        if params is None:
            params = init_params(config.widths, np.random.default_rng(config.seed), label_mean)
        codec = StateCodec(params)
        state = codec.encode(params, {})
        history = []
        for epoch in range(config.epochs):
            out = ordered.mapInArrow(_round_fn(codec, state, config, epoch, steps_per_epoch), _ROUND_SCHEMA)
            out_path = f"{run_dir}/rounds/epoch={epoch}"
            out.write.mode("overwrite").parquet(out_path)
            state, rows, loss = average_states(spark.read.parquet(out_path), n_shards)
            history.append((epoch, rows, loss))
            if on_round is not None:
                on_round(epoch, codec.decode(state)[0])
        params, _ = codec.decode(state)
        if config.recalibrate_batch_norm and config.epochs:
            params = recalibrate_batch_norm(spark, ordered, params, n_shards, run_dir)
        return params, history
    finally:
        ordered.unpersist()


_PACKED_DDL = "shard int, batch_id int, n long, cats binary, conts binary, y binary"


def _packed(record_batches):
    """Sorted feed rows as one row per mini-batch, its columns in binary form."""
    for shard, batch, cats, conts, y in _mini_batches(record_batches):
        # A byte holds every code: those beyond the embedding tables all count as unknown.
        codes = np.clip(cats, -1, 127).astype(np.int8)
        yield pa.record_batch(
            [pa.array([shard], pa.int32()), pa.array([batch], pa.int32()), pa.array([len(y)], pa.int64()),
             *(pa.array([x.tobytes()], pa.binary()) for x in (codes, conts.astype(np.float64), y.astype(np.float64)))],
            ["shard", "batch_id", "n", "cats", "conts", "y"],
        )


def _unpacked(record_batches):
    """The mini-batches that :func:`_packed` wrote, as (shard, batch_id, cats, conts, y)."""
    for rb in record_batches:
        shard, batch, cats, conts, y = (rb.column(rb.schema.get_field_index(c)) for c in ("shard", "batch_id", "cats", "conts", "y"))
        for i in range(rb.num_rows):
            yield (
                shard[i].as_py(), batch[i].as_py(),
                np.frombuffer(cats[i].as_buffer(), np.int8).reshape(-1, 3).astype(np.int64),
                np.frombuffer(conts[i].as_buffer(), np.float64).reshape(-1, 6),
                np.frombuffer(y[i].as_buffer(), np.float64),
            )


def _turn_fn(codec: StateCodec, state: np.ndarray, config: FitConfig, schedule: OneCycle, epoch: int, first_step: int):
    """Per-partition function that trains on sorted shards and returns the state, the updates made and their loss."""

    def with_masks(batches, params):
        shard, rng = None, None
        for next_shard, _, cats, conts, y in _unpacked(batches):
            if next_shard != shard:
                shard, rng = next_shard, np.random.default_rng([config.seed, epoch, next_shard])
            if len(y) > 1:
                yield cats, conts, y, config.dp, dropout_masks(params, len(y), config.dp, rng)

    def run(batches):
        params, moments = codec.decode(state)
        steps, loss_sum = 0, 0.0
        # No other task trains meanwhile, so threads share out the rows of each
        # mini-batch, and one reads the next mini-batch and draws its dropout.
        with ThreadPoolExecutor(TURN_THREADS) as pool, ThreadPoolExecutor(1) as reader:
            ready = with_masks(batches, params)
            following = reader.submit(next, ready, None)
            while (batch := following.result()) is not None:
                following = reader.submit(next, ready, None)
                t = first_step + steps
                loss, grads = masked_loss_and_grads(params, *batch, pool.map)
                adam_step(params, grads, moments, t + 1, *schedule.at(t), config.wd)
                steps, loss_sum = steps + 1, loss_sum + loss
        yield _state_row(codec.encode(params, moments), steps, loss_sum)

    return run


def turns(shard_rows: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """Cut shards, given as (shard, rows) in order, into runs of at most ``most`` rows: (first, last) shard of each.

    A shard with more rows makes a run of its own.
    """
    runs, held = [], 0
    for shard, rows in shard_rows:
        if runs and held + rows <= most:
            runs[-1], held = (runs[-1][0], shard), held + rows
        else:
            runs.append((shard, shard))
            held = rows
    return runs


def fit_in_turn(
    spark: SparkSession, feed: DataFrame, n_shards: int, config: FitConfig, label_mean: float, run_dir: str,
    grouped_by_shard: bool = False,
) -> tuple[dict, int]:
    """Train one model through all shards in turn, in every epoch: (parameters, updates made).

    ``feed`` has rows of (trip_id, shard, batch_id, cats, conts, y);
    ``grouped_by_shard`` is that of :func:`fit`.  The model carries on from
    mini-batch to mini-batch and from shard to shard, so the result is that of
    a plain loop over the batches, however many tasks the cluster runs.  A
    mini-batch of one row, which has no spread, is skipped.

    Only the updates have to follow each other.  All tasks first pack the
    mini-batches in parallel, one row each, and write them under ``run_dir``.
    Then each job takes the model through the next shards, about
    ``ROWS_PER_TURN`` rows, in a single task; the model's few thousand numbers
    pass from job to job.
    """
    if n_shards <= 0:
        raise ValueError("cannot train on no rows")
    ship_code()
    columns = feed.select("trip_id", "shard", "batch_id", "cats", "conts", "y")
    grouped = columns if grouped_by_shard else columns.repartitionById(n_shards, "shard")
    ordered = grouped.sortWithinPartitions("shard", "batch_id", "trip_id")
    packed = write_table(ordered.mapInArrow(_packed, _PACKED_DDL), f"{run_dir}/batches", partition_by="shard")
    sizes = packed.groupBy("shard").agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("updates")).orderBy("shard").collect()
    schedule = OneCycle(config.lr_max, config.epochs * sum(s["updates"] for s in sizes))
    params = init_params(config.widths, np.random.default_rng(config.seed), label_mean)
    codec = StateCodec(params)
    state, steps = codec.encode(params, {}), 0
    runs = turns([(s["shard"], s["rows"]) for s in sizes], ROWS_PER_TURN)
    for epoch in range(config.epochs):
        for first, last in runs:
            task = _turn_fn(codec, state, config, schedule, epoch, steps)
            rows = packed.where(F.col("shard").between(first, last)).coalesce(1).sortWithinPartitions("shard", "batch_id")
            done = rows.mapInArrow(task, _ROUND_SCHEMA).first()
            state, steps = np.array(done["state"]), steps + done["rows"]
    params, _ = codec.decode(state)
    if config.recalibrate_batch_norm and steps:
        ordered = packed.repartitionById(n_shards, "shard").sortWithinPartitions("shard", "batch_id")
        params = recalibrate_batch_norm(spark, ordered, params, n_shards, run_dir, _unpacked)
    return params, steps
