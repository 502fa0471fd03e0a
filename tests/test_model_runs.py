"""Reshuffled epochs, training through shards in turn, model updates and feature importance."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.model import network as nw
from cabmeter.model import training
from cabmeter.model.layout import load_model
from cabmeter.model.training import FitConfig, fit_in_turn, reshuffled
from cabmeter.plans import modeling
from cabmeter.plans.preparation import split_trips
from cabmeter.sources import read_fare_models
from cabmeter.spec import CAT_COLS, CONT_COLS

FEED = "trip_id long, shard int, batch_id int, cats array<long>, conts array<double>, y double"


def made_up(rng, n):
    cats = np.stack([rng.integers(0, k, n) for k in (24, 2, 7)], 1)
    conts = rng.standard_normal((n, 6))
    return cats, conts, 10 + 3 * conts[:, 5] + rng.standard_normal(n)


def test_epochs_hold_every_row_once_in_new_orders():
    sizes = [(0, b, 100) for b in range(7)] + [(0, 7, 30), (1, 0, 100), (1, 1, 5), (3, 0, 1)]
    start, batches = 0, []
    for shard, batch, n in sizes:
        ids = np.arange(start, start + n)
        batches.append((shard, batch, ids[:, None], ids[:, None] * 2.0, ids * 3.0))
        start += n
    orders = []
    for epoch in range(3):
        dealt = list(reshuffled(iter(batches), 3, lambda shard: [epoch, shard]))
        assert [(s, b, len(y)) for s, b, _, _, y in dealt] == sizes
        ids = np.concatenate([c[:, 0] for _, _, c, _, _ in dealt])
        assert sorted(ids) == list(range(start)) and set(ids[:730]) == set(range(730))
        assert all((c[:, 0] * 2.0 == x[:, 0]).all() and (c[:, 0] * 3.0 == y).all() for _, _, c, x, y in dealt)
        orders.append(tuple(ids))
    assert len(set(orders)) == 3
    again = [c[:, 0] for _, _, c, _, _ in reshuffled(iter(batches), 3, lambda shard: [0, shard])]
    assert tuple(np.concatenate(again)) == orders[0]


def test_shards_in_turn_equal_a_plain_loop(spark, tmp_path):
    rng = np.random.default_rng(0)
    cats, conts, y = made_up(rng, 331)
    shard, batch = np.arange(331) % 3, np.arange(331) // 3 // 30
    # The last batch of shard 1 holds a single row.
    keep = ~((shard == 1) & (batch == 3) & (np.arange(331) != np.flatnonzero((shard == 1) & (batch == 3))[0]))
    rows = [(i, int(shard[i]), int(batch[i]), cats[i].tolist(), conts[i].tolist(), float(y[i])) for i in np.flatnonzero(keep).tolist()]
    spark.createDataFrame(rows, FEED).repartition(5).write.partitionBy("shard").parquet(f"{tmp_path}/feed")
    config = FitConfig(widths=(8,), dp=0.0, epochs=2, recalibrate_batch_norm=False)
    got, updates = fit_in_turn(spark, spark.read.parquet(f"{tmp_path}/feed"), 3, config, 10.0, f"{tmp_path}/fit")

    params, moments, step = nw.init_params((8,), np.random.default_rng(config.seed), 10.0), {}, 0
    order = [(s, b) for s in range(3) for b in range(4) if (s, b) != (1, 3)]
    schedule = nw.OneCycle(config.lr_max, 2 * len(order))
    for _ in range(2):
        for s, b in order:
            at = np.flatnonzero(keep & (shard == s) & (batch == b))
            _, grads = nw.loss_and_grads(params, cats[at], conts[at], y[at], 0.0, rng)
            nw.adam_step(params, grads, moments, step + 1, *schedule.at(step), config.wd)
            step += 1
    assert updates == step == 22
    for name, value in params.items():
        np.testing.assert_allclose(got[name], value, rtol=1e-7, atol=1e-9, err_msg=name)


def test_many_shards_take_as_many_jobs_as_few(spark, tmp_path, monkeypatch):
    cats, conts, y = made_up(np.random.default_rng(1), 240)
    config = FitConfig(widths=(8,), epochs=2)

    def run(shards, name):
        rows = [(i, i % shards, i // shards // 4, cats[i].tolist(), conts[i].tolist(), float(y[i])) for i in range(240)]
        spark.sparkContext.setJobGroup(name, name)
        try:
            params, updates = fit_in_turn(spark, spark.createDataFrame(rows, FEED), shards, config, 10.0, f"{tmp_path}/{name}")
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert updates == 120
        return params, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    (_, few), (params, many) = run(2, "few"), run(30, "many")
    assert few == many

    # A model handed from job to job ends up as one trained in a single job.
    monkeypatch.setattr(training, "ROWS_PER_TURN", 50)
    handed_on, jobs = run(30, "handed-on")
    assert jobs > many
    for name, value in params.items():
        np.testing.assert_allclose(handed_on[name], value, rtol=1e-9, atol=1e-12, err_msg=name)


def test_turns_hold_whole_shards_up_to_a_number_of_rows():
    assert training.turns([(0, 4), (1, 5), (3, 2), (4, 20), (5, 1), (6, 9)], 10) == [(0, 1), (3, 3), (4, 4), (5, 6)]
    assert training.turns([], 10) == []


def test_sharded_training_report(spark, sf001):
    row = modeling.fare_model_sharded_training(spark, sf001, max_rows=5000, size=1000, dp=0.0).first()
    sizes = split_trips(spark, sf001).where("split = 'train'").groupBy(F.pmod("trip_id", F.lit(row.shards))).count().collect()
    assert row.train_rows == sum(r["count"] for r in sizes) and row.shards == -(-row.train_rows // 5000) > 1
    assert row.updates == 3 * sum(n // 1000 + (n % 1000 > 1) for n in (r["count"] for r in sizes))
    assert row.rmse < row.baseline_rmse


def test_update_replaces_the_model_only_if_it_is_better(spark, sf001):
    same = modeling.fare_model_update(spark, sf001, since="2012-01-01 00:00:00 UTC", epochs=0).first()
    assert same.old_rmse == same.new_rmse and not same.replaced
    row = modeling.fare_model_update(spark, sf001, since="2010-01-01 00:00:00 UTC", epochs=10).first()
    assert row.replaced == (row.new_rmse < row.old_rmse) and np.isfinite(row.new_rmse)
    arrived = spark.read.parquet(f"{sf001}/trip_records.parquet").where("ingested_at >= timestamp'2010-01-01 00:00:00Z'")
    from cabmeter.operators.cleaning import trip_features

    assert row.train_rows + row.valid_rows == trip_features(arrived).count()
    with pytest.raises(ValueError, match="no trips of the train side"):
        modeling.fare_model_update(spark, sf001, since="2030-01-01 00:00:00 UTC")


def test_feature_importance_equals_shifting_each_column(spark, sf001):
    got = {r.feature: r for r in modeling.fare_model_feature_importance(spark, sf001).collect()}
    names = [*CAT_COLS, *CONT_COLS]
    rows = split_trips(spark, sf001).where("split = 'valid'").select("trip_id", "fare_amount", *names).collect()
    rows.sort(key=lambda r: (int(hashlib.md5(f"42:permute:{r.trip_id}".encode()).hexdigest()[:8], 16), *r))
    params = load_model(read_fare_models(spark, sf001), 101)
    table = np.array([[float(r[c]) for c in names] for r in rows])
    fares = np.array([r.fare_amount for r in rows])

    def rmse(x):
        scaled = nw.scale_conts(x[:, 3:], params["scaler.mean"], params["scaler.stddev"])
        return np.sqrt(np.mean((nw.predict(params, x[:, :3].astype(int), scaled) - fares) ** 2))

    assert list(got) == names
    for i, name in enumerate(names):
        mixed = table.copy()
        mixed[:, i] = np.roll(mixed[:, i], -1)
        np.testing.assert_allclose([got[name].rmse, got[name].mixed_rmse, got[name].importance], [rmse(table), rmse(mixed), rmse(mixed) / rmse(table)])
