"""The fare network: gradients, scoring, the weights table and training."""

from __future__ import annotations

import copy
import tempfile

import numpy as np
import pytest

from cabmeter.model import network as nw
from cabmeter.model.layout import load_model, model_rows, save_model, validate_models, MODEL_TABLE_DDL
from cabmeter.model.scoring import score
from cabmeter.model.training import FitConfig, fit
from cabmeter.sources.tables import read_fare_models


def _batch(rng, b=64):
    cats = np.stack([rng.integers(0, 24, b), rng.integers(0, 2, b), rng.integers(0, 7, b)], axis=1)
    conts = rng.standard_normal((b, 6))
    y = 5 + 3 * conts[:, 5] + rng.standard_normal(b)
    return cats, conts, y


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = nw.init_params([5, 4], rng, label_mean=1.0)
    params["out.weight"] = rng.standard_normal(params["out.weight"].shape)
    cats, conts, y = _batch(rng, 16)
    _, grads = nw.loss_and_grads(copy.deepcopy(params), cats, conts, y, 0.0, rng)
    eps = 1e-6
    for name in ("layers.0.weight", "layers.1.bn.weight", "bn_cont.bias", "emb.0", "out.weight", "out.bias"):
        flat = params[name].ravel()
        for idx in range(0, flat.size, max(1, flat.size // 5)):
            up, down = copy.deepcopy(params), copy.deepcopy(params)
            up[name].ravel()[idx] += eps
            down[name].ravel()[idx] -= eps
            lu, _ = nw.loss_and_grads(up, cats, conts, y, 0.0, rng)
            ld, _ = nw.loss_and_grads(down, cats, conts, y, 0.0, rng)
            assert grads[name].ravel()[idx] == pytest.approx((lu - ld) / (2 * eps), rel=1e-4, abs=1e-7)


def test_parameter_count():
    assert nw.count_trainable([8]) == 547
    assert nw.count_trainable([64, 64, 64]) == 10635


def test_unknown_category_embeds_as_zeros():
    params = nw.init_params([4], np.random.default_rng(1))
    out = nw.embed(params, np.array([[24, 1, 3], [-1, 0, 7]]))
    assert np.all(out[0, :12] == 0) and np.all(out[1, :12] == 0) and np.all(out[1, 13:] == 0)


def test_save_load_round_trip_and_validation(spark):
    params = nw.init_params([6, 3], np.random.default_rng(2))
    params["scaler.mean"] = np.arange(6.0)
    params["scaler.stddev"] = np.ones(6)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    saved = save_model(spark, 7, params, path)
    verdict = validate_models(saved).first()
    assert verdict["complete"] and verdict["hidden_layers"] == 2
    loaded = load_model(saved, 7)
    assert set(loaded) == set(params)
    for k in params:
        np.testing.assert_array_equal(loaded[k], params[k])


def _broken(spark, params, edit):
    rows = [r for r in model_rows(9, params)]
    rows = edit(rows)
    return validate_models(spark.createDataFrame(rows, MODEL_TABLE_DDL)).first()


def test_validation_finds_problems(spark):
    params = nw.init_params([6], np.random.default_rng(3))
    params["scaler.mean"] = np.zeros(6)
    params["scaler.stddev"] = np.ones(6)
    missing = _broken(spark, params, lambda rows: [r for r in rows if r[1] != "out.bias"])
    assert not missing["complete"] and "out.bias" in missing["problem"] and missing["hidden_layers"] is None
    swapped = _broken(spark, params, lambda rows: [(m, t, [12, 24], w) if t == "emb.0" else (m, t, s, w) for m, t, s, w in rows])
    assert not swapped["complete"] and "emb.0" in swapped["problem"]
    nan = _broken(spark, params, lambda rows: [(m, t, s, [float("nan")] + w[1:]) if t == "layers.0.bias" else (m, t, s, w) for m, t, s, w in rows])
    assert not nan["complete"]
    gap = _broken(spark, params, lambda rows: [(m, t.replace("layers.0.", "layers.1."), s, w) for m, t, s, w in rows])
    assert not gap["complete"]
    twice = _broken(spark, params, lambda rows: rows + [r for r in rows if r[1] == "layers.0.weight"])
    assert not twice["complete"] and "twice" in twice["problem"]


def test_scoring_matches_numpy(spark, sf001):
    from cabmeter.sources import read_fare_models
    from cabmeter.plans.cleaning import trip_features

    params = load_model(read_fare_models(spark, sf001), 102)
    rows = trip_features(spark, sf001).limit(500).collect()
    df = spark.createDataFrame(rows)
    got = {r["trip_id"]: r["prediction"] for r in score(df, params, keep=("trip_id",)).collect()}
    cats = np.array([[r["hour"], r["am_pm"], r["weekday"]] for r in rows])
    conts = np.array([[r[c] for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "passenger_count", "distance_km")] for r in rows], dtype=float)
    want = nw.predict(params, cats, nw.scale_conts(conts, params["scaler.mean"], params["scaler.stddev"]))
    for r, w in zip(rows, want):
        assert got[r["trip_id"]] == pytest.approx(w, rel=1e-9)


def test_null_features_score_null(spark, sf001):
    from cabmeter.sources import read_fare_models

    params = load_model(read_fare_models(spark, sf001), 101)
    df = spark.createDataFrame(
        [(1, 3, 0, 2, 40.7, -74.0, 40.8, -73.9, 1, 2.0), (2, None, 0, 2, 40.7, -74.0, 40.8, -73.9, 1, 2.0),
         (3, 3, 0, 2, None, -74.0, 40.8, -73.9, 1, 2.0)],
        "id int, hour int, am_pm int, weekday int, pickup_latitude double, pickup_longitude double, "
        "dropoff_latitude double, dropoff_longitude double, passenger_count int, distance_km double",
    )
    got = {r["id"]: r["prediction"] for r in score(df, params, keep=("id",)).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None


def test_one_shard_fit_equals_local_loop(spark):
    rng = np.random.default_rng(4)
    cats, conts, y = _batch(rng, 300)
    size = 64
    order = np.arange(300)
    rows = [
        (int(i), 0, int(i // size), [int(c) for c in cats[i]], [float(v) for v in conts[i]], float(y[i]))
        for i in order
    ]
    feed = spark.createDataFrame(rows, "trip_id long, shard int, batch_id int, cats array<bigint>, conts array<double>, y double")
    config = FitConfig(lr=0.01, wd=0.01, dp=0.0, widths=(6,), epochs=2, batch_size=size, recalibrate_batch_norm=False, shuffle_batches=0)
    got, history = fit(spark, feed.repartition(3), 1, config, float(y.mean()), tempfile.mkdtemp(prefix="fit-"))

    params = nw.init_params([6], np.random.default_rng(config.seed), float(y.mean()))
    moments: dict = {}
    steps = 300 // size + 1
    sched = nw.OneCycle(config.lr_max, config.epochs * steps)
    for epoch in range(config.epochs):
        step_rng = np.random.default_rng([config.seed, epoch, 0])
        for b in range(steps):
            sl = slice(b * size, min((b + 1) * size, 300))
            t = epoch * steps + b
            lr, mom = sched.at(t)
            _, g = nw.loss_and_grads(params, cats[sl], conts[sl], y[sl], 0.0, step_rng)
            nw.adam_step(params, g, moments, t + 1, lr, mom, config.wd)
    for k in params:
        np.testing.assert_allclose(got[k], params[k], rtol=1e-9, atol=1e-12)
    assert [h[1] for h in history] == [300, 300]


def test_training_beats_mean_with_several_shards(spark):
    rng = np.random.default_rng(6)
    cats, conts, y = _batch(rng, 4000)
    rows = [
        (int(i), int(i % 3), int((i // 3) // 256), [int(c) for c in cats[i]], [float(v) for v in conts[i]], float(y[i]))
        for i in range(4000)
    ]
    feed = spark.createDataFrame(rows, "trip_id long, shard int, batch_id int, cats array<bigint>, conts array<double>, y double")
    config = FitConfig(lr=0.01, wd=0.001, dp=0.0, widths=(16,), epochs=3, batch_size=256)
    params, _ = fit(spark, feed, 3, config, float(y.mean()), tempfile.mkdtemp(prefix="fit-"))
    pred = nw.predict(params, cats, conts)
    assert np.sqrt(np.mean((pred - y) ** 2)) < 0.8 * np.std(y)


def test_validation_metrics_match_single_model_scoring(spark, sf001):
    from cabmeter.plans import modeling

    metrics = {r["model_id"]: r for r in modeling.validation_metrics(spark, sf001).collect()}
    assert set(metrics) == {101, 102, 103, 104}
    rows = modeling.fare_model_scoring(spark, sf001, model_id=102).collect()
    err = np.array([r["prediction"] - r["fare_amount"] for r in rows])
    assert metrics[102]["n_rows"] == len(rows)
    assert metrics[102]["rmse"] == pytest.approx(float(np.sqrt(np.mean(err**2))), rel=1e-9)
    assert metrics[102]["mean_error"] == pytest.approx(float(err.mean()), rel=1e-9)
    huber = np.where(np.abs(err) < 1, 0.5 * err**2, np.abs(err) - 0.5)
    assert metrics[102]["smooth_l1"] == pytest.approx(float(huber.mean()), rel=1e-9)


def test_training_history_tracks_each_epoch(spark, sf001):
    from cabmeter.plans import modeling

    config = FitConfig(epochs=2, batch_size=4096)
    rows = modeling.fare_model_training_history(spark, sf001, config=config).orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == [1, 2]
    assert all(r["shards"] == 1 and r["train_rows"] > 0 for r in rows)
    assert all(np.isfinite(r["train_loss"]) and np.isfinite(r["valid_rmse"]) for r in rows)


def test_batch_norm_recalibration_uses_population_statistics(spark):
    from cabmeter.model.training import recalibrate_batch_norm

    rng = np.random.default_rng(8)
    cats, conts, y = _batch(rng, 1000)
    rows = [
        (int(i), 0, int(i // 250), [int(c) for c in cats[i]], [float(v) for v in conts[i]], float(y[i]))
        for i in range(1000)
    ]
    feed = spark.createDataFrame(rows, "trip_id long, shard int, batch_id int, cats array<bigint>, conts array<double>, y double")
    params = nw.init_params([5], np.random.default_rng(2), 5.0)
    got = recalibrate_batch_norm(spark, feed.coalesce(1).sortWithinPartitions("shard", "batch_id", "trip_id"), params, 1, tempfile.mkdtemp(prefix="bn-"))
    means, variances = [], []
    for b in range(4):
        sl = slice(b * 250, (b + 1) * 250)
        stats = nw.batch_norm_inputs(params, cats[sl], conts[sl])
        means.append([m for _, m, _ in stats])
        variances.append([v for _, _, v in stats])
    np.testing.assert_allclose(got["bn_cont.running_mean"], np.mean([m[0] for m in means], axis=0), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(got["layers.0.bn.running_var"], np.mean([v[1] for v in variances], axis=0), rtol=1e-9)
    assert got["layers.0.weight"] is params["layers.0.weight"]


def _feed(spark, labels, batch_size, shards=1):
    """Made-up feed rows with the given labels, dealt to shards by position."""
    rows = [
        (i, i % shards, i // shards // batch_size, [i % 24, i % 2, i % 7], [float((i * k) % 5) for k in range(1, 7)], float(y))
        for i, y in enumerate(labels)
    ]
    return spark.createDataFrame(
        rows, "trip_id long, shard int, batch_id int, cats array<long>, conts array<double>, y double"
    )


@pytest.mark.parametrize("n", [17, 1])
def test_a_lone_last_row_is_trained_on(spark, n):
    config = FitConfig(widths=(4,), epochs=1, batch_size=8, dp=0.0)
    fits = []
    for last in (1.0, 1000.0):
        feed = _feed(spark, [5.0] * (n - 1) + [last], 8)
        params, history = fit(spark, feed, 1, config, 5.0, tempfile.mkdtemp(prefix="lone-"))
        assert history[0][1] == n
        fits.append(params)
    assert any(not np.allclose(fits[0][k], fits[1][k]) for k in fits[0])


@pytest.mark.parametrize("shards", [3, 70])
def test_shard_states_average_by_rows(spark, shards):
    from cabmeter.model.training import average_states

    rng = np.random.default_rng(0)
    rows = [(i, int(rng.integers(0, 9)) + (i == 0), float(i), rng.normal(size=5).tolist()) for i in range(shards)]
    states = spark.createDataFrame(rows, "shard int, rows long, loss_sum double, state array<double>")
    vec, n, loss = average_states(states, shards)
    weights = np.array([r[1] for r in rows])
    assert n == weights.sum()
    assert np.allclose(vec, weights @ np.array([r[3] for r in rows]) / n)
    assert np.isclose(loss, sum(r[2] for r in rows if r[1]) / n) or np.isclose(loss, sum(r[2] for r in rows) / n)


def test_model_check_takes_one_shuffle_and_ignores_unrelated_tensors(spark, sf001):
    models = read_fare_models(spark, sf001)
    extra = spark.createDataFrame([(101, "notes", [1], [1.0]), (102, "layers.7.bias", [1], [1.0])], models.schema)
    checked = validate_models(models.unionByName(extra))
    got = {r.model_id: r for r in checked.collect()}
    assert got[101].complete and not got[102].complete and "layers.7.bias" in got[102].problem
    plan = checked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1
