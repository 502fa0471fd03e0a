"""Search space draws, trial history jobs and proposals."""

from __future__ import annotations

import datetime as dt
import math
import threading
from statistics import NormalDist

import numpy as np

from cabmeter.tuning import space, tpe
from cabmeter.tuning.space import DP_RANGE, LR_RANGE, WD_RANGE, WIDTH_RANGE, sample_trials
from cabmeter.tuning.tpe import propose
from cabmeter.tuning.trials import best_trial, resolve_trial_architecture, run_trials, trial_history_summary

DDL = ("trial_id bigint, study string, lr double, wd double, dp double, n_layers int, layer_1 int, layer_2 int, "
       "layer_3 int, rmse double, status string, finished_at timestamp")


def _t(i, study, rmse, status="ok", minute=0, lr=0.01, n_layers=2):
    return (i, study, lr, 0.01, 0.1, n_layers, 32, 16, 8, rmse, status, dt.datetime(2024, 1, 1, 9, minute))


def test_draws_stay_in_the_space_and_repeat(spark):
    a = sample_trials(spark, 200, "s").collect()
    b = sample_trials(spark, 200, "s").collect()
    assert a == b
    for r in a:
        assert LR_RANGE[0] <= r["lr"] <= LR_RANGE[1] and WD_RANGE[0] <= r["wd"] <= WD_RANGE[1]
        assert DP_RANGE[0] <= r["dp"] <= DP_RANGE[1] and r["n_layers"] in (1, 2, 3)
        assert all(WIDTH_RANGE[0] <= r[c] <= WIDTH_RANGE[1] for c in ("layer_1", "layer_2", "layer_3"))


def test_best_trial_ties_and_non_finite(spark):
    rows = [
        _t(1, "a", 5.0, minute=3), _t(2, "a", 4.0, minute=5), _t(3, "a", 4.0, minute=4), _t(3, "a", 4.0, minute=4),
        _t(4, "a", float("nan")), _t(5, "a", float("inf")), _t(6, "a", 1.0, status="fail"),
        _t(7, "b", None, status="fail"), _t(8, "b", float("nan")),
    ]
    df = spark.createDataFrame(rows, DDL)
    best = {r["study"]: r for r in best_trial(df).collect()}
    assert set(best) == {"a"} and best["a"]["trial_id"] == 3 and best["a"]["layers"] == [32, 16]
    summary = {r["study"]: r for r in trial_history_summary(df).collect()}
    assert (summary["a"]["trials"], summary["a"]["failed"], summary["a"]["diverged"]) == (6, 1, 2)
    assert summary["b"]["best_rmse"] is None and summary["b"]["diverged"] == 1


def test_parameter_counts(spark):
    df = spark.createDataFrame([_t(1, "a", 1.0, n_layers=1), (2, "a", 0.01, 0.01, 0.1, 3, 64, 64, 64, 1.0, "ok", dt.datetime(2024, 1, 1))], DDL)
    df = df.withColumn("layer_1", df.layer_1 * 0 + 8).where("trial_id = 1").union(df.where("trial_id = 2"))
    got = {r["trial_id"]: r for r in resolve_trial_architecture(df).collect()}
    assert got[1]["n_params"] == 547 and got[1]["layers"] == [8]
    assert got[2]["n_params"] == 10635 and abs(got[2]["final_lr"] - 0.08) < 1e-12


def test_proposals_follow_good_trials(spark):
    # Good trials sit near lr = 0.003, bad ones near lr = 0.05.
    rows = [_t(i, "a", 1.0 + i * 0.01, lr=0.003 * (1 + 0.01 * i), minute=i) for i in range(8)]
    rows += [_t(100 + i, "a", 9.0 + i * 0.01, lr=0.05 * (1 + 0.01 * i), minute=i) for i in range(24)]
    df = spark.createDataFrame(rows, DDL)
    got = propose(spark, df, n_proposals=3).collect()
    again = propose(spark, df, n_proposals=3).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert len(got) == 3
    assert all(0.0015 < r["lr"] < 0.006 for r in got)


def test_studies_without_two_sets_of_trials_are_still_proposed(spark):
    rows = [_t(1, "one", 2.0), _t(2, "same", 3.0), _t(3, "same", 3.0), _t(4, "failed", None, status="fail")]
    got = propose(spark, spark.createDataFrame(rows, DDL), n_proposals=2).collect()
    assert sorted((r["study"], r["proposal"]) for r in got) == [("one", 1), ("one", 2), ("same", 1), ("same", 2)]
    assert all(len(r["layers"]) == r["n_layers"] for r in got)


def test_every_segment_gets_proposals_inside_the_space(spark, sf001):
    from cabmeter.plans import search

    got = search.segment_search_proposals(spark, sf001).collect()
    with_best = search.segment_search_progress(spark, sf001).where("best_trial IS NOT NULL").count()
    assert len(got) == 3 * with_best > 0
    for r in got:
        assert LR_RANGE[0] <= r["lr"] <= LR_RANGE[1] and WD_RANGE[0] <= r["wd"] <= WD_RANGE[1]
        assert DP_RANGE[0] <= r["dp"] <= DP_RANGE[1] and r["n_layers"] in (1, 2, 3)
        assert all(WIDTH_RANGE[0] <= r[c] <= WIDTH_RANGE[1] for c in ("layer_1", "layer_2", "layer_3"))


def test_kernels_are_as_wide_as_the_gap_to_their_neighbours():
    """Density and widths against a plain version, kernel by kernel."""
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 7, 30):
        values = sorted(rng.random(n))
        line = sorted([*values, 0.5])
        widths = []
        for v in values:
            i = line.index(v)
            gaps = [abs(line[j] - v) for j in (i - 1, i + 1) if 0 <= j < len(line)]
            widths.append(min(max(*gaps, max(0.01, 1 / (n + 1))), 1.0))
        x = np.linspace(0, 1, 501)
        normals = [NormalDist(c, w) for c, w in [*zip(values, widths), (0.5, 1.0)]]
        want = [sum(k.pdf(p) / (k.cdf(1) - k.cdf(0)) for k in normals) / (n + 1) for p in x]
        density = tpe.Density(tpe.points(values))
        np.testing.assert_allclose(density(x), want, rtol=1e-9)
        drawn = density.draw(4000, rng)
        assert drawn.min() >= 0 and drawn.max() <= 1
        shares = np.histogram(drawn, 5, (0, 1))[0] / 4000
        np.testing.assert_allclose(shares, [np.trapezoid(want[a : a + 101], x[a : a + 101]) for a in range(0, 500, 100)], atol=0.04)


def test_binned_histories_give_the_densities_of_their_trials(spark):
    rng = np.random.default_rng(1)
    rows = [_t(i, "a", float(rng.random()), lr=float(10 ** rng.uniform(-4, -1)), n_layers=int(rng.integers(1, 4))) for i in range(25)]
    history = tpe.labelled_history(spark.createDataFrame(rows, DDL))
    row = tpe.binned_history(history).first()
    assert row.trials == 25
    for good, of in zip((True, False), tpe._sets(row.bins)):
        lrs = [r.lr for r in history.where(f"good = {good}").collect()]
        x = np.linspace(0, 1, 50)
        np.testing.assert_allclose(tpe.Density(of["lr"])(x), tpe.Density(tpe.points((math.log10(v) + 4) / 3 for v in lrs))(x), rtol=1e-2)


def test_a_long_search_keeps_trying_new_and_better_values():
    """Thirty trials after the random ones, on a made-up error that is least at lr 0.01 and two layers."""

    def error(t):
        return abs(math.log10(t["lr"]) + 2) + abs(t["n_layers"] - 2) + 0.2 * t["dp"]

    rng = np.random.default_rng(2)
    finished = []
    for i in range(50):
        if i < 20:
            config = {p: space.scaled(p, float(rng.random())) for p in space.CONTINUOUS} | {"n_layers": int(rng.integers(1, 4))}
        else:
            config = tpe.next_configuration("s", finished)
        assert LR_RANGE[0] <= config["lr"] <= LR_RANGE[1] and WD_RANGE[0] <= config["wd"] <= WD_RANGE[1]
        assert DP_RANGE[0] <= config["dp"] <= DP_RANGE[1] and config["n_layers"] in (1, 2, 3)
        assert all(WIDTH_RANGE[0] <= config[c] <= WIDTH_RANGE[1] for c in ("layer_1", "layer_2", "layer_3"))
        finished.append({**config, "rmse": error(config), "status": "ok"})
    proposed = finished[20:]
    assert len({tuple(sorted(t.items())) for t in proposed}) == 30 and len({t["lr"] for t in proposed}) == 30
    assert np.mean([t["rmse"] for t in proposed[-10:]]) < 0.5 * np.mean([t["rmse"] for t in finished[:20]])


def test_running_trials_are_left_alone():
    done = [{"lr": 0.01 * (1 + i / 50), "wd": 0.01, "dp": 0.1, "n_layers": 1, "layer_1": 32, "layer_2": 16, "layer_3": 8,
             "rmse": float(i), "status": "ok"} for i in range(8)]
    alone = tpe.next_configuration("s", done)
    beside = tpe.next_configuration("s", done, [alone] * 3)
    assert beside != alone


def test_a_slow_trial_does_not_hold_up_the_others():
    release, order = threading.Event(), []

    def run(trial_id, config):
        if trial_id == 1:
            assert release.wait(30)
        elif trial_id == 6:
            release.set()
        order.append(trial_id)
        return {"trial_id": trial_id}

    known = {}

    def choose(trial_id, finished, running):
        known[trial_id] = ([t["trial_id"] for t in finished], [c["n"] for c in running])
        return {"n": trial_id}

    done = run_trials(run, choose, n_trials=6, parallelism=2)
    assert sorted(t["trial_id"] for t in done) == [1, 2, 3, 4, 5, 6] and order.index(1) >= 4
    assert known[6] == ([2, 3, 4, 5], [1])


def test_adaptive_search_switches_to_proposals(spark, sf001):
    from cabmeter.plans.common import features
    from cabmeter.plans.preparation import prepare
    from cabmeter.plans.search import run_search
    from cabmeter.session import new_run_dir

    run = new_run_dir(spark, "adaptive")
    prepared = prepare(spark, features(spark, sf001), run)
    trials = run_search(spark, prepared, n_trials=4, parallelism=2, n_startup=2).orderBy("trial_id").collect()
    assert [r["trial_id"] for r in trials] == [1, 2, 3, 4]
    assert all(r["status"] in ("ok", "fail") for r in trials)
    assert all(r["fit_rows"] > 0 and r["check_rows"] > 0 for r in trials)
    assert all(LR_RANGE[0] <= r["lr"] <= LR_RANGE[1] for r in trials)


def test_prepared_tables_reopen_for_training(spark, sf001):
    from cabmeter.model.training import FitConfig
    from cabmeter.plans.common import features
    from cabmeter.plans.modeling import train_and_evaluate
    from cabmeter.plans.preparation import load_prepared, prepare
    from cabmeter.session import new_run_dir

    run = new_run_dir(spark, "reopen")
    first = prepare(spark, features(spark, sf001), run)
    again = load_prepared(spark, run)
    assert (again.train_rows, again.valid_rows, again.sample_rows) == (first.train_rows, first.valid_rows, first.sample_rows)
    result = train_and_evaluate(spark, again, FitConfig(epochs=1, batch_size=4096), model_id=5)
    assert result.train_rows == first.train_rows and result.rmse < result.baseline_rmse
