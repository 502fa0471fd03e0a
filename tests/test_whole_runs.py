"""The jobs that prepare, tune and train in one go, on a small data folder."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import modeling, preparation, search
from cabmeter.tuning.space import LR_RANGE


@pytest.fixture(scope="module")
def sides(spark, data_root):
    """Training and validation fares of the small folder."""
    rows = preparation.split_trips(spark, f"{data_root}/sf0.001").select("split", "fare_amount").collect()
    return [[r.fare_amount for r in rows if r.split == side] for side in ("train", "valid")]


def baseline(train, valid):
    mean = sum(train) / len(train)
    return math.sqrt(sum((x - mean) ** 2 for x in valid) / len(valid))


def test_end_to_end_reports_the_best_trial_and_its_model(spark, data_root, sides):
    row = search.fare_model_end_to_end(spark, f"{data_root}/sf0.001").first()
    assert (row.trials, row.train_rows, row.valid_rows) == (3, len(sides[0]), len(sides[1]))
    assert row.best_trial in (1, 2, 3) and math.isfinite(row.rmse)
    assert math.isclose(row.baseline_rmse, baseline(*sides), rel_tol=1e-9)


def test_search_returns_the_least_error_of_its_trials(spark, data_root, sides):
    data = f"{data_root}/sf0.001"
    trials = search.evaluate_trials(spark, data).collect()
    assert sorted(t.trial_id for t in trials) == [1, 2, 3]
    assert all(t.fit_rows == math.floor(0.8 * len(sides[0])) and t.fit_rows + t.check_rows == len(sides[0]) for t in trials)
    assert all(len(t.layers) == t.n_layers for t in trials)
    best = min((t for t in trials if t.status == "ok"), key=lambda t: (t.rmse, t.trial_id))
    found = search.hyperparameter_search(spark, data).first()
    assert (found.trials, found.best_trial, found.layers) == (3, best.trial_id, best.layers)
    assert math.isclose(found.rmse, best.rmse, rel_tol=1e-9) and LR_RANGE[0] <= found.lr <= LR_RANGE[1]


def test_chronological_training_learns_from_the_earliest_trips(spark, data_root):
    data = f"{data_root}/sf0.001"
    row = modeling.fare_model_chronological_training(spark, data).first()
    split = preparation.clean_and_split_chronological(spark, data)
    fares = {s: [r.fare_amount for r in split.where(F.col("split") == s).collect()] for s in ("train", "valid")}
    assert (row.train_rows, row.valid_rows) == (len(fares["train"]), len(fares["valid"]))
    assert math.isclose(row.baseline_rmse, baseline(fares["train"], fares["valid"]), rel_tol=1e-9) and math.isfinite(row.rmse)


def test_reopened_stage_views_hold_the_prepared_tables(spark, data_root):
    counts = {r.stage: r.row_count for r in preparation.prepare_training_data(spark, f"{data_root}/sf0.001").collect()}
    assert counts == {stage: spark.table(view).count() for stage, view in preparation.STAGE_VIEWS.items()}
