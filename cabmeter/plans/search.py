"""Tuning jobs: trial history reports, trial evaluation, the search entry
point, and the whole prepare-tune-train run."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.model.layout import load_model
from cabmeter.model.training import FitConfig
from cabmeter.operators.cleaning import trip_features
from cabmeter.operators.pricing import price_requests
from cabmeter.operators.splits import holdout_split, with_seconds_count
from cabmeter.operators.stats import collect_scaler
from cabmeter.plans.common import features, read_written, write_table
from cabmeter.plans.ingest import load_trip_csv
from cabmeter.plans.modeling import TrainResult, distinct_requests, train_and_evaluate
from cabmeter.plans.preparation import Prepared, build_tuning_feed, load_prepared, prepare
from cabmeter.plans.published import open_published
from cabmeter.session import new_run_dir, shared_dir
from cabmeter.sources import read_search_trials, read_trip_csv_lines, read_tuning_trials
from cabmeter.spec import DEFAULT_TRAINING, TrainingSettings
from cabmeter.tuning import trials as trial_ops
from cabmeter.tuning.space import WIDTH_COLS, sample_trials
from cabmeter.tuning.tpe import next_configuration, propose

DEFAULT_TRIALS = 3
TRIALS_DDL = (
    "trial_id bigint, lr double, wd double, dp double, n_layers int, layer_1 int, layer_2 int, layer_3 int, layers array<int>, "
    "rmse double, status string, fit_rows bigint, check_rows bigint, finished_at timestamp"
)

# --- expected results as SQL (DuckDB dialect) ----------------------------------

_DISTINCT_TRIALS_SQL = "SELECT DISTINCT ON (trial_id) * FROM tuning_trials"

BEST_TRIAL_SQL = f"""
SELECT study, trial_id, rmse, lr, wd, dp,
       [layer_1, layer_2, layer_3][1:n_layers]::INT[] AS layers
FROM (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY rmse, finished_at, trial_id) AS rn
  FROM ({_DISTINCT_TRIALS_SQL})
  WHERE status = 'ok' AND rmse IS NOT NULL AND NOT isnan(rmse) AND NOT isinf(rmse)
) WHERE rn = 1
"""

TRIAL_HISTORY_SUMMARY_SQL = f"""
SELECT study, count(*) AS trials,
       count(*) FILTER (WHERE status = 'fail') AS failed,
       count(*) FILTER (WHERE status = 'ok' AND (isnan(rmse) OR isinf(rmse))) AS diverged,
       min(rmse) FILTER (WHERE status = 'ok' AND NOT isnan(rmse) AND NOT isinf(rmse)) AS best_rmse,
       min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM ({_DISTINCT_TRIALS_SQL}) GROUP BY study
"""

RESOLVE_TRIAL_ARCHITECTURE_SQL = f"""
SELECT trial_id, layers, 8 * lr AS final_lr,
       (24 * 12 + 2 * 1 + 7 * 4 + 12
        + 23 * layers[1] + 3 * layers[1]
        + CASE WHEN n_layers >= 2 THEN layers[1] * layers[2] + 3 * layers[2] ELSE 0 END
        + CASE WHEN n_layers >= 3 THEN layers[2] * layers[3] + 3 * layers[3] ELSE 0 END
        + layers[n_layers] + 1)::BIGINT AS n_params
FROM (SELECT *, [layer_1, layer_2, layer_3][1:n_layers]::INT[] AS layers FROM ({_DISTINCT_TRIALS_SQL}))
"""

SEGMENT_SEARCH_PROGRESS_SQL = """
WITH t AS (SELECT DISTINCT ON (trial_id) * FROM search_trials),
b AS (
  SELECT DISTINCT ON (study) study, trial_id, rmse, finished_at FROM t
  WHERE status = 'ok' AND rmse IS NOT NULL AND NOT isnan(rmse) AND NOT isinf(rmse)
  ORDER BY study, rmse, finished_at, trial_id
)
SELECT t.study, count(*) AS trials, any_value(b.trial_id) AS best_trial, any_value(b.rmse) AS best_rmse,
       count(*) FILTER (WHERE b.study IS NULL OR t.finished_at > b.finished_at) AS trials_since_best
FROM t LEFT JOIN b ON b.study = t.study GROUP BY t.study
"""

# --- history reports -----------------------------------------------------------


def resolve_trial_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded trial's hidden widths, final learning rate and parameter count."""
    return trial_ops.resolve_trial_architecture(read_tuning_trials(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's winning trial as parameter values."""
    return trial_ops.best_trial(read_tuning_trials(spark, data_dir))


def trial_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: trials run, failed and diverged, best RMSE and time span."""
    return trial_ops.trial_history_summary(read_tuning_trials(spark, data_dir))


# --- running a search ------------------------------------------------------------


def tuning_feed_of(spark: SparkSession, prepared: Prepared, settings: TrainingSettings = DEFAULT_TRAINING) -> DataFrame:
    sample = spark.read.parquet(prepared.sample_path)
    holdout = holdout_split(sample, settings.holdout_fraction, total_rows=prepared.sample_rows)
    means, sds = collect_scaler(spark.read.parquet(prepared.stats_path))
    return build_tuning_feed(holdout, means, sds, settings)


def run_search(
    spark: SparkSession,
    prepared: Prepared,
    n_trials: int = DEFAULT_TRIALS,
    study: str = "search",
    settings: TrainingSettings = DEFAULT_TRAINING,
    parallelism: int | None = None,
    n_startup: int = 20,
) -> DataFrame:
    """Run ``n_trials`` trials, up to ``parallelism`` at once, and return the trials table.

    The first ``n_startup`` trials are random draws from the search space.
    Every later one is proposed by TPE when it starts, from the trials
    finished by then; those still running count as taken.  The tuning feed is
    written once, and every trial's row as soon as the trial ends.
    """
    feed = write_table(tuning_feed_of(spark, prepared, settings), f"{prepared.run_dir}/tuning_feed")
    startup = {r["trial_id"]: r.asDict() for r in sample_trials(spark, min(n_startup, n_trials), study).collect()}
    fit = trial_ops.trial_job(feed, settings.epochs)
    schema = T._parse_datatype_string(TRIALS_DDL)

    def choose(trial_id: int, finished: list, running: list) -> dict:
        config = startup.get(trial_id) or next_configuration(study, finished, running)
        return {**config, "layers": [config[w] for w in WIDTH_COLS[: config["n_layers"]]]}

    def run(trial_id: int, config: dict) -> dict:
        result = {**fit(trial_id, config), "finished_at": datetime.now(timezone.utc)}
        row = {**config, **result}
        spark.createDataFrame([tuple(row[f] for f in schema.fieldNames())], schema).coalesce(1).write.parquet(
            f"{prepared.run_dir}/trials/trial={trial_id}"
        )
        return result

    trial_ops.run_trials(run, choose, n_trials, parallelism or n_trials, spark)
    return read_written(spark, [f"{prepared.run_dir}/trials/trial={i}" for i in range(1, n_trials + 1)], schema)


def pick_best(trials: DataFrame) -> dict:
    """The lowest-RMSE successful trial (ties to the smallest trial_id)."""
    best = (
        trials.where((F.col("status") == "ok") & trial_ops.finite("rmse"))
        .agg(F.min(F.struct("rmse", "trial_id", "lr", "wd", "dp", "layers")).alias("b"))
        .first()["b"]
    )
    if best is None:
        raise RuntimeError("no tuning trial finished with a finite RMSE")
    return best.asDict()


def evaluate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 3 drawn configurations on the tuning sample's fit rows; RMSE on its check rows."""
    run = new_run_dir(spark, "evaluate_trials")
    prepared = prepare(spark, features(spark, data_dir), run)
    return run_search(spark, prepared).select(
        "trial_id", "lr", "wd", "dp", "n_layers", "layers", "fit_rows", "check_rows", "rmse", "status"
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point two: 3 tuning trials over the search space; the best parameters."""
    run = new_run_dir(spark, "hyperparameter_search")
    prepared = prepare(spark, features(spark, data_dir), run)
    trials = run_search(spark, prepared)
    best = pick_best(trials)
    return spark.createDataFrame(
        [(trials.count(), best["trial_id"], best["rmse"], best["lr"], best["wd"], best["dp"], best["layers"])],
        "trials int, best_trial bigint, rmse double, lr double, wd double, dp double, layers array<int>",
    )


def fare_model_end_to_end(spark: SparkSession, data_dir: str, n_trials: int = DEFAULT_TRIALS) -> DataFrame:
    """Prepare, tune with 3 trials, train the best configuration, save it, report validation RMSE.

    The raw source is read once; every later step reads tables written under
    the run folder (trips, stats, sample, trials, feed, rounds, model).
    """
    run = new_run_dir(spark, "fare_model_end_to_end")
    prepared = prepare(spark, features(spark, data_dir), run)
    trials = run_search(spark, prepared, n_trials)
    best = pick_best(trials)
    config = FitConfig(lr=best["lr"], wd=best["wd"], dp=best["dp"], widths=tuple(best["layers"]))
    result = train_and_evaluate(spark, prepared, config, model_id=int(best["trial_id"]))
    return spark.createDataFrame(
        [(n_trials, int(best["trial_id"]), result.train_rows, result.valid_rows, result.rmse, result.baseline_rmse)],
        "trials int, best_trial int, train_rows bigint, valid_rows bigint, rmse double, baseline_rmse double",
    )


def publish_model(spark: SparkSession, model_path: str, name: str) -> None:
    """Save a model under ``name``; the newest version of a name is the one in use."""
    version = f"{shared_dir(spark)}/cabmeter-models/{name}/saved_at={time.time_ns()}"
    spark.read.parquet(model_path).coalesce(1).write.parquet(version)


def load_named_model(spark: SparkSession, name: str) -> dict:
    """Load the newest model saved under ``name``."""
    versions = spark.read.parquet(f"{shared_dir(spark)}/cabmeter-models/{name}")
    newest = versions.agg(F.max("saved_at")).first()[0]
    model = versions.where(F.col("saved_at") == newest).drop("saved_at")
    return load_model(model, model.first()["model_id"])


def price_requests_by_name(spark: SparkSession, data_dir: str, model_name: str = "fare_model") -> DataFrame:
    """Price each distinct request with the model saved under ``model_name``."""
    return price_requests(distinct_requests(spark, data_dir), load_named_model(spark, model_name))


def price_requests_with_new_model(
    spark: SparkSession, data_dir: str, model_name: str = "fare_model", prepared: str | None = None, epochs: int = 3,
    n_trials: int = DEFAULT_TRIALS, published: str | None = None,
) -> DataFrame:
    """Prepare, tune, train and save a model under ``model_name``, then price all requests with it.

    ``prepared`` names the run folder of an earlier preparation, and
    ``published`` the lasting name of one; its tables are then used instead of
    preparing again.
    """
    if published is not None:
        tables = open_published(spark, published)
    elif prepared is None:
        tables = prepare(spark, features(spark, data_dir), new_run_dir(spark, "price_requests_with_new_model"))
    else:
        tables = replace(load_prepared(spark, prepared), run_dir=new_run_dir(spark, "price_requests_with_new_model"))
    _, result = tune_train_publish(spark, tables, model_name, epochs, n_trials)
    write_table(spark.createDataFrame([(model_name, result.rmse)], "model_name string, rmse double"), f"{tables.run_dir}/validation")
    return price_requests_by_name(spark, data_dir, model_name)


def tune_train_publish(
    spark: SparkSession, tables: Prepared, model_name: str, epochs: int, n_trials: int, parallelism: int | None = None
) -> tuple[dict, TrainResult]:
    """Tune and train on prepared tables and save the model under ``model_name``: (best trial, result)."""
    if not tables.train_rows:
        raise ValueError("cannot train a fare model on no training rows")
    best = pick_best(run_search(spark, tables, n_trials, parallelism=parallelism))
    config = FitConfig(lr=best["lr"], wd=best["wd"], dp=best["dp"], widths=tuple(best["layers"]), epochs=epochs)
    result = train_and_evaluate(spark, tables, config, model_id=int(best["trial_id"]))
    publish_model(spark, result.model_path, model_name)
    return best, result


def fare_model_from_csv(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = 0.95,
    chronological_split: bool = False,
    trials: int = DEFAULT_TRIALS,
    parallelism: int = 1,
    epochs: int = 3,
    model_name: str = "fare_model",
) -> DataFrame:
    """Load dropped CSV files, clean, split, tune, train, save under ``model_name`` and validate.

    The random split hashes each trip's key, so re-sent copies of a trip share
    a side.  Trips and malformed lines, the sides, statistics, the tuning
    sample and the trials are written under the run folder.  Without training
    rows the job raises a ValueError.
    """
    run = new_run_dir(spark, "fare_model_from_csv")
    loaded, _ = load_trip_csv(spark, read_trip_csv_lines(spark, data_dir), run)
    # Rows without a key get an id of their own, so that they spread over samples and shards.
    ident = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("file_name", "line_no"))
    rows = trip_features(loaded.withColumn("trip_id", ident), extra_cols=("key", "local_pickup"))
    if chronological_split:
        rows = with_seconds_count(rows)
    tables = prepare(
        spark, rows.drop("local_pickup"), run, replace(DEFAULT_TRAINING, train_fraction=train_fraction),
        chronological=chronological_split, split_by=F.coalesce("key", F.lit("")),
    )
    best, result = tune_train_publish(spark, tables, model_name, epochs, trials, parallelism)
    return spark.createDataFrame(
        [(
            model_name, loaded.count(), result.train_rows, result.valid_rows, best["lr"], result.rmse, result.baseline_rmse,
        )],
        "model_name string, loaded_rows bigint, train_rows bigint, valid_rows bigint, lr double, rmse double, "
        "baseline_rmse double",
    )


def tpe_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 3 configurations per study from its trial history, by TPE density ratios."""
    return propose(spark, read_tuning_trials(spark, data_dir))


def segment_search_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 3 configurations for the search of each segment of trips, by TPE density ratios."""
    return propose(spark, read_search_trials(spark, data_dir))


def segment_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment's search: trials, the best trial, and trials finished since, to tell when to stop."""
    return trial_ops.search_progress(read_search_trials(spark, data_dir))
