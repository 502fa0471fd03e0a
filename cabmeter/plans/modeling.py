"""Model jobs: checking saved models, scoring trips and requests, training.

Saved models live in the weights-table layout of :mod:`cabmeter.model.layout`.
Scoring ships one validated model (a few thousand numbers) with the tasks and
evaluates it on Arrow batches; training runs :func:`cabmeter.model.training.fit`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions import smooth_l1, uniform
from cabmeter.model.layout import load_model, save_model, validate_models
from cabmeter.model.scoring import score, score_many
from cabmeter.operators.pricing import price_requests, request_domain
from cabmeter.model.training import FitConfig, fit, fit_in_turn
from cabmeter.operators.cleaning import (
    box_passes,
    distance_passes,
    passengers_pass,
    timestamp_passes,
    trip_features,
    with_derivations,
)
from cabmeter.operators.row_numbers import number_rows
from cabmeter.operators.splits import TRAIN, VALID, random_split, with_seconds_count
from cabmeter.operators.stats import collect_scaler
from cabmeter.plans.cleaning import TRIP_RULE_FLAGS_SQL
from cabmeter.plans.common import features, raw_trips, write_table
from cabmeter.plans.preparation import (
    CLEAN_AND_SPLIT_TRIPS_SQL,
    Prepared,
    build_training_feed,
    prepare,
    read_trips,
    split_trips,
)
from cabmeter.session import new_run_dir
from cabmeter.sources import read_fare_models, read_fare_requests
from cabmeter.spec import CAT_COLS, CONT_COLS, COORD_COLS, DEFAULT_TRAINING, TrainingSettings

DEFAULT_MODEL_ID = 101

# --- expected results as SQL (DuckDB dialect) ----------------------------------

# Embedding rows of model 101 (tables 24 x 12, 2 x 1 and 7 x 4), concatenated.
EMBEDDING_LOOKUP_SQL = f"""
WITH m AS (SELECT tensor, weights FROM fare_models WHERE model_id = 101),
e AS (
  SELECT (SELECT weights FROM m WHERE tensor = 'emb.0') AS e0,
         (SELECT weights FROM m WHERE tensor = 'emb.1') AS e1,
         (SELECT weights FROM m WHERE tensor = 'emb.2') AS e2
)
SELECT trip_id, split,
       list_concat(list_concat(
         CASE WHEN hour BETWEEN 0 AND 23 THEN e0[hour * 12 + 1 : hour * 12 + 12] ELSE list_transform(range(12), lambda x: 0.0) END,
         CASE WHEN am_pm BETWEEN 0 AND 1 THEN e1[am_pm + 1 : am_pm + 1] ELSE [0.0] END),
         CASE WHEN weekday BETWEEN 0 AND 6 THEN e2[weekday * 4 + 1 : weekday * 4 + 4] ELSE list_transform(range(4), lambda x: 0.0) END
       ) AS embedded
FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) s, e
"""

def one_layer_scoring_sql(rows_sql: str, keep: str, model_id: int = 101) -> str:
    """DuckDB text scoring ``rows_sql`` with a saved model that has one hidden layer.

    ``rows_sql`` must yield hour, am_pm, weekday and the six raw continuous
    columns; ``keep`` lists the columns to carry through.  The prediction is
    NULL when any feature is NULL.
    """
    tensors = {
        "mean": "scaler.mean", "sd": "scaler.stddev", "crm": "bn_cont.running_mean",
        "crv": "bn_cont.running_var", "cw": "bn_cont.weight", "cb": "bn_cont.bias",
        "e0": "emb.0", "e1": "emb.1", "e2": "emb.2", "w0": "layers.0.weight", "b0": "layers.0.bias",
        "rm0": "layers.0.bn.running_mean", "rv0": "layers.0.bn.running_var", "g0": "layers.0.bn.weight",
        "be0": "layers.0.bn.bias", "wo": "out.weight", "bo": "out.bias",
    }
    params = ",\n    ".join(f"(SELECT weights FROM m WHERE tensor = '{t}') AS {a}" for a, t in tensors.items())
    conts = "[pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count::DOUBLE, distance_km]"
    return f"""
WITH m AS (SELECT tensor, weights FROM fare_models WHERE model_id = {model_id}),
p AS (SELECT
    {params}),
r AS (SELECT * FROM ({rows_sql})),
v AS (
  SELECT {keep},
         hour IS NULL OR am_pm IS NULL OR weekday IS NULL OR pickup_latitude IS NULL OR pickup_longitude IS NULL
           OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL OR passenger_count IS NULL
           OR distance_km IS NULL AS missing,
         list_concat(list_concat(list_concat(
           CASE WHEN hour BETWEEN 0 AND 23 THEN e0[hour * 12 + 1 : hour * 12 + 12] ELSE list_transform(range(12), lambda x: 0.0) END,
           CASE WHEN am_pm BETWEEN 0 AND 1 THEN e1[am_pm + 1 : am_pm + 1] ELSE [0.0] END),
           CASE WHEN weekday BETWEEN 0 AND 6 THEN e2[weekday * 4 + 1 : weekday * 4 + 4] ELSE list_transform(range(4), lambda x: 0.0) END),
           list_transform(range(6), lambda i: ((({conts}[i + 1] - mean[i + 1]) / greatest(sd[i + 1], 1e-5)) - crm[i + 1])
                                                / sqrt(crv[i + 1] + 1e-5) * cw[i + 1] + cb[i + 1])) AS v,
         w0, b0, rm0, rv0, g0, be0, wo, bo
  FROM r, p
),
h AS (
  SELECT *, list_transform(range(len(b0)), lambda j:
           (greatest(0, list_sum(list_transform(range(len(v)), lambda i: w0[j * len(v) + i + 1] * v[i + 1])) + b0[j + 1])
            - rm0[j + 1]) / sqrt(rv0[j + 1] + 1e-5) * g0[j + 1] + be0[j + 1]) AS h
  FROM v
)
SELECT {keep},
       CASE WHEN missing THEN NULL ELSE list_sum(list_transform(range(len(h)), lambda j: wo[j + 1] * h[j + 1])) + bo[1] END AS prediction
FROM h
"""


_REQUEST_FLAGS_SQL = TRIP_RULE_FLAGS_SQL.replace(
    "FROM trip_records",
    "FROM (SELECT DISTINCT ON (request_id) *, NULL::DOUBLE AS fare_amount FROM fare_requests)",
)

FARE_MODEL_SCORING_SQL = one_layer_scoring_sql(
    f"SELECT * FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'valid'", "trip_id, fare_amount"
)

RESIDUALS_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS n_rows, avg(prediction - fare_amount) AS mean_error,
       sqrt(avg((prediction - fare_amount) * (prediction - fare_amount))) AS rmse
FROM ({one_layer_scoring_sql(f"SELECT * FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'valid'", "hour, fare_amount")})
GROUP BY hour
"""

RESIDUALS_BY_DISTANCE_BAND_SQL = f"""
SELECT band_no::INT AS band_no, ([0.0, 1.0, 2.0, 5.0, 10.0, 20.0]::DOUBLE[])[band_no + 1] AS lower_km,
       ([1.0, 2.0, 5.0, 10.0, 20.0, 'Infinity'::DOUBLE]::DOUBLE[])[band_no + 1] AS upper_km,
       count(*) AS n_rows, avg(prediction - fare_amount) AS mean_error,
       sqrt(avg((prediction - fare_amount) * (prediction - fare_amount))) AS rmse
FROM (
  SELECT *, CASE WHEN distance_km < 1 THEN 0 WHEN distance_km < 2 THEN 1 WHEN distance_km < 5 THEN 2
                 WHEN distance_km < 10 THEN 3 WHEN distance_km < 20 THEN 4 ELSE 5 END AS band_no
  FROM ({one_layer_scoring_sql(f"SELECT * FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'valid'", "distance_km, fare_amount")})
) GROUP BY band_no
"""

FARE_REQUEST_SCORING_SQL = one_layer_scoring_sql(
    f"""SELECT *, ok_timestamp AND ok_box AND ok_passengers AND ok_distance AS in_domain
        FROM ({TRIP_RULE_FLAGS_SQL.replace(
            "FROM trip_records",
            "FROM (SELECT DISTINCT ON (request_id) *, NULL::DOUBLE AS fare_amount FROM fare_requests)",
        )})""",
    "request_id, in_domain",
)

FARE_REQUEST_DOMAIN_REPORT_SQL = f"""
WITH r AS (
  SELECT *, (pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL
             OR dropoff_latitude IS NULL OR passenger_count IS NULL) AS is_missing
  FROM ({_REQUEST_FLAGS_SQL})
), n AS (SELECT count(*) AS n FROM r)
SELECT reason, requests, CASE WHEN n = 0 THEN NULL ELSE requests / n END AS share
FROM (
  SELECT 'timestamp' AS reason, count(*) FILTER (WHERE NOT ok_timestamp) AS requests FROM r
  UNION ALL SELECT 'missing', count(*) FILTER (WHERE is_missing) FROM r
  UNION ALL SELECT 'box', count(*) FILTER (WHERE NOT ok_box) FROM r
  UNION ALL SELECT 'passengers', count(*) FILTER (WHERE NOT ok_passengers) FROM r
  UNION ALL SELECT 'distance', count(*) FILTER (WHERE NOT ok_distance) FROM r
  UNION ALL SELECT 'priced_in_domain',
    count(*) FILTER (WHERE ok_timestamp AND NOT is_missing AND ok_box AND ok_passengers AND ok_distance) FROM r
), n
"""
TRAINED_MODEL_ID = 1


def _valid_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_trips(spark, data_dir).where(F.col("split") == VALID)


def fare_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved model holds a complete, consistently shaped set of tensors."""
    return validate_models(read_fare_models(spark, data_dir))


def fare_model_scoring(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Predicted fare of every validation trip under one saved model."""
    params = load_model(read_fare_models(spark, data_dir), model_id)
    return score(_valid_side(spark, data_dir), params, keep=("trip_id", "fare_amount"))


def _embedding_slice(table, code: Column) -> Column:
    n, w = table.shape
    flat = F.array(*[F.lit(float(x)) for x in table.ravel()])
    return F.when(code.between(0, n - 1), F.slice(flat, code * w + 1, F.lit(w))).otherwise(
        F.array_repeat(F.lit(0.0), w)
    )


def embedding_lookup(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each clean trip's hour, am/pm and weekday embedding vectors, concatenated (17 values)."""
    params = load_model(read_fare_models(spark, data_dir), model_id)
    slices = [_embedding_slice(params[f"emb.{i}"], F.col(c)) for i, c in enumerate(CAT_COLS)]
    return split_trips(spark, data_dir).select("trip_id", "split", F.concat(*slices).alias("embedded"))


def _error_metrics(scored: DataFrame) -> list[Column]:
    e = F.col("prediction") - F.col("fare_amount")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(smooth_l1(e)).alias("smooth_l1"),
        F.avg(e).alias("mean_error"),
    ]


def complete_model_ids(models: DataFrame) -> list[int]:
    return [r["model_id"] for r in validate_models(models).where("complete").orderBy("model_id").collect()]


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE, Smooth L1 and mean error of every complete saved model.

    All complete models are scored in one pass over the validation rows.
    """
    models = read_fare_models(spark, data_dir)
    ids = complete_model_ids(models)
    if not ids:
        return spark.createDataFrame([], "model_id bigint, n_rows bigint, rmse double, smooth_l1 double, mean_error double")
    params = {model_id: load_model(models, model_id, require_complete=False) for model_id in ids}
    scored = score_many(_valid_side(spark, data_dir), params, keep=("fare_amount",))
    measured = scored.groupBy("model_id").agg(*_error_metrics(scored))
    complete = spark.createDataFrame([(i,) for i in ids], "model_id bigint")
    return complete.join(measured, "model_id", "left").fillna(0, ["n_rows"])


def residuals_by_hour(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Count, mean error and RMSE of one model's validation predictions per local hour."""
    params = load_model(read_fare_models(spark, data_dir), model_id)
    scored = score(_valid_side(spark, data_dir), params, keep=("hour", "fare_amount"))
    e = F.col("prediction") - F.col("fare_amount")
    return scored.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(e).alias("mean_error"), F.sqrt(F.avg(e * e)).alias("rmse")
    )


# Upper edges (km) of the distance bands used to break down model error.
DISTANCE_BAND_EDGES_KM = (1.0, 2.0, 5.0, 10.0, 20.0)


def residuals_by_distance_band(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Count, mean error and RMSE of one model's validation predictions per trip-length band.

    Bands are [0, 1), [1, 2), [2, 5), [5, 10), [10, 20) and [20, inf) km.
    """
    params = load_model(read_fare_models(spark, data_dir), model_id)
    scored = score(_valid_side(spark, data_dir), params, keep=("distance_km", "fare_amount"))
    band = F.lit(len(DISTANCE_BAND_EDGES_KM))
    for i, edge in reversed(list(enumerate(DISTANCE_BAND_EDGES_KM))):
        band = F.when(F.col("distance_km") < edge, F.lit(i)).otherwise(band)
    lowers = (0.0,) + DISTANCE_BAND_EDGES_KM
    uppers = DISTANCE_BAND_EDGES_KM + (float("inf"),)
    e = F.col("prediction") - F.col("fare_amount")
    out = scored.groupBy(band.alias("band_no")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(e).alias("mean_error"), F.sqrt(F.avg(e * e)).alias("rmse")
    )
    lower = F.element_at(F.array(*[F.lit(x) for x in lowers]), F.col("band_no") + 1)
    upper = F.element_at(F.array(*[F.lit(x) for x in uppers]), F.col("band_no") + 1)
    return out.select(
        F.col("band_no").cast("int"), lower.alias("lower_km"), upper.alias("upper_km"), "n_rows", "mean_error", "rmse"
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests (retried copies are identical) with derived features."""
    requests = read_fare_requests(spark, data_dir).dropDuplicates(["request_id"])
    return with_derivations(requests)


def fare_request_scoring(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Price each distinct request with a saved model; write predictions keyed by request_id."""
    params = load_model(read_fare_models(spark, data_dir), model_id)
    priced = price_requests(distinct_requests(spark, data_dir), params)
    run = new_run_dir(spark, "fare_request_scoring")
    return write_table(priced.sortWithinPartitions("request_id"), f"{run}/predictions")


def fare_request_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests that cannot be priced or fall outside the training domain, by reason."""
    df = distinct_requests(spark, data_dir)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (*COORD_COLS, "passenger_count")])
    reasons = {
        "timestamp": ~timestamp_passes(),
        "missing": missing,
        "box": ~box_passes(),
        "passengers": ~passengers_pass(),
        "distance": ~distance_passes(),
    }
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(cond, 1)).alias(name) for name, cond in reasons.items()]
    passing = reduce(lambda a, b: a & b, [~c for c in reasons.values()])
    aggs.append(F.count(F.when(passing, 1)).alias("priced_in_domain"))
    one = df.agg(*aggs)
    names = [*reasons, "priced_in_domain"]
    rows = F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).cast("bigint").alias("requests")) for n in names])
    return one.select("_n", F.inline(rows)).select(
        "reason", "requests", F.when(F.col("_n") > 0, F.col("requests") / F.col("_n")).alias("share")
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far requests have moved from the training trips, per model feature.

    Drift is the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov).  Values are counted, dealt out in ranges and summed
    within each range; the ranges' totals then give every range its start.
    """
    requests = distinct_requests(spark, data_dir)
    sides = split_trips(spark, data_dir).where(F.col("split") == TRAIN).withColumn("trips", F.lit(1)).select(
        *CAT_COLS, *CONT_COLS, "trips"
    ).unionByName(requests.where(request_domain(requests)).withColumn("trips", F.lit(0)).select(*CAT_COLS, *CONT_COLS, "trips"))
    names = (*CAT_COLS, *CONT_COLS)
    stacked = sides.select("trips", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names
    ])))
    counted = stacked.groupBy("feature", "value").agg(F.sum("trips").alias("t"), F.sum(1 - F.col("trips")).alias("r"))
    run = new_run_dir(spark, "request_drift_report")
    ranges = write_table(
        counted.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), f"{run}/values"
    )
    totals = ranges.groupBy("feature", "range").agg(
        F.sum("t").alias("t"), F.sum("r").alias("r"), F.sum(F.col("t") * F.col("value")).alias("tv"), F.sum(F.col("r") * F.col("value")).alias("rv")
    )
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("feature", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in ("t", "r")])
    sums = totals.groupBy("feature").agg(*[F.sum(c).alias(f"{c}_all") for c in ("t", "r", "tv", "rv")])
    so_far = Window.partitionBy("feature", "range").orderBy("value")
    shares = ranges.join(starts, ["feature", "range"]).join(sums, "feature").select(
        "feature",
        *[F.try_divide(F.col(f"{c}0") + F.sum(c).over(so_far), F.col(f"{c}_all")).alias(c) for c in ("t", "r")],
    )
    gaps = shares.groupBy("feature").agg(F.max(F.abs(F.col("t") - F.col("r"))).alias("drift"))
    every = spark.createDataFrame([(c,) for c in names], "feature string")
    return every.join(sums, "feature", "left").join(gaps, "feature", "left").select(
        "feature",
        F.coalesce("t_all", F.lit(0)).alias("train_rows"),
        F.coalesce("r_all", F.lit(0)).alias("requests"),
        F.try_divide("tv_all", "t_all").alias("train_mean"),
        F.try_divide("rv_all", "r_all").alias("request_mean"),
        "drift",
    )


# --- training ----------------------------------------------------------------


@dataclass(frozen=True)
class TrainResult:
    model_id: int
    model_path: str
    train_rows: int
    valid_rows: int
    rmse: float
    smooth_l1: float
    baseline_rmse: float
    history: tuple
    shards: int = 1
    valid_rmse_by_epoch: tuple = ()


def train_and_evaluate(
    spark: SparkSession,
    prepared: Prepared,
    config: FitConfig,
    model_id: int,
    settings: TrainingSettings = DEFAULT_TRAINING,
    track_validation: bool = False,
) -> TrainResult:
    """Fit on the written training side, save the model with its scaler, and score validation rows.

    With ``track_validation`` the validation RMSE is also measured after
    every epoch (one extra pass over the validation rows per epoch).
    """
    trips = read_trips(spark, prepared)
    train = trips.where(F.col("split") == TRAIN).drop("split")
    valid = trips.where(F.col("split") == VALID).drop("split")
    if prepared.train_rows == 0:
        raise ValueError("cannot train a fare model on no training rows")
    means, sds = collect_scaler(spark.read.parquet(prepared.stats_path))
    train_mean = train.agg(F.avg("fare_amount")).first()[0]

    # The batch window leaves each shard whole in one partition, sorted by
    # batch; fit persists it as it is, so the feed is neither written nor
    # shuffled again.  Its lineage starts at the written training table.
    feed, k = build_training_feed(train, means, sds, prepared.train_rows, settings)
    per_epoch = []

    def measure(epoch: int, params: dict) -> None:
        scaled = dict(params, **{"scaler.mean": np.asarray(means), "scaler.stddev": np.asarray(sds)})
        err = F.col("prediction") - F.col("fare_amount")
        per_epoch.append(score(valid, scaled, keep=("fare_amount",)).agg(F.sqrt(F.avg(err * err))).first()[0])

    params, history = fit(
        spark, feed, k, config, train_mean, f"{prepared.run_dir}/fit", grouped_by_shard=True,
        on_round=measure if track_validation else None,
    )
    params["scaler.mean"] = np.asarray(means, dtype=np.float64)
    params["scaler.stddev"] = np.asarray(sds, dtype=np.float64)
    model_path = f"{prepared.run_dir}/model"
    saved = save_model(spark, model_id, params, model_path)
    loaded = load_model(saved, model_id)

    scored = score(valid, loaded, keep=("fare_amount",))
    e = F.col("prediction") - F.col("fare_amount")
    b = F.lit(float(train_mean)) - F.col("fare_amount")
    m = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(smooth_l1(e)).alias("smooth_l1"),
        F.sqrt(F.avg(b * b)).alias("baseline"),
    ).first()
    return TrainResult(
        model_id,
        model_path,
        prepared.train_rows,
        int(m["n"]),
        m["rmse"],
        m["smooth_l1"],
        m["baseline"],
        tuple(history),
        k,
        tuple(per_epoch),
    )


_TRAINING_DDL = "model_id bigint, train_rows bigint, valid_rows bigint, rmse double, smooth_l1 double, baseline_rmse double"


def _training_row(spark: SparkSession, r: TrainResult) -> DataFrame:
    return spark.createDataFrame(
        [(r.model_id, r.train_rows, r.valid_rows, r.rmse, r.smooth_l1, r.baseline_rmse)], _TRAINING_DDL
    )


def fare_model_training(
    spark: SparkSession, data_dir: str, config: FitConfig = FitConfig(), model_id: int = TRAINED_MODEL_ID
) -> DataFrame:
    """Entry point three: train on the random split's training side, save, and report validation error."""
    run = new_run_dir(spark, "fare_model_training")
    prepared = prepare(spark, features(spark, data_dir), run, with_sample=False)
    return _training_row(spark, train_and_evaluate(spark, prepared, config, model_id))


def fare_model_chronological_training(
    spark: SparkSession, data_dir: str, config: FitConfig = FitConfig(), model_id: int = TRAINED_MODEL_ID
) -> DataFrame:
    """Train on the earliest 95% of clean trips and measure on the latest 5%."""
    run = new_run_dir(spark, "fare_model_chronological_training")
    rows = with_seconds_count(features(spark, data_dir, extra_cols=("local_pickup",))).drop("local_pickup")
    prepared = prepare(spark, rows, run, chronological=True, with_sample=False)
    return _training_row(spark, train_and_evaluate(spark, prepared, config, model_id))


def fare_model_training_history(
    spark: SparkSession, data_dir: str, config: FitConfig = FitConfig(), model_id: int = TRAINED_MODEL_ID
) -> DataFrame:
    """Per epoch of the final fit: training rows, shards, mean training Smooth L1 loss and validation RMSE.

    Shows whether the few large-batch epochs have converged and how far
    averaging across shards moves the loss.
    """
    run = new_run_dir(spark, "fare_model_training_history")
    prepared = prepare(spark, features(spark, data_dir), run, with_sample=False)
    result = train_and_evaluate(spark, prepared, config, model_id, track_validation=True)
    rows = [
        (int(epoch) + 1, int(n), int(result.shards), float(loss), float(rmse))
        for (epoch, n, loss), rmse in zip(result.history, result.valid_rmse_by_epoch)
    ]
    return spark.createDataFrame(
        rows, "epoch int, train_rows bigint, shards int, train_loss double, valid_rmse double"
    )


def _rmse(valid: DataFrame, params: dict) -> float | None:
    e = F.col("prediction") - F.col("fare_amount")
    return score(valid, params, keep=("fare_amount",)).agg(F.sqrt(F.avg(e * e))).first()[0]


def fare_model_sharded_training(
    spark: SparkSession, data_dir: str, max_rows: int = 50_000, size: int = 32_768, epochs: int = 3, lr: float = 0.01,
    wd: float = 0.01, dp: float = 0.05, model_id: int = TRAINED_MODEL_ID,
) -> DataFrame:
    """Train one model on trips in shards of about ``max_rows``, visiting every shard in every epoch.

    The model is updated after every mini-batch of ``size`` rows and carries
    on from shard to shard.  It is saved with its scaler under the run folder.
    """
    run = new_run_dir(spark, "fare_model_sharded_training")
    prepared = prepare(spark, features(spark, data_dir), run, with_sample=False)
    if prepared.train_rows == 0:
        raise ValueError("cannot train a fare model on no training rows")
    sides = read_trips(spark, prepared)
    train, valid = (sides.where(F.col("split") == side).drop("split") for side in (TRAIN, VALID))
    means, sds = collect_scaler(spark.read.parquet(prepared.stats_path))
    mean_fare = train.agg(F.avg("fare_amount")).first()[0]
    settings = replace(DEFAULT_TRAINING, max_rows_per_shard=max_rows, batch_size=size)
    feed, k = build_training_feed(train, means, sds, prepared.train_rows, settings)
    config = FitConfig(lr=lr, wd=wd, dp=dp, epochs=epochs, batch_size=size)
    params, updates = fit_in_turn(spark, feed, k, config, mean_fare, f"{run}/fit", grouped_by_shard=True)
    params |= {"scaler.mean": np.asarray(means), "scaler.stddev": np.asarray(sds)}
    saved = load_model(save_model(spark, model_id, params, f"{run}/model"), model_id)
    b = F.lit(float(mean_fare)) - F.col("fare_amount")
    return spark.createDataFrame(
        [(k, updates, prepared.train_rows, prepared.valid_rows, _rmse(valid, saved), valid.agg(F.sqrt(F.avg(b * b))).first()[0])],
        "shards int, updates bigint, train_rows bigint, valid_rows bigint, rmse double, baseline_rmse double",
    )


def fare_model_update(
    spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, since: str = "2015-01-01 00:00:00 UTC",
    epochs: int = 3, lr: float = 0.01, wd: float = 0.01, dp: float = 0.05,
) -> DataFrame:
    """Train a saved model further on trips that arrived at or after ``since``, and keep the better of the two.

    Both are measured on the validation side of the new trips.  The scaler
    stays as saved.  The better model is written under the run folder.
    """
    run = new_run_dir(spark, "fare_model_update")
    old = load_model(read_fare_models(spark, data_dir), model_id)
    arrived = raw_trips(spark, data_dir).where(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
    sides = write_table(random_split(trip_features(arrived)), f"{run}/trips", partition_by="split")
    rows = {r["split"]: r["count"] for r in sides.groupBy("split").count().collect()}
    for side in (TRAIN, VALID):
        if not rows.get(side):
            raise ValueError(f"no trips of the {side} side arrived since {since}")
    train, valid = (sides.where(F.col("split") == side).drop("split") for side in (TRAIN, VALID))
    scaler = {name: old[name] for name in ("scaler.mean", "scaler.stddev")}
    settings = replace(DEFAULT_TRAINING, batch_size=DEFAULT_TRAINING.tuning_batch_size)
    deviations = np.maximum(scaler["scaler.stddev"], settings.stddev_floor)
    feed, k = build_training_feed(train, scaler["scaler.mean"].tolist(), deviations.tolist(), rows[TRAIN], settings)
    config = FitConfig(lr=lr, wd=wd, dp=dp, epochs=epochs, batch_size=settings.batch_size, lr_multiplier=1.0)
    start = {name: value for name, value in old.items() if name not in scaler}
    params, _ = fit(spark, feed, k, config, 0.0, f"{run}/fit", params=start, grouped_by_shard=True)
    new = params | scaler
    old_rmse, new_rmse = _rmse(valid, old), _rmse(valid, new)
    better = bool(np.isfinite(new_rmse) and new_rmse < old_rmse)
    save_model(spark, model_id, new if better else old, f"{run}/model")
    return spark.createDataFrame(
        [(model_id, rows[TRAIN], rows[VALID], old_rmse, new_rmse, better)],
        "model_id bigint, train_rows bigint, valid_rows bigint, old_rmse double, new_rmse double, replaced boolean",
    )


def fare_model_feature_importance(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """How much a saved model's validation error grows when one feature is mixed up among the rows.

    Rows lie in a fixed random order, and each takes the next row's value of
    the feature.  They are numbered once, so every row finds the next one by
    a join, and all mixed versions are scored in one pass.
    """
    params = load_model(read_fare_models(spark, data_dir), model_id)
    run = new_run_dir(spark, "fare_model_feature_importance")
    names = (*CAT_COLS, *CONT_COLS)
    order = ("place", "trip_id", "fare_amount", *names)
    valid = _valid_side(spark, data_dir).withColumn("place", uniform("permute", "trip_id")).select(*order)
    rows = number_rows(valid, f"{run}/valid", "n", order=order)
    count = rows.count()
    following = rows.select(F.pmod(F.col("n") - 1, F.lit(max(count, 1))).alias("n"), F.struct(*names).alias("next"))
    versions = [
        F.struct(F.lit(mixed).alias("feature"), *[(F.col("next")[c] if c == mixed else F.col(c)).alias(c) for c in names])
        for mixed in ("", *names)
    ]
    mixed = rows.join(following, "n").select("fare_amount", F.inline(F.array(*versions)))
    e = F.col("prediction") - F.col("fare_amount")
    errors = score(mixed, params, keep=("feature", "fare_amount")).groupBy("feature").agg(F.sqrt(F.avg(e * e)).alias("rmse"))
    found = {r["feature"]: r["rmse"] for r in errors.collect()}
    whole = found.get("")
    return spark.createDataFrame(
        [(c, whole, found.get(c), found[c] / whole if whole else None) for c in names],
        "feature string, rmse double, mixed_rmse double, importance double",
    )
