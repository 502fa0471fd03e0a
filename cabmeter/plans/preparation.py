"""Preparation jobs: splits, statistics, the tuning sample and model feeds.

``prepare`` is the first entry point of the fare pipeline: it reads the raw
trips once, writes the cleaned and split feature rows, and derives the
scaling statistics and the tuning sample from the written training table.
The other jobs here expose each preparation step on its own.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators.batching import assign_shards, consecutive_batches, epoch_batches, shard_count
from cabmeter.operators.splits import (
    CHECK,
    FIT,
    TRAIN,
    VALID,
    capped_sample,
    chronological_split,
    holdout_split,
    random_split,
    with_seconds_count,
)
from cabmeter.operators.stats import (
    assemble_inputs,
    collect_scaler,
    embedding_sizes as embedding_sizes_of,
    scaling_statistics as scaling_statistics_of,
    standardize,
)
from cabmeter.functions import smooth_l1
from cabmeter.plans.cleaning import TRIP_FEATURES_SQL, TRIP_RULE_FLAGS_SQL
from cabmeter.plans.common import features, read_written, write_table
from cabmeter.session import new_run_dir
from cabmeter.spec import CAT_COLS, CONT_COLS, DEFAULT_TRAINING, FEATURE_COLS, TrainingSettings


def uniform_sql(purpose_sql: str, id_sql: str = "trip_id") -> str:
    """DuckDB text of uniform(purpose, id); ``purpose_sql`` is a SQL string expression."""
    return (
        f"(CAST('0x' || substr(md5('42:' || {purpose_sql} || ':' || CAST({id_sql} AS VARCHAR)), 1, 8) AS BIGINT)"
        " / 4294967296e0)"
    )


# --- expected results as SQL (DuckDB dialect) ----------------------------------

CLEAN_AND_SPLIT_TRIPS_SQL = f"""
SELECT *, CASE WHEN {uniform_sql("'split'")} < 0.95 THEN 'train' ELSE 'valid' END AS split
FROM ({TRIP_FEATURES_SQL})
"""

# Clean feature rows plus the epoch seconds of the local pickup time.
_FEATURES_WITH_SECONDS_SQL = f"""
SELECT trip_id, fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, passenger_count, distance_km,
       date_diff('second', TIMESTAMP '1970-01-01 00:00:00', local_pickup)::BIGINT AS seconds_count
FROM ({TRIP_RULE_FLAGS_SQL})
WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance
"""

CLEAN_AND_SPLIT_CHRONOLOGICAL_SQL = f"""
WITH f AS ({_FEATURES_WITH_SECONDS_SQL}),
t AS (
  SELECT min(seconds_count) AS t FROM (
    SELECT seconds_count, count(*) OVER (ORDER BY seconds_count RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER () AS n FROM f) WHERE le >= 0.95 * n
)
SELECT f.*, CASE WHEN seconds_count < t THEN 'train' ELSE 'valid' END AS split FROM f, t
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({CLEAN_AND_SPLIT_TRIPS_SQL}), sides AS (SELECT * FROM (VALUES ('train'), ('valid')) v(split))
SELECT sides.split, count(s.trip_id) AS n_rows, count(DISTINCT s.trip_id) AS trips,
       avg(s.fare_amount) AS mean_fare, avg(s.distance_km) AS mean_distance_km
FROM sides LEFT JOIN s ON s.split = sides.split GROUP BY sides.split
"""

SCALING_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, {i + 1} AS feature_no, avg({c}::DOUBLE) AS mean,
       CASE WHEN count(*) < 2 THEN 1e-5 ELSE greatest(stddev_samp({c}::DOUBLE), 1e-5) END AS stddev
FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'train'"""
    for i, c in enumerate(CONT_COLS)
)

EMBEDDING_SIZES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS feature, {i + 1} AS feature_no, (max({c}) + 1)::INT AS n,
       least(50, floor((max({c}) + 2) / 2))::INT AS width
FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'train') WHERE n IS NOT NULL"""
    for i, c in enumerate(CAT_COLS)
)

CATEGORY_VALUE_COVERAGE_SQL = f"""
WITH s AS ({CLEAN_AND_SPLIT_TRIPS_SQL}),
codes AS (
  SELECT 'hour' AS feature, hour AS code, split FROM s
  UNION ALL SELECT 'am_pm', am_pm, split FROM s
  UNION ALL SELECT 'weekday', weekday, split FROM s
), sizes AS ({EMBEDDING_SIZES_SQL})
SELECT c.feature, c.code::INT AS code,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'valid') AS valid_rows,
       coalesce(c.code < any_value(z.n), false) AS covered
FROM codes c LEFT JOIN sizes z ON z.feature = c.feature
GROUP BY c.feature, c.code
"""

_STATS_WIDE_SQL = (
    "SELECT "
    + ", ".join(
        f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN count(*) < 2 THEN 1e-5 ELSE greatest(stddev_samp({c}::DOUBLE), 1e-5) END AS s_{c}"
        for c in CONT_COLS
    )
    + f" FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'train'"
)

STANDARDIZED_FEATURES_SQL = f"""
SELECT trip_id, split, fare_amount, hour, am_pm, weekday,
       {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in CONT_COLS)}
FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) s, ({_STATS_WIDE_SQL}) st
"""

MEAN_PREDICTOR_BASELINE_SQL = f"""
WITH s AS ({CLEAN_AND_SPLIT_TRIPS_SQL}),
m AS (SELECT avg(fare_amount) AS train_mean_fare FROM s WHERE split = 'train'),
e AS (SELECT m.train_mean_fare - s.fare_amount AS e FROM s, m WHERE s.split = 'valid')
SELECT (SELECT train_mean_fare FROM m) AS train_mean_fare,
       (SELECT count(*) FROM e) AS valid_rows,
       (SELECT sqrt(avg(e * e)) FROM e) AS rmse,
       (SELECT avg(CASE WHEN abs(e) < 1 THEN e * e / 2 ELSE abs(e) - 0.5 END) FROM e) AS smooth_l1
"""

TUNING_SAMPLE_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'train'), n AS (SELECT count(*) AS n FROM t)
SELECT trip_id, fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, passenger_count, distance_km
FROM t, n WHERE n > 0 AND {uniform_sql("'sample'")} < least(1.0, 100000.0 / n)
"""

TUNING_HOLDOUT_SPLIT_SQL = f"""
WITH s AS ({TUNING_SAMPLE_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY {uniform_sql("'holdout'")}, trip_id) AS rn,
             count(*) OVER () AS m FROM s)
SELECT trip_id, fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, passenger_count, distance_km,
       CASE WHEN rn <= floor(0.8 * m) THEN 'fit' ELSE 'check' END AS holdout
FROM r
"""

TRAINING_SHARDS_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) WHERE split = 'train'),
k AS (SELECT ceil(count(*) / 1000000.0)::INT AS k FROM t)
SELECT trip_id, (((trip_id % k) + k) % k)::INT AS shard, k FROM t, k
"""

TRAINING_BATCHES_SQL = f"""
SELECT trip_id, shard,
       floor((row_number() OVER (PARTITION BY shard ORDER BY trip_id) - 1) / 32768)::INT AS batch_id
FROM ({TRAINING_SHARDS_SQL})
"""

TUNING_EPOCH_BATCHES_SQL = f"""
WITH f AS (SELECT trip_id FROM ({TUNING_HOLDOUT_SPLIT_SQL}) WHERE holdout = 'fit'),
e AS (SELECT * FROM range(1, 4) r(epoch))
SELECT epoch::INT AS epoch, trip_id,
       floor((row_number() OVER (PARTITION BY epoch ORDER BY {uniform_sql("'batch:' || epoch::VARCHAR")}, trip_id) - 1) / 4096)::INT AS batch_id
FROM f, e
"""

MODEL_INPUT_ARRAYS_SQL = f"""
SELECT trip_id, split, [hour, am_pm, weekday]::BIGINT[] AS cats,
       [{", ".join(f"({c} - m_{c}) / s_{c}" for c in CONT_COLS)}]::DOUBLE[] AS conts,
       fare_amount AS y
FROM ({CLEAN_AND_SPLIT_TRIPS_SQL}) s, ({_STATS_WIDE_SQL}) st
"""

TRAINING_FEED_SQL = f"""
WITH a AS ({MODEL_INPUT_ARRAYS_SQL}),
t AS (SELECT * FROM a WHERE split = 'train'),
k AS (SELECT ceil(count(*) / 1000000.0)::INT AS k FROM t),
sh AS (SELECT t.*, (((trip_id % k) + k) % k)::INT AS shard FROM t, k)
SELECT trip_id, shard,
       floor((row_number() OVER (PARTITION BY shard ORDER BY trip_id) - 1) / 32768)::INT AS batch_id,
       cats, conts, y
FROM sh
"""

PREPARE_TRAINING_DATA_SQL = f"""
WITH s AS ({CLEAN_AND_SPLIT_TRIPS_SQL})
SELECT 'train' AS stage, (SELECT count(*) FROM s WHERE split = 'train') AS row_count
UNION ALL SELECT 'valid', (SELECT count(*) FROM s WHERE split = 'valid')
UNION ALL SELECT 'stats', 6::BIGINT
UNION ALL SELECT 'sample', (SELECT count(*) FROM ({TUNING_SAMPLE_SQL}))
"""

_SAMPLE_STATS_SQL = _STATS_WIDE_SQL

TUNING_FEED_SQL = f"""
WITH h AS ({TUNING_HOLDOUT_SPLIT_SQL}), st AS ({_SAMPLE_STATS_SQL}),
a AS (
  SELECT trip_id, holdout, [hour, am_pm, weekday]::BIGINT[] AS cats,
         [{", ".join(f"({c} - m_{c}) / s_{c}" for c in CONT_COLS)}]::DOUBLE[] AS conts,
         fare_amount AS y
  FROM h, st
),
e AS (SELECT * FROM range(1, 4) r(epoch))
SELECT trip_id, holdout, epoch::INT AS epoch,
       floor((row_number() OVER (PARTITION BY epoch ORDER BY {uniform_sql("'batch:' || epoch::VARCHAR")}, trip_id) - 1) / 4096)::INT AS batch_id,
       cats, conts, y
FROM a, e WHERE holdout = 'fit'
UNION ALL
SELECT trip_id, holdout, NULL::INT, NULL::INT, cats, conts, y FROM a WHERE holdout = 'check'
"""

# --- reusable preparation step -----------------------------------------------


@dataclass(frozen=True)
class Prepared:
    """Paths and row counts of the tables written by :func:`prepare`."""

    run_dir: str
    trips_path: str | list[str]
    trips_schema: str
    stats_path: str
    sample_path: str
    train_rows: int
    valid_rows: int
    sample_rows: int


# The name under which prepared tables are published for later sessions.
TRAINING_TABLES = "training_tables"

# Session view names under which prepared stages are published.
STAGE_VIEWS = {"train": "trips_train", "valid": "trips_valid", "stats": "scaling_stats", "sample": "tuning_sample"}


def publish_views(spark: SparkSession, prepared: Prepared) -> dict:
    """Publish the written stages as session views, replacing earlier ones.

    Later steps in the same session can read them with ``spark.table(name)``.
    """
    trips = read_trips(spark, prepared)
    trips.where(F.col("split") == TRAIN).drop("split").createOrReplaceTempView(STAGE_VIEWS["train"])
    trips.where(F.col("split") == VALID).drop("split").createOrReplaceTempView(STAGE_VIEWS["valid"])
    spark.read.parquet(prepared.stats_path).createOrReplaceTempView(STAGE_VIEWS["stats"])
    if prepared.sample_rows or _exists(spark, prepared.sample_path):
        spark.read.parquet(prepared.sample_path).createOrReplaceTempView(STAGE_VIEWS["sample"])
    return dict(STAGE_VIEWS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_trips(spark: SparkSession, prepared: Prepared) -> DataFrame:
    """The written split (feature columns and ``split``)."""
    return read_written(spark, prepared.trips_path, T.StructType.fromJson(json.loads(prepared.trips_schema)))


def read_side(spark: SparkSession, prepared: Prepared, side: str) -> DataFrame:
    """Read one side of the written split, with the ``split`` column restored."""
    return read_trips(spark, prepared).where(F.col("split") == side)


def prepare(
    spark: SparkSession,
    feature_rows: DataFrame,
    run_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    chronological: bool = False,
    with_sample: bool = True,
    split_by="trip_id",
) -> Prepared:
    """Split feature rows, then write trips (partitioned by split), stats and sample.

    The source is read once, by the split write; statistics, the sample and
    all counts come from the written training table.  A random split hashes
    ``split_by``, a column or its name.
    """
    if chronological:
        # feature_rows must carry seconds_count; the threshold needs its own
        # passes, so the rows are staged once and both passes read the copy.
        staged = f"{run_dir}/features"
        staged_rows = write_table(feature_rows, staged)
        split, _ = chronological_split(staged_rows, settings.train_fraction, exact=True)
        split = split.drop("seconds_count")
    else:
        split = random_split(feature_rows, settings.train_fraction, split_by)
    trips_path = f"{run_dir}/trips"
    trips = write_table(split, trips_path, partition_by="split")
    counts = {r["split"]: r["n"] for r in trips.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train_rows, valid_rows = int(counts.get(TRAIN, 0)), int(counts.get(VALID, 0))
    train = trips.where(F.col("split") == TRAIN).drop("split")

    stats_path = f"{run_dir}/stats"
    write_table(scaling_statistics_of(train).coalesce(1), stats_path)
    sample_path = f"{run_dir}/sample"
    sample_rows = 0
    if with_sample:
        write_table(capped_sample(train, train_rows, settings.tuning_rows), sample_path)
        sample_rows = spark.read.parquet(sample_path).count()
    return Prepared(
        run_dir, trips_path, trips.schema.json(), stats_path, sample_path, train_rows, valid_rows, sample_rows
    )


def load_prepared(spark: SparkSession, run_dir: str) -> Prepared:
    """Reopen the tables an earlier :func:`prepare` wrote under ``run_dir``.

    The tables keep fixed names inside the run folder (``trips`` partitioned
    by split, ``stats``, ``sample``), so tuning and training can start from a
    preparation made earlier without reading the raw source again.
    """
    trips_path = f"{run_dir}/trips"
    trips = spark.read.parquet(trips_path)
    counts = {r["split"]: r["n"] for r in trips.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample_path = f"{run_dir}/sample"
    sample_rows = spark.read.parquet(sample_path).count() if _exists(spark, sample_path) else 0
    return Prepared(
        run_dir,
        trips_path,
        trips.schema.json(),
        f"{run_dir}/stats",
        sample_path,
        int(counts.get(TRAIN, 0)),
        int(counts.get(VALID, 0)),
        sample_rows,
    )


# --- jobs --------------------------------------------------------------------


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their reproducible random ``split`` (lazy, not written)."""
    return random_split(features(spark, data_dir))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_trips(spark, data_dir).where(F.col("split") == TRAIN).drop("split")


def clean_and_split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw trips and split them 95/5 by a hash of the trip id.

    Writes the split as a table partitioned by ``split`` (``split=train`` and
    ``split=valid`` are the two side tables) and returns it read back.
    """
    run = new_run_dir(spark, "clean_and_split_trips")
    return write_table(split_trips(spark, data_dir), f"{run}/trips", partition_by="split")


def _chronological(spark: SparkSession, data_dir: str, exact: bool, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    rows = with_seconds_count(features(spark, data_dir, extra_cols=("local_pickup",))).drop("local_pickup")
    staged = write_table(rows, f"{run}/features")
    split, _ = chronological_split(staged, 0.95, exact=exact)
    return write_table(split, f"{run}/trips", partition_by="split").select(*FEATURE_COLS, "seconds_count", "split")


def clean_and_split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw trips and split by local pickup time at the exact 95% threshold."""
    return _chronological(spark, data_dir, True, "clean_and_split_chronological")


def chronological_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the chronological split, with the threshold from a rank-error-0.01 sketch."""
    return _chronological(spark, data_dir, False, "chronological_split_approx")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct trips, mean fare and mean distance of each side (both always present)."""
    # Copies of a trip share a side, so one row per trip and side is enough to count trips.
    trips = split_trips(spark, data_dir).groupBy("split", "trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare"), F.sum("distance_km").alias("km")
    )
    by_side = trips.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare") / F.sum("n")).alias("mean_fare"),
        (F.sum("km") / F.sum("n")).alias("mean_distance_km"),
    )
    sides = spark.range(1).select(F.explode(F.array(F.lit(TRAIN), F.lit(VALID))).alias("split"))
    return sides.join(by_side, "split", "left").fillna(0, ["n_rows", "trips"])


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and floored sample stddev of the six continuous features on training rows."""
    return scaling_statistics_of(_train(spark, data_dir))


def embedding_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding table size and width per categorical feature, from the training maximum."""
    return embedding_sizes_of(_train(spark, data_dir))


def category_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation counts of each category code and whether the embeddings cover it."""
    codes = split_trips(spark, data_dir).select(
        "split",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("code")) for c in CAT_COLS])),
    )
    counted = codes.groupBy("feature", "code").agg(
        F.count(F.when(F.col("split") == TRAIN, 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == VALID, 1)).alias("valid_rows"),
    )
    # The tables reach up to the largest training code; a feature has at most 24 codes.
    largest = F.max(F.when(F.col("train_rows") > 0, F.col("code"))).over(Window.partitionBy("feature"))
    return counted.select(
        "feature",
        F.col("code").cast("int").alias("code"),
        "train_rows",
        "valid_rows",
        F.coalesce(F.col("code") <= largest, F.lit(False)).alias("covered"),
    )


def _scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_trips(spark, data_dir)
    means, sds = collect_scaler(scaling_statistics_of(split.where(F.col("split") == TRAIN)))
    return standardize(split, means, sds)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with continuous columns scaled by training-side statistics."""
    return _scaled_split(spark, data_dir).select(
        "trip_id", "split", "fare_amount", *CAT_COLS, *CONT_COLS
    )


def model_input_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row packed as cats, scaled conts and the target fare."""
    return assemble_inputs(_scaled_split(spark, data_dir), keep=("trip_id", "split"))


def mean_predictor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE and Smooth L1 of always predicting the training mean fare."""
    split = split_trips(spark, data_dir)
    train_mean = split.where(F.col("split") == TRAIN).agg(F.avg("fare_amount")).first()[0]
    valid = split.where(F.col("split") == VALID)
    e = F.lit(train_mean).cast("double") - F.col("fare_amount")
    return valid.agg(
        F.lit(train_mean).cast("double").alias("train_mean_fare"),
        F.count(F.lit(1)).alias("valid_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(smooth_l1(e)).alias("smooth_l1"),
    )


def _sample(spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING):
    train = _train(spark, data_dir)
    n = train.count()
    return capped_sample(train, n, settings.tuning_rows), train


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible Bernoulli sample of training rows, expected size at most 100,000."""
    return _sample(spark, data_dir)[0]


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "tuning_sample")
    sample, _ = _sample(spark, data_dir)
    written = write_table(sample, f"{run}/sample")
    return holdout_split(written, DEFAULT_TRAINING.holdout_fraction)


def tuning_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.8 m) sample rows for fitting, the rest for checking."""
    return _holdout(spark, data_dir).select(*FEATURE_COLS, "holdout")


def _sharded(spark: SparkSession, data_dir: str, max_rows: int = DEFAULT_TRAINING.max_rows_per_shard):
    train = _train(spark, data_dir)
    k = shard_count(train.count(), max_rows)
    return assign_shards(train, k)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's shard: trip_id mod k, k the fewest shards of at most 1M rows."""
    return _sharded(spark, data_dir).select("trip_id", "shard", "k")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 32,768-row mini-batches inside each shard, ordered by trip id."""
    return consecutive_batches(_sharded(spark, data_dir), DEFAULT_TRAINING.batch_size).select(
        "trip_id", "shard", "batch_id"
    )


def tuning_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch reshuffled 4,096-row batches of the tuning fit rows."""
    fit = _holdout(spark, data_dir).where(F.col("holdout") == FIT)
    return epoch_batches(fit, DEFAULT_TRAINING.epochs, DEFAULT_TRAINING.tuning_batch_size).select(
        "epoch", "trip_id", "batch_id"
    )


def build_training_feed(train: DataFrame, means, sds, n_rows: int, settings: TrainingSettings = DEFAULT_TRAINING):
    """Scaled, packed training rows with their shard and batch."""
    k = shard_count(n_rows, settings.max_rows_per_shard)
    sharded = assign_shards(standardize(train, means, sds), k)
    # Shard i lies in partition i: the batch window needs no further shuffle,
    # and each shard has a training task of its own.
    if k > 0:
        sharded = sharded.repartitionById(k, "shard")
    rows = consecutive_batches(sharded, settings.batch_size)
    return assemble_inputs(rows, keep=("trip_id", "shard", "batch_id")), k


def training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final fit's input, written as a table partitioned by shard."""
    run = new_run_dir(spark, "training_feed")
    train = _train(spark, data_dir)
    train = write_table(train, f"{run}/train")
    means, sds = collect_scaler(scaling_statistics_of(train))
    feed, _ = build_training_feed(train, means, sds, train.count())
    return write_table(feed, f"{run}/feed", partition_by="shard").select(
        "trip_id", "shard", "batch_id", "cats", "conts", "y"
    )


def build_tuning_feed(holdout: DataFrame, means, sds, settings: TrainingSettings = DEFAULT_TRAINING) -> DataFrame:
    """Fit rows once per epoch with a batch number; check rows once with NULL epoch and batch."""
    scaled = standardize(holdout, means, sds)
    fit = epoch_batches(scaled.where(F.col("holdout") == FIT), settings.epochs, settings.tuning_batch_size)
    check = scaled.where(F.col("holdout") == CHECK).withColumns(
        {"epoch": F.lit(None).cast("int"), "batch_id": F.lit(None).cast("int")}
    )
    both = fit.unionByName(check)
    return assemble_inputs(both, keep=("trip_id", "holdout", "epoch", "batch_id"))


def tuning_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, packed tuning rows: fit rows per epoch with batches, check rows once.

    The raw trips are cleaned once; statistics and sample come from the written tables.
    """
    prepared = prepare(spark, features(spark, data_dir), new_run_dir(spark, "tuning_feed"))
    means, sds = collect_scaler(spark.read.parquet(prepared.stats_path))
    sample = spark.read.parquet(prepared.sample_path)
    return build_tuning_feed(holdout_split(sample, DEFAULT_TRAINING.holdout_fraction), means, sds)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point one: write train, valid, stats and sample tables; report their row counts.

    The tables can be read as views in this session.  Any session finds them
    again by their folder, with :func:`load_prepared`; to keep tables under a
    lasting name, see :mod:`cabmeter.plans.published`.
    """
    run = new_run_dir(spark, "prepare_training_data")
    prepared = prepare(spark, features(spark, data_dir), run)
    publish_views(spark, prepared)
    stats_rows = spark.table(STAGE_VIEWS["stats"]).count()
    return spark.createDataFrame(
        [
            ("train", prepared.train_rows),
            ("valid", prepared.valid_rows),
            ("stats", stats_rows),
            ("sample", prepared.sample_rows),
        ],
        "stage string, row_count bigint",
    )
