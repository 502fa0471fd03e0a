"""Splits, samples, ranking and batches on hand-built rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cabmeter.functions import uniform
from cabmeter.operators.batching import assign_shards, consecutive_batches, epoch_batches, shard_count
from cabmeter.operators.splits import (
    capped_sample,
    chronological_split,
    holdout_split,
    random_split,
    ranked_by_uniform,
)
from cabmeter.operators.stats import embedding_sizes, scaling_statistics


def test_random_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "trip_id")
    a = {r[0]: r[1] for r in random_split(df.repartition(1)).select("trip_id", "split").collect()}
    b = {r[0]: r[1] for r in random_split(df.repartition(7)).select("trip_id", "split").collect()}
    assert a == b
    assert set(a.values()) == {"train", "valid"}


def test_chronological_ties_validate(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([1, 2, 3, 3, 4])], "trip_id long, seconds_count long")
    split, t = chronological_split(df, 0.6)
    assert t == 3
    sides = sorted((r[0], r[1]) for r in split.select("seconds_count", "split").collect())
    assert sides == [(1, "train"), (2, "train"), (3, "valid"), (3, "valid"), (4, "valid")]


def test_holdout_is_exact(spark):
    df = spark.range(100, 111).withColumnRenamed("id", "trip_id")
    got = holdout_split(df, 0.8).groupBy("holdout").count().collect()
    assert {r[0]: r[1] for r in got} == {"fit": 8, "check": 3}


def test_bucketed_rank_equals_global_rank(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "trip_id").union(spark.range(0, 40).withColumnRenamed("id", "trip_id"))
    got = ranked_by_uniform(df, "holdout", rows_per_bucket=97)
    w = Window.orderBy(uniform("holdout", "trip_id"), "trip_id")
    want = df.withColumn("rank", F.row_number().over(w))
    g = sorted(r["rank"] for r in got.collect())
    assert g == list(range(1, 3041))
    # Ranks agree with a global ordering up to the order of identical copies.
    pairs_got = sorted((r["trip_id"], r["rank"]) for r in got.collect())
    pairs_want = sorted((r["trip_id"], r["rank"]) for r in want.collect())
    by_id_got, by_id_want = {}, {}
    for i, r in pairs_got:
        by_id_got.setdefault(i, set()).add(r)
    for i, r in pairs_want:
        by_id_want.setdefault(i, set()).add(r)
    assert by_id_got == by_id_want


def test_short_last_batch(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "trip_id")
    got = consecutive_batches(assign_shards(df, 1), 4).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r[1] for r in got] == [4, 4, 2]


def test_shards_cover_every_row_once(spark):
    df = spark.range(-50, 950).withColumnRenamed("id", "trip_id")
    k = shard_count(1000, 300)
    assert k == 4
    shards = assign_shards(df, k).select("shard").distinct().collect()
    assert sorted(r[0] for r in shards) == [0, 1, 2, 3]
    assert shard_count(0, 300) == 0


def test_epoch_batches_reshuffle(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "trip_id")
    got = epoch_batches(df, 3, 128)
    counts = got.groupBy("epoch").agg(F.count(F.lit(1)).alias("n"), F.max("batch_id").alias("b")).collect()
    assert sorted((r[0], r[1], r[2]) for r in counts) == [(1, 1000, 7), (2, 1000, 7), (3, 1000, 7)]
    first = {r[0] for r in got.where("epoch = 1 AND batch_id = 0").select("trip_id").collect()}
    second = {r[0] for r in got.where("epoch = 2 AND batch_id = 0").select("trip_id").collect()}
    assert first != second


def test_sample_fraction_and_copies(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "trip_id")
    df = df.union(df.where("trip_id < 100"))
    sample = capped_sample(df, 2100, 500)
    kept = sample.groupBy("trip_id").count().collect()
    assert all(r[1] == (2 if r[0] < 100 else 1) for r in kept)
    assert 300 < sample.count() < 700


def test_statistics_floor_and_sizes(spark):
    rows = [(0, 1, 0, 5.0), (23, 0, 6, 5.0), (0, 0, 0, 5.0)]
    df = spark.createDataFrame(rows, "hour int, am_pm int, weekday int, v double").select(
        "hour", "am_pm", "weekday",
        *[F.col("v").alias(c) for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "distance_km")],
        F.lit(2).alias("passenger_count"),
    )
    stats = {r["feature"]: r for r in scaling_statistics(df).collect()}
    assert all(r["stddev"] == 1e-5 for r in stats.values())
    sizes = {r["feature"]: (r["n"], r["width"]) for r in embedding_sizes(df).collect()}
    assert sizes == {"hour": (24, 12), "am_pm": (2, 1), "weekday": (7, 4)}
    wide = spark.createDataFrame([(199, 0, 0)], "hour int, am_pm int, weekday int")
    assert {r["feature"]: r["width"] for r in embedding_sizes(wide).collect()}["hour"] == 50
    assert embedding_sizes(wide.where("false")).count() == 0


def test_approximate_chronological_split_laws(spark, sf001):
    import math

    from cabmeter.plans.preparation import chronological_split_approx

    rows = chronological_split_approx(spark, sf001).select("seconds_count", "split").collect()
    secs = sorted(r[0] for r in rows)
    n = len(secs)
    lo_v, hi_v = secs[math.ceil(0.94 * n) - 1], secs[math.ceil(0.96 * n) - 1]
    side = {}
    for s, split in rows:
        if s < lo_v:
            assert split == "train"
        if s >= hi_v:
            assert split == "valid"
        side.setdefault(s, set()).add(split)
    assert all(len(v) == 1 for v in side.values())


def test_reference_cap_rank_tolerance(spark, sf001):
    import math

    from cabmeter.plans.cleaning import distance_quantile_approx, haversine_distance

    row = distance_quantile_approx(spark, sf001).first()
    xs = sorted(r["distance_km"] for r in haversine_distance(spark, sf001).collect() if r["distance_km"] is not None and not math.isnan(r["distance_km"]))
    assert row["n"] == len(xs)
    first = sum(1 for x in xs if x < row["p99_km"]) + 1
    last = sum(1 for x in xs if x <= row["p99_km"])
    target = math.ceil(0.99 * len(xs))
    assert any(abs(r - target) <= 0.01 * len(xs) for r in range(first, last + 1))
