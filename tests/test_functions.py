"""Column expressions on hand-built boundary rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from cabmeter.functions import epoch_seconds, haversine_km, local_time, parse_pickup_utc, uniform
from cabmeter.functions import am_pm_flag, hour_of_day, weekday_index
from cabmeter.operators.cleaning import (
    distance_filter,
    fare_amount_filter,
    geo_box_filter,
    passenger_count_filter,
)

DISTANCES = [
    (40.0, -74.0, 41.0, -74.0, 111.194927),
    (40.75, -74.0, 40.75, -73.9, 8.423738),
    (40.0, -75.0, 42.0, -72.0, 335.876312),
    (40.75, -74.0, 40.75008, -74.0, 0.008896),
    (40.75, -74.0, 40.7501, -74.0, 0.011119),
    (0.0, 0.0, 0.0, 180.0, 20015.086796),
]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, km double")
    rows = df.select("km", haversine_km("a", "b", "c", "d").alias("got"), haversine_km("c", "d", "a", "b").alias("rev")).collect()
    for r in rows:
        assert math.isclose(r["got"], r["km"], abs_tol=1e-6)
        assert math.isclose(r["got"], r["rev"], rel_tol=1e-12)


def test_haversine_null_and_nan(spark):
    df = spark.createDataFrame([(40.75, -74.0, None, None), (40.75, -74.0, float("nan"), -74.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] is None
    assert math.isnan(got[1])


def test_distance_filter_bounds(spark):
    df = spark.createDataFrame([(1, 0.008896), (2, 0.011119), (3, None), (4, float("nan")), (5, 9000.0)], "trip_id int, distance_km double")
    assert sorted(r[0] for r in distance_filter(df).collect()) == [2, 5]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_calendar_edges(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            ("2024-01-07 03:59:59 UTC", 23, 1, 6),
            ("2024-01-07 04:00:00 UTC", 0, 0, 0),
            ("2024-01-08 15:59:59 UTC", 11, 0, 1),
            ("2024-01-08 16:00:00 UTC", 12, 1, 1),
        ]
        df = spark.createDataFrame(rows, "t string, want_h int, want_ap int, want_wd int")
        local = local_time(parse_pickup_utc("t"))
        out = df.select("want_h", "want_ap", "want_wd", hour_of_day(local).alias("got_h"), weekday_index(local).alias("got_wd"))
        out = out.withColumn("got_ap", am_pm_flag("got_h")).collect()
        for r in out:
            assert (r["got_h"], r["got_ap"], r["got_wd"]) == (r["want_h"], r["want_ap"], r["want_wd"])
        gap = spark.createDataFrame([("2024-03-10 06:30:00 UTC",)], "t string")
        assert gap.select(epoch_seconds(local_time(parse_pickup_utc("t")))).first()[0] == 1710037800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pickup_parse_is_strict(spark):
    texts = [
        ("  2012-01-08 03:30:00 UTC ", dt.datetime(2012, 1, 8, 3, 30)),
        ("2013-02-30 25:61:00 UTC", None),
        ("2012-13-01 08:15:00 UTC", None),
        ("0000-00-00 00:00:00 UTC", None),
        ("NaT", None),
        ("", None),
        (None, None),
        ("2012-01-08 03:30:00", None),
        ("2012-1-8 03:30:00 UTC", None),
        ("#" * 600, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_pickup_utc("t")).collect()]
    assert got == [want for _, want in texts]


def test_single_rule_filters(spark):
    fares = spark.createDataFrame([(v,) for v in (2.49, 2.5, 200.0, 200.01, None, float("nan"))], "fare_amount double")
    assert sorted(r[0] for r in fare_amount_filter(fares).collect()) == [2.5, 200.0]
    people = spark.createDataFrame([(v,) for v in (0, 1, 6, 7, None)], "passenger_count int")
    assert sorted(r[0] for r in passenger_count_filter(people).collect()) == [1, 6]
    box = spark.createDataFrame(
        [
            (1, 40.0, -75.0, 42.0, -72.0),
            (2, 0.0, 0.0, 0.0, 0.0),
            (3, -74.0, 40.7, 40.7, -74.0),
            (4, 40.7, -74.0, None, -74.0),
            (5, 40.7, -74.0, float("nan"), -74.0),
        ],
        "id int, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double",
    )
    assert [r[0] for r in geo_box_filter(box).collect()] == [1]


def test_uniform_matches_md5(spark):
    df = spark.range(0, 50).withColumn("trip_id", F.col("id") * 7919 - 100)
    for r in df.select("trip_id", uniform("split", "trip_id").alias("u")).collect():
        digest = hashlib.md5(f"42:split:{r['trip_id']}".encode()).hexdigest()
        assert r["u"] == int(digest[:8], 16) / 2**32
