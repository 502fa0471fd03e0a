"""Feature derivation, cleaning filters and distance quantile jobs.

SQL constants below state, in the DuckDB dialect over tables registered as
views under their names, what several jobs return; the test-suite compares
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import epoch_seconds, haversine_km, local_time, parse_pickup_utc
from cabmeter.functions import am_pm_flag, hour_of_day, weekday_index
from cabmeter.operators.cleaning import (
    distance_filter,
    fare_amount_filter,
    geo_box_filter,
    passenger_count_filter,
    box_passes,
    fare_passes,
    passengers_pass,
    timestamp_passes,
    with_derivations,
)
from cabmeter.operators.quantiles import approx_quantile, exact_quantile
from cabmeter.operators.quantiles import exact_quantiles
from cabmeter.operators.cleaning import clean_mask
from cabmeter.operators.tables import write_table
from cabmeter.plans.common import RAW_COLS, features, one_row, raw_trips
from cabmeter.session import new_run_dir
from cabmeter.spec import FEATURE_COLS

# --- expected results as SQL (DuckDB dialect) ----------------------------------

# Raw trips with parsed pickup time, local calendar fields and distance.
TRIP_DERIVATIONS_SQL = r"""
SELECT *,
       hour(local_pickup)::INT AS hour,
       CASE WHEN hour(local_pickup) < 12 THEN 0 ELSE 1 END::INT AS am_pm,
       dayofweek(local_pickup)::INT AS weekday
FROM (
  SELECT *, pickup_utc - INTERVAL 4 HOUR AS local_pickup
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'),
                               '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$')
           THEN try_strptime(substr(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), 1, 19),
                             '%Y-%m-%d %H:%M:%S') END AS pickup_utc,
      2 * 6371.0 * asin(CASE WHEN a > 1 AND NOT isnan(a) THEN 1 ELSE a END) AS distance_km
    FROM (
      SELECT *,
        sqrt(abs(h)) AS a
      FROM (
        SELECT *,
          pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
          + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS h
        FROM trip_records
      )
    )
  )
)
"""

# The five cleaning rules as pass flags over the derived rows.
TRIP_RULE_FLAGS_SQL = f"""
SELECT *,
  pickup_utc IS NOT NULL AS ok_timestamp,
  coalesce(pickup_latitude BETWEEN 40 AND 42 AND NOT isnan(pickup_latitude)
       AND dropoff_latitude BETWEEN 40 AND 42 AND NOT isnan(dropoff_latitude)
       AND pickup_longitude BETWEEN -75 AND -72 AND NOT isnan(pickup_longitude)
       AND dropoff_longitude BETWEEN -75 AND -72 AND NOT isnan(dropoff_longitude), false) AS ok_box,
  coalesce(passenger_count BETWEEN 1 AND 6, false) AS ok_passengers,
  coalesce(fare_amount BETWEEN 2.5 AND 200 AND NOT isnan(fare_amount), false) AS ok_fare,
  coalesce(distance_km >= 0.01 AND NOT isnan(distance_km), false) AS ok_distance
FROM ({TRIP_DERIVATIONS_SQL})
"""

# Clean feature rows.
TRIP_FEATURES_SQL = f"""
SELECT trip_id, fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, passenger_count, distance_km
FROM ({TRIP_RULE_FLAGS_SQL})
WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance
"""

FARE_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(distance_km) AS mean_distance_km
FROM ({TRIP_FEATURES_SQL}) GROUP BY weekday, hour
"""

HAVERSINE_DISTANCE_SQL = f"SELECT trip_id, distance_km FROM ({TRIP_DERIVATIONS_SQL})"

PICKUP_TIME_PARSE_SQL = f"""
SELECT trip_id, pickup_utc, pickup_utc IS NOT NULL AS valid FROM ({TRIP_DERIVATIONS_SQL})
"""

LOCAL_CALENDAR_FEATURES_SQL = f"""
SELECT trip_id, local_pickup, hour, am_pm, weekday
FROM ({TRIP_DERIVATIONS_SQL}) WHERE pickup_utc IS NOT NULL
"""

PICKUP_EPOCH_SECONDS_SQL = f"""
SELECT trip_id, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', local_pickup)::BIGINT AS seconds_count
FROM ({TRIP_DERIVATIONS_SQL}) WHERE pickup_utc IS NOT NULL
"""

GEO_BOX_FILTER_SQL = """
SELECT * FROM trip_records
WHERE pickup_latitude BETWEEN 40 AND 42 AND dropoff_latitude BETWEEN 40 AND 42
  AND pickup_longitude BETWEEN -75 AND -72 AND dropoff_longitude BETWEEN -75 AND -72
  AND NOT isnan(pickup_latitude) AND NOT isnan(dropoff_latitude)
  AND NOT isnan(pickup_longitude) AND NOT isnan(dropoff_longitude)
"""

PASSENGER_COUNT_FILTER_SQL = "SELECT * FROM trip_records WHERE passenger_count BETWEEN 1 AND 6"

FARE_AMOUNT_FILTER_SQL = """
SELECT * FROM trip_records WHERE fare_amount BETWEEN 2.5 AND 200 AND NOT isnan(fare_amount)
"""

DISTANCE_FILTER_UNCAPPED_SQL = f"""
SELECT trip_id, distance_km FROM ({TRIP_DERIVATIONS_SQL})
WHERE distance_km >= 0.01 AND NOT isnan(distance_km)
"""

# Exact p-quantile: the smallest value with at least p of the values at or below it.
DISTANCE_FILTER_CAPPED_SQL = f"""
WITH b AS (
  SELECT * FROM ({TRIP_RULE_FLAGS_SQL}) WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare
), v AS (
  SELECT distance_km AS x FROM b WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)
), cap AS (
  SELECT min(x) AS cap_km FROM (
    SELECT x, count(*) OVER (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER () AS n FROM v) WHERE le >= 0.99 * n
)
SELECT trip_id, fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, passenger_count, distance_km, cap_km
FROM b, cap
WHERE distance_km >= 0.01 AND distance_km <= cap_km AND NOT isnan(distance_km)
"""

DISTANCE_QUANTILE_EXACT_SQL = f"""
WITH raw AS (
  SELECT distance_km AS x FROM ({TRIP_DERIVATIONS_SQL}) WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)
), clean AS (
  SELECT distance_km AS x FROM ({TRIP_FEATURES_SQL})
)
SELECT
  (SELECT min(x) FROM (SELECT x, count(*) OVER (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                              count(*) OVER () AS n FROM raw) WHERE le >= 0.99 * n) AS raw_p99,
  (SELECT min(x) FROM (SELECT x, count(*) OVER (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                              count(*) OVER () AS n FROM clean) WHERE le >= 0.99 * n) AS clean_p99,
  (SELECT count(*) FROM raw) AS raw_rows,
  (SELECT count(*) FROM clean) AS clean_rows
"""

# --- jobs --------------------------------------------------------------------


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw trips and derive distance and local calendar features."""
    return features(spark, data_dir)


def fare_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean fare and mean distance per local (weekday, hour)."""
    return (
        features(spark, data_dir)
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every raw trip, unfiltered."""
    raw = raw_trips(spark, data_dir)
    return raw.select(
        "trip_id",
        haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude").alias(
            "distance_km"
        ),
    )


def pickup_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup text as a UTC wall-clock timestamp, NULL when it does not parse."""
    parsed = raw_trips(spark, data_dir).select("trip_id", parse_pickup_utc("pickup_datetime").alias("pickup_utc"))
    return parsed.withColumn("valid", F.col("pickup_utc").isNotNull())


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local (UTC - 4 h) pickup time with its hour, am/pm flag and weekday."""
    df = raw_trips(spark, data_dir).select("trip_id", parse_pickup_utc("pickup_datetime").alias("pickup_utc"))
    df = df.where(F.col("pickup_utc").isNotNull()).withColumn("local_pickup", local_time("pickup_utc"))
    df = df.withColumn("hour", hour_of_day("local_pickup"))
    return df.select(
        "trip_id", "local_pickup", "hour", am_pm_flag("hour").alias("am_pm"), weekday_index("local_pickup").alias("weekday")
    )


def pickup_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of the local pickup time: the chronological split key."""
    df = raw_trips(spark, data_dir).select("trip_id", parse_pickup_utc("pickup_datetime").alias("pickup_utc"))
    return df.where(F.col("pickup_utc").isNotNull()).select(
        "trip_id", epoch_seconds(local_time("pickup_utc")).alias("seconds_count")
    )


def geo_box_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup and drop-off both lie in the service box."""
    return geo_box_filter(raw_trips(spark, data_dir)).select(*RAW_COLS)


def passenger_count_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows carrying one to six passengers."""
    return passenger_count_filter(raw_trips(spark, data_dir)).select(*RAW_COLS)


def fare_amount_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a fare from 2.5 to 200 dollars."""
    return fare_amount_filter(raw_trips(spark, data_dir)).select(*RAW_COLS)


def distance_filter_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows at least 0.01 km long, with no upper cap."""
    raw = raw_trips(spark, data_dir).select(
        "trip_id",
        haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude").alias(
            "distance_km"
        ),
    )
    return distance_filter(raw)


def _ranged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing box, passenger, fare and timestamp rules, with derivations."""
    raw = raw_trips(spark, data_dir).where(box_passes(as_flag=False) & passengers_pass(as_flag=False) & fare_passes(as_flag=False))
    return with_derivations(raw).where(timestamp_passes())


def distance_filter_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips, distance also capped at the exact p99 of the in-range rows."""
    ranged = _ranged_rows(spark, data_dir)
    cap, _ = exact_quantile(ranged, "distance_km", 0.99)
    if cap is None:
        return ranged.select(*FEATURE_COLS, F.lit(None).cast("double").alias("cap_km")).where(F.lit(False))
    return distance_filter(ranged, cap_km=cap).select(*FEATURE_COLS, F.lit(float(cap)).alias("cap_km"))


def distance_quantile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p99 of distance over raw rows and over clean rows.

    Both percentiles share their passes: each raw row counts in the 'raw'
    group and, when clean, also in the 'clean' group.  The passes read a
    written table of distances, so the raw trips are read and parsed once.
    """
    df = with_derivations(raw_trips(spark, data_dir)).select("distance_km", clean_mask().alias("clean"))
    df = write_table(df, f"{new_run_dir(spark, 'distance_quantile_exact')}/distances")
    groups = F.explode(F.array(F.lit("raw"), F.when(F.col("clean"), F.lit("clean"))))
    tagged = df.select("distance_km", groups.alias("set")).where(F.col("set").isNotNull())
    found = exact_quantiles(tagged, "distance_km", 0.99, "set")
    raw_p99, raw_n = found.get("raw", (None, 0))
    clean_p99, clean_n = found.get("clean", (None, 0))
    return one_row(
        spark,
        {"raw_p99": raw_p99, "clean_p99": clean_p99, "raw_rows": raw_n, "clean_rows": clean_n},
        "raw_p99 double, clean_p99 double, raw_rows bigint, clean_rows bigint",
    )


def distance_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p99 (rank error 0.01) of raw distance, as a capped cleaning would take it."""
    value, n = approx_quantile(haversine_distance(spark, data_dir), "distance_km", 0.99, 0.01)
    return one_row(spark, {"p99_km": value, "n": n}, "p99_km double, n bigint")


def clean_with_raw_sketch_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with a distance cap taken approximately on raw rows before cleaning."""
    cap, _ = approx_quantile(haversine_distance(spark, data_dir), "distance_km", 0.99, 0.01)
    feats = features(spark, data_dir)
    if cap is None:
        return feats.withColumn("cap_km", F.lit(None).cast("double")).where(F.lit(False))
    return feats.where(F.col("distance_km") <= F.lit(float(cap))).withColumn("cap_km", F.lit(float(cap)))
