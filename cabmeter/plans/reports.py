"""Data-quality reports over the raw trips.

Each report is one aggregation pass.  Per-file and per-trip groupings use
only partially aggregatable functions (count, min, max, sum) plus distinct
counts that Spark first deduplicates on (group, value), so a file or trip
holding a large share of all rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import RULE_NAMES, clean_mask, rule_passes, with_derivations
from cabmeter.operators.splits import TRAIN, VALID, random_split
from cabmeter.plans.cleaning import TRIP_FEATURES_SQL, TRIP_RULE_FLAGS_SQL
from cabmeter.plans.common import raw_trips
from cabmeter.plans.common import features
from cabmeter.functions import epoch_seconds, parse_pickup_utc

# --- expected results as SQL (DuckDB dialect) ----------------------------------

STAGE_ROW_COUNTS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
s AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5('42:split:' || CAST(trip_id AS VARCHAR)), 1, 8) AS BIGINT)
                      / 4294967296e0 < 0.95 THEN 'train' ELSE 'valid' END AS split FROM f)
SELECT 'raw' AS stage, (SELECT count(*) FROM trip_records) AS row_count
UNION ALL SELECT 'timed', (SELECT count(*) FROM ({TRIP_RULE_FLAGS_SQL}) WHERE ok_timestamp)
UNION ALL SELECT 'clean', (SELECT count(*) FROM f)
UNION ALL SELECT 'train', (SELECT count(*) FROM s WHERE split = 'train')
UNION ALL SELECT 'valid', (SELECT count(*) FROM s WHERE split = 'valid')
UNION ALL SELECT 'distinct_clean', (SELECT count(DISTINCT trip_id) FROM f)
"""

CLEANING_RULE_REPORT_SQL = f"""
WITH r AS ({TRIP_RULE_FLAGS_SQL}), n AS (SELECT count(*) AS n FROM r)
SELECT rule, failed_rows, CASE WHEN n = 0 THEN NULL ELSE failed_rows / n END AS share
FROM (
  SELECT 'timestamp' AS rule, count(*) FILTER (WHERE NOT ok_timestamp) AS failed_rows FROM r
  UNION ALL SELECT 'box', count(*) FILTER (WHERE NOT ok_box) FROM r
  UNION ALL SELECT 'passengers', count(*) FILTER (WHERE NOT ok_passengers) FROM r
  UNION ALL SELECT 'fare', count(*) FILTER (WHERE NOT ok_fare) FROM r
  UNION ALL SELECT 'distance', count(*) FILTER (WHERE NOT ok_distance) FROM r
  UNION ALL SELECT 'clean', count(*) FILTER (WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance) FROM r
), n
"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {"count(*) FILTER (WHERE isnan(" + c + "))" if c != "passenger_count" else "0::BIGINT"} AS nans,
       min({c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS min_value,
       max({c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS max_value
FROM trip_records"""
    for c in (
        "fare_amount",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "passenger_count",
    )
)

SOURCE_FILE_SUMMARY_SQL = f"""
WITH r AS ({TRIP_RULE_FLAGS_SQL})
SELECT source_file, count(*) AS n_rows, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance) AS clean_rows,
       avg(fare_amount) FILTER (WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance) AS mean_clean_fare,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM r GROUP BY source_file
"""

DUPLICATE_TRIP_REPORT_SQL = """
SELECT trip_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
                       dropoff_longitude, dropoff_latitude, passenger_count)) = 1 AS consistent
FROM trip_records GROUP BY trip_id HAVING count(*) > 1
"""

# --- jobs --------------------------------------------------------------------

_PROFILE_COLS = (
    "fare_amount",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
)


def _pairs_to_rows(one: DataFrame, pairs, names) -> DataFrame:
    """Turn one wide row into one row per (label, value) pair."""
    structs = [F.struct(F.lit(label).alias(names[0]), value.alias(names[1])) for label, value in pairs]
    return one.select(F.inline(F.array(*structs)))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each preparation stage: raw, timed, clean, train, valid, distinct_clean."""
    df = random_split(with_derivations(raw_trips(spark, data_dir)))
    clean = clean_mask()
    one = df.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count("pickup_utc").alias("timed"),
        F.count(F.when(clean, 1)).alias("clean"),
        F.count(F.when(clean & (F.col("split") == TRAIN), 1)).alias("train"),
        F.count(F.when(clean & (F.col("split") == VALID), 1)).alias("valid"),
        F.count_distinct(F.when(clean, F.col("trip_id"))).alias("distinct_clean"),
    )
    names = ("raw", "timed", "clean", "train", "valid", "distinct_clean")
    return _pairs_to_rows(one, [(n, F.col(n).cast("bigint")) for n in names], ("stage", "row_count"))


def cleaning_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each cleaning rule on its own, and rows passing all."""
    df = with_derivations(raw_trips(spark, data_dir))
    passes = rule_passes()
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(~passes[r], 1)).alias(r) for r in RULE_NAMES]
    aggs.append(F.count(F.when(clean_mask(), 1)).alias("clean"))
    one = df.agg(*aggs)
    rows = _pairs_to_rows(
        one.withColumn("_n", F.col("_n")),
        [(r, F.struct(F.col(r).alias("f"), F.col("_n").alias("n"))) for r in (*RULE_NAMES, "clean")],
        ("rule", "v"),
    )
    return rows.select(
        "rule",
        F.col("v.f").cast("bigint").alias("failed_rows"),
        F.when(F.col("v.n") > 0, F.col("v.f") / F.col("v.n")).alias("share"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, NaNs and observed range of each numeric raw column."""
    raw = raw_trips(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in _PROFILE_COLS:
        x = F.col(c).cast("double")
        finite_or_inf = F.nanvl(x, F.lit(None).cast("double"))
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(F.isnan(x), 1)).alias(f"{c}__nans"),
            F.min(finite_or_inf).alias(f"{c}__min"),
            F.max(finite_or_inf).alias(f"{c}__max"),
        ]
    one = raw.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").cast("bigint").alias("n_rows"),
            F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
            F.col(f"{c}__nans").cast("bigint").alias("nans"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in _PROFILE_COLS
    ]
    return one.select(F.inline(F.array(*structs)))


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct trips, clean rows, mean clean fare, arrival window."""
    df = with_derivations(raw_trips(spark, data_dir)).withColumn("_clean", clean_mask())
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.count(F.when(F.col("_clean"), 1)).alias("clean_rows"),
        F.avg(F.when(F.col("_clean"), F.col("fare_amount"))).alias("mean_clean_fare"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


_TRIP_VALUE_COLS = (
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips stored more than once: copies, distinct files, and whether copies agree.

    Copies agree when two 64-bit hashes of their values do, NULL being a value
    of its own and NaN equal to NaN; so four numbers a trip are shuffled
    instead of every column.
    """
    values = [x for c in _TRIP_VALUE_COLS for x in (F.col(c).isNull(), F.col(c))]
    rows = raw_trips(spark, data_dir).select(
        "trip_id", "source_file", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b")
    )
    return (
        rows.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            ((F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))).alias("consistent"),
        )
        .where("copies > 1")
    )


# --- trends and arrival ---------------------------------------------------------

MONTHLY_FARE_TREND_SQL = f"""
SELECT strftime(f.local_pickup, '%Y-%m') AS month, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(distance_km) AS mean_distance_km, sum(fare_amount) / sum(distance_km) AS fare_per_km
FROM ({TRIP_RULE_FLAGS_SQL}) f
WHERE ok_timestamp AND ok_box AND ok_passengers AND ok_fare AND ok_distance
GROUP BY 1
"""

# Arrival delay: seconds from the end of the pickup's UTC month to ingested_at.
ARRIVAL_DELAY_REPORT_SQL = f"""
WITH d AS (
  SELECT strftime(pickup_utc, '%Y-%m') AS pickup_month,
         (epoch(ingested_at) - epoch(date_trunc('month', pickup_utc) + INTERVAL 1 MONTH)) / 86400.0 AS delay_days
  FROM ({TRIP_RULE_FLAGS_SQL}) WHERE ok_timestamp
)
SELECT pickup_month, count(*) AS rows,
       count(*) FILTER (WHERE delay_days <= 9) AS within_9_days,
       count(*) FILTER (WHERE delay_days > 31) AS over_a_month_late,
       avg(delay_days) AS mean_delay_days, max(delay_days) AS max_delay_days
FROM d GROUP BY pickup_month
"""


def monthly_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local pickup month: clean trips, mean fare, mean distance and fare per km.

    Shows how fares drift over the years, the reason a chronological split
    is the harder test of a fare model.
    """
    feats = features(spark, data_dir, extra_cols=("local_pickup",))
    return feats.groupBy(F.date_format("local_pickup", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("distance_km").alias("mean_distance_km"),
        (F.sum("fare_amount") / F.sum("distance_km")).alias("fare_per_km"),
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC pickup month: rows, how many arrived within 9 days of the month's end,
    how many over a month late, and the mean and largest delay in days.

    Rows with a pickup time that parses count; late rows are why streaming
    aggregates keep all groups instead of dropping data behind a watermark.
    """
    raw = raw_trips(spark, data_dir).select("ingested_at", parse_pickup_utc("pickup_datetime").alias("pickup_utc"))
    raw = raw.where(F.col("pickup_utc").isNotNull())
    month_start = F.date_trunc("month", F.col("pickup_utc"))
    month_end = F.add_months(month_start.cast("date"), 1).cast("timestamp_ntz")
    delay = (F.unix_seconds("ingested_at") - epoch_seconds(month_end)) / F.lit(86400.0)
    df = raw.select(F.date_format("pickup_utc", "yyyy-MM").alias("pickup_month"), delay.alias("delay_days"))
    return df.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_days") <= 9, 1)).alias("within_9_days"),
        F.count(F.when(F.col("delay_days") > 31, 1)).alias("over_a_month_late"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )
