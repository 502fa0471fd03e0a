"""Cleaning rules, feature derivation and the single-rule filters.

Every rule is a plain Spark predicate so that Catalyst can push the range
checks into the Parquet scan and keep the whole preparation in one
code-generated stage.  Bounds are inclusive; a NULL or NaN operand fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import (
    am_pm_flag,
    haversine_km,
    hour_of_day,
    local_time,
    parse_pickup_utc,
    weekday_index,
)
from cabmeter.operators.row_numbers import number_rows
from cabmeter.session import new_run_dir
from cabmeter.spec import DEFAULT_RULES, FEATURE_COLS, CleaningRules

# Rule names in report order.
RULE_NAMES = ("timestamp", "box", "passengers", "fare", "distance")


def _in_range(c: Column, lo, hi) -> Column:
    """Inclusive range test; NULL for NULL input and false for NaN.

    Kept as a plain conjunction so that, used in a filter, the bounds and
    the not-NULL test reach the Parquet reader as pushed filters.
    """
    return (c >= F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c.cast("double"))


def _flag(test: Column, as_flag: bool) -> Column:
    """A rule as a filter condition, or as a flag that is false rather than NULL."""
    return F.coalesce(test, F.lit(False)) if as_flag else test


def box_passes(rules: CleaningRules = DEFAULT_RULES, as_flag: bool = True) -> Column:
    test = (
        _in_range(F.col("pickup_latitude"), rules.lat_min, rules.lat_max)
        & _in_range(F.col("dropoff_latitude"), rules.lat_min, rules.lat_max)
        & _in_range(F.col("pickup_longitude"), rules.lon_min, rules.lon_max)
        & _in_range(F.col("dropoff_longitude"), rules.lon_min, rules.lon_max)
    )
    return _flag(test, as_flag)


def passengers_pass(rules: CleaningRules = DEFAULT_RULES, as_flag: bool = True) -> Column:
    c = F.col("passenger_count")
    return _flag((c >= F.lit(rules.passengers_min)) & (c <= F.lit(rules.passengers_max)), as_flag)


def fare_passes(rules: CleaningRules = DEFAULT_RULES, as_flag: bool = True) -> Column:
    return _flag(_in_range(F.col("fare_amount"), rules.fare_min, rules.fare_max), as_flag)


def distance_passes(rules: CleaningRules = DEFAULT_RULES, cap_km=None) -> Column:
    """distance_km at least the minimum (and at most ``cap_km`` when given).

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    d = F.col("distance_km")
    ok = d >= rules.distance_min_km
    if cap_km is not None:
        ok = ok & (d <= (cap_km if isinstance(cap_km, Column) else F.lit(float(cap_km))))
    return F.coalesce(ok & ~F.isnan(d), F.lit(False))


def timestamp_passes() -> Column:
    return F.col("pickup_utc").isNotNull()


def rule_passes(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Rule name -> boolean column (never NULL) that is true when the row passes.

    Expects the columns added by :func:`with_derivations`.
    """
    return {
        "timestamp": timestamp_passes(),
        "box": box_passes(rules),
        "passengers": passengers_pass(rules),
        "fare": fare_passes(rules),
        "distance": distance_passes(rules),
    }


def with_derivations(raw: DataFrame) -> DataFrame:
    """Add pickup_utc, distance_km, local_pickup, hour, am_pm and weekday."""
    df = raw.withColumns(
        {
            "pickup_utc": parse_pickup_utc("pickup_datetime"),
            "distance_km": haversine_km(
                "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
            ),
        }
    )
    df = df.withColumn("local_pickup", local_time("pickup_utc"))
    df = df.withColumn("hour", hour_of_day("local_pickup"))
    return df.withColumns({"am_pm": am_pm_flag("hour"), "weekday": weekday_index("local_pickup")})


def clean_mask(rules: CleaningRules = DEFAULT_RULES) -> Column:
    passes = rule_passes(rules)
    mask = passes["timestamp"]
    for name in RULE_NAMES[1:]:
        mask = mask & passes[name]
    return mask


def trip_features(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, extra_cols=()) -> DataFrame:
    """Clean raw trips and derive the feature columns.

    One row per raw row passing every rule; copies stay separate rows.  The
    range rules are applied before the derived columns so the Parquet reader
    can skip row groups with them.
    """
    prefilter = box_passes(rules, False) & passengers_pass(rules, False) & fare_passes(rules, False)
    df = with_derivations(raw.where(prefilter))
    df = df.where(timestamp_passes() & distance_passes(rules))
    return df.select(*FEATURE_COLS, *extra_cols)


def geo_box_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose pickup and drop-off both lie in the service box."""
    return df.where(box_passes(rules, False))


def passenger_count_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.where(passengers_pass(rules, False))


def fare_amount_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.where(fare_passes(rules, False))


def distance_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, cap_km=None) -> DataFrame:
    """Rows with distance_km at least the minimum, and at most ``cap_km`` if given."""
    return df.where(distance_passes(rules, cap_km))


def with_trip_ids(df: DataFrame, key_col: str = "key", place: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Give trips without an id a 64-bit one that is the same on every read.

    Copies of a trip share the hash of their key, which is not negative.  Rows
    without a key can't be told to be copies: each gets a negative id of its
    own, from its number in the order of ``place``, the columns that say where
    a row was found.
    """
    if "trip_id" in df.columns:
        return df
    keyed = df.where(F.col(key_col).isNotNull()).withColumn("trip_id", F.xxhash64(key_col).bitwiseAND((1 << 63) - 1))
    path = f"{new_run_dir(df.sparkSession, 'trips_without_key')}/rows"
    numbered = number_rows(df.where(F.col(key_col).isNull()), path, "trip_id", order=place)
    return keyed.unionByName(numbered.withColumn("trip_id", -1 - F.col("trip_id")))
