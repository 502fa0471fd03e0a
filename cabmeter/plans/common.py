"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.cleaning import trip_features
from cabmeter.operators.tables import read_written, write_table
from cabmeter.sources import read_trip_records

__all__ = ["RAW_COLS", "features", "one_row", "raw_trips", "read_written", "write_table"]

RAW_COLS = (
    "trip_id",
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "source_file",
    "ingested_at",
)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_records(spark, data_dir)


def features(spark: SparkSession, data_dir: str, extra_cols=()) -> DataFrame:
    return trip_features(raw_trips(spark, data_dir), extra_cols=extra_cols)


def one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    """A one-row DataFrame of job results computed by earlier Spark jobs."""
    return spark.createDataFrame([tuple(values.values())], ddl)
