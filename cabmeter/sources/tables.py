"""Parquet tables under one data folder, one ``<name>.parquet`` each.

Readers return lazy DataFrames; callers select only the columns they need so
that Catalyst prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips as delivered: trip_id, key, fare_amount, pickup_datetime,
    the four coordinates, passenger_count, source_file, ingested_at."""
    return read_table(spark, data_dir, "trip_records")


def read_trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV drops, one row per stored line: file_name, line_no, line."""
    return read_table(spark, data_dir, "trip_csv_lines")


def read_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to be priced: request_id, pickup_datetime, coordinates,
    passenger_count, received_at."""
    return read_table(spark, data_dir, "fare_requests")


def read_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved regressors: model_id, tensor, shape, weights (row-major)."""
    return read_table(spark, data_dir, "fare_models")


def read_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of hyper-parameter searches, one row per reported trial."""
    return read_table(spark, data_dir, "tuning_trials")


def read_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of long searches, one per segment of trips, with the columns of the tuning trials."""
    return read_table(spark, data_dir, "search_trials")
