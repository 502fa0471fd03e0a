"""Readers for the tables the jobs consume."""

from cabmeter.sources.tables import (
    read_fare_models,
    read_fare_requests,
    read_search_trials,
    read_table,
    read_trip_csv_lines,
    read_trip_records,
    read_tuning_trials,
)

__all__ = [
    "read_fare_models",
    "read_fare_requests",
    "read_search_trials",
    "read_table",
    "read_trip_csv_lines",
    "read_trip_records",
    "read_tuning_trials",
]
