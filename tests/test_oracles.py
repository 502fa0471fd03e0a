"""Every job that has expected-result SQL matches it on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cabmeter.plans import cleaning, ingest, modeling, preparation, reports, search, streams
from tests.oracle import assert_same, duck

CASES = {
    "trip_features": (cleaning.trip_features, cleaning.TRIP_FEATURES_SQL),
    "fare_by_weekday_hour": (cleaning.fare_by_weekday_hour, cleaning.FARE_BY_WEEKDAY_HOUR_SQL),
    "haversine_distance": (cleaning.haversine_distance, cleaning.HAVERSINE_DISTANCE_SQL),
    "pickup_time_parse": (cleaning.pickup_time_parse, cleaning.PICKUP_TIME_PARSE_SQL),
    "local_calendar_features": (cleaning.local_calendar_features, cleaning.LOCAL_CALENDAR_FEATURES_SQL),
    "pickup_epoch_seconds": (cleaning.pickup_epoch_seconds, cleaning.PICKUP_EPOCH_SECONDS_SQL),
    "geo_box_filter": (cleaning.geo_box_filter_job, cleaning.GEO_BOX_FILTER_SQL),
    "passenger_count_filter": (cleaning.passenger_count_filter_job, cleaning.PASSENGER_COUNT_FILTER_SQL),
    "fare_amount_filter": (cleaning.fare_amount_filter_job, cleaning.FARE_AMOUNT_FILTER_SQL),
    "distance_filter_uncapped": (cleaning.distance_filter_uncapped, cleaning.DISTANCE_FILTER_UNCAPPED_SQL),
    "distance_filter_capped": (cleaning.distance_filter_capped, cleaning.DISTANCE_FILTER_CAPPED_SQL),
    "distance_quantile_exact": (cleaning.distance_quantile_exact, cleaning.DISTANCE_QUANTILE_EXACT_SQL),
    "stage_row_counts": (reports.stage_row_counts, reports.STAGE_ROW_COUNTS_SQL),
    "cleaning_rule_report": (reports.cleaning_rule_report, reports.CLEANING_RULE_REPORT_SQL),
    "raw_column_profile": (reports.raw_column_profile, reports.RAW_COLUMN_PROFILE_SQL),
    "source_file_summary": (reports.source_file_summary, reports.SOURCE_FILE_SUMMARY_SQL),
    "duplicate_trip_report": (reports.duplicate_trip_report, reports.DUPLICATE_TRIP_REPORT_SQL),
    "clean_and_split_trips": (preparation.clean_and_split_trips, preparation.CLEAN_AND_SPLIT_TRIPS_SQL),
    "clean_and_split_chronological": (
        preparation.clean_and_split_chronological,
        preparation.CLEAN_AND_SPLIT_CHRONOLOGICAL_SQL,
    ),
    "split_summary": (preparation.split_summary, preparation.SPLIT_SUMMARY_SQL),
    "scaling_statistics": (preparation.scaling_statistics, preparation.SCALING_STATISTICS_SQL),
    "embedding_sizes": (preparation.embedding_sizes, preparation.EMBEDDING_SIZES_SQL),
    "category_value_coverage": (preparation.category_value_coverage, preparation.CATEGORY_VALUE_COVERAGE_SQL),
    "standardized_features": (preparation.standardized_features, preparation.STANDARDIZED_FEATURES_SQL),
    "mean_predictor_baseline": (preparation.mean_predictor_baseline, preparation.MEAN_PREDICTOR_BASELINE_SQL),
    "tuning_sample": (preparation.tuning_sample, preparation.TUNING_SAMPLE_SQL),
    "tuning_holdout_split": (preparation.tuning_holdout_split, preparation.TUNING_HOLDOUT_SPLIT_SQL),
    "training_shards": (preparation.training_shards, preparation.TRAINING_SHARDS_SQL),
    "training_batches": (preparation.training_batches, preparation.TRAINING_BATCHES_SQL),
    "tuning_epoch_batches": (preparation.tuning_epoch_batches, preparation.TUNING_EPOCH_BATCHES_SQL),
    "best_trial": (search.best_trial, search.BEST_TRIAL_SQL),
    "segment_search_progress": (search.segment_search_progress, search.SEGMENT_SEARCH_PROGRESS_SQL),
    "trial_history_summary": (search.trial_history_summary, search.TRIAL_HISTORY_SUMMARY_SQL),
    "resolve_trial_architecture": (search.resolve_trial_architecture, search.RESOLVE_TRIAL_ARCHITECTURE_SQL),
    "csv_header_validation": (ingest.csv_header_validation, ingest.CSV_HEADER_VALIDATION_SQL),
    "trip_csv_load": (ingest.trip_csv_load, ingest.TRIP_CSV_LOAD_SQL),
    "csv_file_load_summary": (ingest.csv_file_load_summary, ingest.CSV_FILE_LOAD_SUMMARY_SQL),
    "streaming_csv_file_load": (streams.streaming_csv_file_load, streams.STREAMING_CSV_FILE_LOAD_SQL),
    "monthly_fare_trend": (reports.monthly_fare_trend, reports.MONTHLY_FARE_TREND_SQL),
    "arrival_delay_report": (reports.arrival_delay_report, reports.ARRIVAL_DELAY_REPORT_SQL),
    "model_input_arrays": (preparation.model_input_arrays, preparation.MODEL_INPUT_ARRAYS_SQL),
    "training_feed": (preparation.training_feed, preparation.TRAINING_FEED_SQL),
    "tuning_feed": (preparation.tuning_feed, preparation.TUNING_FEED_SQL),
    "prepare_training_data": (preparation.prepare_training_data, preparation.PREPARE_TRAINING_DATA_SQL),
    "embedding_lookup": (modeling.embedding_lookup, modeling.EMBEDDING_LOOKUP_SQL),
    "fare_request_domain_report": (modeling.fare_request_domain_report, modeling.FARE_REQUEST_DOMAIN_REPORT_SQL),
    "fare_model_scoring": (modeling.fare_model_scoring, modeling.FARE_MODEL_SCORING_SQL),
    "residuals_by_hour": (modeling.residuals_by_hour, modeling.RESIDUALS_BY_HOUR_SQL),
    "residuals_by_distance_band": (modeling.residuals_by_distance_band, modeling.RESIDUALS_BY_DISTANCE_BAND_SQL),
    "fare_request_scoring": (modeling.fare_request_scoring, modeling.FARE_REQUEST_SCORING_SQL),
    "streaming_request_scoring": (streams.streaming_request_scoring, streams.STREAMING_REQUEST_SCORING_SQL),
    "streaming_trip_features": (streams.streaming_trip_features, streams.STREAMING_TRIP_FEATURES_SQL),
    "streaming_fare_by_weekday_hour": (streams.streaming_fare_by_weekday_hour, streams.STREAMING_FARE_BY_WEEKDAY_HOUR_SQL),
    "streaming_scaling_statistics": (streams.streaming_scaling_statistics, streams.STREAMING_SCALING_STATISTICS_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, name, which):
    data_dir = str(data_root / which)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)
