"""Jobs on tables with no rows: empty results, zero counts, NULL statistics, clear errors."""

from __future__ import annotations

import pytest

from cabmeter.plans import cleaning, ingest, modeling, preparation, reports, search, streams


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("trip_records", "fare_requests", "trip_csv_lines", "tuning_trials", "search_trials"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    spark.read.parquet(f"{sf001}/fare_models.parquet").write.parquet(str(folder / "fare_models.parquet"))
    return str(folder)


def test_row_jobs_are_empty(spark, empty_dir):
    assert cleaning.trip_features(spark, empty_dir).count() == 0
    assert cleaning.fare_by_weekday_hour(spark, empty_dir).count() == 0
    assert preparation.embedding_sizes(spark, empty_dir).count() == 0
    assert preparation.training_shards(spark, empty_dir).count() == 0
    assert preparation.tuning_sample(spark, empty_dir).count() == 0
    for job in ("standardized_features", "model_input_arrays", "training_feed", "tuning_feed"):
        assert getattr(preparation, job)(spark, empty_dir).count() == 0


def test_reports_searches_and_streams_of_nothing(spark, empty_dir):
    empty = (
        reports.duplicate_trip_report, preparation.category_value_coverage, ingest.csv_file_load_summary,
        search.tpe_proposal, search.segment_search_progress, streams.streaming_csv_file_load,
        streams.streaming_fare_by_weekday_hour,
    )
    for job in empty:
        assert job(spark, empty_dir).count() == 0, job.__name__
    sides = {r.split: r for r in preparation.split_summary(spark, empty_dir).collect()}
    assert set(sides) == {"train", "valid"}
    assert all((r.n_rows, r.trips, r.mean_fare) == (0, 0, None) for r in sides.values())


def test_models_without_validation_rows_have_no_metrics(spark, empty_dir):
    got = modeling.validation_metrics(spark, empty_dir).collect()
    assert len(got) == 4 and all(r["n_rows"] == 0 and r["rmse"] is None and r["mean_error"] is None for r in got)


def test_counts_and_statistics(spark, empty_dir):
    counts = {r["stage"]: r["row_count"] for r in reports.stage_row_counts(spark, empty_dir).collect()}
    assert set(counts.values()) == {0}
    rules = reports.cleaning_rule_report(spark, empty_dir).collect()
    assert all(r["failed_rows"] == 0 and r["share"] is None for r in rules)
    stats = preparation.scaling_statistics(spark, empty_dir).collect()
    assert len(stats) == 6 and all(r["mean"] is None and r["stddev"] == 1e-5 for r in stats)
    sides = {r["split"]: r for r in preparation.split_summary(spark, empty_dir).collect()}
    assert sides["train"]["n_rows"] == 0 and sides["valid"]["mean_fare"] is None
    prepared = {r["stage"]: r["row_count"] for r in preparation.prepare_training_data(spark, empty_dir).collect()}
    assert prepared == {"train": 0, "valid": 0, "stats": 6, "sample": 0}
    exact = cleaning.distance_quantile_exact(spark, empty_dir).first()
    assert exact["raw_p99"] is None and exact["raw_rows"] == 0
    approx = cleaning.distance_quantile_approx(spark, empty_dir).first()
    assert approx["p99_km"] is None and approx["n"] == 0
    baseline = preparation.mean_predictor_baseline(spark, empty_dir).first()
    assert baseline["valid_rows"] == 0 and baseline["rmse"] is None


def test_training_on_no_rows_fails_clearly(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        modeling.fare_model_training(spark, empty_dir)


def test_streams_over_empty_tables(spark, empty_dir):
    from cabmeter.plans import streams

    assert streams.streaming_trip_features(spark, empty_dir).count() == 0
    assert streams.streaming_fare_by_weekday_hour(spark, empty_dir).count() == 0
    assert streams.streaming_request_scoring(spark, empty_dir).count() == 0
    assert streams.streaming_csv_file_load(spark, empty_dir).count() == 0
