"""Properties of the physical plans and of results under different execution settings."""

from __future__ import annotations

import pytest

from cabmeter.plans import cleaning, preparation, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.trip_features,
        cleaning.fare_by_weekday_hour,
        preparation.split_trips,
        preparation.standardized_features,
        preparation.model_input_arrays,
        preparation.training_batches,
        reports.source_file_summary,
        reports.duplicate_trip_report,
    ],
)
def test_preparation_runs_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_bounds_reach_the_parquet_scan(spark, sf001):
    df = cleaning.trip_features(spark, sf001)
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in formatted.splitlines() if line.startswith("PushedFilters")][0]
    read = [line for line in formatted.splitlines() if line.startswith("ReadSchema")][0]
    for bound in (
        "GreaterThanOrEqual(pickup_latitude,40.0)",
        "LessThanOrEqual(dropoff_longitude,-72.0)",
        "GreaterThanOrEqual(passenger_count,1)",
        "LessThanOrEqual(fare_amount,200.0)",
    ):
        assert bound in pushed, pushed
    assert "source_file" not in read and "ingested_at" not in read and "key:" not in read


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitions_or_zone(spark, sf001):
    jobs = (cleaning.fare_by_weekday_hour, preparation.split_summary, preparation.tuning_holdout_split)
    base = [_rows(job(spark, sf001)) for job in jobs]
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        again = [_rows(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert base == again
