"""Streaming jobs give the batch results whatever the batch boundaries and restarts.

Each source table is cut into arrival-ordered files; the first half is
streamed one file per batch, the job stops, the rest lands, and the job
resumes from its checkpoint.
"""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabmeter.model.layout import load_model
from cabmeter.plans import cleaning, ingest, modeling, preparation
from cabmeter.sources import read_fare_models
from cabmeter.streaming import jobs


def _chunks(table, order_by, n, shuffle=False):
    df = table.to_pandas()
    df = df.sample(frac=1.0, random_state=7) if shuffle else df.sort_values(order_by, kind="stable")
    size = math.ceil(len(df) / n)
    return [df.iloc[i * size : (i + 1) * size] for i in range(n)]


def _stream_in_two_runs(spark, src_table, order_by, run, shuffle=False, n=4):
    src = tempfile.mkdtemp(prefix="stream-src-")
    parts = _chunks(pq.read_table(src_table), order_by, n, shuffle)
    for i, part in enumerate(parts[: n // 2]):
        part.to_parquet(f"{src}/part-{i:03d}.parquet", index=False)
    run(jobs.read_stream(spark, src, files_per_batch=1))
    for i, part in enumerate(parts[n // 2 :], start=n // 2):
        part.to_parquet(f"{src}/part-{i:03d}.parquet", index=False)
    run(jobs.read_stream(spark, src, files_per_batch=1))


def _rows(df, ndigits=9):
    def norm(v):
        return round(v, ndigits) if isinstance(v, float) else v

    return sorted(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_trip_features_stream(spark, odd_dir, out):
    _stream_in_two_runs(
        spark, f"{odd_dir}/trip_records.parquet", "ingested_at",
        lambda s: jobs.run_trip_features(s, f"{out}/sink", f"{out}/ckpt"),
    )
    got = spark.read.parquet(f"{out}/sink")
    assert _rows(got) == _rows(cleaning.trip_features(spark, odd_dir))


def test_weekday_hour_stream(spark, odd_dir, out):
    _stream_in_two_runs(
        spark, f"{odd_dir}/trip_records.parquet", "ingested_at",
        lambda s: jobs.run_fare_by_weekday_hour(s, f"{out}/result", f"{out}/ckpt"),
    )
    assert _rows(jobs.read_published(spark, f"{out}/result")) == _rows(cleaning.fare_by_weekday_hour(spark, odd_dir))
    # Every batch left its own version, so no reader met a missing table.
    assert spark.read.parquet(f"{out}/result").select("batch").distinct().count() == 4


def test_readers_open_only_the_newest_complete_version(spark, out):
    table = f"{out}/result"
    for batch_id in (2, 9, 10):
        jobs.publish(spark.createDataFrame([(batch_id,)], "n int"), table, batch_id)
    os.makedirs(f"{table}/batch=11/saved_at=1/_temporary")  # a version still being written
    got = jobs.read_published(spark, table)
    assert [r.n for r in got.collect()] == [10]
    assert all("/batch=10/" in f for f in got.inputFiles())


def test_published_results_are_computed_by_a_task_for_each_partition(spark, out):
    @F.udf("int")
    def task(_):
        return TaskContext.get().partitionId()

    jobs.publish(spark.range(0, 40, 1, 4).select(task("id").alias("task")), f"{out}/result", 0)
    got = jobs.read_published(spark, f"{out}/result")
    assert {r.task for r in got.collect()} == {0, 1, 2, 3}
    assert len(got.inputFiles()) == 1


def test_scaling_statistics_stream(spark, odd_dir, out):
    _stream_in_two_runs(
        spark, f"{odd_dir}/trip_records.parquet", "ingested_at",
        lambda s: jobs.run_scaling_statistics(s, f"{out}/result", f"{out}/ckpt"),
    )
    got = {r["feature"]: r for r in jobs.read_published(spark, f"{out}/result").collect()}
    want = {r["feature"]: r for r in preparation.scaling_statistics(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k]["mean"], want[k]["mean"], rel_tol=1e-9)
        assert math.isclose(got[k]["stddev"], want[k]["stddev"], rel_tol=1e-9)


def test_request_scoring_stream_prices_each_request_once(spark, odd_dir, out):
    params = load_model(read_fare_models(spark, odd_dir), 101)
    _stream_in_two_runs(
        spark, f"{odd_dir}/fare_requests.parquet", "received_at",
        lambda s: jobs.run_request_scoring(s, params, f"{out}/sink", f"{out}/ckpt"),
    )
    got = spark.read.parquet(f"{out}/sink")
    assert got.count() == got.select("request_id").distinct().count()
    assert _rows(got) == _rows(modeling.fare_request_scoring(spark, odd_dir))


def test_csv_stream_with_lines_in_any_order(spark, odd_dir, out):
    _stream_in_two_runs(
        spark, f"{odd_dir}/trip_csv_lines.parquet", "line_no",
        lambda s: jobs.run_csv_load(spark, s, f"{out}/tables", f"{out}/ckpt"),
        shuffle=True,
    )
    got = spark.read.parquet(f"{out}/tables/checked").where("outcome = 'loaded'").select(
        "file_name", "line_no", "key", "fare_amount", "pickup_datetime", "pickup_longitude",
        "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count",
    )
    want = ingest.trip_csv_load(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_stream_parks_each_line_once_and_loads_it_with_its_header(spark, out):
    # File names and lines are made up for this test.
    header = "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count"
    trip = "k,9.5,2014-01-01 00:00:00 UTC,-73.9,40.7,-73.8,40.8,1"
    batches = [[("late.csv", 2, trip), ("never.csv", 2, trip)], [("late.csv", 1, header)], [("late.csv", 3, trip)]]
    src = tempfile.mkdtemp(prefix="stream-src-")
    parked, checked = [], []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(src)
        jobs.run_csv_load(spark, jobs.read_stream(spark, src), f"{out}/tables", f"{out}/ckpt")
        parked.append(sorted(r.file_name for r in spark.read.schema("file_name string").parquet(f"{out}/tables/parked/batch={i}").collect()))
        checked.append(sorted(r.line_no for r in spark.read.parquet(f"{out}/tables/checked/batch={i}").collect()))
    assert parked == [["late.csv", "never.csv"], [], []]
    assert checked == [[], [2], [3]]
    with open(f"{out}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
