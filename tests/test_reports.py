"""Reports on small tables whose answers can be counted by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cabmeter.plans import ingest, preparation, reports

DDL = (
    "trip_id bigint, key string, fare_amount double, pickup_datetime string, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int, "
    "source_file string, ingested_at timestamp"
)


def _trip(i, fare=10.0, hour=12, lon=-73.9, lat=40.7, file="a.csv"):
    return (i, f"k{i}", fare, f"2014-01-01 {hour:02d}:00:00 UTC", lon, lat, -73.8, 40.8, 1, file, dt.datetime(2014, 2, 3))


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, DDL).write.parquet(f"{tmp_path}/trip_records.parquet")
        return str(tmp_path)

    return write


def test_copies_agree_only_when_every_value_does(spark, folder):
    rows = [
        _trip(1), _trip(1, file="b.csv"),
        _trip(2), _trip(2, fare=11.0),
        _trip(3, fare=math.nan), _trip(3, fare=math.nan), _trip(3, fare=math.nan),
        # The same number, missing in one column or in the other.
        _trip(4, lon=None, lat=5.0), _trip(4, lon=5.0, lat=None),
        _trip(5, lon=None), _trip(5, lon=None),
        _trip(6),
    ]
    got = {r.trip_id: (r.copies, r.files, r.consistent) for r in reports.duplicate_trip_report(spark, folder(rows)).collect()}
    assert got == {1: (2, 2, True), 2: (2, 1, False), 3: (3, 1, True), 4: (2, 1, False), 5: (2, 1, True)}


def test_sides_are_summed_by_row_and_counted_by_trip(spark, folder):
    data = folder([_trip(i, fare=10.0 + i) for i in range(40)] + [_trip(0, fare=10.0)] * 2 + [_trip(99, fare=-1.0)])
    side = {r.trip_id: r.split for r in preparation.split_trips(spark, data).collect()}
    got = {r.split: r for r in preparation.split_summary(spark, data).collect()}
    assert set(got) == {"train", "valid"}
    for name, row in got.items():
        fares = [10.0 + i for i in range(40) if side[i] == name] + [10.0] * (2 if side[0] == name else 0)
        assert (row.n_rows, row.trips) == (len(fares), sum(s == name for s in side.values()))
        assert row.mean_fare is None if not fares else math.isclose(row.mean_fare, sum(fares) / len(fares))


def test_codes_above_the_largest_training_code_are_not_covered(spark, folder):
    data = folder([_trip(i, hour=4 + i % 20) for i in range(60)])
    trips = preparation.split_trips(spark, data).collect()
    largest = max(r.hour for r in trips if r.split == "train")
    for row in preparation.category_value_coverage(spark, data).where("feature = 'hour'").collect():
        assert row.covered == (row.code <= largest)
        assert row.train_rows == sum(r.hour == row.code and r.split == "train" for r in trips)
        assert row.valid_rows == sum(r.hour == row.code and r.split == "valid" for r in trips)


def test_load_summary_lists_files_without_data(spark, tmp_path):
    header = "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count"
    trip = "k,9.5,2014-01-01 00:00:00 UTC,-73.9,40.7,-73.8,40.8,1"
    rows = [
        ("full", 1, header), ("full", 2, trip), ("full", 2, trip), ("full", 3, "k,9.5"), ("full", 4, ""), ("full", 5, "\r"),
        ("bare", 1, header), ("blank", 2, "\r"), ("headless", 2, trip),
    ]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/trip_csv_lines.parquet")
    got = sorted(tuple(r) for r in ingest.csv_file_load_summary(spark, str(tmp_path)).collect())
    assert got == [("bare", 0, 0, 0), ("blank", 0, 0, 0), ("full", 2, 1, 1), ("headless", 1, 0, 1)]
