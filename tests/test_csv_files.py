"""Reading trip CSV files with Spark's CSV reader."""

from __future__ import annotations

import tempfile

import pytest

from cabmeter.sources.csv_files import read_trip_csv, split_corrupt

HEADER = "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count"
# Made-up trip lines for the test, including a NaN fare, a padded latitude,
# a line with a text fare and a truncated line.
LINES = [
    "2012-01-08 03:30:00.0120004,7.5,2012-01-08 03:30:00 UTC,-73.98,40.75,-73.97,40.76,1",
    "2012-01-08 03:30:00.0120005,NaN,2012-01-08 03:31:00 UTC,-73.98, 40.75 ,-73.97,40.76,2",
    "2012-01-08 03:30:00.0120006,abc,2012-01-08 03:32:00 UTC,-73.98,40.75,-73.97,40.76,2",
    "2012-01-08 03:30:00.0120007,9.0,2012-01-08",
]


def test_read_with_schema_keeps_keys_and_sets_bad_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/trips.csv", "w") as fh:
        fh.write("\n".join([HEADER, *LINES]) + "\n")
    good, bad = split_corrupt(read_trip_csv(spark, folder), tempfile.mkdtemp(prefix="parsed-") + "/rows")
    rows = {r["key"]: r for r in good.collect()}
    assert set(rows) == {"2012-01-08 03:30:00.0120004", "2012-01-08 03:30:00.0120005"}
    assert rows["2012-01-08 03:30:00.0120005"]["pickup_latitude"] == 40.75
    assert rows["2012-01-08 03:30:00.0120005"]["fare_amount"] != rows["2012-01-08 03:30:00.0120005"]["fare_amount"]
    assert bad.count() == 2
    inferred = dict(read_trip_csv(spark, folder, infer_types=True).dtypes)
    assert inferred["pickup_latitude"] == "double"


def test_read_with_schema_refuses_other_column_orders(spark, tmp_path):
    swapped = HEADER.replace("pickup_longitude,pickup_latitude", "pickup_latitude,pickup_longitude")
    (tmp_path / "trips.csv").write_text("\n".join([swapped, LINES[0]]) + "\n")
    with pytest.raises(Exception, match="header"):
        read_trip_csv(spark, str(tmp_path)).collect()
