"""Training data from CSV files on disk, whatever their names and however Spark splits them."""

from __future__ import annotations

import hashlib

import pytest

from cabmeter.operators.row_numbers import number_rows
from cabmeter.plans import ingest
from cabmeter.sources.csv_files import read_csv_lines
from cabmeter.sources.csv_lines import BOM

HEADER = "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count"


@pytest.fixture
def small_splits(spark):
    """Spark reads files in blocks of 700 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def trip(key, i):
    """A made-up trip line."""
    return f"{key},{5 + i % 40}.5,2012-01-{1 + i % 28:02d} 03:30:00 UTC,-73.98,40.75,-73.9{i % 7},40.76,{1 + i % 6}"


def test_lines_keep_their_numbers_in_split_files(spark, small_splits, tmp_path):
    texts = {
        "plain.csv": "".join(f"line {i}\n" for i in range(900)),
        "deep/er/with space+plus%41 ü.csv": "first\n\n\r\nlast without an end",
        "deep/long.csv": "x" * 5000 + "\n" + "y" * 3000 + "\nend\n",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    lines = read_csv_lines(spark, str(tmp_path), str(tmp_path) + "-staged").collect()
    want = {(n, i, t) for n, text in texts.items() for i, t in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    assert {(r.file_name, r.line_no, r.line) for r in lines} == want
    assert sorted(r.line_id for r in lines) == list(range(len(want)))
    one = read_csv_lines(spark, f"{tmp_path}/deep/long.csv", str(tmp_path) + "-one")
    assert sorted((r.file_name, r.line_no) for r in one.collect()) == [("long.csv", 1), ("long.csv", 2), ("long.csv", 3)]


def test_trips_load_by_header_and_split_by_key(spark, small_splits, tmp_path):
    names = HEADER.split(",")
    swapped = ",".join([*names[:3], names[4], names[3], *names[5:]])
    lines = {
        "a.csv": [BOM + HEADER, *(trip(f"k{i}", i) for i in range(60)), "", "k,1,2"],
        "b/swapped.csv": [swapped, *(",".join(x[:3] + [x[4], x[3]] + x[5:]) for x in (trip(f"s{i}", i).split(",") for i in range(30)))],
        "b/keyless.csv": [HEADER + "\r", *(trip("", i) + "\r" for i in range(80))],
        "b/resent.csv": [HEADER, *(trip(f"k{i}", i) for i in range(60))],
        "c/bad.csv": ["key,fare_amount", "k,5"],
    }
    for name, text in lines.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(text) + "\n", newline="")
    rows = ingest.training_data_from_csv_folder(spark, str(tmp_path), train_fraction=0.7).collect()
    assert len(rows) == 60 + 30 + 80 + 60 and len({r.trip_id for r in rows}) == len(rows)
    assert all(abs(r.pickup_latitude - 40.75) < 0.1 for r in rows)
    for r in rows:
        ident = r.key if r.key is not None else f"{r.file_name}:{r.line_no}"
        share = int(hashlib.md5(f"42:split:{ident}".encode()).hexdigest()[:8], 16) / 2**32
        assert r.split == ("train" if share < 0.7 else "valid")
        assert r.fare_amount == 5.5 + (r.line_no - 2) % 40
    again = ingest.training_data_from_csv_folder(spark, str(tmp_path), train_fraction=0.7).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_folder_without_lines(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert ingest.training_data_from_csv_folder(spark, str(tmp_path)).count() == 0


def test_row_numbers_have_no_gaps_and_stay(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id * 37 % 1000 AS v")
    numbered = number_rows(rows, f"{tmp_path}/a", "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(1000))
    assert numbered.collect() == numbered.collect()
    ordered = number_rows(rows.repartition(3), f"{tmp_path}/b", "n", order=["v"])
    assert all(r.n == r.v for r in ordered.collect())
    assert number_rows(rows.where("v < 0"), f"{tmp_path}/c", "n").count() == 0
