"""CSV loading matches a plain-Python reading of the same stored lines."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from cabmeter.plans import ingest

COLS = ("key", "fare_amount", "pickup_datetime", "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude", "passenger_count")
DOUBLE = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?))\s*$")
INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def brute_force_load(path: str):
    table = pq.read_table(path).to_pylist()
    files: dict[str, dict[int, str]] = {}
    for r in table:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = {}
    for name, lines in files.items():
        if 1 not in lines:
            continue
        header = [h.strip() for h in lines[1].removesuffix("\r").removeprefix("﻿").split(",")]
        if any(header.count(c) != 1 for c in COLS):
            continue
        for no, line in lines.items():
            if no == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = text.split(",")
            if len(fields) != len(header):
                continue
            values, ok = {}, True
            for c in COLS:
                v = fields[header.index(c)].strip()
                if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
                    v = v[1:-1]
                v = v if v != "" else None
                if v is not None and c in COLS[1:2] + COLS[3:7]:
                    ok &= bool(DOUBLE.match(v))
                    v = float(v) if ok else None
                elif v is not None and c == "passenger_count":
                    ok &= bool(INT.match(v)) and -(2**31) <= int(v) < 2**31
                    v = int(v) if ok else None
                values[c] = v
            if ok:
                out[(name, no)] = values
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trip_csv_load_matches_brute_force(spark, data_root, which):
    data_dir = str(data_root / which)
    want = brute_force_load(f"{data_dir}/trip_csv_lines.parquet")
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in ingest.trip_csv_load(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, values in want.items():
        for c, v in values.items():
            g = got[k][c]
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(g)
            else:
                assert g == v, (k, c, g, v)


def test_load_summary_adds_up(spark, odd_dir):
    summary = ingest.csv_file_load_summary(spark, odd_dir).collect()
    loaded = ingest.trip_csv_load(spark, odd_dir).groupBy("file_name").count().collect()
    by_file = {r["file_name"]: r["count"] for r in loaded}
    for r in summary:
        assert r["data_lines"] == r["loaded"] + r["malformed"]
        assert r["loaded"] == by_file.get(r["file_name"], 0)


def test_type_inference_agrees_with_the_csv_reader(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/trip_csv_lines.parquet").to_pylist()
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    mine = {(r["file_name"], r["column_name"]): r["inferred_type"] for r in ingest.trip_csv_schema_inference(spark, odd_dir).collect()}
    for i, (name, lines) in enumerate(sorted(files.items())):
        folder = tmp_path / f"f{i}"
        folder.mkdir()
        text = [lines[n].removesuffix("\r").removeprefix("﻿") for n in sorted(lines)]
        (folder / "f.csv").write_text("\n".join(t for j, t in enumerate(text) if j == 0 or t.strip()) + "\n")
        spark_types = spark.read.option("header", True).option("inferSchema", True).csv(str(folder)).schema
        for field in spark_types.fields:
            assert mine[(name, field.name.strip())] == field.dataType.simpleString(), (name, field.name)


def test_csv_trips_get_stable_ids_and_clean_features(spark, odd_dir):
    from cabmeter.operators.cleaning import with_trip_ids

    # Every seventh line loses its key, as if the file had none for it.
    loaded = ingest.trip_csv_load(spark, odd_dir).withColumn("key", F.when(F.col("line_no") % 7 != 0, F.col("key")))
    a = {(r["file_name"], r["line_no"]): r["trip_id"] for r in with_trip_ids(loaded.repartition(1)).collect()}
    b = {(r["file_name"], r["line_no"]): r["trip_id"] for r in with_trip_ids(loaded.repartition(5)).collect()}
    assert a == b
    by_key = {}
    for r in with_trip_ids(loaded).select("key", "trip_id").collect():
        by_key.setdefault(r["key"], set()).add(r["trip_id"])
    without_key = by_key.pop(None, set())
    assert all(len(ids) == 1 for ids in by_key.values())
    assert len(without_key) == loaded.where("key IS NULL").count() > 1
    assert len(set(a.values())) == len(by_key) + len(without_key)
    feats = ingest.csv_trip_features(spark, odd_dir)
    assert feats.where("distance_km < 0.01 OR fare_amount < 2.5 OR passenger_count > 6").count() == 0
    assert 0 < feats.count() <= loaded.count()


def test_quoted_padding_header_only_files_and_summary(spark, tmp_path):
    from cabmeter.sources.csv_lines import load_lines
    from cabmeter.plans.ingest import csv_file_load_summary

    header = "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count"
    # Made-up lines: a quoted padded latitude, a quoted fare, a bad count, and a header-only file.
    rows = [
        ("a.csv", 1, header), ("a.csv", 2, 'k1,"7.5",2012-01-08 03:30:00 UTC,-73.9," 40.7 ",-73.9,40.8,1'),
        ("a.csv", 3, "k2,8.0,2012-01-08 03:31:00 UTC,-73.9,40.7,-73.9,40.8,two"),
        ("b.csv", 1, header + "\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = load_lines(lines)
    got = good.collect()
    assert [(r["key"], r["fare_amount"], r["pickup_latitude"]) for r in got] == [("k1", 7.5, 40.7)]
    assert [r["reason"] for r in bad.collect()] == ["field not of its column type"]
    folder = tmp_path / "d"
    folder.mkdir()
    lines.write.parquet(str(folder / "trip_csv_lines.parquet"))
    summary = {r["file_name"]: (r["data_lines"], r["loaded"], r["malformed"]) for r in csv_file_load_summary(spark, str(folder)).collect()}
    assert summary == {"a.csv": (2, 1, 1), "b.csv": (0, 0, 0)}
