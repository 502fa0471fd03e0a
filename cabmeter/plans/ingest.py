"""CSV ingestion jobs over stored lines of dropped trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import trip_features, with_trip_ids
from cabmeter.operators.splits import random_split
from cabmeter.plans.common import write_table
from cabmeter.session import new_run_dir
from cabmeter.sources import read_trip_csv_lines, read_trip_records
from cabmeter.sources.csv_files import read_csv_lines
from cabmeter.sources.csv_lines import TRIP_CSV_COLUMNS as TRIP_CSV_NAMES
from cabmeter.sources.csv_lines import (
    LOADED,
    check_lines,
    headers,
    infer_column_types,
    split_outcomes,
)
from cabmeter.spec import FEATURE_COLS

# --- expected results as SQL (DuckDB dialect) ----------------------------------

CSV_HEADER_VALIDATION_SQL = r"""
WITH first AS (SELECT DISTINCT ON (file_name) file_name, line FROM trip_csv_lines WHERE line_no = 1),
h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ','),
                        lambda x: trim(x)) AS columns,
         starts_with(line, chr(65279)) AS bom,
         ends_with(line, chr(13)) AS crlf
  FROM first
)
SELECT file_name, columns, bom, crlf,
       len(columns) = 8
       AND len(list_filter(columns, lambda x: x = 'key')) = 1
       AND len(list_filter(columns, lambda x: x = 'fare_amount')) = 1
       AND len(list_filter(columns, lambda x: x = 'pickup_datetime')) = 1
       AND len(list_filter(columns, lambda x: x = 'pickup_longitude')) = 1
       AND len(list_filter(columns, lambda x: x = 'pickup_latitude')) = 1
       AND len(list_filter(columns, lambda x: x = 'dropoff_longitude')) = 1
       AND len(list_filter(columns, lambda x: x = 'dropoff_latitude')) = 1
       AND len(list_filter(columns, lambda x: x = 'passenger_count')) = 1 AS complete
FROM h
"""

_NUMBER_RE = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?))\s*$"
_INT_RE = r"^\s*[+-]?[0-9]+\s*$"

# Every well-formed data line of every file, typed by its own header.
TRIP_CSV_LOAD_SQL = rf"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM trip_csv_lines),
h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ','),
                        lambda x: trim(x)) AS cols
  FROM l WHERE line_no = 1
),
hv AS (
  SELECT *, len(cols) AS n_cols,
    {" AND ".join(f"len(list_filter(cols, lambda x: x = '{c}')) = 1" for c in TRIP_CSV_NAMES)} AS loadable
  FROM h
),
d AS (
  SELECT l.file_name, l.line_no, string_split(regexp_replace(l.line, '\r$', ''), ',') AS fields
  FROM l WHERE l.line_no > 1 AND regexp_replace(l.line, '\r$', '') <> ''
),
raw AS (
  SELECT d.file_name, d.line_no,
    {", ".join(f"nullif(regexp_replace(trim(fields[list_position(cols, '{c}')]), '^\"(.*)\"$', '\\1'), '') AS r_{c}" for c in TRIP_CSV_NAMES)}
  FROM d JOIN hv USING (file_name)
  WHERE hv.loadable AND len(d.fields) = hv.n_cols
)
SELECT file_name, line_no, r_key AS key,
  {", ".join(
      f"TRY_CAST(r_{c} AS INTEGER) AS {c}" if c == "passenger_count"
      else (f"r_{c} AS {c}" if c == "pickup_datetime" else f"TRY_CAST(r_{c} AS DOUBLE) AS {c}")
      for c in TRIP_CSV_NAMES[1:]
  )}
FROM raw
WHERE {" AND ".join(
    f"(r_{c} IS NULL OR (regexp_full_match(r_{c}, '{_INT_RE}') AND TRY_CAST(r_{c} AS INTEGER) IS NOT NULL))"
    if c == "passenger_count" else f"(r_{c} IS NULL OR regexp_full_match(r_{c}, '{_NUMBER_RE}'))"
    for c in TRIP_CSV_NAMES if c not in ("key", "pickup_datetime")
)}
"""

CSV_FILE_LOAD_SUMMARY_SQL = rf"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM trip_csv_lines),
files AS (SELECT DISTINCT file_name FROM trip_csv_lines),
data AS (
  SELECT file_name, count(*) AS data_lines FROM l
  WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '' GROUP BY file_name
),
loaded AS (SELECT file_name, count(*) AS loaded FROM ({TRIP_CSV_LOAD_SQL}) GROUP BY file_name)
SELECT files.file_name, coalesce(data_lines, 0) AS data_lines, coalesce(loaded, 0) AS loaded,
       coalesce(data_lines, 0) - coalesce(loaded, 0) AS malformed
FROM files LEFT JOIN data USING (file_name) LEFT JOIN loaded USING (file_name)
"""

# --- jobs --------------------------------------------------------------------


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dropped file's header: column names, BOM, CR line ending and completeness."""
    return headers(read_trip_csv_lines(spark, data_dir)).select("file_name", "columns", "bom", "crlf", "complete")


def load_trip_csv(spark: SparkSession, lines: DataFrame, run_dir: str):
    """Load lines into typed trips and a quarantine, written in one pass.

    The checked lines are written once, partitioned by outcome:
    ``lines/outcome=loaded`` is the trips table and
    ``lines/outcome=quarantined`` holds the malformed lines with a reason.
    """
    return split_outcomes(write_table(check_lines(lines), f"{run_dir}/lines", partition_by="outcome"))


def training_data_from_csv_folder(spark: SparkSession, path: str, train_fraction: float = 0.95) -> DataFrame:
    """Load the CSV file or folder at ``path``, clean its trips and split them for training.

    Every file's header places its columns.  Trips keep their file and line;
    ``trip_id`` is the line's number over all files.  The split hashes the
    key, so re-sent copies of a trip share a side; a trip without a key is
    split by its file and line.  The run folder keeps the two sides as tables
    (``trips/split=train`` and ``trips/split=valid``) and the malformed lines
    with their reasons (``lines/outcome=quarantined``).
    """
    run = new_run_dir(spark, "training_data_from_csv_folder")
    lines = read_csv_lines(spark, path, f"{run}/raw_lines").withColumnRenamed("line_id", "trip_id")
    checked = write_table(check_lines(lines, keep=("trip_id",)), f"{run}/lines", partition_by="outcome")
    trips, _ = split_outcomes(checked)
    place = F.concat_ws(":", "file_name", "line_no")
    rows = random_split(trip_features(trips, extra_cols=("file_name", "line_no", "key")), train_fraction, F.coalesce("key", place))
    names = ("file_name", "line_no", "trip_id", "key", *FEATURE_COLS[1:], "split")
    return write_table(rows.select(*names), f"{run}/trips", partition_by="split")


def trip_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows of every well-formed data line; malformed lines are quarantined."""
    run = new_run_dir(spark, "trip_csv_load")
    trips, _ = load_trip_csv(spark, read_trip_csv_lines(spark, data_dir), run)
    return trips


def csv_file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: data lines, lines loaded and lines set aside as malformed."""
    lines = read_trip_csv_lines(spark, data_dir)
    checked = check_lines(lines).select("file_name", (F.col("outcome") == LOADED).alias("good"))
    # One row without an outcome per header keeps files that hold nothing else.
    others = lines.where("line_no <= 1 OR line IN ('', '\r')").select("file_name", F.lit(None).cast("boolean").alias("good"))
    return checked.unionByName(others).groupBy("file_name").agg(
        F.count("good").alias("data_lines"),
        F.count_if("good").alias("loaded"),
        F.count_if(~F.col("good")).alias("malformed"),
    )


def trip_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a type-inferring CSV read would give each header column of each file."""
    return infer_column_types(read_trip_csv_lines(spark, data_dir))


def csv_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and featurise the trips loaded from CSV drops.

    Loaded rows get a stable id from their key, then pass the same rules as
    stored trips; re-sent files load as the distinct files they are, so their
    rows appear once per file.
    """
    run = new_run_dir(spark, "csv_trip_features")
    trips, _ = load_trip_csv(spark, read_trip_csv_lines(spark, data_dir), run)
    return trip_features(with_trip_ids(trips), extra_cols=("file_name", "key"))


_TRIP_VALUES = (
    "fare_amount", "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "passenger_count",
)


def merged_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip of the stored records and the CSV drops once, with its number of copies.

    Trips are told apart by their key.  A stored record goes before CSV rows,
    a later arrival before an earlier one, and a later file and line before
    earlier ones.  The merged trips and the CSV rows without a key are written
    as tables.
    """
    run = new_run_dir(spark, "merged_trip_table")
    dropped, _ = load_trip_csv(spark, read_trip_csv_lines(spark, data_dir), run)
    write_table(dropped.where("key IS NULL"), f"{run}/without_key")
    stored = read_trip_records(spark, data_dir).select(
        "key", F.lit(1).alias("stored"), "ingested_at", "source_file", F.lit(None).cast("bigint").alias("line_no"), *_TRIP_VALUES
    )
    loaded = dropped.select(
        "key", F.lit(0).alias("stored"), F.lit(None).cast("timestamp").alias("ingested_at"),
        F.col("file_name").alias("source_file"), F.col("line_no").cast("bigint").alias("line_no"), *_TRIP_VALUES,
    )
    rows = stored.unionByName(loaded).where("key IS NOT NULL")
    merged = rows.groupBy("key").agg(
        F.max(F.struct(*[c for c in rows.columns if c != "key"])).alias("row"), F.count(F.lit(1)).alias("copies")
    )
    return write_table(
        merged.select("key", *[F.col(f"row.{c}") for c in (*_TRIP_VALUES, "source_file")], "copies"), f"{run}/merged"
    )
