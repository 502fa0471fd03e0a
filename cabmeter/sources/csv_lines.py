"""Loading raw trip CSV drops stored as lines (file_name, line_no, line).

Each file's line 1 is its header; the header's names place the columns, so
files with different column orders load alike.  Everything is a DataFrame
job: a line is joined to its file's header (broadcast while the number of
files is under a counted bound, otherwise a shuffle join whose skew AQE
splits), split into fields with built-in string functions and typed with
pattern checks, so malformed lines are found without Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight columns a trip CSV header must name, in the order of the output.
TRIP_CSV_COLUMNS = (
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
)
DOUBLE_COLUMNS = ("fare_amount", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
INT_COLUMNS = ("passenger_count",)

# Text accepted as a double: a decimal number with optional exponent, or NaN /
# infinity; as an int: an optionally signed run of digits.  White space left
# inside quotes is allowed around the value.
DOUBLE_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?))\s*$"
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
BOM = "﻿"

HEADER_BROADCAST_FILES = 200_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A line stored twice counts once; rows equal in file_name and line_no hold the same text."""
    return lines.select("file_name", "line_no", "line").distinct()


def _text(line_no: Column, line: Column) -> Column:
    """Line text without a trailing carriage return (and, on line 1, without a leading BOM)."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def header_names(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda x: F.trim(x))


def _occurrences(names: Column, name: str) -> Column:
    """How many times ``name`` appears in an array of names."""
    return F.size(F.filter(names, lambda x: x == F.lit(name)))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: its column names, BOM and CR flags, and completeness."""
    first = distinct_lines(lines.where(F.col("line_no") == 1))
    names = header_names(_text(F.col("line_no"), F.col("line")))
    df = first.select(
        "file_name",
        names.alias("columns"),
        F.col("line").startswith(BOM).alias("bom"),
        F.col("line").endswith("\r").alias("crlf"),
    )
    counts = {c: _occurrences(F.col("columns"), c) for c in TRIP_CSV_COLUMNS}
    has_all = reduce(lambda a, b: a & b, [counts[c] == 1 for c in TRIP_CSV_COLUMNS])
    return df.withColumns(
        {
            "loadable": has_all,
            "complete": has_all & (F.size("columns") == len(TRIP_CSV_COLUMNS)),
        }
    )


def _field(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, trimmed, one pair of surrounding quotes removed, '' as NULL."""
    raw = F.trim(F.try_element_at(fields, position))
    unquoted = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.when(unquoted != "", unquoted)


LOADED, QUARANTINED = "loaded", "quarantined"
TYPED_COLUMNS = ("file_name", "line_no") + TRIP_CSV_COLUMNS
QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line")


def check_lines(lines: DataFrame, header_rows: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Every data line once, typed where it can be, with ``outcome`` and ``reason``.

    ``outcome`` is 'loaded' or 'quarantined'; writing this one frame
    partitioned by outcome stores both the trips and the quarantine with a
    single evaluation.  ``header_rows`` is the number of files with a header,
    if already known.  ``keep`` says that no line is stored twice, and names
    further columns to carry along.
    """
    unique = distinct_lines(lines) if keep is None else lines.select("file_name", "line_no", "line", *keep)
    keep = keep or ()
    hdr = headers(lines).select(
        "file_name",
        "loadable",
        F.size("columns").alias("n_cols"),
        *[F.nullif(F.array_position("columns", F.lit(c)).cast("int"), F.lit(0)).alias(f"pos_{c}") for c in TRIP_CSV_COLUMNS],
    )
    n_headers = header_rows if header_rows is not None else hdr.count()
    if n_headers <= HEADER_BROADCAST_FILES:
        hdr = F.broadcast(hdr)
    data = unique.where(F.col("line_no") > 1).withColumn("text", _text(F.col("line_no"), F.col("line")))
    data = data.where(F.col("text") != "")
    joined = data.join(hdr, "file_name", "left")
    fields = F.split(F.col("text"), ",", -1)
    values = {c: _field(fields, F.col(f"pos_{c}")) for c in TRIP_CSV_COLUMNS}
    typed = joined.select("file_name", "line_no", "line", "loadable", "n_cols", *keep, F.size(fields).alias("n_fields"),
                          *[v.alias(f"raw_{c}") for c, v in values.items()])
    bad_type = reduce(
        lambda a, b: a | b,
        [F.col(f"raw_{c}").isNotNull() & ~F.col(f"raw_{c}").rlike(DOUBLE_PATTERN) for c in DOUBLE_COLUMNS]
        + [
            F.col(f"raw_{c}").isNotNull()
            & (~F.col(f"raw_{c}").rlike(INT_PATTERN) | F.col(f"raw_{c}").try_cast("int").isNull())
            for c in INT_COLUMNS
        ],
    )
    reason = (
        F.when(F.col("loadable").isNull(), F.lit("file has no header line"))
        .when(~F.col("loadable"), F.lit("header lacks or repeats a trip column"))
        .when(F.col("n_fields") != F.col("n_cols"), F.lit("field count differs from header"))
        .when(bad_type, F.lit("field not of its column type"))
    )
    return typed.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        F.col("raw_key").alias("key"),
        *[_typed(c) for c in TRIP_CSV_COLUMNS[1:]],
        "reason",
        "line",
        *keep,
        F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
    )


def split_outcomes(checked: DataFrame):
    """(typed rows, quarantined lines) of a checked-lines frame or table."""
    good = checked.where(F.col("outcome") == LOADED).drop("outcome", "reason", "line")
    quarantine = checked.where(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS)
    return good, quarantine


def load_lines(lines: DataFrame, header_rows: int | None = None):
    """Return (typed rows, quarantined lines) of stored CSV lines.

    Typed rows carry file_name, line_no and the eight trip columns; the
    quarantine carries file_name, line_no, reason and the line text.
    """
    return split_outcomes(check_lines(lines, header_rows))


def _typed(c: str) -> Column:
    raw = F.col(f"raw_{c}")
    if c in DOUBLE_COLUMNS:
        return raw.try_cast("double").alias(c)
    if c in INT_COLUMNS:
        return raw.try_cast("int").alias(c)
    return raw.alias(c)


# Inferred types from narrowest to widest within the numeric family.
_NUMERIC = {1: "int", 2: "bigint", 3: "double"}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer a type for every header column of every file, from all its data values.

    Like a type-inferring CSV read, each non-empty value is classified as
    int, bigint, double, timestamp, boolean or string; a column takes the
    widest numeric type seen, or string when families mix.  Aggregation is
    per (file, column) with partial counts, so a large file is split across
    tasks.
    """
    hdr = headers(lines).select("file_name", F.posexplode("columns").alias("pos", "column_name"))
    data = distinct_lines(lines).where(F.col("line_no") > 1)
    data = data.withColumn("text", _text(F.col("line_no"), F.col("line"))).where(F.col("text") != "")
    cells = data.select("file_name", F.posexplode(F.split("text", ",", -1)).alias("pos", "value"))
    v = F.regexp_replace(F.trim(F.col("value")), r'^"(.*)"$', "$1")
    cls = (
        F.when(v == "", F.lit(0))
        .when(v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull(), F.lit(1))
        .when(v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull(), F.lit(2))
        .when(v.rlike(DOUBLE_PATTERN), F.lit(3))
        .when(v.try_cast("timestamp").isNotNull(), F.lit(4))
        .when(F.lower(v).isin("true", "false"), F.lit(5))
        .otherwise(F.lit(6))
    )
    per_cell = cells.withColumn("cls", cls)
    agg = per_cell.groupBy("file_name", "pos").agg(
        F.max(F.when(F.col("cls").between(1, 3), F.col("cls"))).alias("numeric"),
        F.count(F.when(F.col("cls") == 4, 1)).alias("timestamps"),
        F.count(F.when(F.col("cls") == 5, 1)).alias("booleans"),
        F.count(F.when(F.col("cls") == 6, 1)).alias("strings"),
        F.count(F.when(F.col("cls") > 0, 1)).alias("values"),
    )
    families = (
        F.when(F.col("numeric").isNotNull(), 1).otherwise(0)
        + F.when(F.col("timestamps") > 0, 1).otherwise(0)
        + F.when(F.col("booleans") > 0, 1).otherwise(0)
    )
    numeric_name = F.element_at(F.create_map(*[x for k, n in _NUMERIC.items() for x in (F.lit(k), F.lit(n))]), F.col("numeric"))
    inferred = (
        F.when((F.col("strings") > 0) | (families > 1), F.lit("string"))
        .when(F.col("numeric").isNotNull(), numeric_name)
        .when(F.col("timestamps") > 0, F.lit("timestamp"))
        .when(F.col("booleans") > 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    typed = agg.select("file_name", "pos", inferred.alias("inferred_type"), F.col("values").cast("bigint").alias("values"))
    return hdr.join(typed, ["file_name", "pos"], "left").select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        "column_name",
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.coalesce("values", F.lit(0)).cast("bigint").alias("values"),
    )
