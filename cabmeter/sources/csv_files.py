"""Reading trip CSV files from storage.

``read_csv_lines`` numbers the lines of any files, however Spark splits them,
for loading by header name with :mod:`cabmeter.sources.csv_lines`.

``read_trip_csv`` is quicker for files that share the standard header order.
It reads them with an explicit schema: keys stay text (type inference would
turn a key with seven fractional digits into a timestamp and merge distinct
keys), fares and coordinates are doubles, and malformed lines are kept aside
in a ``_corrupt_record`` column instead of failing the job.  A file with
another column order is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.operators.tables import write_table

TRIP_CSV_SCHEMA = (
    "key string, fare_amount double, pickup_datetime string, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int"
)
CORRUPT = "_corrupt_record"


def _root(spark: SparkSession, path: str) -> tuple[str, bool]:
    """A file's or folder's path without scheme and host, and whether it is a file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return status.getPath().toUri().getPath().rstrip("/"), status.isFile()


def read_csv_lines(spark: SparkSession, path: str, staged: str) -> DataFrame:
    """Lines of a CSV file, or of all files at any depth of a folder, staged as a table at ``staged``.

    Columns: ``file_name`` (the path below the folder), ``line_no`` from 1 in
    each file, ``line_id`` (numbered from 0 over all files by name) and
    ``line``.  Spark may read a large file in many blocks at once; a block's
    number of lines and those of the blocks before it give its lines their
    places, so the numbers don't depend on how files are split.  Only line
    feeds end a line; other white space is kept.
    """
    root, single = _root(spark, path)
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    # Paths come percent-encoded; a plus sign stands for itself in them.
    found = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[A-Za-z0-9+.-]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    name = F.lit(root.rsplit("/", 1)[1]) if single else F.substring(found, F.lit(len(root) + 2), F.length(found))
    table = write_table(
        lines.select(
            name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
        ),
        staged,
    )
    blocks = table.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"))
    earlier = Window.orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name")
    starts = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).select(
        "file_name", "block", (F.col("before") - F.col("first")).alias("shift"), F.min("before").over(in_file).alias("file_start")
    )
    line_id = F.col("at") + F.col("shift")
    return table.join(starts, ["file_name", "block"]).select(
        "file_name", (line_id - F.col("file_start") + 1).alias("line_no"), line_id.alias("line_id"), "line"
    )


def read_trip_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read headered trip CSV files under ``path``.

    With ``infer_types`` the reader infers column types from the data, as a
    quick look at unknown files does; otherwise the fixed trip schema is used
    and lines that do not fit it land in ``_corrupt_record``.
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True).option(
        "ignoreTrailingWhiteSpace", True
    )
    if infer_types:
        return reader.option("inferSchema", True).csv(path)
    return (
        reader.schema(f"{TRIP_CSV_SCHEMA}, {CORRUPT} string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nanValue", "NaN")
        .option("enforceSchema", False)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def split_corrupt(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows once to ``path``, then separate well-formed rows from set-aside lines.

    Writing first reads the CSV once for both sides and makes the corrupt-line
    column queryable on its own.
    """
    df.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.parquet(path)
    good = rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = rows.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("line"))
    return good, bad
