"""Streaming jobs run over a data folder's tables until all rows are read.

Each job streams one table, processes everything available, and returns the
table its sink holds at the end.  The same ``run_*`` functions of
:mod:`cabmeter.streaming.jobs` run continuously when started without
``available_now``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.model.layout import load_model
from cabmeter.plans.cleaning import FARE_BY_WEEKDAY_HOUR_SQL, TRIP_FEATURES_SQL
from cabmeter.plans.preparation import SCALING_STATISTICS_SQL
from cabmeter.plans.ingest import TRIP_CSV_LOAD_SQL
from cabmeter.plans.modeling import DEFAULT_MODEL_ID, FARE_REQUEST_SCORING_SQL
from cabmeter.session import new_run_dir
from cabmeter.sources import read_fare_models
from cabmeter.sources.tables import table_path
from cabmeter.spec import FEATURE_COLS
from cabmeter.operators.cleaning import trip_features
from cabmeter.sources.csv_lines import TYPED_COLUMNS
from cabmeter.streaming import jobs

# Once every row has been read, each stream holds exactly its batch job's
# result, so the batch jobs' SQL states the streams' expected results.
STREAMING_TRIP_FEATURES_SQL = TRIP_FEATURES_SQL
STREAMING_FARE_BY_WEEKDAY_HOUR_SQL = FARE_BY_WEEKDAY_HOUR_SQL
STREAMING_SCALING_STATISTICS_SQL = SCALING_STATISTICS_SQL
STREAMING_REQUEST_SCORING_SQL = FARE_REQUEST_SCORING_SQL
STREAMING_CSV_FILE_LOAD_SQL = TRIP_CSV_LOAD_SQL


def _schema(*fields) -> T.StructType:
    types = {
        "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
        "string": T.StringType(), "boolean": T.BooleanType(),
    }
    return T.StructType([T.StructField(name, types[kind], True) for name, kind in fields])


# Schemas of the result tables the streams write.
RESULT_SCHEMAS = {
    "weekday_hour": _schema(
        ("weekday", "int"), ("hour", "int"), ("trips", "bigint"), ("mean_fare", "double"), ("mean_distance_km", "double")
    ),
    "scaling": _schema(("feature", "string"), ("feature_no", "int"), ("mean", "double"), ("stddev", "double")),
    "requests": _schema(("request_id", "bigint"), ("in_domain", "boolean"), ("prediction", "double")),
    "csv": _schema(
        ("file_name", "string"), ("line_no", "bigint"), ("key", "string"), ("fare_amount", "double"),
        ("pickup_datetime", "string"), ("pickup_longitude", "double"), ("pickup_latitude", "double"),
        ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("passenger_count", "int"),
        ("reason", "string"), ("line", "string"), ("outcome", "string"), ("batch", "int"),
    ),
}


def _read_or_empty(spark: SparkSession, path: str, schema, read=None) -> DataFrame:
    """A sink's table, or an empty frame of its schema when nothing was written."""
    read = read or spark.read.schema(schema).parquet
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return read(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def streaming_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of trips cleaned as they arrive, appended to a table."""
    run = new_run_dir(spark, "streaming_trip_features")
    source = table_path(data_dir, "trip_records")
    stream = jobs.read_stream(spark, source)
    jobs.run_trip_features(stream, f"{run}/features", f"{run}/checkpoint")
    schema = trip_features(spark.read.parquet(source)).schema
    return _read_or_empty(spark, f"{run}/features", schema)


def streaming_fare_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean fare and mean distance per local weekday and hour, maintained over a stream."""
    run = new_run_dir(spark, "streaming_fare_by_weekday_hour")
    stream = jobs.read_stream(spark, table_path(data_dir, "trip_records"))
    jobs.run_fare_by_weekday_hour(stream, f"{run}/result", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/result", RESULT_SCHEMAS["weekday_hour"], partial(jobs.read_published, spark))


def streaming_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-side scaling statistics kept current as trips stream in."""
    run = new_run_dir(spark, "streaming_scaling_statistics")
    stream = jobs.read_stream(spark, table_path(data_dir, "trip_records"))
    jobs.run_scaling_statistics(stream, f"{run}/result", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/result", RESULT_SCHEMAS["scaling"], partial(jobs.read_published, spark))


def streaming_request_scoring(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Requests priced as they arrive, one answer per request id."""
    run = new_run_dir(spark, "streaming_request_scoring")
    params = load_model(read_fare_models(spark, data_dir), model_id)
    stream = jobs.read_stream(spark, table_path(data_dir, "fare_requests"))
    jobs.run_request_scoring(stream, params, f"{run}/predictions", f"{run}/checkpoint")
    return _read_or_empty(spark, f"{run}/predictions", RESULT_SCHEMAS["requests"])


def streaming_csv_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines loaded as they land, typed by their own file's header."""
    run = new_run_dir(spark, "streaming_csv_file_load")
    stream = jobs.read_stream(spark, table_path(data_dir, "trip_csv_lines"))
    jobs.run_csv_load(spark, stream, f"{run}/out", f"{run}/checkpoint")
    checked = _read_or_empty(spark, f"{run}/out/checked", RESULT_SCHEMAS["csv"])
    return checked.where(F.col("outcome") == "loaded").select(*TYPED_COLUMNS)
