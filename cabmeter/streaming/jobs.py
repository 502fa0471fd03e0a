"""Streaming jobs over folders of Parquet files that grow as data arrives.

Each ``run_*`` function starts one query, processes what is available
(``availableNow``) or runs until stopped, and returns the finished query.
Sinks and checkpoints are folders the caller names; re-running with the same
checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import with_derivations
from cabmeter.operators.pricing import price_requests
from cabmeter.operators.cleaning import trip_features
from cabmeter.operators.splits import TRAIN, random_split
from cabmeter.sources.csv_lines import check_lines
from cabmeter.spec import CONT_COLS, DEFAULT_RULES

# Folders over which a batch deals the CSV lines that wait for their file's header.
PARKING_FOLDERS = 64


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream, with the schema taken from what is there.

    A folder streams every file that lands in it.  A table stored as a single
    file streams its folder restricted to that file's name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_single_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB: every id ever seen need not fit in executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def publish(result: DataFrame, table: str, batch_id: int) -> None:
    """Add a small result as the newest version of ``table``; earlier versions stay readable.

    The rows are shuffled into one file only once they are computed, so a task
    handles one partition of a stream's state, not all of them.
    """
    result.repartition(1).write.parquet(f"{table}/batch={batch_id}/saved_at={time.time_ns()}")


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest version that :func:`publish` has completed.

    Versions are found by their folders' names and only the newest is opened,
    so a table with a long history reads as fast as a new one.
    """
    for batch in _newest_first(spark, table, "batch="):
        for version in _newest_first(spark, f"{table}/{batch}", "saved_at="):
            if _newest_first(spark, f"{table}/{batch}/{version}", "part-"):
                return spark.read.parquet(f"{table}/{batch}/{version}")
    raise FileNotFoundError(f"{table} holds no published version")


def _newest_first(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names in ``folder`` that start with ``prefix``, the highest number after it first."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
    return sorted((n for n in names if n.startswith(prefix)), key=lambda n: (len(n), n), reverse=True)


def _start(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_trip_features(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append cleaned feature rows of arriving trips to a Parquet table.

    The rules judge each row alone, so the job is stateless; the file sink's
    log makes every input row contribute at most once across restarts.
    """
    writer = (
        trip_features(stream, DEFAULT_RULES)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _start(writer, available_now)


def run_fare_by_weekday_hour(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep count, mean fare and mean distance per (weekday, hour) current.

    The aggregation state (at most 168 groups) lives in the checkpoint; late
    rows are counted whenever they arrive.  Each batch publishes the full result
    as a new version, so readers (:func:`read_published`) always find a table.
    """
    agg = (
        trip_features(stream, DEFAULT_RULES)
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
    )

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: publish(batch, table, batch_id))
    return _start(writer, available_now)


def run_scaling_statistics(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, floor: float = 1e-5):
    """Keep training-side mean and sample stddev of the continuous features current.

    Each row is cleaned and assigned its side by its trip id alone.  Spark's
    streaming aggregation merges (count, mean, M2) states, so the result does
    not depend on batch boundaries beyond rounding.
    """
    train = random_split(trip_features(stream, DEFAULT_RULES)).where(F.col("split") == TRAIN)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CONT_COLS:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd")]
    agg = train.agg(*aggs)

    def publish_statistics(batch: DataFrame, batch_id: int) -> None:
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(i + 1).alias("feature_no"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.when(F.col("_n") < 2, F.lit(floor)).otherwise(F.greatest(F.col(f"{c}__sd"), F.lit(floor))).alias("stddev"),
                )
                for i, c in enumerate(CONT_COLS)
            ]
        )
        publish(batch.select(F.inline(rows)), table, batch_id)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_statistics)
    return _start(writer, available_now)


def run_request_scoring(stream: DataFrame, params: dict, sink: str, checkpoint: str, available_now: bool = True):
    """Price each request id once, even when a retried copy arrives in a later batch.

    Seen request ids are kept in the streaming deduplication state, spread
    over the state store's partitions by id.
    """
    unique = stream.dropDuplicates(["request_id"])
    priced = price_requests(with_derivations(unique), params)
    writer = (
        priced.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    with _state_on_disk(stream.sparkSession):
        return _start(writer, available_now)


def run_csv_load(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Load CSV lines as they land, typing each by its own file's header.

    Lines of a file may arrive over several batches and before its header.
    A line stored twice is dropped by the stream's deduplication state on
    (file_name, line_no), so each line is handled once.  Per batch:

    * its header lines are added to the header table (one row per file);
    * its data lines whose file's header has not arrived are parked, once;
    * its other data lines, and those parked earlier for the headers that this
      batch brought, are typed and added to the checked-lines table with outcome
      'loaded' or 'quarantined' and a reason for the latter.

    Parked lines lie in folders by a hash of their file's name, and only the
    folders of newly arrived headers are read: lines whose header never comes
    cost later batches nothing.  A batch writes only its own ``batch=<id>``
    folders, replacing them, so a replay leaves the same tables.
    """
    stored = "file_name string, line_no bigint, line string"
    folder_of = F.pmod(F.hash("file_name"), F.lit(PARKING_FOLDERS))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line").persist(StorageLevel.DISK_ONLY)
        lines.where("line_no = 1").write.mode("overwrite").parquet(f"{out_dir}/headers/batch={batch_id}")
        headers = spark.read.schema(f"{stored}, batch int").parquet(f"{out_dir}/headers").where(F.col("batch") <= batch_id)
        data, known = lines.where("line_no > 1"), headers.select("file_name")
        orphans = data.join(known, "file_name", "left_anti").select(*lines.columns, folder_of.alias("folder"))
        orphans.write.mode("overwrite").partitionBy("folder").parquet(f"{out_dir}/parked/batch={batch_id}")
        ready = data.join(known, "file_name", "left_semi").select(*lines.columns)
        arrived = headers.where(F.col("batch") == batch_id)
        folders = [r.folder for r in arrived.select(folder_of.alias("folder")).distinct().collect()]
        if folders and batch_id > 0:
            parked = spark.read.schema(f"{stored}, batch int, folder int").parquet(f"{out_dir}/parked")
            parked = parked.where((F.col("batch") < batch_id) & F.col("folder").isin(folders))
            ready = ready.unionByName(parked.join(arrived.select("file_name"), "file_name", "left_semi").select(*lines.columns))
        checked = check_lines(ready.unionByName(headers.drop("batch")))
        checked.write.mode("overwrite").parquet(f"{out_dir}/checked/batch={batch_id}")
        lines.unpersist()

    unique = stream.dropDuplicates(["file_name", "line_no"])
    writer = unique.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    with _state_on_disk(spark):
        return _start(writer, available_now)
