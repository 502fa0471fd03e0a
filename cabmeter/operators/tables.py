"""Tables that the package writes and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    The read uses the written frame's schema and column order, so a table
    with no rows (a partitioned one has no partition folders) still reads as
    an empty frame of the right shape.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return read_written(df.sparkSession, path, df.schema)


def read_written(spark: SparkSession, path: str | list[str], schema) -> DataFrame:
    """Read a table this package wrote, with its known schema and column order.

    Several parts of a table, each a folder ``name=value`` beside the others,
    are read together.
    """
    reader = spark.read.schema(schema)
    if isinstance(path, str):
        return reader.parquet(path).select(*schema.fieldNames())
    return reader.option("basePath", path[0].rsplit("/", 1)[0]).parquet(*path).select(*schema.fieldNames())
