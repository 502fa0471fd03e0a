"""Row numbers for tables without a key, from partition sizes and their running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.tables import write_table

# Spark numbers the rows of partition p from p * 2^33 on.
_POSITION_BITS = 33


def number_rows(df: DataFrame, path: str, column: str, order: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return it with ``column``, its rows numbered from 0 without gaps.

    With ``order`` the numbers follow these columns and depend on nothing else
    when they tell all rows apart; otherwise they follow the order in which
    the rows were written.  Either way every read gives the same numbers: only
    partition sizes are summed, and no task sees all rows.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = write_table(df.withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", _POSITION_BITS)
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_at").bitwiseAND((1 << _POSITION_BITS) - 1)
    return staged.withColumn("_part", part).join(starts, "_part").select(*df.columns, number.alias(column))
