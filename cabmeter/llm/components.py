"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is a grouping and a join, so neither a component nor the list of
links is ever held by one task or by the Spark driver (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import written

#: A key with more than this share of all rows is a hub, so there are at most 2,000 hubs.
HUB_SHARE = 0.001


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (smallest node reachable) for nodes that are not roots.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, rows with a null are ignored.
    """
    links = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    state = _state(links)
    while state[0]:
        links = written(_small_star(_large_star(links, state[0]), state[0]).distinct(), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def with_lowest(rows: DataFrame, groups: DataFrame, key: str, value: str, spread: str, size: int) -> DataFrame:
    """Add ``lowest``, the lowest ``value`` that ``groups`` holds for each row's ``key``.

    ``size`` is about the number of rows.  The few hubs' values are broadcast,
    and their rows are dealt over all tasks by the column ``spread`` in the join
    that serves the other keys; no task gets all rows of a hub.
    """
    lowest = groups.groupBy(key).agg(F.min(value).alias("lowest"), F.count("*").alias("n"))
    hubs = lowest.where(F.col("n") > HUB_SHARE * size).select(key, F.col("lowest").alias("of_hub"))
    seated = rows.join(F.broadcast(hubs), key, "left").withColumn(
        "seat", F.when(F.col("of_hub").isNull(), F.col(key)).otherwise(F.col(spread))
    )
    found = seated.join(lowest.select(F.col(key).alias("seat"), "lowest"), "seat", "left")
    return found.select(*rows.columns, F.coalesce("of_hub", "lowest").alias("lowest"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b"))).first())


def _large_star(links: DataFrame, size: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a"))
    larger = with_lowest(both.where("b > a"), both, "a", "b", "b", size)
    return larger.select(F.col("b").alias("a"), F.least("a", "lowest").alias("b")).distinct()


def _small_star(links: DataFrame, size: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = with_lowest(links, links, "a", "b", "b", size).where("b != lowest")
    return (
        smaller.select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        .union(links.groupBy("a").agg(F.min("b").alias("b")))
    )
