"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in shards of bounded size in vertical layout, one array per
dimension.  Scores grow dimension block by block; what the remaining
dimensions can still add is bounded by the product of the remaining norms
(Cauchy-Schwarz), and candidates that cannot reach the k-th best any more are
compacted away before the next block is read.  Each block of queries meets
each shard once, and the best of all shards are merged by a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import vectors, written

#: Dimensions added at once.
BLOCK = 16
#: Vectors in one shard of candidates, and queries in one block, on average.
SHARD_ROWS, QUERY_ROWS = 16_384, 1_024


def best_matches(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int):
    """Return ``(query row, candidate row, score)`` arrays of each query's ``k`` best candidates.

    Matrices hold whole numbers; a candidate whose id is the query's takes no
    part.  Equal scores go to the smaller id.
    """
    width = queries.shape[1]
    exact = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * width < 2.0**53
    kind = np.float64 if exact else np.int64
    columns = np.ascontiguousarray(candidates.T).astype(kind)
    queries = queries.astype(kind)
    cuts = [*range(0, width, BLOCK), width]
    mass = lambda m: np.sqrt(np.cumsum(np.square(m[:, ::-1].astype(float)), axis=1))[:, ::-1]
    query_mass, candidate_mass = mass(queries), mass(candidates)
    first = queries[:, : cuts[1]] @ columns[: cuts[1]]
    found = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        score = first[q, alive]
        for a, b in zip(cuts[1:], cuts[2:]):
            rest = query_mass[q, a] * candidate_mass[alive, a] * (1 + 1e-12) + 1
            if len(alive) > k:
                least = np.partition(score - rest, len(alive) - k)[len(alive) - k]
                fits = score + rest >= least
                alive, score = alive[fits], score[fits]
            score = score + query[a:b] @ columns[a:b, alive]
        order = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(order), q), alive[order], score[order].astype(np.int64)))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3


def top_matches(embeddings: DataFrame, is_query, k: int = 5, scale: float = 256.0) -> DataFrame:
    """Return the ``k`` highest inner products of every query row with all other rows.

    Components become ``floor(scale * x)``.  ``is_query`` is a condition on
    ``vec_id``.  Columns: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``; ties go to the smaller ``vec_id``.  Rows whose id or vector is
    null, empty, or holds a null or non-finite component take no part.  Rows
    that repeat an id count once, with the smallest of their vectors.
    Vectors shorter than the longest end in zeros.  Scores must fit a long.
    Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    )
    rows = written(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        "search-vectors",
    )
    count, asked, width = rows.agg(F.count("*"), F.count_if(is_query), F.max(F.size("embedding"))).first()
    width = width or 1
    shards, blocks = -(-count // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    parts = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    )
    candidates = parts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False))
    queries = parts.where(is_query).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        values = np.floor(scale * vectors(table["embedding"], width))
        ids = table["vec_id"].to_numpy()
        query, match, score = best_matches(values[asks], values[~asks], ids[~asks], ids[asks], k)
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][match], "score": score})

    found = candidates.unionByName(queries).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
