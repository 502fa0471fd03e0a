"""Approximate and exact quantiles of one numeric column.

NULL and NaN are ignored by both.  The exact quantile is found by
distributed selection rather than by gathering values: an approximate
bracket around the target rank is refined with equal-width histograms
(one aggregation pass each, a fixed number of buckets) until the bracket
holds few enough rows to finish from their distinct values.  No pass
moves more than ``max_final_rows`` rows or ``buckets`` counts to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clean(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def approx_quantile(df: DataFrame, column, p: float, rank_error: float = 0.01):
    """Return (value, n) where value has rank within rank_error*n of p*n.

    Uses Spark's mergeable quantile sketch; ``n`` counts non-NULL, non-NaN
    values exactly.  ``value`` is None when ``n`` is 0.
    """
    accuracy = max(1, math.ceil(2.0 / rank_error))  # half the allowed error, to leave room for rounding
    x = _clean(column)
    row = df.select(x.alias("x")).agg(
        F.percentile_approx("x", F.lit(p), F.lit(accuracy)).alias("q"), F.count("x").alias("n")
    ).first()
    return row["q"], int(row["n"])


def target_rank(p: float, n: int) -> int:
    """1-based rank of the exact p-quantile: the smallest value with at least p*n values at or below it."""
    r = math.ceil(Fraction(str(p)) * n)
    return min(max(r, 1), n)


def exact_quantile(
    df: DataFrame,
    column,
    p: float,
    buckets: int = 4096,
    max_final_rows: int = 50_000,
    sketch_accuracy: int = 10_000,
):
    """Return (value, n): the exact p-quantile of a column and the number of values used.

    value is the smallest observed v with count(x <= v) >= p * n; None when n == 0.
    """
    result = exact_quantiles(df, column, p, None, buckets, max_final_rows, sketch_accuracy)
    return result.get(None, (None, 0))


def exact_quantiles(
    df: DataFrame,
    column,
    p: float,
    group=None,
    buckets: int = 4096,
    max_final_rows: int = 50_000,
    sketch_accuracy: int = 10_000,
) -> dict:
    """Exact p-quantile of ``column`` within each value of ``group`` (a column or None).

    Returns {group value: (quantile, n)}.  All groups share each pass: one
    pass takes every group's count and a sketch bracket around its target
    rank; a histogram pass counts, per group, the rows below, inside (per
    bucket) and above its bracket, which both checks the bracket and narrows
    it; a final pass walks the distinct values of brackets holding at most
    ``max_final_rows`` rows.  The number of groups must be small: their
    brackets travel as literals.
    """
    g = F.lit(None).cast("string") if group is None else (F.col(group) if isinstance(group, str) else group)
    xs = df.select(g.alias("g"), _clean(column).alias("x")).where(F.col("x").isNotNull())
    delta = 2.0 / sketch_accuracy
    p_lo, p_hi = max(0.0, p - delta), min(1.0, p + delta)
    first = xs.groupBy("g").agg(
        F.count("x").alias("n"),
        F.percentile_approx("x", F.array(F.lit(p_lo), F.lit(p_hi)), F.lit(sketch_accuracy)).alias("q"),
        F.min("x").alias("mn"),
        F.max("x").alias("mx"),
    ).collect()
    state = {}
    for row in first:
        n = int(row["n"])
        state[row["g"]] = {
            "n": n, "r": target_rank(p, n), "lo": row["q"][0], "hi": row["q"][1],
            "mn": row["mn"], "mx": row["mx"], "checked": n <= max_final_rows, "value": None, "final": n <= max_final_rows,
        }
        if n <= max_final_rows:
            st = state[row["g"]]
            st["lo"], st["hi"], st["below"] = st["mn"], st["mx"], 0
    x = F.col("x")
    below_id, above_id = -1, buckets + 2

    def in_group(key):
        return F.col("g").isNull() if key is None else F.col("g") == F.lit(key)

    while True:
        active = [k for k, st in state.items() if st["value"] is None and not st["final"]]
        if not active:
            break
        bucket = None
        selector = None
        for k in active:
            st = state[k]
            lo, hi = st["lo"], st["hi"]
            if lo == hi:
                inner = F.lit(0)
            elif math.isinf(lo) or math.isinf(hi):
                inner = F.when(x == F.lit(lo), 0).when(x == F.lit(hi), 2).otherwise(1)
            else:
                inner = F.width_bucket(x, F.lit(lo), F.lit(hi), F.lit(buckets))
            one = F.when(x < F.lit(lo), F.lit(below_id)).when(x > F.lit(hi), F.lit(above_id)).otherwise(inner)
            bucket = F.when(in_group(k), one) if bucket is None else bucket.when(in_group(k), one)
            selector = in_group(k) if selector is None else selector | in_group(k)
        hist = (
            xs.where(selector)
            .groupBy("g", bucket.alias("b"))
            .agg(F.count("x").alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .orderBy("g", "b")
            .collect()
        )
        for k in active:
            st = state[k]
            rows = [h for h in hist if h["g"] == k]
            counts = {int(h["b"]): int(h["c"]) for h in rows}
            below, above = counts.get(below_id, 0), counts.get(above_id, 0)
            if not st["checked"] and not (below < st["r"] <= st["n"] - above):
                st["lo"], st["hi"], st["checked"] = st["mn"], st["mx"], True
                continue
            st["checked"] = True
            st["below"] = below
            if st["lo"] == st["hi"]:
                st["value"] = st["lo"]
                continue
            if st["n"] - below - above <= max_final_rows:
                st["final"] = True
                continue
            seen = below
            for h in rows:
                if int(h["b"]) in (below_id, above_id):
                    continue
                if seen + int(h["c"]) >= st["r"]:
                    if h["lo"] == h["hi"]:
                        st["value"] = h["lo"]
                    else:
                        st["lo"], st["hi"], st["below"] = h["lo"], h["hi"], seen
                    break
                seen += int(h["c"])

    finals = [k for k, st in state.items() if st["value"] is None and st["final"]]
    if finals:
        selector = None
        for k in finals:
            st = state[k]
            cond = in_group(k) & (x >= F.lit(st["lo"])) & (x <= F.lit(st["hi"]))
            selector = cond if selector is None else selector | cond
        rows = xs.where(selector).groupBy("g", "x").agg(F.count("x").alias("c")).orderBy("g", "x").collect()
        for k in finals:
            st = state[k]
            seen, want = 0, st["r"] - st["below"]
            for row in rows:
                if row["g"] != k:
                    continue
                seen += int(row["c"])
                if seen >= want:
                    st["value"] = row["x"]
                    break
    return {k: (st["value"], st["n"]) for k, st in state.items()}
