"""Exact and approximate quantiles against a brute-force definition."""

from __future__ import annotations

import math
import random

import pytest

from cabmeter.operators.quantiles import approx_quantile, exact_quantile, target_rank


def brute(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    return xs[target_rank(p, len(xs)) - 1]


def test_nan_and_null_are_ignored(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (float("nan"),), (float("nan"),), (None,)], "x double")
    assert exact_quantile(df, "x", 0.99) == (2.0, 2)


def test_ties_and_fraction(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "x long")
    assert exact_quantile(df, "x", 0.6)[0] == 3


def test_empty(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantile(df, "x", 0.5) == (None, 0)
    assert approx_quantile(df, "x", 0.5) == (None, 0)


@pytest.mark.parametrize("p", [0.01, 0.5, 0.95, 0.99, 1.0])
def test_refinement_path_matches_brute_force(spark, p):
    rng = random.Random(5)
    # Heavy ties, a long tail and infinities force several refinement passes.
    values = [rng.choice([0.0, 0.0, 1.5]) for _ in range(3000)]
    values += [rng.lognormvariate(0, 3) for _ in range(6000)] + [float("inf"), -float("inf"), None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    got, n = exact_quantile(df, "x", p, buckets=16, max_final_rows=50, sketch_accuracy=100)
    assert n == sum(1 for v in values if v is not None and not math.isnan(v))
    assert got == brute(values, p)


def test_approx_rank_error(spark):
    rng = random.Random(9)
    values = [rng.expovariate(1.0) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    q, n = approx_quantile(df, "x", 0.99, 0.01)
    xs = sorted(values)
    lo_rank = sum(1 for v in xs if v < q) + 1
    hi_rank = sum(1 for v in xs if v <= q)
    want = math.ceil(0.99 * n)
    assert min(abs(r - want) for r in (lo_rank, hi_rank)) <= 0.01 * n or lo_rank <= want <= hi_rank


def test_groups_share_passes_and_match_brute_force(spark):
    from cabmeter.operators.quantiles import exact_quantiles

    rng = random.Random(11)
    rows = [("a", rng.gauss(0, 1)) for _ in range(4000)] + [("b", rng.expovariate(2.0)) for _ in range(3000)]
    rows += [("c", 7.0) for _ in range(500)] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = exact_quantiles(df, "x", 0.9, "g", buckets=8, max_final_rows=40, sketch_accuracy=50)
    for key in ("a", "b", "c"):
        values = [v for k, v in rows if k == key]
        assert got[key][0] == brute(values, 0.9)
