"""Merging deliveries, request drift, and pricing with a newly trained model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.plans import common, ingest, modeling, preparation, search
from cabmeter.spec import CAT_COLS, CONT_COLS


def _order(value):
    """NULL before everything, NaN after everything, text by its UTF-8 bytes."""
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value.encode() if isinstance(value, str) else value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_trips_match_a_plain_merge(spark, data_root, folder):
    data = str(data_root / folder)
    values = list(ingest._TRIP_VALUES)
    best, copies = {}, {}
    stored = [(r.key, (1, r.ingested_at, r.source_file, None), r) for r in common.raw_trips(spark, data).collect()]
    dropped = [(r.key, (0, None, r.file_name, r.line_no), r) for r in ingest.trip_csv_load(spark, data).collect()]
    for key, rank, row in stored + dropped:
        if key is not None:
            copies[key] = copies.get(key, 0) + 1
            order = [_order(x) for x in (*rank, *(row[c] for c in values))]
            if key not in best or order > best[key][0]:
                best[key] = (order, repr([row[c] for c in values] + [rank[2]]))
    got = {r.key: r for r in ingest.merged_trip_table(spark, data).collect()}
    assert {k: r.copies for k, r in got.items()} == copies
    assert {k: repr([r[c] for c in values] + [r.source_file]) for k, r in got.items()} == {k: b for k, (_, b) in best.items()}


def test_drift_is_the_largest_gap_of_the_distributions(spark, sf001):
    train = preparation.split_trips(spark, sf001).where("split = 'train'").toPandas()
    priced = modeling.distinct_requests(spark, sf001)
    requests = priced.where(modeling.request_domain(priced)).toPandas()
    got = {r.feature: r for r in modeling.request_drift_report(spark, sf001).collect()}
    assert set(got) == {*CAT_COLS, *CONT_COLS}
    for name, row in got.items():
        a, b = np.sort(train[name].astype(float)), np.sort(requests[name].astype(float))
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (row.train_rows, row.requests) == (len(a), len(b))
        assert math.isclose(row.drift, gap, abs_tol=1e-9)
        assert math.isclose(row.train_mean, a.mean(), rel_tol=1e-9) and math.isclose(row.request_mean, b.mean(), rel_tol=1e-9)


def test_a_model_trained_on_an_earlier_preparation_prices_by_name(spark, data_root):
    data = str(data_root / "sf0.001")
    run = search.new_run_dir(spark, "earlier")
    preparation.prepare(spark, common.features(spark, data), run)
    first = search.price_requests_with_new_model(spark, data, model_name="trial_model", prepared=run, n_trials=1, epochs=1).collect()
    assert all(r.prediction is not None and math.isfinite(r.prediction) for r in first if r.in_domain)
    again = search.price_requests_by_name(spark, data, "trial_model").collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    search.price_requests_with_new_model(spark, data, model_name="trial_model", prepared=run, n_trials=1, epochs=2).collect()
    newer = search.price_requests_by_name(spark, data, "trial_model").agg(F.sum("prediction")).first()[0]
    assert newer != sum(r.prediction or 0 for r in first)
