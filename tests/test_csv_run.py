"""The whole run from dropped CSV files to a saved, validated model."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

import pytest

from cabmeter.operators.cleaning import trip_features
from cabmeter.operators.cleaning import with_trip_ids
from cabmeter.plans import ingest, search


def _fraction(key):
    return int(hashlib.md5(f"42:split:{key or ''}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_from_csv_counts_sides_by_key_and_saves_the_model(spark, data_root, folder):
    data = str(data_root / folder)
    got = search.fare_model_from_csv(spark, data, trials=2, model_name=f"csv-{folder}").first()
    loaded = ingest.trip_csv_load(spark, data)
    clean = trip_features(with_trip_ids(loaded), extra_cols=("key",)).collect()
    train = [r.fare_amount for r in clean if _fraction(r.key) < 0.95]
    valid = [r.fare_amount for r in clean if _fraction(r.key) >= 0.95]
    assert (got.model_name, got.loaded_rows) == (f"csv-{folder}", loaded.count())
    assert (got.train_rows, got.valid_rows) == (len(train), len(valid))
    if valid:
        mean = sum(train) / len(train)
        assert math.isfinite(got.rmse) and 0.001 < got.lr
        assert math.isclose(got.baseline_rmse, math.sqrt(sum((x - mean) ** 2 for x in valid) / len(valid)), rel_tol=1e-9)
    prices = search.price_requests_by_name(spark, data, f"csv-{folder}")
    assert prices.where("prediction IS NOT NULL").count() > 0


def test_chronological_run_validates_on_the_latest_trips(spark, data_root):
    data = str(data_root / "sf0.01")
    got = search.fare_model_from_csv(spark, data, train_fraction=0.8, chronological_split=True, trials=1).first()
    clean = trip_features(with_trip_ids(ingest.trip_csv_load(spark, data)), extra_cols=("local_pickup",))
    times = sorted(r.local_pickup for r in clean.collect())
    threshold = times[math.ceil(0.8 * len(times)) - 1]
    assert isinstance(threshold, datetime)
    assert got.train_rows == sum(t < threshold for t in times)
    assert got.valid_rows == len(times) - got.train_rows


def test_without_training_rows_the_run_says_so(spark, tmp_path):
    spark.createDataFrame([], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/trip_csv_lines.parquet")
    with pytest.raises(ValueError, match="no training rows"):
        search.fare_model_from_csv(spark, str(tmp_path))
