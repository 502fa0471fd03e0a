"""Training tables under lasting names, refreshed as trips arrive."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import published
from cabmeter.plans.common import features, raw_trips
from cabmeter.plans.modeling import train_and_evaluate
from cabmeter.model.training import FitConfig
from cabmeter.plans.preparation import prepare, read_trips
from cabmeter.plans.search import run_search


def rows_of(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshes_end_in_what_preparing_everything_gives(spark, data_root, folder):
    data, name = str(data_root / folder), f"refresh-{uuid.uuid4().hex}"
    raw = raw_trips(spark, data)
    log = published.training_data_refresh(spark, data, name).collect()
    years = raw.groupBy(F.year(F.to_utc_timestamp("ingested_at", F.current_timezone())).alias("y")).count().collect()
    assert [(r.year, r.new_rows) for r in log] == sorted((r["y"], r["count"]) for r in years) and len(log) > 1
    whole = prepare(spark, features(spark, data), f"{published._folder(spark, name)}-whole")
    tables = published.open_published(spark.newSession(), name)
    assert (tables.train_rows, tables.valid_rows, tables.sample_rows) == (whole.train_rows, whole.valid_rows, whole.sample_rows)
    assert rows_of(read_trips(spark, tables)) == rows_of(read_trips(spark, whole))
    assert rows_of(spark.read.parquet(tables.sample_path)) == rows_of(spark.read.parquet(whole.sample_path))
    stats = [dict((r.feature, (r.mean, r.stddev)) for r in spark.read.parquet(t.stats_path).collect()) for t in (tables, whole)]
    for feature, want in stats[1].items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(stats[0][feature], want))
    assert (log[-1].mean_distance_km, log[-1].stddev_distance_km) == stats[0]["distance_km"]
    before = len(published.publications(spark, name))
    assert published.training_data_refresh(spark, data, name).collect() == log
    assert len(published.publications(spark, name)) == before


def test_only_new_arrivals_are_cleaned_and_failures_change_nothing(spark, sf001, monkeypatch):
    raw, name = raw_trips(spark, sf001), f"refresh-{uuid.uuid4().hex}"
    early = raw.where("ingested_at < timestamp'2012-06-01 00:00:00Z'")
    first = published.refresh_training_tables(spark, early, name)
    cleaned = []
    clean = published.trip_features
    monkeypatch.setattr(published, "trip_features", lambda df: cleaned.append(df.count()) or clean(df))
    monkeypatch.setattr(published, "capped_sample", None)  # the next refresh fails when it comes to the sample
    with pytest.raises(TypeError):
        published.refresh_training_tables(spark, raw, name)
    assert published.open_published(spark, name).trips_path == first[-1]["tables"]["trips_path"]
    monkeypatch.undo()
    monkeypatch.setattr(published, "trip_features", lambda df: cleaned.append(df.count()) or clean(df))
    cleaned.clear()
    second = published.refresh_training_tables(spark, raw, name)
    assert second[: len(first)] == first and sum(cleaned) == raw.count() - early.count()
    # Trips that appear among those already taken in make the tables start anew.
    more = raw.unionByName(raw.orderBy("ingested_at").limit(3))
    third = published.refresh_training_tables(spark, more, name)
    assert sum(p["refresh"]["new_rows"] for p in third) == more.count()


def test_another_session_tunes_and_trains_from_the_named_tables(spark, sf001):
    name = f"named-{uuid.uuid4().hex}"
    published.publish(spark, name, prepare(spark, features(spark, sf001), f"{published._folder(spark, name)}-run"))
    other = spark.newSession()
    tables = published.open_published(other, name)
    trials = run_search(other, tables, n_trials=1).collect()
    assert trials[0].status == "ok"
    result = train_and_evaluate(other, tables, FitConfig(epochs=1, batch_size=4096), model_id=3)
    assert result.train_rows == tables.train_rows and math.isfinite(result.rmse)
    with pytest.raises(ValueError, match="no tables are published"):
        published.open_published(other, "never-" + name)


def test_no_trips_publish_nothing(spark, sf001):
    assert published.refresh_training_tables(spark, raw_trips(spark, sf001).where("false"), "none-" + uuid.uuid4().hex) == []
