"""Prepared tables under lasting names, and their refresh as trips arrive.

A published name stands for one preparation: its train, valid, stats and
sample tables together.  Publishing adds one small record that lists where the
tables lie; readers take the newest record, so they always find the four
tables of one preparation, in any session, and a run that fails before its
record is written changes nothing for them.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import trip_features
from cabmeter.operators.splits import TRAIN, capped_sample, random_split
from cabmeter.operators.tables import read_written, write_table
from cabmeter.plans.common import raw_trips
from cabmeter.plans.preparation import TRAINING_TABLES, Prepared
from cabmeter.session import new_run_dir, shared_dir
from cabmeter.spec import CONT_COLS, DEFAULT_TRAINING, TrainingSettings


def _folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/cabmeter-tables/{name}"


def publications(spark: SparkSession, name: str) -> list[dict]:
    """All records published under ``name``, oldest first."""
    try:
        records = spark.read.schema("entry string, version bigint").parquet(_folder(spark, name)).collect()
    except AnalysisException:
        return []
    return [json.loads(r["entry"]) for r in sorted(records, key=lambda r: r["version"])]


def publish(spark: SparkSession, name: str, prepared: Prepared, details: dict | None = None) -> None:
    """Let ``name`` stand for the tables of ``prepared`` from now on.

    If another run publishes the name's next version first, this one fails and
    the other's tables stay.
    """
    version = len(publications(spark, name)) + 1
    entry = json.dumps({"tables": asdict(prepared), **(details or {})})
    spark.createDataFrame([(entry,)], "entry string").coalesce(1).write.parquet(f"{_folder(spark, name)}/version={version}")


def open_published(spark: SparkSession, name: str = TRAINING_TABLES) -> Prepared:
    """The tables that ``name`` stands for, for tuning and training; new results go to a folder of their own."""
    found = publications(spark, name)
    if not found:
        raise ValueError(f"no tables are published under the name {name!r}")
    return replace(Prepared(**found[-1]["tables"]), run_dir=new_run_dir(spark, name))


def _moments(train: DataFrame) -> list[list[float]]:
    """Rows, mean and squared deviations from it of every continuous feature."""
    columns = [F.col(c).cast("double") for c in CONT_COLS]
    row = train.agg(F.count(F.lit(1)), *[f for x in columns for f in (F.avg(x), F.var_pop(x))]).first()
    return [[row[0], row[1 + 2 * i] or 0.0, (row[2 + 2 * i] or 0.0) * row[0]] for i in range(len(columns))]


def _merged(a: list[float], b: list[float]) -> list[float]:
    n = a[0] + b[0]
    if not n:
        return a
    gap = b[1] - a[1]
    return [n, a[1] + gap * b[0] / n, a[2] + b[2] + gap * gap * a[0] * b[0] / n]


def _arrived(raw: DataFrame) -> DataFrame:
    """Rows by UTC year of arrival, with the last arrival and a checksum of the rows' ids and arrivals."""
    utc = F.to_utc_timestamp("ingested_at", F.current_timezone())
    return raw.groupBy(F.year(utc).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("ingested_at")).alias("last"),
        F.bit_xor(F.xxhash64("trip_id", "ingested_at")).alias("checksum"),
    )


def refresh_training_tables(
    spark: SparkSession, raw: DataFrame, name: str = TRAINING_TABLES, settings: TrainingSettings = DEFAULT_TRAINING
) -> list[dict]:
    """Take newly arrived trips into the tables published under ``name``, a year of arrivals at a time.

    ``raw`` holds all trips so far.  Those that arrived after the last refresh
    are cleaned, split and added as new files; statistics and the tuning
    sample are brought up to date from their earlier versions, so no older
    trip is cleaned or read again.  If ``raw`` no longer holds the rows taken
    in before, the tables are built anew from all of it.  Returns the records
    of the refreshes that made the present tables, oldest first.
    """
    history = [p for p in publications(spark, name) if "refresh" in p]
    history = history[-history[-1]["refresh"]["number"] :] if history else []
    if history:
        last = history[-1]["refresh"]
        seen = _arrived(raw.where(F.unix_micros("ingested_at") <= last["until"])).collect()
        checksum = 0
        for r in seen:
            checksum ^= r["checksum"]
        if (sum(r["rows"] for r in seen), checksum) != (last["rows"], last["checksum"]):
            history = []
    until = history[-1]["refresh"]["until"] if history else None
    new = raw if until is None else raw.where(F.col("ingested_at") > F.timestamp_micros(F.lit(until)))
    for year in sorted(_arrived(new).collect(), key=lambda r: r["year"]):
        arrivals = new.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(year["last"])))
        if until is not None:
            arrivals = arrivals.where(F.col("ingested_at") > F.timestamp_micros(F.lit(until)))
        part = f"{_folder(spark, name)}-trips/added={uuid.uuid4().hex[:12]}"
        prepared, details = _refreshed(spark, arrivals, part, history[-1] if history else None, year.asDict(), settings)
        publish(spark, name, prepared, details)
        history.append({"tables": asdict(prepared), **details})
        until = year["last"]
    return history


def _refreshed(
    spark: SparkSession, arrivals: DataFrame, part: str, before: dict | None, year: dict, settings: TrainingSettings
) -> tuple[Prepared, dict]:
    run = new_run_dir(spark, "training_data_refresh")
    added = write_table(random_split(trip_features(arrivals), settings.train_fraction), part, partition_by="split")
    train = added.where(F.col("split") == TRAIN).drop("split")
    moments = _moments(train)
    new_train, new_all = int(moments[0][0]), added.count()
    old = Prepared(**before["tables"]) if before else None
    if before:
        moments = [_merged(a, b) for a, b in zip(before["refresh"]["moments"], moments)]
    train_rows = new_train + (old.train_rows if old else 0)
    stats = [
        (c, i + 1, mean if n else None, max(math.sqrt(squares / (n - 1)), settings.stddev_floor) if n > 1 else settings.stddev_floor)
        for i, (c, (n, mean, squares)) in enumerate(zip(CONT_COLS, moments))
    ]
    ddl = "feature string, feature_no int, mean double, stddev double"
    write_table(spark.createDataFrame(stats, ddl).coalesce(1), f"{run}/stats")
    # The sampled share only falls as rows are added, so the new sample lies in the old one and the new rows.
    sampled = read_written(spark, old.sample_path, train.schema).unionByName(train) if old else train
    sample = write_table(capped_sample(sampled, train_rows, settings.tuning_rows), f"{run}/sample")
    prepared = Prepared(
        run, [*(old.trips_path if old else []), part], added.schema.json(), f"{run}/stats", f"{run}/sample",
        train_rows, new_all - new_train + (old.valid_rows if old else 0), sample.count(),
    )
    last = before["refresh"] if before else {"number": 0, "rows": 0, "checksum": 0}
    return prepared, {"refresh": {
        "number": last["number"] + 1, "year": year["year"], "new_rows": year["rows"], "until": year["last"],
        "rows": last["rows"] + year["rows"], "checksum": last["checksum"] ^ year["checksum"], "moments": moments,
        "mean_distance_km": stats[-1][2], "stddev_distance_km": stats[-1][3],
    }}


def training_data_refresh(spark: SparkSession, data_dir: str, name: str = TRAINING_TABLES) -> DataFrame:
    """Bring the published training tables up to date with the stored trips, and list the refreshes that made them.

    Trips arrive in order of ``ingested_at``; there is one refresh for each
    UTC year of arrivals.  Without new arrivals nothing changes.
    """
    history = refresh_training_tables(spark, raw_trips(spark, data_dir), name)
    rows = [
        (r["year"], r["new_rows"], t["train_rows"], t["valid_rows"], t["sample_rows"], r["mean_distance_km"], r["stddev_distance_km"])
        for r, t in ((p["refresh"], p["tables"]) for p in history)
    ]
    return spark.createDataFrame(
        rows,
        "year int, new_rows bigint, train_rows bigint, valid_rows bigint, sample_rows bigint, "
        "mean_distance_km double, stddev_distance_km double",
    )
