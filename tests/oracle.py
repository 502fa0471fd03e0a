"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("trip_records", "trip_csv_lines", "fare_requests", "fare_models", "tuning_trials", "search_trials")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (4, v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, round(float(v), 6))
    return (6, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, rel: float = 1e-6) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = [f.name for f in df.schema.fields]
    duck_cols = [d[0] for d in con.execute(sql).description]
    assert cols == duck_cols, f"columns {cols} != {duck_cols}"
    for g, w in zip(got, want):
        for a, b, name in zip(g, w, cols):
            if a[0] == 2 and b[0] == 2:
                assert math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6), (name, g, w)
            else:
                assert a == b, (name, g, w)
