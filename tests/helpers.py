"""Comparison helpers: run the DuckDB statement of a job's result over a data folder, compare rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "stop_events", "trips", "stop_times", "service_calendar", "partition_index", "manifest",
    "alert_snapshots",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> int:
    """Spark rows equal DuckDB rows as multisets (floats to 1e-6); returns the count."""
    cols, expected = duckdb_rows(sql, folder)
    columns = columns or list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    actual = spark_df.select(*columns).collect()
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
    return len(a)
