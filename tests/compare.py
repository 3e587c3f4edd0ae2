"""Helpers to compare a Spark result with a DuckDB statement row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("user_behavior", "marketing_events", "marketing_history", "login_events", "order_events",
          "receipt_events", "raw_log_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (equal, spark_count, duck_count, samples of differences)."""
    got = rows(spark_df.collect())
    want = rows(con.sql(sql).fetchall())
    if got == want:
        return True, len(got), len(want), []
    g, w = set(got), set(want)
    return False, len(got), len(want), [("spark", r) for r in list(g - w)[:limit]] + \
        [("duckdb", r) for r in list(w - g)[:limit]]
