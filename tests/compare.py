"""Helpers to compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["films", "genres", "languages", "web_purchases", "store_purchases", "vendor_purchases", "social_posts",
          "feedback", "flow_runs", "route_closures", "stores", "climber_telemetry", "guide_telemetry", "sensor_weather", "route_weather", "seeds"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def as_bag(rows):
    return sorted(rows, key=lambda r: repr(r))
