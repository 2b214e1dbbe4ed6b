"""Shared helpers for the test suite: sessions, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
import posixpath
from collections import Counter

import duckdb

TABLES = ("bookings", "booking_feed", "booking_json_lines", "hotel_weather", "count_messages", "visit_results")


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``odd``...) under ``TEST_DATA_DIR``."""
    return posixpath.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
