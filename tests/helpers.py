"""Small comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows):
    """Rows as an order-insensitive multiset of tuples."""
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(data_dir: str, sql: str, tables=("taxi_trips", "taxi_zones", "taxi_zones_next", "lake_files", "csv_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()
