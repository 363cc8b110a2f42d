"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ("post_records", "post_feed", "sample_lines")


def normalize(value, digits: int = 6):
    """A hashable, engine-neutral form of one value; floats rounded to ``digits``."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return sorted((normalize(tuple(r), digits) for r in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, tables_dir: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((normalize(tuple(r), digits) for r in cur.fetchall()), key=_sort_key)
    con.close()
    return cols, rows


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}"
