"""Helpers to compare Spark results with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("movement_feed", "signal_feed", "timetable_lines", "location_rows", "operator_rows",
                "reason_rows", "consumer_offsets", "land_cells")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    """Rows of a Spark DataFrame as a multiset of normalised tuples (instants in UTC)."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, base: str) -> tuple[list[str], Counter]:
    """Run ``sql`` in DuckDB with the input tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 3) -> str:
    only_l, only_r = left - right, right - left
    return (f"only left {sum(only_l.values())}: {list(only_l)[:limit]}\n"
            f"only right {sum(only_r.values())}: {list(only_r)[:limit]}")
