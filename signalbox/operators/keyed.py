"""Keyed reductions: first, latest and collected rows per key.

All three are hash aggregations with a map-side partial step, so a key that
holds a large share of the rows is reduced inside each input task before the
shuffle, and only one partial row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key, as an upsert table keeps it.

    Rows tied on ``order`` must be exact copies, as repeated log records are.
    """
    keys, order = _as_list(key), _as_list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*columns)
    ordering = F.struct(*order)
    return (df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns]))


def first_by_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key; all its columns come from one row."""
    keys, order = _as_list(key), _as_list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns]))


def collect_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                   order: str | Sequence[str], name: str = "items") -> DataFrame:
    """An array of ``columns`` structs per key, sorted by ``order``.

    Meant for small natural groups (for example the places sharing a
    location code); the array of one key is built in one task.
    """
    keys, order = _as_list(key), _as_list(order)
    entries = F.sort_array(F.collect_list(F.struct(
        F.struct(*order).alias("_o"), F.struct(*columns).alias("_v"))))
    return (df.groupBy(*keys).agg(entries.alias("_items"))
            .select(*keys, F.transform("_items", lambda e: e["_v"]).alias(name)))
