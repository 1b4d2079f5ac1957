"""Table upkeep on Parquet: upserts, appends, buckets and retention.

An upsert table is stored as its append-only history of versions; the
current state is the newest version per key (``read_current``), so nothing
is rewritten in place and every write is an append or the overwrite of one
batch's partition. Writes tagged with a ``batch_id`` overwrite exactly that
batch's partition, so a retried or replayed batch leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.keyed import latest_by_key


def evenly(df: DataFrame) -> DataFrame:
    """The same rows in parts of like size, for a wide table that takes longer to write than to derive.

    After a join one task may hold all rows of a busy key, or of several files.
    """
    return df.hint("rebalance")


def _writer(df: DataFrame, batch_id: int | None, partition_by: Sequence[str]):
    if batch_id is not None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        partition_by = ["batch_id", *partition_by]
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    # With a batch id only that batch's partition is replaced (dynamic
    # partition overwrite); without one the whole table is replaced.
    return w.mode("overwrite").option("partitionOverwriteMode", "dynamic" if batch_id is not None else "static")


def write_upsert(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append versions to a keyed table; the last write per key wins when read.

    Without ``batch_id`` the table is rebuilt from ``df`` (a rerun replaces
    it); with one, only that batch's versions are (re)written.
    """
    _writer(df, batch_id, []).save(path)


def read_current(spark: SparkSession, path: str, key: str | Sequence[str],
                 order: str | Sequence[str]) -> DataFrame:
    """Current state of an upsert table: its newest version per key."""
    history = spark.read.parquet(path)
    cols = [c for c in history.columns if c != "batch_id"]
    return latest_by_key(history.select(*cols), key, order)


def write_append(df: DataFrame, path: str, batch_id: int | None = None,
                 partition_by: Sequence[str] = ()) -> None:
    """Append events, duplicates kept; a batch id makes the write idempotent."""
    _writer(df, batch_id, partition_by).save(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table; rerunning leaves the same rows."""
    w = df.write.format("parquet").mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Spread a keyed table over ``buckets`` files by key, registered as ``table``.

    Readers that join or group on ``key`` with the same bucket count skip
    the shuffle.
    """
    (df.write.format("parquet").mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))


def apply_retention(df: DataFrame, as_of: datetime | str, keep_seconds: int,
                    key: str | Sequence[str] | None = None, order: str | Sequence[str] = "rowtime",
                    time_col: str = "rowtime") -> DataFrame:
    """Rows still inside the retention period at ``as_of``.

    Without ``key`` (delete policy) older rows simply expire. With ``key``
    (compaction) each key also keeps its newest version when all its
    versions are older than the cutoff.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(keep_seconds))
    recent = df.where(F.col(time_col) >= cutoff)
    if key is None:
        return recent
    keys = [key] if isinstance(key, str) else list(key)
    old = df.where(~(F.col(time_col) >= cutoff) | F.col(time_col).isNull())
    has_recent = recent.select(*keys).distinct()
    newest_old = latest_by_key(old.join(has_recent, keys, "left_anti"), keys, order)
    return recent.unionByName(newest_old.select(*df.columns))
