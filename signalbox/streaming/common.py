"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalbox.sources.logs import read_feed


def file_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over files landing in folder ``source``; the schema is taken from what has landed."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return read_feed(spark, source, streaming=True, fmt=fmt, options=options)


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    """``availableNow`` reads what has landed and stops; otherwise run on a timer."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raises if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, path: str, upto_batch: int | None = None) -> DataFrame | None:
    """Rows of a table written per batch id, optionally only batches up to ``upto_batch``."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if upto_batch is not None:
        df = df.where(df["batch_id"] <= upto_batch)
    return df


def with_event_time(feed: DataFrame, delay: str, column: str = "rowtime") -> DataFrame:
    """Use a record-time column as event time, tolerating ``delay`` of disorder.

    Stateful operators downstream keep state until the watermark (greatest
    event time seen minus ``delay``) passes it, and drop rows behind it.
    """
    return feed.withWatermark(column, delay)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let stateful streams started from now on keep their state in RocksDB, outside the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
