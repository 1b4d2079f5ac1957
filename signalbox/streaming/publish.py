"""Queryable catalog tables kept in step with the event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalbox.streaming.common import with_trigger


def publish_table(stream: DataFrame, table: str, path: str, checkpoint: str,
                  available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream's rows to catalog table ``table`` stored at ``path``.

    The table is registered in the session catalog on first write; the
    file sink's commit log keeps each micro-batch exactly once. ``fmt`` can
    name another table format when its connector is installed.
    """
    writer = (stream.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now).toTable(table)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A catalog database whose tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
