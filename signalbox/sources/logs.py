"""Logs of JSON envelopes: reading, offset bounds and bounded scans.

A log is a table of records ``(partition, offset, rowtime, text)``; a
``(partition, offset)`` pair names one record. The same functions fit
records landed as files and records read from a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENVELOPE_COLUMNS = ["partition", "offset", "rowtime", "text"]


def read_feed(spark: SparkSession, source: str, streaming: bool = False, fmt: str = "parquet",
              schema: StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read a log of envelopes landed under ``source``.

    Batch reads take what exists now; a streaming read also picks up files
    that land later. A broker source (``fmt="kafka"``) is mapped to the same
    columns by ``envelopes_from_broker``.
    """
    options = options or {}
    if streaming:
        reader = spark.readStream.format(fmt).options(**options)
        if fmt != "kafka":
            reader = reader.schema(schema or spark.read.format(fmt).options(**options).load(source).schema)
        df = reader.load(source) if fmt != "kafka" else reader.load()
    else:
        reader = spark.read.format(fmt).options(**options)
        df = reader.load(source) if fmt != "kafka" else reader.load()
    return envelopes_from_broker(df) if fmt == "kafka" else df


def envelopes_from_broker(records: DataFrame) -> DataFrame:
    """Map broker records (``partition, offset, timestamp, value``) to envelopes."""
    return records.select("partition", "offset", F.col("timestamp").alias("rowtime"),
                          F.col("value").cast("string").alias("text"))


def end_offsets(log: DataFrame) -> DataFrame:
    """How far a log reaches: one row per partition with its greatest offset plus one."""
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def offset_ranges(log: DataFrame) -> DataFrame:
    """Smallest offset, and greatest offset plus one, per partition, in one pass over the log."""
    return log.groupBy("partition").agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))


def scan_to_offsets(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Rows from the start of each partition up to (excluding) its end offset.

    Partitions without an end give nothing. ``ends`` has one row per
    partition, so it is broadcast.
    """
    bounds = F.broadcast(ends.select(F.col("partition").alias("_p"), F.col("end_offset").alias("_end")))
    return (log.join(bounds, (F.col("partition") == F.col("_p")) & (F.col("offset") < F.col("_end")), "inner")
            .drop("_p", "_end"))


def scan_snapshot(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """What exists under ``source`` when the query starts; the read then stops."""
    return spark.read.format(fmt).load(source)
