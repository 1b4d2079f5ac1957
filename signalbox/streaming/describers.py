"""The signalling feed flattened as a stream into the describer table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalbox.plans.describers import train_describers
from signalbox.streaming.common import file_stream, with_trigger


def start_describer_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           fix_typos: bool = False) -> StreamingQuery:
    """Flatten landed signalling envelopes into ``out_path`` (Parquet, append).

    Stateless, so it uses Spark's file sink: its commit log and the
    checkpoint make every micro-batch land exactly once across restarts and
    retries.
    """
    feed = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (train_describers(feed, fix_typos).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now).start()
