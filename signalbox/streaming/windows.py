"""Event-time window counts over the movement table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.operators.keyed import latest_by_key
from signalbox.sinks.tables import write_append
from signalbox.streaming.common import file_stream, read_batches, with_trigger


def late_movement_counts(movements: DataFrame, window: str = "1 hour") -> DataFrame:
    """Late movements per operator in tumbling event-time windows aligned to UTC hours."""
    late = movements.where((F.col("late_ind") == 1) & F.col("actual_timestamp").isNotNull())
    return (late.groupBy(F.window("actual_timestamp", window).alias("w"), "toc")
            .agg(F.count(F.lit(1)).alias("late_movements"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "toc",
                    "late_movements"))


def start_late_movements_hourly(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Keep hourly late-movement counts current as movements land, however late.

    No watermark is set, so no row is ever dropped for lateness; the state
    holds one count per (hour, operator), which stays small. Each batch
    writes the windows it changed (update mode) under its ``batch_id``; the
    current counts are the newest row per window (``current_late_counts``).
    """
    counts = late_movement_counts(file_stream(spark, source, max_files_per_trigger=max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_append(batch, out_path, batch_id=batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def current_late_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Newest count per (window, operator) over all batches written."""
    updates = read_batches(spark, out_path)
    return latest_by_key(updates, ["window_start", "toc"], "batch_id",
                         ["window_end", "late_movements"]).select(
        "window_start", "window_end", "toc", "late_movements")
