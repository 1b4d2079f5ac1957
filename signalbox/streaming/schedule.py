"""The schedule table kept current from the timetable read as an unbounded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalbox.plans.lookups import schedule, schedule_versions
from signalbox.sinks.tables import write_upsert
from signalbox.streaming.common import file_stream, read_batches, with_trigger


def start_schedule_stream(spark: SparkSession, source: str, history_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's schedule versions to the versioned schedule table.

    ``source`` is a folder of landed timetable lines
    (``source_file, line_no, landed_at, val``). Each batch overwrites only
    its own ``batch_id`` partition, so a replayed batch adds no version; the
    current table is read with ``current_schedule``.
    """
    lines = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(schedule_upsert_step(history_path)) \
        .option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def schedule_upsert_step(history_path: str):
    """The per-batch step: write the batch's schedule versions under its batch id."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_upsert(schedule_versions(batch), history_path, batch_id=batch_id)
    return upsert


def current_schedule(spark: SparkSession, history_path: str) -> DataFrame:
    """The schedule table now: the newest version per key over all batches."""
    history = read_batches(spark, history_path)
    return schedule(history.drop("batch_id").dropDuplicates(["version_time", "line_no"]))
