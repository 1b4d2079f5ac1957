"""Timetable lookups kept current from gzipped timetable files as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.codes import FULL_TIMETABLE_FILE
from signalbox.operators.keyed import latest_by_key
from signalbox.plans import lookups
from signalbox.schemas import SCHEDULE_COLUMNS, TIPLOC_COLUMNS
from signalbox.sinks.tables import write_upsert
from signalbox.sources.files import read_timetable, task_row_index
from signalbox.streaming.common import read_batches, with_trigger

# Row indexes are smaller than this, so line numbers of one file stay below those of the next.
_FILE_LINES = 1 << 40


def in_file_order(lines: DataFrame) -> DataFrame:
    """Lines numbered through all files of a batch, with gaps: older files first, then by name.

    They count as lines of the full timetable, whatever the files are called. One task reads a
    compressed file; its lines are then dealt out, so that many tasks parse them.
    """
    files = lines.select("source_file", "landed_at").distinct()
    place = F.row_number().over(Window.orderBy("landed_at", "source_file")).cast("long")
    return (lines.withColumn("line_no", task_row_index())
            .join(F.broadcast(files.select("source_file", place.alias("_place"))), "source_file")
            .withColumn("line_no", F.col("_place") * _FILE_LINES + F.col("line_no"))
            .withColumn("source_file", F.lit(FULL_TIMETABLE_FILE)).drop("_place").repartition("line_no"))


class TimetableFiles:
    """The stored schedule and TIPLOC versions of every batch of files."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = in_file_order(batch).persist()
        try:
            write_upsert(lookups.schedule_versions(lines), f"{self.out}/schedule", batch_id=batch_id)
            write_upsert(lookups.tiploc(lines), f"{self.out}/tiploc", batch_id=batch_id)
        finally:
            lines.unpersist()

    def schedule(self) -> DataFrame:
        """The schedule table now: of every key the last line of the last file."""
        return latest_by_key(read_batches(self.spark, f"{self.out}/schedule"), "schedule_key", ["batch_id", "line_no"],
                             SCHEDULE_COLUMNS)

    def tiploc(self) -> DataFrame:
        """The TIPLOC lookup now."""
        return latest_by_key(read_batches(self.spark, f"{self.out}/tiploc"), "tiploc_code", "batch_id", TIPLOC_COLUMNS)


def start_timetable_files(spark: SparkSession, folder: str, job: TimetableFiles, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Read every timetable file in ``folder`` once, line by line, also those that arrive later."""
    lines = read_timetable(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
