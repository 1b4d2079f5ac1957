"""Movements kept matched to activations and schedules while both feeds and timetables land.

One stream reads timetable lines and feed records. Each micro-batch stores its schedule
versions, then its activations, matched to the schedule version valid at their own arrival,
then its movements. Movements are matched to the latest activation at or before them, if
that is not older than the state's lifetime.

Records may come in any order. An activation that comes late re-matches the stored movements
it governs, and only those. Stored rows are filed by UTC day: a batch reads the days it
touches and the lifetime before them, so expired activations are never read again. Each batch
writes under its own id and reads nothing later, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.functions.scalars import utc_day
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.messages import route_messages
from signalbox.operators.temporal import temporal_join
from signalbox.plans.activations import POSITION, activation_messages, activation_schedule_match, feed_messages
from signalbox.plans.lookups import schedule_versions
from signalbox.sinks.tables import write_append
from signalbox.streaming.common import file_stream, read_batches, with_trigger

DAY_SECONDS = 86_400
FEED_COLUMNS = ["partition", "offset", "rowtime", "text"]
LINE_COLUMNS = ["source_file", "line_no", "landed_at", "val"]


def _day(column: str):
    return F.unix_date(utc_day(column))


class TimetableRefresh:
    """Stored tables of the stream and its per-batch step."""

    def __init__(self, spark: SparkSession, out_dir: str, ttl_seconds: int = DAY_SECONDS):
        self.spark, self.out, self.ttl_seconds = spark, out_dir.rstrip("/"), ttl_seconds

    def _stored(self, name: str, batch_id: int) -> DataFrame | None:
        return read_batches(self.spark, f"{self.out}/{name}", batch_id)

    def _write(self, rows: DataFrame, name: str, batch_id: int, by_day: bool = True) -> None:
        if by_day:
            rows = rows.withColumn("day", _day("rowtime"))
        write_append(rows, f"{self.out}/{name}", batch_id, ["day"] if by_day else [])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(schedule_versions(batch.where("text is null and val is not null").select(*LINE_COLUMNS)),
                    "schedule_versions", batch_id, by_day=False)
        messages = feed_messages(batch.where("text is not null").select(*FEED_COLUMNS)).persist()
        try:
            self._store_activations(messages, batch_id)
            moves = route_messages(messages, "0003").where("msg.body.train_id is not null")
            self._write(moves.groupBy(*POSITION, "rowtime", F.col("msg.body.train_id").alias("train_id"))
                        .agg(F.count("*").alias("copies")), "movements", batch_id)
        finally:
            messages.unpersist()
        self._match(batch_id)

    def _store_activations(self, messages: DataFrame, batch_id: int) -> None:
        versions = self._stored("schedule_versions", batch_id)
        if versions is None:
            return
        new = activation_messages(messages)
        # Only the schedules that this batch activates go through the version window.
        versions = (versions.join(new.select("schedule_key").distinct(), "schedule_key", "left_semi")
                    .drop("batch_id").dropDuplicates(["version_time", "line_no"]))
        self._write(activation_schedule_match(new, versions).select(
            "train_id", "schedule_key", *POSITION, "rowtime", F.col("sch.version_time").alias("schedule_version_time")),
            "activations", batch_id)

    def _match(self, batch_id: int) -> None:
        activations, moves = self._stored("activations", batch_id), self._stored("movements", batch_id)
        if activations is None or moves is None:
            return
        lifetime = -(-self.ttl_seconds // DAY_SECONDS)  # in whole days
        new = activations.where(F.col("batch_id") == batch_id)
        days = [r[0] for r in new.select("day").distinct().collect()]
        governed = new.groupBy("train_id").agg(F.min("rowtime").alias("_from"), F.max("rowtime").alias("_to"))
        touched = moves.where((F.col("batch_id") < batch_id) & F.col("day").isin(
            sorted({day + later for day in days for later in range(lifetime + 1)})))
        until = F.timestamp_micros(F.unix_micros("_to") + F.lit(self.ttl_seconds * 1_000_000))
        again = touched.join(governed, "train_id").where(F.col("rowtime").between(F.col("_from"), until)).drop("_from", "_to")
        due = moves.where(F.col("batch_id") == batch_id).unionByName(again).withColumnRenamed("batch_id", "arrived")
        days = [r[0] for r in due.select("day").distinct().collect()]
        alive = activations.where(F.col("day").isin(
            sorted({day - earlier for day in days for earlier in range(lifetime + 1)})))
        matched = temporal_join(due, alive, "train_id", "rowtime", order=POSITION,
                                payload=["schedule_key", "schedule_version_time"], name="ta", ttl_seconds=self.ttl_seconds)
        self._write(matched.select(*POSITION, "arrived", "copies", "rowtime", "train_id",
                                   F.col("ta.version_time").alias("activation_rowtime"), "ta.schedule_key",
                                   "ta.schedule_version_time"), "matches", batch_id, by_day=False)

    def matches(self) -> DataFrame | None:
        """Every matched movement with its activation and schedule version as they stand now; None before the first."""
        written = read_batches(self.spark, f"{self.out}/matches")
        if written is None:
            return None
        return (latest_by_key(written, [*POSITION, "arrived"], "batch_id")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
                .select("partition", "offset", F.col("pos").cast("int").alias("pos"), "rowtime", "train_id",
                        "activation_rowtime", "schedule_key", "schedule_version_time"))


def start_timetable_refresh(spark: SparkSession, feed: str, timetable: str, job: TimetableRefresh, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run ``job`` over records landing in ``feed`` and lines landing in ``timetable``, with one checkpoint.

    A timetable must land before the records that arrive after it.
    """
    records = file_stream(spark, feed, max_files_per_trigger=max_files_per_trigger).select(*FEED_COLUMNS)
    lines = file_stream(spark, timetable, max_files_per_trigger=max_files_per_trigger).select(*LINE_COLUMNS)
    both = records.unionByName(lines, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
