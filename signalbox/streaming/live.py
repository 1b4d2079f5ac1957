"""Activations and the three event tables as one restartable stream.

Each micro-batch of the movement feed is parsed once, its messages are stored
by type, and from there it:

1. writes its activation versions (enriched as of their arrival) to the
   activation history, partition ``batch_id``;
2. adds its event messages to the *pending* facts carried from the previous
   batch;
3. releases the pending facts whose arrival time is at or before the event
   watermark (the greatest arrival time seen, minus ``delay_seconds``) and
   joins them to the whole history written so far, as of their arrival time;
4. writes the released movements, cancellations and reinstatements, the
   facts still held and the progress record, all under partition
   ``batch_id``.

Holding a fact until the watermark passes it means an activation that
arrives late (behind a later-stamped record) is still in the history when
the fact is joined, so the tables equal the batch tables as long as no
record arrives more than ``delay_seconds`` out of order. ``flush`` releases
what is still held, for a finished input or before a pause; batches that
follow do not release those facts again. Every write of batch ``k``
replaces partition ``k`` and reads only partitions below ``k`` of the
state, so replaying a batch reproduces it exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.inputs import stored_by_type
from signalbox.plans import activations as act
from signalbox.plans import events
from signalbox.sinks.tables import evenly, write_append, write_upsert
from signalbox.streaming.common import file_stream, read_batches, with_trigger

EVENT_TABLES = ("train_movements", "train_cancellations", "train_reinstatements")
# A flush after batch k is written as batch FLUSH_BATCH + k + 1.
FLUSH_BATCH = 1 << 40


@dataclass
class LiveLookups:
    """Tables the stream reads as they stand: schedule versions and final lookups."""
    schedule_versions: DataFrame
    locations: DataFrame
    by_stanox: DataFrame
    toc_codes: DataFrame
    reasons: DataFrame


class LiveEnrichment:
    """State folders and the per-batch step of the live enrichment stream.

    ``lookups`` is a function that reads the lookup tables; it is called for each batch, so
    a timetable that lands while the stream runs counts from the next batch on. Fixed
    ``LiveLookups`` may be given where the tables do not change.
    """

    def __init__(self, spark: SparkSession, out_dir: str, lookups: LiveLookups | Callable[[], LiveLookups],
                 delay_seconds: int = 6 * 3600, fix_typos: bool = False):
        self.spark, self.out = spark, out_dir.rstrip("/")
        self.read_lookups = lookups if callable(lookups) else lambda: lookups
        self.delay_seconds, self.fix_typos = delay_seconds, fix_typos

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    # state ---------------------------------------------------------------------
    def _last_progress(self, batch_id: int):
        """The progress row of the latest batch before ``batch_id`` (every batch writes one)."""
        progress = read_batches(self.spark, self.path("_progress"), batch_id - 1)
        if progress is None:
            return None
        return progress.where(F.col("batch_id") < FLUSH_BATCH).orderBy(F.col("batch_id").desc()).first()

    def _held(self, last, final: bool) -> DataFrame | None:
        """Facts that batch ``last`` held back, unless a flush has released them since."""
        if last is None or last["held_back"] == 0:
            return None
        flush = FLUSH_BATCH + last["batch_id"] + 1
        if not final and not self.progress().where(F.col("batch_id") == flush).isEmpty():
            return None
        pending = read_batches(self.spark, self.path("_pending"))
        return pending.where(F.col("batch_id") == last["batch_id"]).drop("batch_id")

    # step ------------------------------------------------------------------------
    def process(self, feed_batch: DataFrame, batch_id: int, final: bool = False) -> None:
        lk = self.read_lookups()
        # A batch may have landed in few files; its envelopes are spread so that all tasks parse.
        messages = stored_by_type(self.spark, act.feed_messages(feed_batch.repartition("partition", "offset")),
                                  self.path("_messages"))
        activations = act.activation_history(
            act.activation_messages(messages, self.fix_typos), lk.schedule_versions,
            lk.locations, lk.by_stanox, lk.toc_codes)
        write_upsert(activations, self.path("train_activations"), batch_id=batch_id)

        new_events = events.event_messages(messages)
        last = self._last_progress(batch_id)
        held = self._held(last, final)
        pending = new_events if held is None else held.unionByName(new_events)

        seen = None if last is None else last["max_rowtime"]
        batch_max, late = new_events.agg(F.max("rowtime"), F.count_if(F.col("rowtime") < F.lit(seen))).first()
        max_rowtime = max([t for t in (seen, batch_max) if t is not None], default=None)
        if final or max_rowtime is None:
            ready_cond = F.lit(True) if final else F.lit(False)
        else:
            ready_cond = F.col("rowtime") <= (F.lit(max_rowtime) - F.expr(f"INTERVAL {self.delay_seconds} SECONDS"))
        ready = pending.where(ready_cond)
        still_held = pending.where(~ready_cond)
        write_append(still_held, self.path("_pending"), batch_id=batch_id)

        stored = read_batches(self.spark, self.path("train_activations"), batch_id)
        # Before the first activation lands the history is empty: this batch's (empty) versions.
        history = activations if stored is None else stored.drop("batch_id")
        # Only versions of trains that this batch releases go through the version window.
        history = history.join(ready.select("train_id").distinct(), "train_id", "left_semi")
        # Each table reads and matches the messages of its own type only.
        enriched = events.enriched_events(ready, history, lk.by_stanox)
        write_append(evenly(events.movement_rows(enriched)), self.path("train_movements"), batch_id=batch_id)
        write_append(events.cancellation_rows(enriched, lk.reasons), self.path("train_cancellations"),
                     batch_id=batch_id)
        write_append(events.reinstatement_rows(enriched), self.path("train_reinstatements"),
                     batch_id=batch_id)

        progress = self.spark.createDataFrame(
            [(max_rowtime, still_held.count(), late)],
            "max_rowtime timestamp, held_back long, arrived_late long")
        write_append(progress, self.path("_progress"), batch_id=batch_id)

    def flush(self) -> None:
        """Release every fact still held, once the input is finished or before a pause.

        A flush that fails must be repeated before the stream goes on; repeating one
        replaces what it wrote.
        """
        empty = self.spark.createDataFrame([], "partition int, offset long, rowtime timestamp, text string")
        last = self._last_progress(FLUSH_BATCH)
        self.process(empty, FLUSH_BATCH + (0 if last is None else last["batch_id"] + 1), final=True)

    def table(self, name: str) -> DataFrame | None:
        """A finished table (without the batch column); None while it has received no rows."""
        written = read_batches(self.spark, self.path(name))
        return None if written is None else written.drop("batch_id")

    def progress(self) -> DataFrame:
        """Per batch: greatest arrival time seen, facts held back and facts that arrived late."""
        return read_batches(self.spark, self.path("_progress"))


def start_live_enrichment(spark: SparkSession, source: str, job: LiveEnrichment, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Run ``job`` over envelopes landing in ``source``, one checkpoint for all tables."""
    feed = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    feed = feed.select("partition", "offset", "rowtime", "text")
    writer = feed.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
