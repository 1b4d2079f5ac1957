"""One stream over the movement feed writing the three event tables together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalbox.plans import activations as act
from signalbox.plans import events
from signalbox.sinks.tables import write_append
from signalbox.streaming.common import file_stream, with_trigger


def event_fan_out(history: Callable[[], DataFrame], by_stanox: DataFrame, reasons: DataFrame,
                  out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-batch step: parse once, join once, write three tables for ``batch_id``.

    ``history`` returns the activation history as it stands when the batch
    runs. The enriched batch is persisted so the three writes share one
    parse; each write replaces only the batch's own partition.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        enriched = events.enriched_events(act.feed_messages(batch), history(), by_stanox).persist()
        try:
            write_append(events.movement_rows(enriched), f"{out_dir}/train_movements", batch_id=batch_id)
            write_append(events.cancellation_rows(enriched, reasons), f"{out_dir}/train_cancellations",
                         batch_id=batch_id)
            write_append(events.reinstatement_rows(enriched), f"{out_dir}/train_reinstatements",
                         batch_id=batch_id)
        finally:
            enriched.unpersist()
    return step


def start_event_fan_out(spark: SparkSession, source: str, step: Callable[[DataFrame, int], None],
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Run the fan-out step over envelopes landing in ``source`` with one checkpoint."""
    feed = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
