"""Alerts for trains that fell silent, kept right while reports land in any order.

A movement report announces how long the train will run until the next one. When that time
passes without a sign of life, the train is overdue. Each micro-batch stores its signs of
life and works out anew what follows each report, for the trains it heard of only. A message
that comes late thereby withdraws an alert, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.functions.scalars import epoch_ms_to_timestamp, whole_number
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.messages import route_messages
from signalbox.operators.temporal import next_in_key
from signalbox.plans.activations import feed_messages
from signalbox.schemas import MESSAGE_ORDER
from signalbox.sinks.tables import write_append
from signalbox.streaming.common import file_stream, read_batches, with_trigger

REPORT = ["is_report", "loc_stanox", "next_report_stanox", "run_minutes"]


def signs_of_life(messages: DataFrame) -> DataFrame:
    """Train, time and log position of every movement report and cancellation, and what a report announces."""
    b, moved = F.col("msg.body"), F.col("msg.header.msg_type") == "0003"
    when = F.when(moved, b["actual_timestamp"]).otherwise(b["canx_timestamp"])
    return (route_messages(messages, ["0002", "0003"])
            .select(b["train_id"].alias("train_id"), epoch_ms_to_timestamp(when).alias("seen_at"), *MESSAGE_ORDER,
                    moved.alias("is_report"), *[F.when(moved, b[c]).alias(c) for c in ("loc_stanox", "next_report_stanox")],
                    F.when(moved, whole_number(b["next_report_run_time"])).alias("run_minutes"))
            .where((F.col("train_id") != "") & F.col("seen_at").isNotNull()))


def silences(signs: DataFrame) -> DataFrame:
    """Every report that announces a next one, with the time by which it is due and the next sign of life.

    Of a train's reports at one time the latest message counts, and before any cancellation.
    """
    moments = latest_by_key(signs, ["train_id", "seen_at"], ["is_report", *MESSAGE_ORDER], REPORT)
    due = F.timestamp_micros(F.unix_micros("seen_at") + F.col("run_minutes").cast("long") * F.lit(60_000_000))
    return (next_in_key(moments, "train_id", "seen_at", name="following").where(F.col("is_report") & (F.col("run_minutes") > 0))
            .select("train_id", F.col("seen_at").alias("last_report_at"), "loc_stanox", "next_report_stanox",
                    due.alias("expected_at"), F.col("following.seen_at").alias("resumed_at")))


class OverdueTrains:
    """Stored signs of life and silences of the stream, and its per-batch step."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_append(batch.agg(F.max("rowtime").alias("clock")), f"{self.out}/clock", batch_id)
        write_append(signs_of_life(feed_messages(batch)), f"{self.out}/signs", batch_id)
        signs = read_batches(self.spark, f"{self.out}/signs", batch_id)
        if signs is None:
            return
        heard = signs.where(F.col("batch_id") == batch_id).select("train_id").distinct()
        write_append(silences(signs.drop("batch_id").join(heard, "train_id", "left_semi")), f"{self.out}/silences", batch_id)

    def alerts(self) -> DataFrame | None:
        """Reports after which nothing was heard in time, as known now; None before the first report."""
        written = read_batches(self.spark, f"{self.out}/silences")
        if written is None:
            return None
        clock = read_batches(self.spark, f"{self.out}/clock").agg(F.max("clock")).first()[0]
        now = latest_by_key(written, ["train_id", "last_report_at"], "batch_id")
        silent = F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("expected_at"))
        return now.where(silent & (F.col("expected_at") < F.lit(clock))).select(
            "train_id", "last_report_at", "loc_stanox", "next_report_stanox", "expected_at", "resumed_at")


def start_overdue_trains(spark: SparkSession, source: str, job: OverdueTrains, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run ``job`` over feed records landing in ``source``."""
    feed = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger).select("partition", "offset", "rowtime", "text")
    writer = feed.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
