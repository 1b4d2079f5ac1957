"""How trains run between reports: time lost per section, delays foreseen at departure, and places of berths."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.scalars import epoch_ms_to_timestamp, utc_day
from signalbox.operators.messages import route_messages
from signalbox.operators.temporal import next_in_key

_MINUTE = 60_000_000


def timed_reports(messages: DataFrame) -> DataFrame:
    """Movement reports with a train id and readable times, as typed columns."""
    b = F.col("msg.body")
    return route_messages(messages, "0003").select(
        b["train_id"].alias("train_id"), epoch_ms_to_timestamp(b["actual_timestamp"]).alias("actual"),
        epoch_ms_to_timestamp(b["planned_timestamp"]).alias("planned"), b["event_type"].alias("event_type"),
        b["loc_stanox"].alias("loc_stanox"), b["train_terminated"].alias("train_terminated"), b["toc_id"].alias("toc_id")) \
        .where(F.col("train_id").isNotNull() & F.col("actual").isNotNull() & F.col("planned").isNotNull())


def section_running_times(messages: DataFrame) -> DataFrame:
    """Runs, mean minutes and mean minutes lost between neighbouring reports, per section and direction.

    A train's reports are taken in order of actual time, planned time, event type and place;
    repeated reports count once. Neighbours are found by train and hour, so that a train with
    a large share of all reports is spread over many tasks.
    """
    order = ["planned", "event_type", "loc_stanox"]
    reports = (timed_reports(messages).where((F.col("train_id") != "") & (F.col("loc_stanox") != ""))
               .select("train_id", "actual", *order).distinct())
    pairs = next_in_key(reports, "train_id", "actual", order, carry=["planned", "loc_stanox"]) \
        .where(F.col("next.loc_stanox") != F.col("loc_stanox"))
    taken = F.unix_micros("next.actual") - F.unix_micros("actual")
    due = F.unix_micros("next.planned") - F.unix_micros("planned")
    return pairs.groupBy(F.col("loc_stanox").alias("from_stanox"), F.col("next.loc_stanox").alias("to_stanox")).agg(
        F.count("*").alias("runs"), F.avg(taken / _MINUTE).alias("mean_minutes"),
        F.avg((taken - due) / _MINUTE).alias("mean_lost_minutes"))


def journeys(messages: DataFrame) -> DataFrame:
    """Trains whose first departure and final arrival were both reported, with the delays of the two."""
    reports = timed_reports(messages)
    delay = (F.unix_micros("actual") - F.unix_micros("planned")) / _MINUTE
    order = F.struct("actual", "planned", "loc_stanox", "toc_id")
    seen = F.struct("actual", delay.alias("delay"), "loc_stanox", "toc_id")
    ends = reports.groupBy("train_id").agg(
        F.min_by(seen, F.when(F.col("event_type") == "DEPARTURE", order)).alias("left"),
        F.max_by(seen, F.when(F.col("train_terminated") == "true", order)).alias("ended"))
    return ends.where(F.col("left").isNotNull() & F.col("ended").isNotNull()).select(
        "train_id", F.col("left.actual").alias("departed_at"), F.col("left.delay").alias("departure_delay"),
        F.col("left.loc_stanox").alias("origin"), F.col("left.toc_id").alias("toc_id"),
        F.col("ended.actual").alias("arrived_at"), F.col("ended.delay").alias("actual_delay"))


def forecast_arrival_delay(known: DataFrame, since: datetime, weight: int = 50) -> DataFrame:
    """How late journeys that leave from ``since`` on will arrive, as foreseen when they depart.

    A regression of the arrival delay on the departure delay is fitted to the journeys that
    had arrived before ``since``. The mean of what it misses at a place of departure is added,
    drawn towards zero as if ``weight`` journeys had met the forecast. Where nothing can be
    learned, a train is expected to arrive as late as it left.
    """
    since = F.lit(since).cast("timestamp")
    past = known.where(F.col("arrived_at") < since)
    slope, level, mean = past.agg(F.regr_slope("actual_delay", "departure_delay"),
                                  F.regr_intercept("actual_delay", "departure_delay"), F.avg("actual_delay")).first()
    if slope is None:
        slope, level = (1.0, 0.0) if mean is None else (0.0, mean)
    line = F.col("departure_delay") * slope + level
    missed = past.groupBy("origin").agg((F.sum(F.col("actual_delay") - line) / (F.count("*") + weight)).alias("missed"))
    return (known.where(F.col("departed_at") >= since).join(missed, "origin", "left")
            .select("train_id", "departed_at", "departure_delay", "actual_delay",
                    (line + F.coalesce("missed", F.lit(0.0))).alias("predicted_delay")))


def berth_locations(describers: DataFrame, messages: DataFrame, within_seconds: int = 60) -> DataFrame:
    """The reporting location that each signalling berth most likely belongs to.

    A train's description steps into a berth at about the time that the train reports at a
    place. Both feeds are joined on description and a slot of time, of which a step looks at
    three. Every train counts once a day for a berth and place, and the place with most
    trains wins (then the first by code).
    """
    slot = lambda t: F.floor(F.unix_micros(t) / (within_seconds * 1_000_000))
    steps = (describers.where(F.col("msg_type").isin("CA", "CC") & F.col("time").isNotNull() & (F.col("area_id") != "")
                              & (F.col("to_berth") != "") & (F.col("description") != ""))
             .select("area_id", F.col("to_berth").alias("berth"), "description", "time").distinct()
             .withColumn("slot", F.explode(F.array(*[slot("time") + d for d in (-1, 0, 1)]))))
    b = F.col("msg.body")
    reports = (route_messages(messages, "0003")
               .select(b["train_id"].alias("train_id"), epoch_ms_to_timestamp(b["actual_timestamp"]).alias("actual"),
                       b["loc_stanox"].alias("loc_stanox"))
               .where((F.col("train_id") != "") & F.col("actual").isNotNull() & ~F.col("loc_stanox").isin("", "00000")).distinct()
               .withColumns({"slot": slot("actual"), "description": F.substring("train_id", 3, 4)}))
    apart = F.abs(F.unix_micros("time") - F.unix_micros("actual"))
    seen = (steps.join(reports, ["description", "slot"]).where(apart <= within_seconds * 1_000_000)
            .select("area_id", "berth", "loc_stanox", "train_id", utc_day("actual").alias("day")).distinct()
            .groupBy("area_id", "berth", "loc_stanox").agg(F.count("*").alias("sightings")))
    best = F.min_by(F.struct("loc_stanox", "sightings"), F.struct(-F.col("sightings"), "loc_stanox"))
    return (seen.groupBy("area_id", "berth").agg(best.alias("best"), F.sum("sightings").alias("all"))
            .select("area_id", "berth", "best.*", (F.col("best.sightings") / F.col("all")).alias("share")))
