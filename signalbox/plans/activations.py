"""Train activations: the versioned table that binds a live train id to a schedule.

An activation message (type ``0001``) names a train id and the timetable
entry it runs. Each activation becomes one version of the activation table,
enriched with the schedule version, places and operator current when the
message arrived. Events later look activations up as of their own arrival
time, so the whole history is kept; the current state is an explicit
reduction of it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox import codes
from signalbox.functions.scalars import (
    composite_key, epoch_ms_to_timestamp, fill_default, parse_date, swap_schedule_type,
)
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.lookup import lookup_join, role_join
from signalbox.operators.messages import route_messages, unnest_messages
from signalbox.operators.temporal import temporal_join, temporal_left_join
from signalbox.sinks.tables import apply_retention
from signalbox.schemas import ACTIVATION_COLUMNS, MESSAGE_ORDER, MOVEMENT_MESSAGE, SCHEDULE_COLUMNS

POSITION = ["partition", "offset", "pos"]


def feed_messages(feed: DataFrame) -> DataFrame:
    """Movement-feed envelopes split into parsed messages with their log position."""
    return unnest_messages(feed, MOVEMENT_MESSAGE, keep=("partition", "offset", "rowtime"))


def header_columns() -> list:
    h = F.col("msg.header")
    return [epoch_ms_to_timestamp(h["msg_queue_timestamp"]).alias("msg_queue_timestamp"),
            h["msg_type"].alias("msg_type"), h["original_data_source"].alias("original_data_source"),
            h["source_system_id"].alias("source_system_id")]


def activation_messages(messages: DataFrame, fix_typos: bool = False) -> DataFrame:
    """Typed activation messages (type ``0001``) with their position in the log.

    ``train_id`` falls back to ``No ID``. ``schedule_key`` joins train uid,
    start date and the schedule type with ``O`` and ``P`` swapped. The output
    ``schedule_type`` is taken from ``schedule_source`` (swapped) unless
    ``fix_typos`` asks for the schedule type itself. ``body_train_id`` keeps
    the id as sent (NULL when absent).
    """
    b = F.col("msg.body")
    type_source = b["schedule_type"] if fix_typos else b["schedule_source"]
    return route_messages(messages, "0001").select(
        fill_default(b["train_id"], codes.NO_TRAIN_ID).alias("train_id"),
        composite_key(b["train_uid"], b["schedule_start_date"], swap_schedule_type(b["schedule_type"]))
        .alias("schedule_key"),
        *header_columns(),
        b["schedule_source"].alias("schedule_source"),
        parse_date(b["tp_origin_timestamp"]).alias("tp_origin_timestamp"),
        swap_schedule_type(type_source).alias("schedule_type"),
        epoch_ms_to_timestamp(b["creation_timestamp"]).alias("creation_timestamp"),
        epoch_ms_to_timestamp(b["origin_dep_timestamp"]).alias("origin_dep_timestamp"),
        b["toc_id"].alias("toc_id"),
        b["d1266_record_number"].alias("d1266_record_number"),
        b["train_service_code"].alias("train_service_code"),
        b["sched_origin_stanox"].alias("sched_origin_stanox"),
        b["train_uid"].alias("train_uid"),
        b["train_call_mode"].alias("train_call_mode"),
        parse_date(b["schedule_start_date"]).alias("schedule_start_date"),
        b["tp_origin_stanox"].alias("tp_origin_stanox"),
        b["schedule_wtt_id"].alias("schedule_wtt_id"),
        b["train_call_type"].alias("train_call_type"),
        parse_date(b["schedule_end_date"]).alias("schedule_end_date"),
        *MESSAGE_ORDER,
        b["train_id"].alias("body_train_id"),
    )


def activation_schedule_match(activations: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the schedule version valid at each activation's arrival, as struct ``sch``."""
    payload = [c for c in SCHEDULE_COLUMNS if c != "schedule_key"] + ["line_no"]
    join = temporal_join if how == "inner" else temporal_left_join
    return join(activations, versions, "schedule_key", ("rowtime", "version_time"),
                order=["line_no"], payload=payload, name="sch")


def activation_history(activations: DataFrame, versions: DataFrame, located: DataFrame,
                       by_stanox: DataFrame, tocs: DataFrame) -> DataFrame:
    """The activation table's full history: one version per activation with a schedule.

    Joins, in order: the schedule version current at arrival (inner, as of
    ``rowtime``), then regular left joins to the final lookups for the
    origin STANOX, the route's two TIPLOCs and the operator. Keeps
    ``rowtime`` and the message position so later readers can order
    versions.
    """
    matched = activation_schedule_match(activations, versions)
    route = matched.select("*", *[F.col(f"sch.{c}").alias(c) for c in SCHEDULE_COLUMNS if c != "schedule_key"]) \
        .drop("sch").withColumnRenamed("num_stops", "schedule_num_stops")
    out = lookup_join(route, by_stanox, ("sched_origin_stanox", "stanox"),
                      {"sched_origin_desc": "description", "lat_lon": "lat_lon"})
    out = role_join(out, located, "tiploc", {
        "origin": ("origin_tiploc_code", {"origin_description": "description", "origin_lat_lon": "lat_lon"}),
        "destination": ("destination_tiploc_code",
                        {"destination_description": "description", "destination_lat_lon": "lat_lon"}),
    })
    out = lookup_join(out, tocs, "toc_id", {"toc": "company_name"}, defaults={"toc": codes.UNKNOWN_TOC})
    return out.select(*ACTIVATION_COLUMNS, *MESSAGE_ORDER)


def train_activations(history: DataFrame) -> DataFrame:
    """The activation rows as written: every version, with its arrival time."""
    return history.select(*ACTIVATION_COLUMNS, "rowtime")


def current_activations(history: DataFrame) -> DataFrame:
    """The activation table now: the latest version per train id by log position."""
    return latest_by_key(history, "train_id", MESSAGE_ORDER).select(*ACTIVATION_COLUMNS)


def activations_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """The activation table as it stood at instant ``as_of``."""
    before = history.where(F.col("rowtime") <= F.lit(as_of).cast("timestamp"))
    return latest_by_key(before, "train_id", MESSAGE_ORDER).select(*ACTIVATION_COLUMNS)


def activation_retention(history: DataFrame, as_of: datetime | str, keep_days: int) -> DataFrame:
    """Expire versions older than ``keep_days`` before ``as_of``, as a compacted log does.

    Keeps every version at or after the cutoff, plus the newest version of
    each train id that has none after it.
    """
    return apply_retention(history, as_of, keep_days * 86_400, key="train_id", order=MESSAGE_ORDER) \
        .select(*ACTIVATION_COLUMNS, "rowtime")


def refresh_activations(current_at: DataFrame, changed_tocs: DataFrame, at: datetime | str) -> DataFrame:
    """New activation versions for trains whose operator's name changed.

    ``current_at`` is the activation table as of ``at``; ``changed_tocs``
    holds the changed operator rows (``toc_id``, ``company_name``). Trains
    whose operator id is not among them give nothing; earlier versions and
    events already written are left as they are.
    """
    renamed = changed_tocs.select(F.col("toc_id").alias("_toc_id"), F.col("company_name").alias("_new_toc"))
    return (current_at.join(renamed, F.col("toc_id") == F.col("_toc_id"), "inner")
            .withColumn("toc", F.col("_new_toc"))
            .withColumn("rowtime", F.lit(at).cast("timestamp"))
            .select(*ACTIVATION_COLUMNS, "rowtime"))


def refresh_places(current_at: DataFrame, changed: DataFrame, at: datetime | str) -> DataFrame:
    """New activation versions for trains that start or end at a place whose description changed.

    ``changed`` holds the changed location rows (``tiploc``, ``description``). Both ends take
    their new description where their place is among them and keep the old one otherwise; a
    train gives one row even when both changed. The description of the place where the train
    was activated stays as it was then.
    """
    out = role_join(current_at.withColumns({f"_old_{end}": F.col(f"{end}_description") for end in ("origin", "destination")}),
                    changed.withColumn("_known", F.lit(True)), "tiploc", {
        end: (f"{end}_tiploc_code", {f"{end}_description": "description", f"_new_{end}": "_known"})
        for end in ("origin", "destination")})
    out = out.where(F.col("_new_origin") | F.col("_new_destination"))
    for end in ("origin", "destination"):
        out = out.withColumn(f"{end}_description", F.when(F.col(f"_new_{end}"), F.col(f"{end}_description"))
                             .otherwise(F.col(f"_old_{end}")))
    return out.withColumn("rowtime", F.lit(at).cast("timestamp")).select(*ACTIVATION_COLUMNS, "rowtime")
