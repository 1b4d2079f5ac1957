"""Movement, cancellation and reinstatement events, enriched as of their arrival.

The three event types share one plan: their messages are parsed once,
joined once to the activation history as of each message's arrival time
(inner: a message whose train has no activation yet is dropped) and once
to the STANOX lookup (left), and only then split by type. One shuffle of
the facts and one of the history serve all three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox import codes
from signalbox.functions.scalars import (
    composite_key, epoch_ms_to_timestamp, fill_default, late_indicator, platform_label,
    variation_label,
)
from signalbox.operators.lookup import lookup_join
from signalbox.operators.messages import route_messages
from signalbox.operators.temporal import temporal_join, temporal_left_join
from signalbox.plans.activations import header_columns
from signalbox.schemas import (
    CANCELLATION_COLUMNS, EVENT_ACTIVATION_COLUMNS, MOVEMENT_COLUMNS, REINSTATEMENT_COLUMNS, ROUTE_COLUMNS,
)

EVENT_TYPES = ("0002", "0003", "0005")

# Activation columns carried by events (service code renamed on output).
_ACTIVATION_PAYLOAD = [
    "toc", "schedule_source", "tp_origin_timestamp", "schedule_type", "creation_timestamp",
    "origin_dep_timestamp", "d1266_record_number", "train_service_code", "sched_origin_stanox",
    "train_uid", "train_call_mode", "tp_origin_stanox", "schedule_wtt_id", "train_call_type",
    "schedule_end_date", "schedule_key", "sched_origin_desc", *ROUTE_COLUMNS,
    "partition", "offset", "pos",
]


def event_messages(messages: DataFrame, types=EVENT_TYPES) -> DataFrame:
    """Messages of the event types with their train id lifted out for joining."""
    return route_messages(messages, list(types)).withColumn("train_id", F.col("msg.body.train_id"))


def attach_activation(events: DataFrame, history: DataFrame, how: str = "inner",
                      ttl_seconds: int | None = None) -> DataFrame:
    """The activation version current at each event's arrival, as struct ``ta``.

    Ties between versions of equal arrival time go to the later log
    position. With ``ttl_seconds`` a version older than that at the event's
    arrival no longer matches, as when join state expires.
    """
    join = temporal_join if how == "inner" else temporal_left_join
    return join(events, history, "train_id", "rowtime", order=["partition", "offset", "pos"],
                payload=_ACTIVATION_PAYLOAD, name="ta", ttl_seconds=ttl_seconds)


def attach_place(events: DataFrame, by_stanox: DataFrame) -> DataFrame:
    """Description and point of the event's STANOX from the final lookup (left join)."""
    with_key = events.withColumn("_loc_stanox", F.col("msg.body.loc_stanox"))
    return lookup_join(with_key, by_stanox, ("_loc_stanox", "stanox"),
                       {"place_description": "description", "place_lat_lon": "lat_lon"}).drop("_loc_stanox")


def enriched_events(messages: DataFrame, history: DataFrame, by_stanox: DataFrame) -> DataFrame:
    """All event messages joined to their activation and place; split later by type."""
    return attach_place(attach_activation(event_messages(messages), history), by_stanox)


def _activation_columns() -> list:
    cols = []
    for c in EVENT_ACTIVATION_COLUMNS:
        if c == "train_service_code_02":
            cols.append(F.col("ta.train_service_code").alias(c))
        elif c == "schedule_key":
            cols.append(fill_default(F.col("ta.schedule_key"), codes.NO_SCHEDULE).alias(c))
        else:
            cols.append(F.col(f"ta.{c}").alias(c))
    return cols


def _body(name: str):
    return F.col(f"msg.body.{name}")


def movement_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Movements (type ``0003``) with lateness labels, place and activation.

    ``keep`` names extra columns of ``enriched`` to carry, such as the
    message's log position.
    """
    b = _body
    status, minutes = b("variation_status"), b("timetable_variation")
    cols = {
        "msg_key": composite_key(b("train_id"), b("planned_event_type"), b("loc_stanox")),
        "actual_timestamp": epoch_ms_to_timestamp(b("actual_timestamp")),
        "gbtt_timestamp": epoch_ms_to_timestamp(b("gbtt_timestamp")),
        "planned_timestamp": epoch_ms_to_timestamp(b("planned_timestamp")),
        "late_ind": late_indicator(status),
        "mvt_description": F.col("place_description"),
        "mvt_lat_lon": F.col("place_lat_lon"),
        "platform": platform_label(b("platform")),
        "toc": F.col("ta.toc"),
        "variation": variation_label(status, minutes),
    }
    return _project(route_messages(enriched, "0003"), MOVEMENT_COLUMNS, cols, keep)


def cancellation_rows(enriched: DataFrame, reasons: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cancellations (type ``0002``) whose reason code is known, with reason, place and activation.

    ``keep`` names extra columns of ``enriched`` to carry.
    """
    canx = route_messages(enriched, "0002").withColumn("_reason_code", _body("canx_reason_code"))
    # Inner join to the reason lookup: reasons are NOT NULL, so a NULL reason
    # after the left lookup join means the code is unknown and the message goes.
    with_reason = lookup_join(canx, reasons, ("_reason_code", "canx_reason_code"),
                              {"_canx_reason": "canx_reason"}).where(F.col("_canx_reason").isNotNull())
    cols = {
        "dep_timestamp": epoch_ms_to_timestamp(_body("dep_timestamp")),
        "canx_timestamp": epoch_ms_to_timestamp(_body("canx_timestamp")),
        "orig_loc_timestamp": epoch_ms_to_timestamp(_body("orig_loc_timestamp")),
        "canx_reason": F.col("_canx_reason"),
        "cancellation_location": F.col("place_description"),
        "cancellation_lat_lon": F.col("place_lat_lon"),
        "toc": F.col("ta.toc"),
    }
    return _project(with_reason, CANCELLATION_COLUMNS, cols, keep)


def reinstatement_rows(enriched: DataFrame) -> DataFrame:
    """Reinstatements (type ``0005``) with place and activation; cancellations are left as they are."""
    cols = {
        "dep_timestamp": epoch_ms_to_timestamp(_body("dep_timestamp")),
        "reinstatement_timestamp": epoch_ms_to_timestamp(_body("reinstatement_timestamp")),
        "orig_loc_timestamp": epoch_ms_to_timestamp(_body("orig_loc_timestamp")),
        "cancellation_location": F.col("place_description"),
        "cancellation_lat_lon": F.col("place_lat_lon"),
        "toc": F.col("ta.toc"),
    }
    return _project(route_messages(enriched, "0005"), REINSTATEMENT_COLUMNS, cols)


def _project(df: DataFrame, columns: list[str], computed: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    header = {c: e for c, e in zip(
        ["msg_queue_timestamp", "msg_type", "original_data_source", "source_system_id"], header_columns())}
    activation = dict(zip(EVENT_ACTIVATION_COLUMNS, _activation_columns()))
    out = []
    for c in columns:
        if c in computed:
            out.append(computed[c].alias(c))
        elif c in header:
            out.append(header[c])
        elif c in activation:
            out.append(activation[c])
        else:
            out.append(_body(c).alias(c))
    return df.select(*out, *keep)
