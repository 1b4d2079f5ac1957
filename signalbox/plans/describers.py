"""Signalling (train describer) messages: flattening and berth reports.

Each signalling message wraps its fields in one of seven wrapper keys. The
flattened table has nine columns; for each column the first wrapper present
in a fixed order supplies the value, even when that value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox import codes
from signalbox.functions.scalars import epoch_ms_to_timestamp, utc_hour
from signalbox.operators.messages import flatten_variants, unnest_messages
from signalbox.schemas import DESCRIBER_COLUMNS, SIGNAL_MESSAGE

_ALL = ["CA_MSG", "CB_MSG", "CC_MSG", "CT_MSG", "SF_MSG", "SG_MSG", "SH_MSG"]


def describer_spec(fix_typos: bool = False) -> dict:
    """Which wrappers feed which column, in priority order.

    As deployed, an ``SH_MSG`` takes its type, time and area from a
    misspelt ``CH_MSG`` wrapper, so they are NULL; a ``CT_MSG`` takes its
    report time from ``CA_MSG``. ``fix_typos`` reads the intended wrappers.
    """
    def m(w: str, field: str):
        return F.col(f"msg.{w}.{field}")

    def common(field: str, convert=lambda c: c):
        out = []
        for w in _ALL:
            source = "CH_MSG" if (w == "SH_MSG" and not fix_typos) else w
            out.append((f"msg.{w}", convert(m(source, field))))
        return out

    return {
        "msg_type": common("msg_type"),
        "time": common("time", epoch_ms_to_timestamp),
        "area_id": common("area_id"),
        "from_berth": [("msg.CA_MSG", m("CA_MSG", "from")), ("msg.CB_MSG", m("CB_MSG", "from"))],
        "to_berth": [("msg.CA_MSG", m("CA_MSG", "to")), ("msg.CC_MSG", m("CC_MSG", "to"))],
        "description": [(f"msg.{w}", m(w, "descr")) for w in ("CA_MSG", "CB_MSG", "CC_MSG")],
        "report_time": [("msg.CT_MSG", m("CT_MSG" if fix_typos else "CA_MSG", "report_time"))],
        "address": [(f"msg.{w}", m(w, "address")) for w in ("SF_MSG", "SG_MSG", "SH_MSG")],
        "data": [(f"msg.{w}", m(w, "data")) for w in ("SF_MSG", "SG_MSG", "SH_MSG")],
    }


def describer_messages(feed: DataFrame, fix_typos: bool = False) -> DataFrame:
    """Flattened signalling messages with their log position (partition, offset, pos, rowtime)."""
    msgs = unnest_messages(feed, SIGNAL_MESSAGE, keep=("partition", "offset", "rowtime"), with_keys=True)
    return flatten_variants(msgs, describer_spec(fix_typos),
                            defaults={"msg_type": F.lit(codes.UNKNOWN_SIGNAL_MESSAGE)},
                            keep=("partition", "offset", "pos", "rowtime"), keys="keys")


def train_describers(feed: DataFrame, fix_typos: bool = False) -> DataFrame:
    """The nine-column describer table, one row per message, unknown kinds kept."""
    return describer_messages(feed, fix_typos).select(*DESCRIBER_COLUMNS)


def berth_steps_per_area_hour(described: DataFrame) -> DataFrame:
    """Berth steps (``CA``) and distinct train descriptions per area and UTC hour."""
    steps = described.where((F.col("msg_type") == "CA") & F.col("time").isNotNull() & F.col("area_id").isNotNull())
    return (steps.groupBy("area_id", utc_hour("time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("description").alias("descriptions")))


def berth_occupancy(described: DataFrame) -> DataFrame:
    """What each berth shows after replaying all berth messages in order.

    ``CC`` puts a description into its ``to`` berth, ``CB`` empties its
    ``from`` berth and ``CA`` does both (empty first, then put). Each message
    becomes one or two berth effects and each berth keeps its last effect,
    so the replay is a keyed reduction with no per-berth sequential state.
    Needs ``describer_messages`` output (log positions for ordering).
    """
    msgs = described.where(F.col("msg_type").isin("CA", "CB", "CC") & F.col("time").isNotNull()
                           & F.col("area_id").isNotNull())
    empty_from = F.struct(F.col("from_berth").alias("berth"), F.lit(None).cast("string").alias("value"),
                          F.lit(0).alias("step"))
    put_to = F.struct(F.col("to_berth").alias("berth"), F.col("description").alias("value"),
                      F.lit(1).alias("step"))
    effects = F.when(F.col("msg_type") == "CA", F.array(empty_from, put_to)) \
        .when(F.col("msg_type") == "CB", F.array(empty_from)) \
        .otherwise(F.array(put_to))
    exploded = (msgs.select("area_id", "time", "partition", "offset", "pos", F.explode(effects).alias("e"))
                .where(F.col("e.berth").isNotNull()))
    last = (exploded.groupBy("area_id", F.col("e.berth").alias("berth"))
            .agg(F.max_by(F.struct(F.col("e.value").alias("description"), F.col("time").alias("changed_at")),
                          F.struct("time", "partition", "offset", "pos", F.col("e.step"))).alias("_last")))
    return last.select("area_id", "berth", "_last.description", "_last.changed_at")
