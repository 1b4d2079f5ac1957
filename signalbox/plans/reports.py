"""Reports over the event tables: punctuality, lateness, journeys, positions.

All are grouped aggregations with map-side partial aggregation, so a busy
operator, location or train is pre-reduced in every task before the
shuffle; none collects a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox import codes
from signalbox.functions.scalars import utc_day, whole_number
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.messages import route_messages
from signalbox.plans.events import attach_activation


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def movement_board(movements: DataFrame) -> DataFrame:
    """Which trains moved, when, where, at which platform, how late and for which operator."""
    return movements.select("actual_timestamp", "event_type", "mvt_description", "platform",
                            "variation_status", "toc")


def punctuality_by_operator_day(movements: DataFrame) -> DataFrame:
    """Late, not-late and unknown movements per operator and UTC day, and the late share."""
    late, not_late = _count_if(F.col("late_ind") == 1), _count_if(F.col("late_ind") == 0)
    agg = (movements.groupBy("toc", utc_day("actual_timestamp").alias("day"))
           .agg(F.count(F.lit(1)).alias("movements"), late.alias("late"), not_late.alias("not_late"),
                _count_if(F.col("late_ind").isNull()).alias("unknown")))
    share = F.when((F.col("late") + F.col("not_late")) > 0,
                   F.col("late") / (F.col("late") + F.col("not_late")))
    return agg.withColumn("late_share", share.cast("double"))


def _late_minutes() -> F.Column:
    return F.when(F.col("variation_status") == "LATE", whole_number("timetable_variation"))


def lateness_by_location(movements: DataFrame) -> DataFrame:
    """Movements, late movements and mean lateness per location code."""
    return (movements.groupBy("loc_stanox")
            .agg(F.first("mvt_description", ignorenulls=True).alias("mvt_description"),
                 F.count(F.lit(1)).alias("movements"),
                 _count_if(F.col("late_ind") == 1).alias("late"),
                 F.avg(_late_minutes()).cast("double").alias("mean_late_minutes")))


def train_journeys(movements: DataFrame) -> DataFrame:
    """Each activated train's run: count, first and last times, termination, worst lateness."""
    return (movements.groupBy("train_id", "schedule_key")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.min("actual_timestamp").alias("first_actual"),
                 F.max("actual_timestamp").alias("last_actual"),
                 F.coalesce(F.max(F.col("train_terminated") == "true"), F.lit(False)).alias("terminated"),
                 F.max(_late_minutes()).cast("int").alias("max_late_minutes")))


POSITION_COLUMNS = ["actual_timestamp", "event_type", "loc_stanox", "mvt_description", "platform",
                    "variation", "toc"]


def train_positions(movements: DataFrame) -> DataFrame:
    """Latest reported position per train: greatest actual time, ties to the later message.

    ``movements`` must carry the message position (rowtime, partition,
    offset, pos).
    """
    known = movements.where(F.col("actual_timestamp").isNotNull())
    return latest_by_key(known, "train_id",
                         ["actual_timestamp", "rowtime", "partition", "offset", "pos"],
                         POSITION_COLUMNS).select("train_id", *POSITION_COLUMNS)


def approx_distinct_trains_per_day(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trains moving per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (movements.where(F.col("actual_timestamp").isNotNull())
            .groupBy(utc_day("actual_timestamp").alias("day"))
            .agg(F.approx_count_distinct("train_id", rsd).cast("double").alias("trains_estimate")))


def delay_quantiles_by_operator(movements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact late-row count and approximate median and 90th-percentile lateness per operator.

    ``percentile_approx`` keeps a mergeable sketch per group, so the rank
    error is at most ``1/accuracy`` of the group and no group is sorted whole.
    """
    late = movements.select("toc", _late_minutes().alias("m")).where(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return (late.groupBy("toc").agg(F.count(F.lit(1)).alias("late_rows"), q.alias("_q"))
            .select("toc", "late_rows", F.col("_q")[0].cast("double").alias("median_minutes"),
                    F.col("_q")[1].cast("double").alias("p90_minutes")))


def cancellations_by_reason(cancellations: DataFrame) -> DataFrame:
    """Cancellations and distinct trains per reason code."""
    return (cancellations.groupBy("canx_reason_code")
            .agg(F.first("canx_reason", ignorenulls=True).alias("canx_reason"),
                 F.count(F.lit(1)).alias("cancellations"),
                 F.count_distinct("train_id").alias("trains")))


def reinstated_cancellations(cancellations: DataFrame, reinstatements: DataFrame,
                             bucket_seconds: int = 3600) -> DataFrame:
    """Each cancellation paired with the first reinstatement of its train at or after it.

    Both sides run through one window per train and time bucket. Where a bucket has no later
    reinstatement, the first one of the train's next buckets counts. A busy train is thus
    spread over many tasks, and its rows are never compared pair by pair.
    """
    at, again = F.col("at"), F.col("reinstatement_timestamp")
    rows = cancellations.select("train_id", "canx_timestamp", "canx_reason_code", F.col("canx_timestamp").alias("at")) \
        .unionByName(reinstatements.select("train_id", again, again.alias("at")), allowMissingColumns=True) \
        .where(F.col("train_id").isNotNull() & at.isNotNull()) \
        .withColumn("bucket", F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000)))
    from_latest = Window.partitionBy("train_id", "bucket").orderBy(F.desc("at"))
    later_buckets = Window.partitionBy("train_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = (rows.groupBy("train_id", "bucket").agg(F.min(again).alias("first"))
             .select("train_id", "bucket", F.min("first").over(later_buckets).alias("later")))
    # The default frame of an ordered window takes in rows of equal time.
    found = rows.withColumn("in_bucket", F.min(again).over(from_latest)).where(F.col("canx_timestamp").isNotNull())
    return (found.join(later, ["train_id", "bucket"])
            .select("train_id", "canx_timestamp", "canx_reason_code",
                    F.coalesce("in_bucket", "later").alias("reinstatement_timestamp"))
            .where(again.isNotNull()))


def message_routes(messages: DataFrame) -> DataFrame:
    """Messages per type and the table each type feeds (NULL: none)."""
    pairs = []
    for t, r in codes.MESSAGE_ROUTES.items():
        pairs += [F.lit(t), F.lit(r)]
    route = F.try_element_at(F.create_map(*pairs), F.col("msg_type"))
    return (messages.groupBy("msg_type").agg(F.count(F.lit(1)).alias("messages"))
            .select("msg_type", route.alias("route"), "messages"))


def unmatched_movements(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Per UTC day of arrival: movement messages, those without a train id, and those
    with one but no activation version at or before their arrival."""
    moves = route_messages(messages, "0003").withColumn("train_id", F.col("msg.body.train_id"))
    matched = attach_activation(moves, history, how="left")
    return (matched.groupBy(utc_day("rowtime").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 _count_if(F.col("train_id").isNull()).alias("no_train_id"),
                 _count_if(F.col("train_id").isNotNull() & F.col("ta").isNull()).alias("unmatched")))
