"""Data-quality audits: rejected inputs, sea locations, consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox import codes
from signalbox.functions.scalars import decimal_number, json_elements
from signalbox.operators.messages import unnest_messages
from signalbox.schemas import MOVEMENT_MESSAGE
from signalbox.sources.logs import offset_ranges


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Records and messages no output table can use, with the reason.

    Whole records: ``null_text``, ``not_array`` (also truncated text) and
    ``empty`` (pos NULL). Messages of other records: ``not_object``,
    ``no_type`` and ``other_type`` with their 1-based position.
    """
    arr = json_elements("text")
    record_reason = (F.when(F.col("text").isNull(), "null_text")
                     .when(arr.isNull(), "not_array")
                     .when(F.size(arr) == 0, "empty"))
    keep = ["partition", "offset", "rowtime"]
    records = (feed.select(*keep, record_reason.alias("reason"))
               .where(F.col("reason").isNotNull())
               .select(*keep, F.lit(None).cast("int").alias("pos"), "reason"))
    msgs = unnest_messages(feed, MOVEMENT_MESSAGE, keep=keep, objects_only=False)
    t = F.col("msg.header.msg_type")
    msg_reason = (F.when(~F.col("is_object"), "not_object")
                  .when(t.isNull(), "no_type")
                  .when(~t.isin(list(codes.MESSAGE_ROUTES)), "other_type"))
    messages = (msgs.select(*keep, F.col("pos").cast("int").alias("pos"), msg_reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    return records.unionByName(messages)


def location_rejects(location_rows: DataFrame) -> DataFrame:
    """Location lines the lookup does not use or whose coordinates cannot be read.

    The first reason that applies: ``blank_tiploc``, ``superseded`` (a later
    line has the same TIPLOC) or ``bad_coordinates``.
    """
    last_line = (location_rows.where(F.col("tiploc") != "")
                 .groupBy(F.col("tiploc").alias("_t")).agg(F.max("line_no").alias("_last")))
    rows = location_rows.join(last_line, F.col("tiploc") == F.col("_t"), "left")
    bad = decimal_number("latitude").isNull() | decimal_number("longitude").isNull()
    reason = (F.when(F.col("tiploc").isNull() | (F.col("tiploc") == ""), "blank_tiploc")
              .when(F.col("line_no") < F.col("_last"), "superseded")
              .when(bad, "bad_coordinates"))
    return (rows.select("line_no", "location_id", "tiploc", "latitude", "longitude", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def offshore_locations(located: DataFrame, land_cells: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Locations whose coordinates fall in a sea cell of the land grid.

    A cell is ``(floor(lat * n), floor(lon * n))``; cells not listed in
    ``land_cells`` are sea. NULL coordinates are never listed; an empty name
    shows as ``*``.
    """
    lat, lon = F.col("lat_lon.lat"), F.col("lat_lon.lon")
    pts = located.where(lat.isNotNull() & lon.isNotNull()).select(
        "*", F.floor(lat * cells_per_degree).alias("_lat_cell"), F.floor(lon * cells_per_degree).alias("_lon_cell"))
    land = land_cells.select(F.col("lat_cell").cast("long").alias("_lat_cell"),
                             F.col("lon_cell").cast("long").alias("_lon_cell"))
    sea = pts.join(land, ["_lat_cell", "_lon_cell"], "left_anti")
    name = F.when(F.col("name") == "", F.lit("*")).otherwise(F.col("name"))
    return sea.select("tiploc", name.alias("name"), "description", "location_id", "stanox", "crs", "nlc",
                      "is_off_network", lat.alias("lat"), lon.alias("lon"))


def consumer_lag(commits: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Unread records per consumer group and log partition.

    ``high - committed`` for a valid commit, ``high - low`` when the commit
    is NULL or negative, NULL when the partition has no records.
    """
    bounds = None
    for topic, log in logs.items():
        b = offset_ranges(log).select(F.lit(topic).alias("_topic"), F.col("partition").alias("_partition"),
                                      F.col("start_offset").alias("low"), F.col("end_offset").alias("high"))
        bounds = b if bounds is None else bounds.unionByName(b)
    joined = commits.join(bounds, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")),
                          "left")
    committed = F.col("committed")
    lag = (F.when(F.col("high").isNull(), F.lit(None))
           .when(committed >= 0, F.col("high") - committed)
           .otherwise(F.col("high") - F.col("low")))
    return joined.select("consumer_group", "topic", "partition", "committed", lag.cast("long").alias("lag"))
