"""Named input tables of one deployment and the frames derived from them.

``RailInputs`` reads the raw inputs from one folder of Parquet tables
(``<base>/<name>.parquet``) and builds each derived frame once per job, so
a job that needs the activation history for three outputs plans it once.

Point-in-time joins read their versions more than once. The version tables
are therefore written to the shared working folder first and read back, so
the feed and the timetable are not parsed again for each read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.plans import activations as act
from signalbox.plans import describers, events, lookups
from signalbox.session import new_run_dir
from signalbox.sinks.tables import write_table

RAW_TABLES = ("movement_feed", "signal_feed", "timetable_lines", "location_rows", "operator_rows",
              "reason_rows", "consumer_offsets", "land_cells")


def stored_by_type(spark: SparkSession, rows: DataFrame, path: str, also_by: Sequence[str] = ()) -> DataFrame:
    """Messages written with files of their own for each known type, and read back.

    A filter on the type then skips the files of the other types, and one on the columns
    ``also_by`` those of their other values.
    """
    kind = F.col("msg.header.msg_type")
    write_table(rows.withColumn("_type", F.when(kind.isin("0001", *events.EVENT_TYPES), kind)), path, ["_type", *also_by])
    return spark.read.schema(rows.schema).parquet(path).drop("_type")


class RailInputs:
    """Raw and derived tables of one input folder."""

    def __init__(self, spark: SparkSession, base: str, fix_typos: bool = False):
        self.spark, self.base, self.fix_typos = spark, base.rstrip("/"), fix_typos
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to the shared working folder and read back."""
        path = new_run_dir(self.spark, name)
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    # raw inputs
    @cached_property
    def movement_feed(self) -> DataFrame:
        return self.table("movement_feed")

    @cached_property
    def signal_feed(self) -> DataFrame:
        return self.table("signal_feed")

    @cached_property
    def timetable_lines(self) -> DataFrame:
        return self.table("timetable_lines")

    @cached_property
    def location_rows(self) -> DataFrame:
        return self.table("location_rows")

    @cached_property
    def operator_rows(self) -> DataFrame:
        return self.table("operator_rows")

    @cached_property
    def reason_rows(self) -> DataFrame:
        return self.table("reason_rows")

    # lookups
    @cached_property
    def located(self) -> DataFrame:
        return lookups.locations_with_order(self.location_rows)

    @cached_property
    def locations(self) -> DataFrame:
        return lookups.locations(self.location_rows)

    @cached_property
    def by_stanox(self) -> DataFrame:
        return lookups.locations_by_stanox(self.located)

    @cached_property
    def toc_codes(self) -> DataFrame:
        return lookups.toc_codes(self.operator_rows)

    @cached_property
    def reasons(self) -> DataFrame:
        return lookups.cancellation_reason(self.reason_rows)

    @cached_property
    def schedule_versions(self) -> DataFrame:
        return lookups.schedule_versions(self.timetable_lines)

    @cached_property
    def stored_versions(self) -> DataFrame:
        return self.stored(self.schedule_versions, "schedule-versions")

    # feeds
    @cached_property
    def messages(self) -> DataFrame:
        return act.feed_messages(self.movement_feed)

    def store_messages(self) -> None:
        """Parse the movement feed once, for a job that derives several frames from its messages."""
        self.messages = stored_by_type(self.spark, self.messages, new_run_dir(self.spark, "messages"))

    @cached_property
    def activation_messages(self) -> DataFrame:
        return act.activation_messages(self.messages, self.fix_typos)

    @cached_property
    def history(self) -> DataFrame:
        return act.activation_history(self.activation_messages, self.stored_versions, self.locations,
                                      self.by_stanox, self.toc_codes)

    @cached_property
    def stored_history(self) -> DataFrame:
        return self.stored(self.history, "activation-history")

    @cached_property
    def enriched_events(self) -> DataFrame:
        return events.enriched_events(self.messages, self.stored_history, self.by_stanox)

    def store_events(self) -> None:
        """Match the events once, for a job that writes several event tables."""
        self.store_messages()
        self.enriched_events = stored_by_type(self.spark, self.enriched_events, new_run_dir(self.spark, "events"))

    @cached_property
    def movements_with_position(self) -> DataFrame:
        """Movements plus the message's log position, for ordering."""
        return events.movement_rows(self.enriched_events, keep=("rowtime", "partition", "offset", "pos"))

    @cached_property
    def movements(self) -> DataFrame:
        return events.movement_rows(self.enriched_events)

    @cached_property
    def cancellations(self) -> DataFrame:
        return events.cancellation_rows(self.enriched_events, self.reasons)

    @cached_property
    def reinstatements(self) -> DataFrame:
        return events.reinstatement_rows(self.enriched_events)

    @cached_property
    def describer_messages(self) -> DataFrame:
        return describers.describer_messages(self.signal_feed, self.fix_typos)
