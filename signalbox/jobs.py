"""Batch jobs over one folder of input tables.

Each job takes ``(spark, base)``, where ``base`` holds the input tables as
``<base>/<name>.parquet``, and returns a DataFrame. Jobs that must write
tables put them in a fresh folder under the shared working folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.inputs import RailInputs, stored_by_type
from signalbox.plans import activations as act
from signalbox.plans import audits, describers, events, lookups, reports, running, timetable
from signalbox.plans.events import attach_activation
from signalbox.schemas import ACTIVATION_COLUMNS
from signalbox.session import new_run_dir
from signalbox.sinks.tables import apply_retention, evenly, write_append, write_bucketed, write_table
from signalbox.streaming.common import read_batches
from signalbox.streaming.publish import create_database
from signalbox.sources import files, logs

UTC = timezone.utc

# Instants the point-in-time reports are asked about.
ACTIVATIONS_AS_OF = datetime(2026, 11, 6, 12, 0, 0, tzinfo=UTC)
SCHEDULE_AS_OF = datetime(2026, 11, 5, 0, 0, 0, tzinfo=UTC)
RETENTION_AS_OF = datetime(2026, 12, 5, 0, 0, 0, tzinfo=UTC)
ACTIVATION_RETENTION_DAYS = 31
STATE_TTL_SECONDS = 86_400
SCHEDULE_BUCKETS = 6
BOARD_AT = datetime(2026, 11, 5, 17, 0, 0, tzinfo=UTC)
TIMETABLE_DAYS = date(2026, 11, 2), date(2026, 11, 9)
EVENT_RETENTION_AS_OF = datetime(2026, 11, 13, 0, 0, 0, tzinfo=UTC)
EVENT_RETENTION_DAYS = 7
FORECAST_FROM = datetime(2026, 11, 8, 0, 0, 0, tzinfo=UTC)


# --- lookups -------------------------------------------------------------------

def locations(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(inputs.locations, "locations")


def locations_by_stanox(spark: SparkSession, base: str) -> DataFrame:
    """The lookup by STANOX, built from a finished copy of the locations and written to its own table."""
    inputs = RailInputs(spark, base)
    located = inputs.stored(inputs.located, "locations")
    return inputs.stored(lookups.locations_by_stanox(located), "locations-by-stanox")


def stanox_location_lists(spark: SparkSession, base: str) -> DataFrame:
    return lookups.stanox_location_lists(RailInputs(spark, base).located)


def cancellation_reason(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(inputs.reasons, "cancellation-reason")


def toc_codes(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(inputs.toc_codes, "toc-codes")


def toc_code_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return lookups.toc_code_conflicts(RailInputs(spark, base).operator_rows)


def offshore_locations(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return audits.offshore_locations(inputs.located, inputs.table("land_cells"))


def location_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected location lines, written to a quarantine table and read back."""
    path = new_run_dir(spark, "location-quarantine")
    write_table(audits.location_rejects(RailInputs(spark, base).location_rows), path)
    return spark.read.parquet(path)


# --- timetable -------------------------------------------------------------------

def _write_schedule(spark: SparkSession, rows: DataFrame, out_dir: str, buckets: int) -> DataFrame:
    """The schedule table under ``out_dir``, spread over ``buckets`` by its key in a database of its own."""
    database = "signalbox_" + out_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    create_database(spark, database, f"{out_dir}/_catalog")
    write_bucketed(rows, f"{database}.schedule", "schedule_key", buckets, f"{out_dir}/schedule")
    return spark.table(f"{database}.schedule")


def schedule(spark: SparkSession, base: str) -> DataFrame:
    versions = RailInputs(spark, base).schedule_versions
    return _write_schedule(spark, lookups.schedule(versions), new_run_dir(spark, "schedule"), SCHEDULE_BUCKETS)


def schedule_versions(spark: SparkSession, base: str) -> DataFrame:
    return RailInputs(spark, base).schedule_versions


def schedule_as_of(spark: SparkSession, base: str) -> DataFrame:
    return lookups.schedule_as_of(RailInputs(spark, base).schedule_versions, SCHEDULE_AS_OF)


def tiploc(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(lookups.tiploc(inputs.timetable_lines), "tiploc")


def timetable_kinds(spark: SparkSession, base: str) -> DataFrame:
    return lookups.timetable_kinds(RailInputs(spark, base).timetable_lines)


def daily_updates_landing(spark: SparkSession, base: str) -> DataFrame:
    return files.land_daily_updates(RailInputs(spark, base).timetable_lines)


def schedule_changes(spark: SparkSession, base: str) -> DataFrame:
    return lookups.schedule_changes(RailInputs(spark, base).schedule_versions)


def schedule_location_gaps(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    sched = lookups.schedule(inputs.schedule_versions)
    ends = sched.select("schedule_key", F.explode(F.array(
        F.struct(F.lit("origin").alias("route_end"), F.col("origin_tiploc_code").alias("tiploc_code")),
        F.struct(F.lit("destination").alias("route_end"), F.col("destination_tiploc_code").alias("tiploc_code")),
    )).alias("e")).select("schedule_key", "e.route_end", "e.tiploc_code").where(F.col("tiploc_code").isNotNull())
    known = inputs.locations.select(F.col("tiploc").alias("tiploc_code"))
    return ends.join(known, "tiploc_code", "left_anti").select("schedule_key", "route_end", "tiploc_code")


def daily_timetable(spark: SparkSession, base: str) -> DataFrame:
    return timetable.daily_timetable(RailInputs(spark, base).timetable_lines, *TIMETABLE_DAYS)


def linked_trains(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return timetable.linked_trains(inputs.timetable_lines, *TIMETABLE_DAYS, inputs.stored)


def platform_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return timetable.platform_conflicts(RailInputs(spark, base).timetable_lines, *TIMETABLE_DAYS)


def departure_board(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return timetable.departure_board(inputs.messages, inputs.activation_messages, inputs.stored_versions,
                                     timetable.stop_lists(inputs.timetable_lines), inputs.toc_codes, BOARD_AT)


def planned_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    inputs.store_messages()
    return timetable.planned_vs_actual(inputs.messages, inputs.stored_history, inputs.activation_messages,
                                       inputs.stored_versions, timetable.stop_lists(inputs.timetable_lines), inputs.locations)


# --- activations -----------------------------------------------------------------

def train_activations(spark: SparkSession, base: str) -> DataFrame:
    return act.train_activations(RailInputs(spark, base).stored_history)


def current_activations(spark: SparkSession, base: str) -> DataFrame:
    return act.current_activations(RailInputs(spark, base).history)


def activations_as_of(spark: SparkSession, base: str) -> DataFrame:
    return act.activations_as_of(RailInputs(spark, base).history, ACTIVATIONS_AS_OF)


def activation_schedule_asof(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    matched = act.activation_schedule_match(inputs.activation_messages, inputs.stored_versions, how="left")
    return matched.select(
        "partition", "offset", "pos", "rowtime", F.col("body_train_id").alias("train_id"), "schedule_key",
        F.col("sch.version_time").alias("version_time"), F.col("sch.line_no").alias("line_no"),
        F.col("sch").isNotNull().alias("matched"))


def activation_retention(spark: SparkSession, base: str) -> DataFrame:
    kept = act.activation_retention(RailInputs(spark, base).stored_history, RETENTION_AS_OF, ACTIVATION_RETENTION_DAYS)
    path = new_run_dir(spark, "activation-retention")
    write_table(kept, path)
    return spark.read.parquet(path).select(*ACTIVATION_COLUMNS, "rowtime")


def refresh_activations_for(spark: SparkSession, base: str, changed_tocs: DataFrame,
                            at: datetime) -> DataFrame:
    """New activation versions at ``at`` for trains of operators in ``changed_tocs``."""
    current_at = act.activations_as_of(RailInputs(spark, base).history, at)
    return act.refresh_activations(current_at, changed_tocs, at)


def refresh_activations_at(spark: SparkSession, base: str, changed_places: DataFrame, at: datetime) -> DataFrame:
    """New activation versions at ``at`` for trains that start or end at one of ``changed_places``."""
    current_at = act.activations_as_of(RailInputs(spark, base).history, at)
    return act.refresh_places(current_at, changed_places, at)


# --- events ------------------------------------------------------------------------

def train_movements(spark: SparkSession, base: str) -> DataFrame:
    return RailInputs(spark, base).movements


def train_cancellations(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(inputs.cancellations, "train-cancellations")


def train_reinstatements(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return inputs.stored(inputs.reinstatements, "train-reinstatements")


def movement_board(spark: SparkSession, base: str) -> DataFrame:
    return reports.movement_board(RailInputs(spark, base).movements)


def _movement_matches(inputs: RailInputs, ttl_seconds: int | None, how: str) -> DataFrame:
    moves = inputs.messages.where(F.col("msg.header.msg_type") == "0003") \
        .withColumn("train_id", F.col("msg.body.train_id"))
    return attach_activation(moves, inputs.stored_history, how=how, ttl_seconds=ttl_seconds)


def movement_activation_asof(spark: SparkSession, base: str) -> DataFrame:
    matched = _movement_matches(RailInputs(spark, base), None, "left")
    return matched.select("partition", "offset", "pos", "rowtime", "train_id",
                          F.col("ta.version_time").alias("activation_rowtime"),
                          F.col("ta.schedule_key").alias("schedule_key"),
                          F.col("ta").isNotNull().alias("matched"))


def movements_ttl_join(spark: SparkSession, base: str) -> DataFrame:
    matched = _movement_matches(RailInputs(spark, base), STATE_TTL_SECONDS, "inner")
    return matched.select("partition", "offset", "pos", "rowtime", "train_id",
                          F.col("ta.version_time").alias("activation_rowtime"),
                          F.col("ta.schedule_key").alias("schedule_key"))


def unmatched_movements(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return reports.unmatched_movements(inputs.messages, inputs.stored_history)


def section_running_times(spark: SparkSession, base: str) -> DataFrame:
    return running.section_running_times(RailInputs(spark, base).messages)


def arrival_delay_forecast(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    journeys = inputs.stored(running.journeys(inputs.messages), "journeys")
    return running.forecast_arrival_delay(journeys, FORECAST_FROM)


def event_retention(spark: SparkSession, base: str) -> DataFrame:
    """Movements and cancellations still inside their retention period, written to a new table and read back."""
    inputs, path = RailInputs(spark, base), new_run_dir(spark, "event-retention")
    position = ("partition", "offset", "pos", "rowtime")
    inputs.store_messages()
    tables = {"train_movements": events.movement_rows(inputs.enriched_events, keep=position),
              "train_cancellations": events.cancellation_rows(inputs.enriched_events, inputs.reasons, keep=position)}
    for name, rows in tables.items():
        write_table(apply_retention(rows, EVENT_RETENTION_AS_OF, EVENT_RETENTION_DAYS * 86_400), f"{path}/table_name={name}")
    kept = spark.read.schema("partition int, offset long, pos int, rowtime timestamp, train_id string, table_name string")
    return kept.parquet(path).select("table_name", "partition", "offset", "pos", "rowtime", "train_id")


def reinstated_cancellations(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    # Each side is read twice, so only the columns needed are kept and parsed once.
    cancelled = inputs.cancellations.select("train_id", "canx_timestamp", "canx_reason_code")
    reinstated = inputs.reinstatements.select("train_id", "reinstatement_timestamp")
    return reports.reinstated_cancellations(inputs.stored(cancelled, "cancellations"),
                                            inputs.stored(reinstated, "reinstatements"))


def punctuality_by_operator_day(spark: SparkSession, base: str) -> DataFrame:
    return reports.punctuality_by_operator_day(RailInputs(spark, base).movements)


def lateness_by_location(spark: SparkSession, base: str) -> DataFrame:
    return reports.lateness_by_location(RailInputs(spark, base).movements)


def cancellations_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return reports.cancellations_by_reason(RailInputs(spark, base).cancellations)


def train_journeys(spark: SparkSession, base: str) -> DataFrame:
    return reports.train_journeys(RailInputs(spark, base).movements)


def train_positions(spark: SparkSession, base: str) -> DataFrame:
    return reports.train_positions(RailInputs(spark, base).movements_with_position)


def approx_distinct_trains_per_day(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_trains_per_day(RailInputs(spark, base).movements)


def delay_quantiles_by_operator(spark: SparkSession, base: str) -> DataFrame:
    return reports.delay_quantiles_by_operator(RailInputs(spark, base).movements)


# --- feeds -------------------------------------------------------------------------

def unnest_messages(spark: SparkSession, base: str) -> DataFrame:
    msgs = RailInputs(spark, base).messages
    return msgs.select("partition", "offset", "rowtime", F.col("pos").cast("int").alias("pos"),
                       F.col("msg.header.msg_type").alias("msg_type"),
                       F.col("msg.body.train_id").alias("train_id"))


def route_messages(spark: SparkSession, base: str) -> DataFrame:
    return reports.message_routes(unnest_messages(spark, base))


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed records and messages, written to a quarantine table and read back."""
    path = new_run_dir(spark, "feed-quarantine")
    write_table(audits.feed_rejects(RailInputs(spark, base).movement_feed), path)
    return spark.read.parquet(path)


def lookup_end_offsets(spark: SparkSession, base: str) -> DataFrame:
    return logs.end_offsets(RailInputs(spark, base).movement_feed)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return audits.consumer_lag(inputs.table("consumer_offsets"),
                               {"movement_feed": inputs.movement_feed, "signal_feed": inputs.signal_feed})


# --- signalling --------------------------------------------------------------------

def train_describers(spark: SparkSession, base: str) -> DataFrame:
    return describers.train_describers(RailInputs(spark, base).signal_feed)


def berth_steps_per_area_hour(spark: SparkSession, base: str) -> DataFrame:
    return describers.berth_steps_per_area_hour(RailInputs(spark, base).describer_messages)


def berth_locations(spark: SparkSession, base: str) -> DataFrame:
    inputs = RailInputs(spark, base)
    return running.berth_locations(inputs.describer_messages, inputs.messages)


def berth_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return describers.berth_occupancy(RailInputs(spark, base).describer_messages)


# --- table loads -------------------------------------------------------------------

def _counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per written table: its name and the rows it now holds."""
    parts = []
    for name, path in tables.items():
        written = read_batches(spark, path)
        # A table that has received no rows yet has no files; it counts as empty.
        if written is not None:
            parts.append(written.select(F.lit(name).alias("table_name"), F.lit(1).alias("_one")))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    if not parts:
        return names.select("table_name", F.lit(0).cast("long").alias("row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.groupBy("table_name").agg(F.count("_one").alias("row_count"))
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def load_reference_data(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Bounded load of the three reference files into the four lookup tables.

    Each upload's end is recorded first (greatest line plus one) and the load
    reads only up to it, so rows appended while it runs are left for the next
    load. Writes replace the tables, so a rerun over the same inputs leaves
    them unchanged.
    """
    inputs = RailInputs(spark, base)

    def bounded(rows: DataFrame) -> DataFrame:
        as_log = rows.withColumn("partition", F.lit(0)).withColumn("offset", F.col("line_no"))
        return logs.scan_to_offsets(as_log, logs.end_offsets(as_log)).drop("partition", "offset")

    location_rows = bounded(inputs.location_rows)
    located = lookups.locations_with_order(location_rows)
    write_table(located, f"{out_dir}/_locations_with_order")
    located = spark.read.parquet(f"{out_dir}/_locations_with_order")
    tables = {
        "locations": (located.select(*lookups.LOCATIONS_COLUMNS), f"{out_dir}/locations"),
        "locations_by_stanox": (lookups.locations_by_stanox(located), f"{out_dir}/locations_by_stanox"),
        "cancellation_reason": (lookups.cancellation_reason(bounded(inputs.reason_rows)),
                                f"{out_dir}/cancellation_reason"),
        "toc_codes": (lookups.toc_codes(bounded(inputs.operator_rows)), f"{out_dir}/toc_codes"),
    }
    for df, path in tables.values():
        write_table(df, path)
    return _counts(spark, {name: path for name, (_, path) in tables.items()})


def reference_data_load(spark: SparkSession, base: str) -> DataFrame:
    return load_reference_data(spark, base, new_run_dir(spark, "reference-data"))


def backfill(spark: SparkSession, base: str, out_dir: str, schedule_buckets: int = SCHEDULE_BUCKETS) -> DataFrame:
    """Rebuild every lookup and event table from the whole inputs in one batch run.

    Lookups are written first and read back, then the activation history,
    which the three event tables read back in turn: each later step scans a
    finished table instead of recomputing its lineage. The feed is parsed
    once: its messages are written by type, and each event table reads and
    matches only its own. Every write replaces its table, so a rerun leaves the
    same rows.
    """
    inputs = RailInputs(spark, base)
    paths = {name: f"{out_dir}/{name}" for name in (
        "locations", "locations_by_stanox", "cancellation_reason", "toc_codes", "tiploc", "schedule",
        "train_activations", "train_movements", "train_cancellations", "train_reinstatements",
        "train_describers")}
    write_table(inputs.located, f"{out_dir}/_locations_with_order")
    located = spark.read.parquet(f"{out_dir}/_locations_with_order")
    write_table(located.select(*lookups.LOCATIONS_COLUMNS), paths["locations"])
    write_table(lookups.locations_by_stanox(located), paths["locations_by_stanox"])
    write_table(inputs.reasons, paths["cancellation_reason"])
    write_table(inputs.toc_codes, paths["toc_codes"])
    write_table(lookups.tiploc(inputs.timetable_lines), paths["tiploc"])
    write_table(inputs.schedule_versions, f"{out_dir}/_schedule_versions")
    versions = spark.read.parquet(f"{out_dir}/_schedule_versions")
    _write_schedule(spark, lookups.schedule(versions), out_dir, schedule_buckets)

    locs = spark.read.parquet(paths["locations"])
    by_stanox = spark.read.parquet(paths["locations_by_stanox"])
    tocs = spark.read.parquet(paths["toc_codes"])
    reasons = spark.read.parquet(paths["cancellation_reason"])
    messages = stored_by_type(spark, inputs.messages, f"{out_dir}/_messages")
    history = act.activation_history(act.activation_messages(messages), versions, locs, by_stanox, tocs)
    write_table(history, f"{out_dir}/_activation_history")
    history = spark.read.parquet(f"{out_dir}/_activation_history")
    write_table(act.train_activations(history), paths["train_activations"])
    enriched = events.enriched_events(evenly(messages), history, by_stanox)
    write_table(evenly(events.movement_rows(enriched)), paths["train_movements"])
    write_table(events.cancellation_rows(enriched, reasons), paths["train_cancellations"])
    write_table(events.reinstatement_rows(enriched), paths["train_reinstatements"])
    write_table(describers.train_describers(inputs.signal_feed), paths["train_describers"])
    return _counts(spark, paths)


def backfill_all_tables(spark: SparkSession, base: str) -> DataFrame:
    return backfill(spark, base, new_run_dir(spark, "backfill"))


def write_event_tables(spark: SparkSession, base: str, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Parse the movement feed once and write the three event tables together.

    The parsed feed and its enrichment are stored by message type and shared by
    the three writes; each write replaces the ``batch_id`` partition only, so
    running the same batch again adds no rows.
    """
    inputs = RailInputs(spark, base)
    messages = stored_by_type(spark, inputs.messages, f"{out_dir}/_messages")
    history = inputs.stored(
        act.activation_history(act.activation_messages(messages), inputs.stored_versions,
                               inputs.locations, inputs.by_stanox, inputs.toc_codes), "activation-history")
    enriched = stored_by_type(spark, events.enriched_events(messages, history, inputs.by_stanox), f"{out_dir}/_events")
    outs = {
        "train_movements": events.movement_rows(enriched),
        "train_cancellations": events.cancellation_rows(enriched, inputs.reasons),
        "train_reinstatements": events.reinstatement_rows(enriched),
    }
    for name, df in outs.items():
        write_append(df, f"{out_dir}/{name}", batch_id=batch_id)
    return _counts(spark, {name: f"{out_dir}/{name}" for name in outs})
