"""Lookup tables: locations, operators, cancellation reasons, TIPLOCs and schedules.

Every lookup is an upsert table: a later row for a key replaces an earlier
one. Arrival order is carried as data (``line_no``, ``landed_at``) and the
newest row per key is taken with a partial (map-side) aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from signalbox import codes
from signalbox.functions.scalars import (
    composite_key, decode_codes, fill_default, geo_point, json_object, pad_code, payload_text,
    route_endpoints,
)
from signalbox.operators.conform import conform
from signalbox.operators.keyed import collect_by_key, first_by_key, latest_by_key
from signalbox.operators.messages import exclude_value, select_record_kind
from signalbox.operators.temporal import next_in_key
from signalbox.schemas import (
    CANCELLATION_REASON_COLUMNS, LOCATIONS_COLUMNS, SCHEDULE_COLUMNS, TIMETABLE_LINE, TIPLOC_COLUMNS,
    TOC_CODES_COLUMNS,
)


# --- locations -------------------------------------------------------------

def locations_with_order(location_rows: DataFrame) -> DataFrame:
    """The locations lookup plus the ``line_no`` of each surviving row.

    Drops rows with a NULL or empty TIPLOC, keeps the last line per TIPLOC
    (even if it is worse), pads STANOX to five characters and parses the
    coordinates into a point whose fields are NULL when unreadable.
    """
    rows = location_rows.where(F.col("tiploc") != "")
    latest = latest_by_key(rows, "tiploc", "line_no")
    return latest.select(
        "tiploc", "name", "description", "location_id", "crs", "nlc",
        pad_code("stanox").alias("stanox"),
        geo_point("latitude", "longitude").alias("lat_lon"),
        "notes",
        F.col("isOffNetwork").alias("is_off_network"),
        F.col("timingPointType").alias("timing_point_type"),
        "line_no",
    )


def locations(location_rows: DataFrame) -> DataFrame:
    """Locations keyed by TIPLOC."""
    return locations_with_order(location_rows).select(*LOCATIONS_COLUMNS)


def _real_stanox(located: DataFrame) -> DataFrame:
    return exclude_value(located, "stanox", "00000")


def locations_by_stanox(located: DataFrame) -> DataFrame:
    """One description and point per real STANOX, from the first location carrying it.

    ``located`` is the output of ``locations_with_order``; "first" is the
    smallest ``line_no`` of the surviving location rows.
    """
    return first_by_key(_real_stanox(located), "stanox", "line_no", ["description", "lat_lon"])


def stanox_location_lists(located: DataFrame) -> DataFrame:
    """All locations sharing each real STANOX, in file order."""
    lists = collect_by_key(_real_stanox(located), "stanox", ["tiploc", "description", "lat_lon"],
                           "line_no", name="locations")
    return lists.select("stanox", "locations", F.size("locations").alias("n_locations"))


# --- operators and reasons ---------------------------------------------------

def toc_codes(operator_rows: DataFrame) -> DataFrame:
    """One row per operator id (exact text), the last line winning, as log compaction leaves it."""
    return latest_by_key(operator_rows, "toc_id", "line_no").select(*TOC_CODES_COLUMNS)


def toc_code_conflicts(operator_rows: DataFrame) -> DataFrame:
    """Operator ids on two or more lines, with every name in line order and the survivor."""
    entries = F.sort_array(F.collect_list(F.struct("line_no", "company_name")))
    return (operator_rows.groupBy("toc_id")
            .agg(F.count(F.lit(1)).cast("int").alias("lines"), entries.alias("_e"))
            .where(F.col("lines") >= 2)
            .select("toc_id", "lines", F.transform("_e", lambda e: e["company_name"]).alias("names"),
                    F.element_at("_e", -1)["company_name"].alias("kept_name")))


REASON_SCHEMA = StructType([StructField(c, StringType(), False) for c in CANCELLATION_REASON_COLUMNS])


def cancellation_reason(reason_rows: DataFrame) -> DataFrame:
    """Reasons keyed by code (exact text), the last line winning; every column NOT NULL."""
    latest = latest_by_key(reason_rows, "canx_reason_code", "line_no")
    return conform(latest, REASON_SCHEMA, not_null=CANCELLATION_REASON_COLUMNS)


# --- timetable ----------------------------------------------------------------

def timetable_records(lines: DataFrame) -> DataFrame:
    """Parse timetable lines once.

    Adds ``readable`` (valid UTF-8 holding one JSON object), ``kind`` (its
    first top-level key) and ``record`` (the schedule and TIPLOC parts).
    """
    text = payload_text(F.col("val"))
    keys = F.when(F.is_valid_utf8(text), F.json_object_keys(json_object(text)))
    # As rows of a generator, so that later filters read the parsed record instead of parsing the line again.
    return lines.select("*", F.inline(F.transform(F.array(keys), lambda k: F.struct(
        k.isNotNull().alias("readable"),
        F.try_element_at(k, F.lit(1)).alias("kind"),
        F.when(k.isNotNull(), F.from_json(text, TIMETABLE_LINE)).alias("record")))))


def timetable_kinds(lines: DataFrame) -> DataFrame:
    """Records of each kind in each landed file; unreadable lines counted as such."""
    recs = timetable_records(lines)
    kind = F.when(F.col("readable"), F.col("kind")).otherwise(F.lit("unreadable"))
    return recs.groupBy("source_file", kind.alias("kind")).agg(F.count(F.lit(1)).alias("lines"))


def full_file_records(lines: DataFrame, kind: str) -> DataFrame:
    """``landed_at``, ``line_no`` and record ``r`` of the full timetable's records of one kind."""
    text = payload_text(F.col("val"))
    # Lines without the kind's name are not parsed; a name may also be spelt with escapes.
    named = text.contains(kind) | text.contains("\\")
    recs = timetable_records(lines.where((F.col("source_file") == codes.FULL_TIMETABLE_FILE) & named))
    return select_record_kind(recs, kind).select("landed_at", "line_no", F.col(kind).alias("r"))


def schedule_columns(schedule_record: str = "r") -> list:
    """Schedule columns computed from a parsed ``JsonScheduleV1`` record."""
    r = F.col(schedule_record)
    seg = r["schedule_segment"]
    first, last, count = route_endpoints(seg["schedule_location"])
    return [
        composite_key(r["CIF_train_uid"], r["schedule_start_date"], r["CIF_stp_indicator"]).alias("schedule_key"),
        decode_codes(r["train_status"], codes.TRAIN_STATUS).alias("train_status"),
        decode_codes(seg["CIF_power_type"], codes.POWER_TYPE).alias("power_type"),
        decode_codes(seg["CIF_train_class"], codes.SEATING_CLASSES).alias("seating_classes"),
        decode_codes(seg["CIF_reservations"], codes.RESERVATIONS).alias("reservations"),
        decode_codes(seg["CIF_sleepers"], codes.SLEEPING_ACCOMMODATION).alias("sleeping_accomodation"),
        decode_codes(seg["CIF_train_category"], codes.TRAIN_CATEGORY).alias("train_category"),
        first["tiploc_code"].alias("origin_tiploc_code"),
        first["public_departure"].alias("origin_public_departure_time"),
        first["platform"].alias("origin_platform"),
        last["tiploc_code"].alias("destination_tiploc_code"),
        last["public_arrival"].alias("destination_public_arrival_time"),
        last["platform"].alias("destination_platform"),
        count.cast("int").alias("num_stops"),
    ]


def schedule_versions(lines: DataFrame) -> DataFrame:
    """Every version of every schedule of the full timetable, with its valid-from time.

    Cancellation records (STP ``C``) and records without an STP indicator are
    dropped. Exact repeats of a line collapse to one version;
    ``version_time`` is when the line landed.
    """
    recs = full_file_records(lines, "JsonScheduleV1")
    stp = F.col("r.CIF_stp_indicator")
    versions = recs.where(stp.isNotNull() & (stp != "C")).select(
        *schedule_columns("r"), F.col("landed_at").alias("version_time"), F.col("line_no"))
    return versions.dropDuplicates(["version_time", "line_no"])


def schedule(versions: DataFrame) -> DataFrame:
    """The current schedule: the newest version per key by ``(version_time, line_no)``."""
    return latest_by_key(versions, "schedule_key", ["version_time", "line_no"]).select(*SCHEDULE_COLUMNS)


def schedule_as_of(versions: DataFrame, as_of) -> DataFrame:
    """The schedule table as it stood at instant ``as_of``."""
    return schedule(versions.where(F.col("version_time") <= F.lit(as_of).cast("timestamp")))


def tiploc(lines: DataFrame, fix_typos: bool = False) -> DataFrame:
    """TIPLOC lookup from the location records of the full timetable.

    ``nalco`` is read from the misspelt ``naloc`` field unless ``fix_typos``,
    so it is NULL for documented input.
    """
    recs = full_file_records(lines, "TiplocV1")
    rows = recs.select(
        fill_default(F.col("r.tiploc_code"), codes.NO_TIPLOC).alias("tiploc_code"),
        F.col("r.nalco" if fix_typos else "r.naloc").alias("nalco"),
        F.col("r.stanox").alias("stanox"), F.col("r.crs_code").alias("crs_code"),
        F.col("r.description").alias("description"), F.col("r.tps_description").alias("tps_description"),
        "landed_at", "line_no")
    return latest_by_key(rows, "tiploc_code", ["landed_at", "line_no"]).select(*TIPLOC_COLUMNS)


def schedule_changes(versions: DataFrame, bucket_seconds: int | None = 3600) -> DataFrame:
    """Versions that differ from their key's previous version, naming the changed columns.

    The comparison is NULL-safe. Each version is paired with the next one of
    its key (by ``version_time, line_no``) using the bucketed ``next_in_key``,
    so a key with very many versions is still spread over many tasks.
    """
    compared = [c for c in SCHEDULE_COLUMNS if c != "schedule_key"]
    paired = next_in_key(versions, "schedule_key", "version_time", ["line_no"], carry=compared,
                         bucket_seconds=bucket_seconds, name="_next")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_next.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    return (paired.where(F.col("_next").isNotNull())
            .select("schedule_key", F.col("_next.version_time").alias("version_time"),
                    F.col("version_time").alias("previous_time"), changed.alias("changed"))
            .where(F.size("changed") > 0))


def lookup_labels(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Every entry of several lookups in one list: ``table_name``, ``entry_key`` and ``label``.

    ``tables`` maps a name to a lookup with its key and label columns.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(key).alias("entry_key"), F.col(label).alias("label"))
             for name, (df, key, label) in tables.items()]
    return reduce(DataFrame.unionByName, parts)
