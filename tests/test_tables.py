"""Table upkeep and file readers: upserts, appends, retention, gzip, CSV and keyed JSON lines."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from signalbox.inputs import stored_by_type
from signalbox.sinks.tables import apply_retention, evenly, read_current, write_append, write_table, write_upsert
from signalbox.sources import logs


def test_upsert_reads_back_the_last_version_and_replays_are_harmless(spark, scratch):
    path = f"{scratch}/upsert"
    v1 = spark.createDataFrame([("a", 1, "one"), ("b", 1, "b1")], "k string, o int, v string")
    v2 = spark.createDataFrame([("a", 2, "two")], "k string, o int, v string")
    write_upsert(v1, path, batch_id=0)
    write_upsert(v2, path, batch_id=1)
    write_upsert(v2, path, batch_id=1)
    assert sorted(tuple(r) for r in read_current(spark, path, "k", "o").collect()) == [("a", 2, "two"), ("b", 1, "b1")]
    assert spark.read.parquet(path).count() == 3


def test_append_keeps_duplicates_but_not_replays(spark, scratch):
    path = f"{scratch}/append"
    rows = spark.createDataFrame([("x",), ("x",)], "v string")
    write_append(rows, path, batch_id=0)
    write_append(rows, path, batch_id=0)
    write_append(rows, path, batch_id=1)
    assert spark.read.parquet(path).count() == 4


def test_retention_keeps_each_keys_newest_version(spark):
    t = dt.datetime
    df = spark.createDataFrame([("a", t(2026, 10, 1)), ("a", t(2026, 10, 2)), ("b", t(2026, 10, 1)),
                                ("b", t(2026, 11, 20)), ("c", t(2026, 11, 21))], "k string, rowtime timestamp")
    kept = apply_retention(df, dt.datetime(2026, 12, 5, tzinfo=dt.timezone.utc), 31 * 86400, key="k")
    assert sorted((r["k"], r["rowtime"].day) for r in kept.collect()) == [("a", 2), ("b", 20), ("c", 21)]
    dropped = apply_retention(df, dt.datetime(2026, 12, 5, tzinfo=dt.timezone.utc), 31 * 86400)
    assert dropped.count() == 2


def test_end_offsets_and_bounded_scan(spark):
    log = spark.createDataFrame([(0, o) for o in range(5, 10)] + [(1, 0), (1, 0)], "partition int, offset long")
    ends = {r["partition"]: r["end_offset"] for r in logs.end_offsets(log).collect()}
    assert ends == {0: 10, 1: 1}
    bounds = spark.createDataFrame([(0, 8)], "partition int, end_offset long")
    assert sorted(r["offset"] for r in logs.scan_to_offsets(log, bounds).collect()) == [5, 6, 7]


def test_places_that_share_a_code_and_places_in_the_sea(spark):
    from signalbox.plans.audits import offshore_locations
    from signalbox.plans.lookups import locations_with_order, stanox_location_lists
    rows = [("B", "Second", "123", "51.55", "-0.11", 2), ("A", "First", "00123", "51.55", "-0.15", 1), ("A", "Renamed", "123", "51.5", "0", 3),
            ("C", "", None, "", "x", 4), ("D", "", "0", "-0.01", "0.01", 5)]
    lines = spark.createDataFrame(rows, "tiploc string, name string, stanox string, latitude string, longitude string, line_no long") \
        .selectExpr("*", "name description", *[f"'' {c}" for c in ("location_id", "crs", "nlc", "notes", "isOffNetwork", "timingPointType")])
    located = locations_with_order(lines)
    lists = [(r.stanox, [x.tiploc for x in r.locations], r.n_locations) for r in stanox_location_lists(located).collect()]
    assert lists == [("00123", ["B", "A"], 2)]  # the last line of A counts, and comes after B
    land = spark.createDataFrame([(515, -2), (515, 0)], "lat_cell int, lon_cell int")
    assert [(r.tiploc, r.name) for r in offshore_locations(located, land).collect()] == [("D", "*")]


def test_a_table_written_by_value_is_replaced_whole(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "kind string, n int")
    write_table(rows, f"{scratch}/t", ["kind"])
    write_table(rows.where("kind = 'b'"), f"{scratch}/t", ["kind"])
    assert [r.n for r in spark.read.parquet(f"{scratch}/t").collect()] == [2]


def test_rows_of_one_task_are_spread_before_a_wide_write(spark, scratch):
    rows = spark.range(0, 600_000, 1, 1).select("id", F.xxhash64("id").alias("n"))
    write_table(evenly(rows), f"{scratch}/t")
    written = spark.read.parquet(f"{scratch}/t")
    assert len(written.inputFiles()) > 1
    assert written.exceptAll(rows).isEmpty() and written.count() == 600_000


def test_messages_of_one_part_are_read_from_its_own_files(spark, scratch):
    # Made-up messages: only their type matters.
    rows = spark.sql("select id, int(id % 2) part, named_struct('header', named_struct('msg_type', '0003')) msg from range(6)")
    stored = stored_by_type(spark, rows, f"{scratch}/m", ["part"]).where("part = 1").select("id", F.input_file_name().alias("file"))
    found = stored.collect()
    assert sorted(r.id for r in found) == [1, 3, 5] and all("/part=1/" in r.file for r in found)
