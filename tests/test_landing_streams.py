"""Streams that remember: first deliveries, live timetable changes and timetable files that arrive later."""

import gzip
import json

import pytest

from rail import activation, feed, instant, message, millis, schedule, stop, timetable
from signalbox.plans.lookups import toc_codes
from signalbox.streaming.common import run_to_end
from signalbox.streaming.deduplicate import start_deduplication
from signalbox.streaming.overdue import OverdueTrains, start_overdue_trains
from signalbox.streaming.refresh import TimetableRefresh, start_timetable_refresh
from signalbox.streaming.timetable_files import TimetableFiles, in_file_order, start_timetable_files


def test_a_repeat_is_dropped_however_late(spark, scratch):
    ids = [["a", "b", "b", "c"], ["d"], ["e", "e"], ["a", "f", "A"]]
    at, want = 0, {}
    for batch in ids:
        rows = []
        for message_id in batch:
            rows.append((0, at, instant(5), message_id, at % 2 == 0, None if message_id == "d" else f"text {at}"))
            want.setdefault(message_id, rows[-1])
            at += 1
        spark.createDataFrame(rows + rows[:1], "partition int, offset long, rowtime timestamp, message_id string, "
                              "redelivered boolean, text string").write.mode("append").parquet(f"{scratch}/in")
        run_to_end(start_deduplication(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", buckets=3))
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r.offset, r.message_id, r.redelivered, r.text) for r in got) == sorted(
        (r[1], r[3], r[4], r[5]) for r in want.values())


def test_matches_follow_late_activations_and_new_timetables(spark, scratch):
    """The feed lands in three parts; each part starts the stream anew, and the last one is replayed."""
    ends = [stop("A", departure="0900"), stop("B", arrival="1000")]
    move = lambda: message("0003", "t")
    records = feed(spark, [
        (instant(2, 8), activation("t", "U")), (instant(2, 9), move()), (instant(3, 8), move()), (instant(3, 9), move()),
        (instant(4, 12), move()),                        # its activation comes in the next part
        (instant(4, 11), activation("t", "U")), (instant(2, 7), activation("t", "U")),
        (instant(4, 10), move()), (instant(2, 7, 30), move()), (instant(4, 13), message("0003", "unknown"), move())])
    job, parts = TimetableRefresh(spark, f"{scratch}/tables"), [(0, 4), (4, 5), (5, 10)]
    for part, (first, end) in enumerate(parts):
        lines = timetable(spark, [schedule("U", ends)], landed=instant(1 + part))
        if part == 1:
            lines = lines.limit(0)
        lines.write.mode("append").parquet(f"{scratch}/lines")
        landed = records.where(f"offset >= {first} and offset < {end}")
        if part == 2:
            landed = landed.union(landed)  # repeated records give repeated rows
        landed.write.mode("append").parquet(f"{scratch}/feed")
        run_to_end(start_timetable_refresh(spark, f"{scratch}/feed", f"{scratch}/lines", job, f"{scratch}/checkpoint"))
    at = lambda *when: instant(*when).replace(tzinfo=None)
    once = {(1, at(2, 8), at(1)), (2, at(2, 8), at(1)), (4, at(4, 11), at(3))}
    # Record 3 comes more than a day after the activation before it, and so does record 7.
    twice = {(8, at(2, 7), at(1)), (9, at(4, 11), at(3))}

    def found():
        return sorted((r.offset, r.activation_rowtime, r.schedule_version_time) for r in job.matches().collect())

    assert found() == sorted([*once, *twice, *twice])
    again = landed.selectExpr("partition", "offset", "rowtime", "text", "null source_file", "cast(null as long) line_no",
                              "cast(null as timestamp) landed_at", "cast(null as binary) val").unionByName(
        lines.selectExpr("*"), allowMissingColumns=True)
    last = max(r.batch_id for r in spark.read.parquet(f"{scratch}/tables/matches").select("batch_id").distinct().collect())
    job.process(again, last)
    assert found() == sorted([*once, *twice, *twice])


@pytest.mark.parametrize("per_batch", [None, 1])
def test_later_timetable_files_replace_earlier_lines(spark, tmp_path, scratch, per_batch):
    folder, job = tmp_path / "landed", TimetableFiles(spark, scratch)
    folder.mkdir()
    line = lambda uid, end: json.dumps({"JsonScheduleV1": schedule(uid, [stop("A"), stop(end)])}).encode()
    place = lambda name: json.dumps({"TiplocV1": {"tiploc_code": "A", "description": name}}).encode()
    for name, lines in (("b.json.gz", [line("U", "X"), line("U", "Y"), line("V", "Y"), b'{"JsonScheduleV1": \xff}', place("old")]),
                        ("a.json.gz", [line("V", "Z"), b"no json", place("new")])):
        (folder / name).write_bytes(gzip.compress(b"\n".join(lines) + b"\n"))
        run_to_end(start_timetable_files(spark, str(folder), job, f"{scratch}/checkpoint", per_batch))
    assert {(r.schedule_key[0], r.destination_tiploc_code) for r in job.schedule().collect()} == {("U", "Y"), ("V", "Z")}
    assert [r.description for r in job.tiploc().collect()] == ["new"]


def test_many_tasks_parse_the_lines_of_one_compressed_file(spark, tmp_path):
    lines = [b"%d" % i for i in range(4000)]
    (tmp_path / "full.json.gz").write_bytes(gzip.compress(b"\n".join(lines) + b"\n"))
    read = spark.read.text(str(tmp_path)).selectExpr(
        "_metadata.file_path source_file", "_metadata.file_modification_time landed_at", "cast(value as binary) val")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = in_file_order(read).selectExpr("val", "line_no", "spark_partition_id() part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [bytes(r.val) for r in sorted(rows, key=lambda r: r.line_no)] == lines
    assert max(sum(r.part == part for r in rows) for part in range(4)) < 2000


def test_a_late_report_withdraws_an_alert(spark, scratch):
    def report(train, minute, run, place="A"):
        return message("0003", train, actual_timestamp=millis(instant(5, 8, minute)), next_report_run_time=run, loc_stanox=place)

    records = feed(spark, [
        (instant(5, 8), report("t", 0, "5"), report("t", 20, "5"), report("u", 0, "5"), report("v", 0, "x"), report("w", 0, "60")),
        (instant(5, 9), message("0002", "u", canx_timestamp=millis(instant(5, 8, 30)))),
        (instant(5, 8, 59), report("t", 5, "9", "late")), (instant(5, 8, 58), report("t", 20, "5", "B"))])
    job, seen = OverdueTrains(spark, f"{scratch}/tables"), []
    for first, end in ((0, 2), (2, 3), (3, 4)):
        records.where(f"offset >= {first} and offset < {end}").write.mode("append").parquet(f"{scratch}/feed")
        run_to_end(start_overdue_trains(spark, f"{scratch}/feed", job, f"{scratch}/checkpoint"))
        seen.append({(r.train_id, r.last_report_at.minute, r.loc_stanox, r.resumed_at and r.resumed_at.minute) for r in job.alerts().collect()})
    assert seen[0] == {("t", 0, "A", 20), ("t", 20, "A", None), ("u", 0, "A", 30)}
    assert seen[1] == {("t", 5, "late", 20), ("t", 20, "A", None), ("u", 0, "A", 30)}
    assert seen[2] == {("t", 5, "late", 20), ("t", 20, "B", None), ("u", 0, "A", 30)}
