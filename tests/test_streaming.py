"""Streams over made-up landed files equal the batch results, across restarts and replays."""

import datetime as dt
import json

from signalbox.plans import activations as act
from signalbox.plans import events, lookups
from signalbox.plans.describers import train_describers
from signalbox.streaming.common import keep_state_on_disk, run_to_end
from signalbox.streaming.describers import start_describer_stream
from signalbox.streaming.event_time import late_matches, latest_matches, stream_as_of_matches
from signalbox.streaming.live import LiveEnrichment, LiveLookups, start_live_enrichment
from signalbox.streaming.schedule import current_schedule, schedule_upsert_step, start_schedule_stream
from signalbox.streaming.windows import current_late_counts, start_late_movements_hourly

ENVELOPE = "partition int, offset long, rowtime timestamp, text string"
T0 = dt.datetime(2026, 11, 2, 8, 0)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_describer_stream_survives_a_restart(spark, scratch):
    # Made-up signalling envelopes.
    rows = [(0, i, T0 + dt.timedelta(minutes=i),
             json.dumps([{"CA_MSG": {"time": "1793577696619", "area_id": "EV", "msg_type": "CA",
                                     "from": f"{i:04d}", "to": f"{i + 1:04d}", "descr": "4A00"}}]))
            for i in range(6)]
    feed = spark.createDataFrame(rows, ENVELOPE)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(feed.where("offset < 3"), landing)
    run_to_end(start_describer_stream(spark, landing, out, ckpt, max_files_per_trigger=1))
    land(feed.where("offset >= 3"), landing)
    run_to_end(start_describer_stream(spark, landing, out, ckpt, max_files_per_trigger=1))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == \
        sorted(map(tuple, train_describers(feed).collect()))


def _world(spark):
    # Made-up timetable, locations and operators for the live stream.
    line = {"JsonScheduleV1": {"CIF_train_uid": "A00001", "schedule_start_date": "2026-11-02",
                               "CIF_stp_indicator": "P", "train_status": "P",
                               "schedule_segment": {"schedule_location": [{"tiploc_code": "ALPHA"}]}}}
    tt = spark.createDataFrame([("cif/full/toc-full.json.gz", 1, T0 - dt.timedelta(days=1),
                                 bytearray(json.dumps(line).encode()))],
                               "source_file string, line_no long, landed_at timestamp, val binary")
    locs = spark.createDataFrame([("1", "ALPHA", "Alpha", "Alpha", "", "", "101", "51.5", "-0.1", "", "", "", 1)],
                                 "location_id string, tiploc string, name string, description string, crs string, "
                                 "nlc string, stanox string, latitude string, longitude string, notes string, "
                                 "isOffNetwork string, timingPointType string, line_no long")
    ops = spark.createDataFrame([("Example Rail", "", "20", "", 1)],
                                "company_name string, business_code string, toc_id string, atoc_code string, "
                                "line_no long")
    reasons = spark.createDataFrame([("M1", "Fault", "FLT", 1)],
                                    "canx_reason_code string, canx_reason string, canx_abbrev string, line_no long")
    located = lookups.locations_with_order(locs)
    return LiveLookups(lookups.schedule_versions(tt), located.drop("line_no"), lookups.locations_by_stanox(located),
                       lookups.toc_codes(ops), lookups.cancellation_reason(reasons))


def _activation(train_id):
    return {"header": {"msg_type": "0001"},
            "body": {"train_id": train_id, "train_uid": "A00001", "schedule_start_date": "2026-11-02",
                     "schedule_type": "O", "toc_id": "20"}}


def _movement(train_id, minutes):
    return {"header": {"msg_type": "0003"},
            "body": {"train_id": train_id, "loc_stanox": "00101", "variation_status": "LATE",
                     "timetable_variation": "2", "actual_timestamp": str(1793606400000 + minutes * 60000)}}


def test_live_stream_equals_batch_with_an_activation_arriving_late(spark, scratch):
    # Offsets 0-1 carry movements stamped after the activation at offset 2, which arrives later
    # in the log but with an earlier record time.
    rows = [(0, 0, T0 + dt.timedelta(minutes=30), json.dumps([_movement("T1", 30)])),
            (0, 1, T0 + dt.timedelta(minutes=40), json.dumps([_movement("T1", 40), _movement("T9", 40)])),
            (0, 2, T0 + dt.timedelta(minutes=10), json.dumps([_activation("T1")])),
            (0, 3, T0 + dt.timedelta(hours=9), json.dumps([_movement("T1", 540)])),
            (0, 4, T0 + dt.timedelta(hours=9), json.dumps([_movement("T1", 541)]))]
    feed = spark.createDataFrame(rows, ENVELOPE)
    lk = _world(spark)
    job = LiveEnrichment(spark, f"{scratch}/tables", lk, delay_seconds=3600)
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for offset in range(3):
        land(feed.where(f"offset = {offset}"), landing)
    run_to_end(start_live_enrichment(spark, landing, job, ckpt, max_files_per_trigger=1))
    for offset in range(3, 5):
        land(feed.where(f"offset = {offset}"), landing)
    run_to_end(start_live_enrichment(spark, landing, job, ckpt, max_files_per_trigger=1))
    job.process(feed.where("offset = 4"), 4)
    job.flush()

    messages = act.feed_messages(feed)
    history = act.activation_history(act.activation_messages(messages), lk.schedule_versions, lk.locations,
                                     lk.by_stanox, lk.toc_codes)
    batch = events.movement_rows(events.enriched_events(messages, history, lk.by_stanox))
    streamed = job.table("train_movements")
    assert streamed.count() == 4
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert job.table("train_activations").count() == 1
    assert job.progress().where("held_back > 0").count() > 0


def test_live_stream_resumes_after_a_flush_and_sees_a_new_timetable(spark, scratch):
    # Made-up feed: T1 runs from the start; the schedule of T2 lands before the second batch only.
    first = _world(spark)
    line = {"JsonScheduleV1": {"CIF_train_uid": "B00002", "schedule_start_date": "2026-11-02",
                               "CIF_stp_indicator": "P", "train_status": "P"}}
    newer = spark.createDataFrame([("cif/full/toc-full.json.gz", 2, T0 + dt.timedelta(minutes=15),
                                    bytearray(json.dumps(line).encode()))],
                                  "source_file string, line_no long, landed_at timestamp, val binary")
    landed = [first.schedule_versions]

    def read_lookups():
        return LiveLookups(landed[-1], first.locations, first.by_stanox, first.toc_codes, first.reasons)

    other = _activation("T2")
    other["body"]["train_uid"] = "B00002"
    batches = [[(0, 0, T0, json.dumps([_activation("T1")])),
                (0, 1, T0 + dt.timedelta(minutes=10), json.dumps([_movement("T1", 10)]))],
               [(0, 2, T0 + dt.timedelta(minutes=20), json.dumps([other])),
                (0, 3, T0 + dt.timedelta(minutes=30), json.dumps([_movement("T1", 30), _movement("T2", 30)]))]]
    job = LiveEnrichment(spark, f"{scratch}/tables", read_lookups, delay_seconds=3600)
    job.process(spark.createDataFrame(batches[0], ENVELOPE), 0)
    job.flush()
    landed.append(first.schedule_versions.unionByName(lookups.schedule_versions(newer)))
    job.process(spark.createDataFrame(batches[1], ENVELOPE), 1)
    job.flush()
    job.flush()
    moves = job.table("train_movements").select("train_id", "actual_timestamp").collect()
    assert sorted((r["train_id"], r["actual_timestamp"].minute) for r in moves) == [("T1", 10), ("T1", 30), ("T2", 30)]


def test_facts_behind_the_watermark_are_matched_from_the_history(spark):
    # Made-up movements; the stream's output has the first one only.
    rows = [(0, 1, T0 + dt.timedelta(minutes=5), json.dumps([_movement("T1", 5)])),
            (0, 2, T0 + dt.timedelta(minutes=1), json.dumps([_movement("T1", 1), _movement(None, 1)]))]
    messages = act.feed_messages(spark.createDataFrame(rows, ENVELOPE))
    history = spark.createDataFrame(
        [("T1", "old", T0, 0, 0, 1), ("T1", "new", T0 + dt.timedelta(minutes=3), 0, 0, 2)],
        "train_id string, schedule_key string, rowtime timestamp, partition int, offset long, pos int")
    done = messages.where("offset = 1").select("partition", "offset", "pos")
    found = late_matches(messages, history, done).orderBy("pos").collect()
    assert [(r["offset"], r["pos"], r["train_id"], r["schedule_key"], r["matched"]) for r in found] == \
        [(2, 1, "T1", "old", True), (2, 2, None, None, False)]


def test_facts_without_a_train_id_take_no_state(spark, scratch):
    # Made-up rows; the last one moves the watermark past the others.
    rows = [("v", "T1", T0, 1, "key"), ("f", "T1", T0 + dt.timedelta(minutes=5), 2, None),
            ("f", None, T0 + dt.timedelta(minutes=5), 3, None), ("f", "end", T0 + dt.timedelta(days=1), 4, None)]
    tagged = spark.createDataFrame(rows, "kind string, train_id string, event_time timestamp, offset long, schedule_key string") \
        .selectExpr("*", "unix_micros(event_time) t_us", "0 partition", "1 pos")
    tagged.write.parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    matches = stream_as_of_matches(spark.readStream.schema(tagged.schema).parquet(f"{scratch}/in"), "6 hours")
    run_to_end(matches.writeStream.format("parquet").option("path", f"{scratch}/out")
               .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    found = spark.read.parquet(f"{scratch}/out").where("train_id is null or train_id <> 'end'").collect()
    assert [(r["offset"], r["schedule_key"]) for r in found] == [(2, "key")]


def test_a_late_activation_corrects_earlier_matches(spark, scratch):
    """Each copy of a fact that was delivered twice is corrected."""
    def minute(m):
        return T0 + dt.timedelta(minutes=m)

    # Made-up rows in three deliveries; the day's end in the first moves the watermark past its facts.
    deliveries = [
        [("v", "T1", minute(0), 1, "first"), ("f", "T1", minute(5), 2, None), ("f", "T1", minute(20), 3, None),
         ("f", "T1", minute(20), 3, None), ("f", "T2", minute(20), 4, None), ("f", "end", minute(1440), 5, None)],
        [("f", "end", minute(1441), 6, None)],
        [("v", "T1", minute(10), 7, "late"), ("v", "T2", minute(20), 8, "late"), ("v", "T2", minute(21), 9, "later"),
         ("f", "end", minute(1442), 10, None)],
    ]
    keep_state_on_disk(spark)
    for rows in deliveries:
        tagged = spark.createDataFrame(rows, "kind string, train_id string, at timestamp, offset long, schedule_key string") \
            .selectExpr("* except (at)", "unix_micros(at) t_us", "0 partition", "1 pos", "if(kind = 'f', at, null) event_time")
        land(tagged, f"{scratch}/in")
        matches = stream_as_of_matches(spark.readStream.schema(tagged.schema).parquet(f"{scratch}/in"), "6 hours", 2 * 86_400)
        run_to_end(matches.writeStream.format("parquet").option("path", f"{scratch}/out")
                   .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    written = spark.read.parquet(f"{scratch}/out").where("train_id <> 'end'")
    assert sorted((r["offset"], r["revision"], r["schedule_key"] or "") for r in written.collect()) == \
        [(2, 0, "first"), (3, 0, "first"), (3, 0, "first"), (3, 1, "late"), (3, 1, "late"), (4, 0, ""), (4, 1, "late")]
    assert sorted((r["offset"], r["schedule_key"]) for r in latest_matches(written).collect()) == \
        [(2, "first"), (3, "late"), (3, "late"), (4, "late")]


def test_schedule_stream_replay_adds_nothing(spark, scratch):
    lines = [{"JsonScheduleV1": {"CIF_train_uid": f"U{i}", "schedule_start_date": "2026-11-02",
                                 "CIF_stp_indicator": "P", "train_status": "P"}} for i in range(4)]
    df = spark.createDataFrame([("cif/full/toc-full.json.gz", i, T0, bytearray(json.dumps(v).encode()))
                                for i, v in enumerate(lines)],
                               "source_file string, line_no long, landed_at timestamp, val binary")
    landing, history, ckpt = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ckpt"
    land(df.where("line_no < 2"), landing)
    run_to_end(start_schedule_stream(spark, landing, history, ckpt, max_files_per_trigger=1))
    land(df.where("line_no >= 2"), landing)
    run_to_end(start_schedule_stream(spark, landing, history, ckpt, max_files_per_trigger=1))
    schedule_upsert_step(history)(df.where("line_no >= 2"), 1)
    assert spark.read.parquet(history).count() == 4
    assert sorted(r[0] for r in current_schedule(spark, history).collect()) == \
        sorted(r[0] for r in lookups.schedule(lookups.schedule_versions(df)).collect())


def test_hourly_late_counts_take_late_rows(spark, scratch):
    rows = [(T0 + dt.timedelta(minutes=5), 1, "A"), (T0 + dt.timedelta(minutes=65), 1, "A"),
            (T0 + dt.timedelta(minutes=6), 0, "A"), (None, 1, "A"), (T0 + dt.timedelta(minutes=7), 1, None)]
    df = spark.createDataFrame(rows, "actual_timestamp timestamp, late_ind int, toc string")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(df.where("actual_timestamp > '2026-11-02 09:00:00'"), landing)
    run_to_end(start_late_movements_hourly(spark, landing, out, ckpt, max_files_per_trigger=1))
    land(df.where("actual_timestamp <= '2026-11-02 09:00:00' or actual_timestamp is null"), landing)
    run_to_end(start_late_movements_hourly(spark, landing, out, ckpt, max_files_per_trigger=1))
    got = sorted((r["window_start"].hour, r["toc"] or "", r["late_movements"])
                 for r in current_late_counts(spark, out).collect())
    assert got == [(8, "", 1), (8, "A", 1), (9, "A", 1)]


def test_positions_stream_keeps_the_latest_per_train(spark, scratch):
    from signalbox.streaming.positions import current_positions, positions_upsert_step, start_positions_stream
    cols = ("train_id string, actual_timestamp timestamp, event_type string, loc_stanox string, "
            "mvt_description string, platform string, variation string, toc string, rowtime timestamp, "
            "partition int, offset long, pos int")
    rows = [("T1", T0, "DEPARTURE", "1", "A", "", "ON TIME", "X", T0, 0, 0, 1),
            ("T1", T0 + dt.timedelta(minutes=5), "ARRIVAL", "2", "B", "", "ON TIME", "X", T0, 0, 1, 1),
            ("T1", T0 + dt.timedelta(minutes=5), "DEPARTURE", "2", "B", "", "ON TIME", "X", T0, 0, 2, 1),
            ("T1", T0 + dt.timedelta(minutes=1), "ARRIVAL", "9", "Z", "", "ON TIME", "X", T0, 0, 3, 1),
            ("T2", None, "ARRIVAL", "3", "C", "", "ON TIME", "X", T0, 0, 4, 1)]
    df = spark.createDataFrame(rows, cols)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/positions", f"{scratch}/ckpt"
    land(df.where("offset < 2"), landing)
    run_to_end(start_positions_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    land(df.where("offset >= 2"), landing)
    run_to_end(start_positions_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    positions_upsert_step(table)(df.where("offset >= 2"), 1)
    got = [(r["train_id"], r["event_type"], r["loc_stanox"]) for r in current_positions(spark, table).collect()]
    assert got == [("T1", "DEPARTURE", "2")]
