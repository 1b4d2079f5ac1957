"""One made-up train, end to end: locations, operator, timetable line and one envelope."""

import datetime as dt
import json

import pytest

from signalbox.plans import activations as act
from signalbox.plans import events, lookups

LANDED = dt.datetime(2023, 12, 31, 2, 0)
ROWTIME = dt.datetime(2024, 1, 1, 9, 5)

LOCATION_COLUMNS = ("location_id tiploc name description crs nlc stanox latitude longitude notes isOffNetwork "
                    "timingPointType").split()


@pytest.fixture()
def world(spark):
    # Made-up reference rows, timetable line and envelope for the test.
    locs = spark.createDataFrame(
        [("1", "ALPHA", "Alpha", "Alpha Central", "", "", "101", "51.5", "-0.1", "", "false", "", 1),
         ("2", "OMEGA", "Omega", "Omega Road", "", "", "202", "52.5", "-1.1", "", "false", "", 2),
         ("3", "", "Blank", "Blank", "", "", "303", "", "", "", "", "", 3),
         ("4", "ZED", "Zed", "Zed", "", "", "", "n/a", "1,5", "", "", "", 4)],
        ", ".join(f"{c} string" for c in LOCATION_COLUMNS) + ", line_no long")
    ops = spark.createDataFrame([("Old Name", "", "20", "", 1), ("Example Rail", "", "20", "", 2)],
                                "company_name string, business_code string, toc_id string, atoc_code string, "
                                "line_no long")
    line = {"JsonScheduleV1": {"CIF_train_uid": "A00001", "schedule_start_date": "2024-01-01",
                               "CIF_stp_indicator": "P", "train_status": "1",
                               "schedule_segment": {"CIF_power_type": "E", "schedule_location": [
                                   {"tiploc_code": "ALPHA", "public_departure": "0800", "platform": "1"},
                                   {"tiploc_code": "OMEGA", "public_arrival": "0857", "platform": "2"}]}}}
    cancelled = {"JsonScheduleV1": {"CIF_train_uid": "A00002", "schedule_start_date": "2024-01-01",
                                    "CIF_stp_indicator": "C"}}
    tt = spark.createDataFrame(
        [("cif/full/toc-full.json.gz", 1, LANDED, bytearray(json.dumps(line).encode())),
         ("cif/full/toc-full.json.gz", 2, LANDED, bytearray(json.dumps(cancelled).encode())),
         ("cif/full/toc-full.json.gz", 3, LANDED, bytearray(b"\xff\xfe not utf-8"))],
        "source_file string, line_no long, landed_at timestamp, val binary")
    text = json.dumps([
        {"header": {"msg_type": "0001"},
         "body": {"train_id": "T1", "train_uid": "A00001", "schedule_start_date": "2024-01-01",
                  "schedule_type": "O", "schedule_source": "C", "toc_id": "20", "sched_origin_stanox": "00101"}},
        {"header": {"msg_type": "0003"},
         "body": {"train_id": "T1", "event_type": "ARRIVAL", "planned_event_type": "DESTINATION",
                  "loc_stanox": "00202", "actual_timestamp": "1704099600000", "platform": "2",
                  "variation_status": "LATE", "timetable_variation": "3"}},
        {"header": {"msg_type": "0003"}, "body": {"train_id": "UNKNOWN", "loc_stanox": "00202"}}])
    feed = spark.createDataFrame([(0, 0, ROWTIME, text)], "partition int, offset long, rowtime timestamp, text string")
    located = lookups.locations_with_order(locs)
    by_stanox = lookups.locations_by_stanox(located)
    versions = lookups.schedule_versions(tt)
    messages = act.feed_messages(feed)
    history = act.activation_history(act.activation_messages(messages), versions,
                                     located.drop("line_no"), by_stanox, lookups.toc_codes(ops))
    return {"located": located, "by_stanox": by_stanox, "versions": versions, "messages": messages,
            "history": history}


def test_lookups(world):
    locs = {r["tiploc"]: r for r in world["located"].collect()}
    assert set(locs) == {"ALPHA", "OMEGA", "ZED"}
    assert locs["ZED"]["stanox"] == "00000" and tuple(locs["ZED"]["lat_lon"]) == (None, None)
    assert {r["stanox"] for r in world["by_stanox"].collect()} == {"00101", "00202"}
    assert [r["schedule_key"] for r in world["versions"].collect()] == ["A00001/2024-01-01/P"]


def test_movement(world):
    moves = events.movement_rows(events.enriched_events(world["messages"], world["history"],
                                                        world["by_stanox"])).collect()
    assert len(moves) == 1
    m = moves[0]
    assert m["msg_key"] == "T1/DESTINATION/00202"
    assert m["actual_timestamp"] == dt.datetime(2024, 1, 1, 9, 0)
    assert (m["schedule_key"], m["schedule_type"]) == ("A00001/2024-01-01/P", "C")
    assert (m["late_ind"], m["variation"], m["platform"]) == (1, "3 MINS LATE", "Platform 2")
    assert (m["toc"], m["power_type"], m["schedule_num_stops"]) == ("Example Rail", "Electric", 2)
    assert m["sched_origin_desc"] == "Alpha Central" and m["origin_description"] == "Alpha Central"
    assert m["mvt_description"] == "Omega Road" and m["destination_description"] == "Omega Road"


def test_fix_typos_uses_the_schedule_type(world, spark):
    history = act.activation_messages(world["messages"], fix_typos=True).collect()
    assert history[0]["schedule_type"] == "P"
