"""Made-up feed records and timetable lines for worked examples."""

import datetime as dt
import json

FEED = "partition int, offset long, rowtime timestamp, message_id string, redelivered boolean, text string"
LINES = "source_file string, line_no long, landed_at timestamp, val binary"
FULL = "cif/full/toc-full.json.gz"


def instant(day, hour=0, minute=0):
    """A UTC instant in November 2026."""
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def millis(when):
    return str(int(when.timestamp() * 1000))


def message(kind, train_id, **body):
    return {"header": {"msg_type": kind}, "body": {"train_id": train_id, **body}}


def activation(train_id, uid, run_date="2026-11-05", start="2026-11-01", **body):
    return message("0001", train_id, train_uid=uid, schedule_start_date=start, schedule_type="O",
                   tp_origin_timestamp=run_date, **body)


def feed(spark, rows):
    """``rows`` of (arrival, message, ...): one record each, in log order."""
    return spark.createDataFrame(
        [(0, at, when, f"m{at}", False, json.dumps(messages)) for at, (when, *messages) in enumerate(rows)], FEED)


def stop(tiploc, arrival=None, departure=None, platform=None):
    return {"tiploc_code": tiploc, "public_arrival": arrival, "public_departure": departure, "platform": platform}


def schedule(uid, stops, stp="P", start="2026-11-01", end="2026-12-01", days="1111111", **more):
    return {"CIF_train_uid": uid, "schedule_start_date": start, "schedule_end_date": end, "CIF_stp_indicator": stp,
            "schedule_days_runs": days, "schedule_segment": {"schedule_location": stops}, **more}


def timetable(spark, records, landed=instant(1), file=FULL):
    return spark.createDataFrame(
        [(file, at, landed, bytearray(json.dumps({"JsonScheduleV1": r}).encode())) for at, r in enumerate(records)], LINES)
