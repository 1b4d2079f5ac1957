"""Constraints of written tables: NOT NULL reasons, bucketed schedules, broker records as envelopes."""

import datetime as dt

import pytest

from signalbox.plans import lookups
from signalbox.sinks.tables import write_bucketed
from signalbox.sources.logs import envelopes_from_broker

REASON_SCHEMA = "canx_reason_code string, canx_reason string, canx_abbrev string, line_no long"


def test_reason_with_null_fails_the_job(spark):
    ok = spark.createDataFrame([("M1", "Fault", "FLT", 1)], REASON_SCHEMA)
    assert lookups.cancellation_reason(ok).count() == 1
    bad = spark.createDataFrame([("M1", "Fault", "FLT", 1), ("M2", None, "X", 2)], REASON_SCHEMA)
    with pytest.raises(Exception) as err:
        lookups.cancellation_reason(bad).collect()
    assert "NULL in NOT NULL column canx_reason" in str(err.value)


def test_superseded_null_reason_does_not_fail(spark):
    rows = spark.createDataFrame([("M2", None, "X", 1), ("M2", "Crew", "CRW", 2)], REASON_SCHEMA)
    assert [tuple(r) for r in lookups.cancellation_reason(rows).collect()] == [("M2", "Crew", "CRW")]


def test_schedule_written_in_six_buckets(spark, scratch):
    df = spark.createDataFrame([(f"U{i}/2026-11-02/P",) for i in range(50)], "schedule_key string")
    database = "bucket_test_" + scratch.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch}/catalog'")
    write_bucketed(df, f"{database}.schedule", "schedule_key", 6, f"{scratch}/schedule")
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {database}.schedule").collect()}
    assert detail["Num Buckets"] == "6" and "schedule_key" in detail["Bucket Columns"]
    assert spark.table(f"{database}.schedule").count() == 50


def test_broker_records_map_to_envelopes(spark):
    records = spark.createDataFrame([(3, 42, dt.datetime(2026, 11, 2, 8, 0), bytearray(b'[{"header": {}}]'))],
                                    "partition int, offset long, timestamp timestamp, value binary")
    row = envelopes_from_broker(records).first()
    assert (row["partition"], row["offset"], row["text"]) == (3, 42, '[{"header": {}}]')
