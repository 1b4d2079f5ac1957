"""Scalar expressions on small hand-made rows."""

import datetime as dt

from signalbox import codes
from signalbox.functions import (
    composite_key, decode_codes, epoch_ms_to_timestamp, fill_default, geo_point, late_indicator, pad_code,
    parse_date, platform_label, route_endpoints, swap_schedule_type, utc_day, utc_hour, variation_label,
    whole_number,
)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_epoch_and_dates(spark):
    got = one(spark, epoch_ms_to_timestamp("s"), [("1704099600000",), ("",), ("abc",), (None,)], "s string")
    assert got[0] == dt.datetime(2024, 1, 1, 9, 0)
    assert got[1:] == [None, None, None]
    assert one(spark, parse_date("s"), [("2024-01-31",), ("2024-13-01",), ("",)], "s string") == \
        [dt.date(2024, 1, 31), None, None]


def test_composite_key_keeps_empty_slots(spark):
    assert one(spark, composite_key("a", "b", "c"), [("a", None, "c")], "a string, b string, c string") == ["a//c"]


def test_pad_code(spark):
    assert one(spark, pad_code("s"), [("101",), ("",), ("123456",), (None,)], "s string") == \
        ["00101", "00000", "12345", None]


def test_geo_point_is_never_null(spark):
    got = one(spark, geo_point("a", "b"), [("51.5", "n/a"), ("1,5", ""), (None, None)], "a string, b string")
    assert [tuple(p) for p in got] == [(51.5, None), (None, None), (None, None)]


def test_labels(spark):
    rows = [("LATE", "3"), ("EARLY", "2"), ("ON TIME", ""), ("OFF ROUTE", "1"), ("LATE", None), (None, None)]
    schema = "s string, m string"
    assert one(spark, late_indicator("s"), rows, schema) == [1, 0, 0, None, 1, None]
    assert one(spark, variation_label("s", "m"), rows, schema) == \
        ["3 MINS LATE", "2 MINS EARLY", "ON TIME", None, None, None]
    assert one(spark, platform_label("p"), [(None,), ("",), (" 2",), ("1",)], "p string") == \
        ["", "", "Platform  2", "Platform 1"]


def test_code_tables(spark):
    assert sum(len(t) for t in (codes.TRAIN_STATUS, codes.POWER_TYPE, codes.SEATING_CLASSES, codes.RESERVATIONS,
                                codes.SLEEPING_ACCOMMODATION, codes.TRAIN_CATEGORY)) == 82
    got = one(spark, decode_codes("c", codes.SEATING_CLASSES), [("",), ("S",), ("X",), (None,)], "c string")
    assert got == ["First and standard", "Standard only", None, None]
    assert one(spark, decode_codes("c", codes.TRAIN_CATEGORY), [("BR",)], "c string") == \
        ["Buses & Ships: Bus – Replacement due to engineering work"]


def test_swap_default_and_numbers(spark):
    assert one(spark, swap_schedule_type("s"), [("O",), ("P",), ("N",), (None,)], "s string") == ["P", "O", "N", None]
    assert one(spark, fill_default("s", "No ID"), [(None,), ("",)], "s string") == ["No ID", ""]
    assert one(spark, whole_number("s"), [("7",), ("",), ("x",), ("2.5",)], "s string") == [7, None, None, None]


def test_route_endpoints(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), (None,)], "a array<int>")
    first, last, n = route_endpoints("a")
    assert [tuple(r) for r in df.select(first, last, n).collect()] == [(1, 3, 3), (None, None, 0), (None, None, None)]


def test_utc_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 2, 23, 59, 59),)], "t timestamp")
    r = df.select(utc_day("t"), utc_hour("t")).first()
    assert r[0] == dt.date(2026, 11, 2) and r[1] == dt.datetime(2026, 11, 2, 23, 0)
