"""Unnesting, routing and flattening of made-up envelopes."""

import datetime as dt

from signalbox.operators.messages import unnest_messages
from signalbox.plans.activations import feed_messages
from signalbox.plans.audits import feed_rejects
from signalbox.plans.describers import describer_messages
from signalbox.schemas import MOVEMENT_MESSAGE

ROWTIME = dt.datetime(2026, 11, 2, 8, 0)


def feed(spark, texts):
    return spark.createDataFrame([(0, i, ROWTIME, s) for i, s in enumerate(texts)],
                                 "partition int, offset long, rowtime timestamp, text string")


def test_empty_null_and_truncated_give_no_rows(spark):
    df = feed(spark, ["[]", None, '[{"header": {"msg_type": "0003"}', "not json", '{"header": {}}'])
    assert unnest_messages(df, MOVEMENT_MESSAGE).count() == 0


def test_bare_number_keeps_positions(spark):
    df = feed(spark, ['[{"header": {"msg_type": "0001"}}, 5, {"header": {"msg_type": "0003"}}]'])
    rows = feed_messages(df).select("pos", "msg.header.msg_type").collect()
    assert [(r[0], r[1]) for r in rows] == [(1, "0001"), (3, "0003")]


def test_rejects_name_their_reason(spark):
    df = feed(spark, [None, "[1", "[]", '[5, {"body": {}}, {"header": {"msg_type": "0004"}}, '
                                         '{"header": {"msg_type": "0003"}}]'])
    got = sorted((r["offset"], r["pos"], r["reason"]) for r in feed_rejects(df).collect())
    assert got == [(0, None, "null_text"), (1, None, "not_array"), (2, None, "empty"),
                   (3, 1, "not_object"), (3, 2, "no_type"), (3, 3, "other_type")]


def test_first_present_wrapper_wins(spark):
    texts = ['[{"SH_MSG": {"msg_type": "SH", "time": "1", "area_id": "X", "address": "01", "data": "FF"}}, '
             '{"CT_MSG": {"msg_type": "CT", "time": "1793577696619", "area_id": "EV", "report_time": "1200"}}, '
             '{"ZZ_MSG": {"msg_type": "ZZ"}}, {"CA_MSG": {}}, '
             '{"CA_MSG": {"msg_type": "CA", "from": "0268", "to": "2229", "descr": "4A00"}}]']
    rows = describer_messages(feed(spark, texts)).collect()
    sh, ct, zz, empty_ca, ca = rows
    assert (sh["msg_type"], sh["time"], sh["area_id"], sh["address"], sh["data"]) == (None, None, None, "01", "FF")
    assert ct["msg_type"] == "CT" and ct["report_time"] is None and ct["time"] == dt.datetime(2026, 11, 2, 0, 1, 36, 619000)
    assert zz["msg_type"] == "UNKNOWN MESSAGE TYPE"
    assert empty_ca["msg_type"] is None and empty_ca["description"] is None
    assert (ca["from_berth"], ca["to_berth"], ca["description"]) == ("0268", "2229", "4A00")
    fixed = describer_messages(feed(spark, texts), fix_typos=True).collect()
    assert fixed[0]["msg_type"] == "SH" and fixed[1]["report_time"] == "1200"
