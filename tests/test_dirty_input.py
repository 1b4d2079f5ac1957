"""Malformed feed text, file lines and numbers, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from signalbox.functions.scalars import decimal_number, epoch_ms_to_timestamp, json_elements, json_object
from signalbox.operators.messages import unnest_messages
from signalbox.plans.describers import train_describers
from signalbox.schemas import SIGNAL_MESSAGE

FEED = "partition int, offset long, rowtime timestamp, text string"


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


@pytest.mark.parametrize("text, elements", [
    ('[{"a":1}]', ['{"a":1}']), ("[]", []), ('[{"a":1}] junk', None), ("[1],[2]", None), ("[{'a':1}]", None),
    ('[{"a":1}]] junk', None), ('[1]]', None), ('[1],["x"]', None), ("[1],", None), ("", None), ("[[]]", ["[]"]),
    ('{"a":1}', None), ('[{"a":1}', None), (None, None), ("5", None)])
def test_only_whole_arrays_have_elements(spark, text, elements):
    assert one(spark, text, json_elements) == elements


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), ('{"a":1} x', False), ('{"a":1},{"b":2}', False), ("{'a':1}", False), ("[1]", False), ("7", False),
    ('{"a":1}] junk', False), ('{"a":1}}', False), ('{"a":1},', False), (' {"a":[]} ', True), ("{}", True)])
def test_only_whole_objects_count(spark, text, whole):
    assert (one(spark, text, json_object) is not None) == whole


def test_instants_out_of_range_are_null(spark):
    assert one(spark, "99999999999999999", epoch_ms_to_timestamp) is None
    assert one(spark, "-9223372036854776", epoch_ms_to_timestamp) is None
    assert one(spark, "1762041600000", epoch_ms_to_timestamp) is not None


@pytest.mark.parametrize("text, value", [("51.5", 51.5), (" -.5 ", -0.5), ("1e1", 10.0), ("NaN", None), ("Infinity", None),
                                         ("1.5d", None), ("51,5", None), ("", None)])
def test_coordinates_are_decimal_numbers(spark, text, value):
    assert one(spark, text, decimal_number) == value


def test_text_elements_are_not_messages(spark):
    feed = spark.createDataFrame([(0, 1, None, r'["{\"CA_MSG\":{}}", {"CA_MSG":{}}, 3]')], FEED)
    assert [r.pos for r in unnest_messages(feed, SIGNAL_MESSAGE).collect()] == [2]


def test_messages_are_found_however_the_array_is_spaced(spark):
    # Made-up envelope: texts that look like messages, and messages with spaces and line ends around them.
    text = r'[ "  {\"CA_MSG\":{}}", "{ \"CA_MSG\":{}}" , ' + '\n\t { "CA_MSG" : {} } ,\r\n{}, "\\t{}", null ]'
    feed = spark.createDataFrame([(0, 1, None, text)], FEED)
    assert [r.pos for r in unnest_messages(feed, SIGNAL_MESSAGE).collect()] == [3, 4]


def test_a_repeated_key_does_not_turn_texts_into_messages(spark):
    feed = spark.createDataFrame([(0, 1, None, r'["{\"CA_MSG\":{}}", {"CA_MSG":{"a":1,"a":2}}]')], FEED)
    assert [r.pos for r in unnest_messages(feed, SIGNAL_MESSAGE).collect()] == [2]


def test_a_wrapper_key_that_holds_null_is_present(spark):
    feed = spark.createDataFrame([(0, 1, None, '[{"CA_MSG":null},{"XZ_MSG":{}}]')], FEED)
    assert {r.msg_type for r in train_describers(feed).collect()} == {None, "UNKNOWN MESSAGE TYPE"}
