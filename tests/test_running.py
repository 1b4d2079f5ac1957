"""Worked examples of section times and of the forecast of arrival delays."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rail import feed, instant, message, millis
from signalbox.plans import activations as act
from signalbox.plans import running


def report(train, minute, place, kind="ARRIVAL", late=0, **more):
    actual = instant(5, 10) + timedelta(minutes=minute)
    return message("0003", train, loc_stanox=place, event_type=kind, actual_timestamp=millis(actual),
                   planned_timestamp=millis(actual - timedelta(minutes=late)), **more)


def test_sections_with_equal_times_and_repeated_records(spark):
    run = [report("t", 0, "A"), report("t", 0, "B", None, late=0), report("t", 10, "C", late=4), report("t", 12, "C", "DEPARTURE", 5),
           report("t", 70, "B", late=2), report("t", 80, "", late=1), report("t", 90, "A"), report("u", 1, "A"), report("u", 4, "B", late=1)]
    records = [(instant(5, 12), *run), (instant(5, 13), *run[::-1]), (instant(5, 13), report(None, 5, "X"), message("0003", "t", loc_stanox="X"))]
    rows = running.section_running_times(act.feed_messages(feed(spark, records))).collect()
    got = {(r.from_stanox, r.to_stanox): (r.runs, r.mean_minutes, r.mean_lost_minutes) for r in rows}
    # At 10:00 the report without an event type comes first, so the train goes from B by A to C.
    assert got == {("B", "A"): (2, 10.0, -1.0), ("A", "C"): (1, 10.0, 4.0), ("C", "B"): (1, 58.0, -3.0), ("A", "B"): (1, 3.0, 1.0)}


@pytest.fixture(scope="module")
def trips():
    """300 made-up journeys: trains arrive twice as late as they left, and later from place P."""
    rng, found = random.Random(3), []
    for n in range(300):
        late, place = rng.randint(0, 20), rng.choice("PQ")
        arrives = 2 * late + 10 * (place == "P") + rng.randint(-3, 3)
        found.append((n, late, place, arrives, (n - 200) * 30))
    return found


def test_forecast_beats_the_mean_and_ignores_later_reports(spark, trips):
    def frame(arrivals):
        return act.feed_messages(feed(spark, [(instant(9), report(f"t{n}", start, place, "DEPARTURE", late),
                                               report(f"t{n}", start + 20, "END", late=arrivals.get(n, arrives), train_terminated="true"))
                                              for n, late, place, arrives, start in trips]))

    cut = instant(5, 10)
    rows = {r.train_id: r for r in running.forecast_arrival_delay(running.journeys(frame({})), cut).collect()}
    assert set(rows) == {f"t{n}" for n in range(200, 300)}
    mean = sum(t[3] for t in trips[:200]) / 200
    missed = sum((r.predicted_delay - r.actual_delay) ** 2 for r in rows.values())
    assert missed < 0.1 * sum((mean - r.actual_delay) ** 2 for r in rows.values())
    changed = running.forecast_arrival_delay(running.journeys(frame({n: 500 for n in range(200, 300)})), cut).collect()
    assert {r.train_id: r.predicted_delay for r in changed} == {t: r.predicted_delay for t, r in rows.items()}


def test_forecast_without_past_journeys(spark, trips):
    known = running.journeys(act.feed_messages(feed(spark, [(instant(9), report("t", 0, "P", "DEPARTURE", 4),
                                                             report("t", 9, "Q", late=8, train_terminated="true"))])))
    assert running.forecast_arrival_delay(known, instant(5)).select(F.col("predicted_delay")).first()[0] == 4.0


def test_a_berth_belongs_to_the_place_where_most_trains_report(spark):
    step = lambda minute, second=0, berth="0001", name="1A23", kind="CA": (kind, instant(5, 10, minute).replace(second=second), "EA", berth, name)
    steps = spark.createDataFrame([step(0), step(0), step(30, kind="CC"), step(50), step(5, berth="0002", name="9Z99"), step(7, kind="CB")],
                                  "msg_type string, time timestamp, area_id string, to_berth string, description string")
    messages = act.feed_messages(feed(spark, [
        (instant(6), report("111A23M1", 1, "22222"), report("111A23M1", 0, "00000"), report("111A23M2", 0, "22222"),
         report("111A23M1", 29, "11111"), report("111A23M1", 31, "22222"), report("111A23M1", 52, "33333"), report("111a23M1", 0, "33333"))]))
    rows = running.berth_locations(steps, messages).collect()
    assert [tuple(r) for r in rows] == [("EA", "0001", "22222", 2, 2 / 3)]
