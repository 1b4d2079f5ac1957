"""Approximate reports within their stated error, table loads that a rerun leaves unchanged, and consumer lag by hand."""

import datetime as dt
import math
from collections import defaultdict

from signalbox import jobs
from signalbox.functions.scalars import utc_day
from signalbox.plans.audits import consumer_lag
from signalbox.plans.reports import reinstated_cancellations


def test_delay_quantiles_follow_the_rank_rule(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    moves = jobs.train_movements(spark, base).collect()
    values = defaultdict(list)
    for r in moves:
        if r["variation_status"] == "LATE":
            try:
                m = int(r["timetable_variation"])
            except (TypeError, ValueError):
                continue
            values[r["toc"]].append(m)
    got = {r["toc"]: r for r in jobs.delay_quantiles_by_operator(spark, base).collect()}
    assert set(got) == set(values)
    for toc, ms in values.items():
        ms.sort()
        n = len(ms)
        assert got[toc]["late_rows"] == n
        for q, col in ((0.5, "median_minutes"), (0.9, "p90_minutes")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got[toc][col] in {float(v) for v in ms[lo - 1:hi]}


def test_distinct_trains_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    moves = jobs.train_movements(spark, base).where("actual_timestamp is not null")
    exact = defaultdict(set)
    for r in moves.select(utc_day("actual_timestamp").alias("d"), "train_id").collect():
        if r["train_id"] is not None:
            exact[r["d"]].add(r["train_id"])
    for r in jobs.approx_distinct_trains_per_day(spark, base).collect():
        want = len(exact[r["day"]])
        assert abs(r["trains_estimate"] - want) <= 0.05 * want


def test_table_loads_rerun_to_the_same_rows(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    first = {r[0]: r[1] for r in jobs.backfill(spark, base, f"{scratch}/tables").collect()}
    second = {r[0]: r[1] for r in jobs.backfill(spark, base, f"{scratch}/tables").collect()}
    assert first == second and len(first) == 11
    assert first["train_movements"] == jobs.train_movements(spark, base).count()
    ref = {r[0]: r[1] for r in jobs.load_reference_data(spark, base, f"{scratch}/reference").collect()}
    again = {r[0]: r[1] for r in jobs.load_reference_data(spark, base, f"{scratch}/reference").collect()}
    assert ref == again == {k: first[k] for k in ("locations", "locations_by_stanox", "cancellation_reason",
                                                  "toc_codes")}
    events = {r[0]: r[1] for r in jobs.write_event_tables(spark, base, f"{scratch}/events").collect()}
    replay = {r[0]: r[1] for r in jobs.write_event_tables(spark, base, f"{scratch}/events").collect()}
    assert events == replay == {k: first[k] for k in ("train_movements", "train_cancellations",
                                                      "train_reinstatements")}


def test_consumer_lag_by_hand(spark):
    log = spark.createDataFrame([(0, 5), (0, 9), (0, 7), (1, 0), (1, 0)], "partition int, offset long")
    commits = spark.createDataFrame(
        [("valid", "feed", 0, 8), ("none", "feed", 0, None), ("invalid", "feed", 0, -1001), ("done", "feed", 1, 1),
         ("no records", "feed", 2, 3), ("other log", "signals", 0, 8)],
        "consumer_group string, topic string, partition int, committed long")
    found = {r.consumer_group: r.lag for r in consumer_lag(commits, {"feed": log}).collect()}
    assert found == {"valid": 2, "none": 5, "invalid": 5, "done": 0, "no records": None, "other log": None}


def test_cancellations_take_the_first_reinstatement_at_or_after_them(spark):
    # Made-up trains: A is reinstated at the same minute, then hours later; B only before; C never.
    def at(minutes):
        return dt.datetime(2026, 11, 2, 8, 0) + dt.timedelta(minutes=minutes)

    cancelled = spark.createDataFrame(
        [("A", at(5), "M1"), ("A", at(6), "M2"), ("A", at(6), "M2"), ("A", at(500), "M3"), ("B", at(9), "M1"),
         ("C", at(1), "M1"), (None, at(1), "M1"), ("A", None, "M1")],
        "train_id string, canx_timestamp timestamp, canx_reason_code string")
    reinstated = spark.createDataFrame(
        [("A", at(5)), ("A", at(300)), ("A", at(200)), ("B", at(8)), (None, at(2)), ("A", None)],
        "train_id string, reinstatement_timestamp timestamp")
    found = sorted(map(tuple, reinstated_cancellations(cancelled, reinstated).collect()))
    assert found == [("A", at(5), "M1", at(5)), ("A", at(6), "M2", at(200)), ("A", at(6), "M2", at(200))]
