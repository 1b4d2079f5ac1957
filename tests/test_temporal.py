"""Point-in-time joins: golden cases and a property test against brute force."""

import contextlib
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from signalbox.operators.temporal import (
    with_slices, as_of_join, cut_busy_keys, temporal_join, temporal_left_join, validity_intervals,
)

T0 = dt.datetime(2026, 1, 1)


def t(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def facts_df(spark, rows):
    return spark.createDataFrame([(i, k, t(m)) for i, (k, m) in enumerate(rows)], "id int, k string, ts timestamp")


def versions_df(spark, rows):
    return spark.createDataFrame([(k, t(m), o, p) for k, m, o, p in rows],
                                 "k string, vt timestamp, o int, p string")


def matches(df):
    return {r["id"]: (None if r["v"] is None else r["v"]["p"]) for r in df.collect()}


def test_versions_at_10_and_20(spark):
    facts = facts_df(spark, [("a", 5), ("a", 10), ("a", 15), ("a", 20), ("a", 25)])
    versions = versions_df(spark, [("a", 10, 0, "v10"), ("a", 20, 0, "v20")])
    inner = temporal_join(facts, versions, "k", ("ts", "vt"), order=["o"], payload=["p"], name="v")
    assert matches(inner) == {1: "v10", 2: "v10", 3: "v20", 4: "v20"}
    left = temporal_left_join(facts, versions, "k", ("ts", "vt"), order=["o"], payload=["p"], name="v")
    assert matches(left) == {0: None, 1: "v10", 2: "v10", 3: "v20", 4: "v20"}


def test_ties_take_the_last_in_order_and_never_fan_out(spark):
    facts = facts_df(spark, [("a", 30)])
    versions = versions_df(spark, [("a", 10, 2, "late"), ("a", 10, 1, "early"), ("a", 10, 2, "late")])
    assert matches(temporal_join(facts, versions, "k", ("ts", "vt"), order=["o"], payload=["p"], name="v")) == \
        {0: "late"}


def test_newer_null_field_is_not_filled_from_older(spark):
    facts = facts_df(spark, [("a", 30)])
    versions = versions_df(spark, [("a", 10, 0, "old"), ("a", 20, 0, None)])
    got = temporal_join(facts, versions, "k", ("ts", "vt"), order=["o"], payload=["p"], name="v").collect()
    assert len(got) == 1 and got[0]["v"]["p"] is None


def test_null_keys_never_match(spark):
    facts = facts_df(spark, [(None, 30), ("a", None)])
    versions = versions_df(spark, [(None, 10, 0, "n"), ("a", 10, 0, "a")])
    left = temporal_left_join(facts, versions, "k", ("ts", "vt"), order=["o"], payload=["p"], name="v")
    assert matches(left) == {0: None, 1: None}


def test_ttl_expires_without_falling_back(spark):
    facts = facts_df(spark, [("a", 60 * 25 + 10), ("a", 60 * 23)])
    versions = versions_df(spark, [("a", 0, 0, "old"), ("a", 10, 0, "new")])
    got = as_of_join(facts, versions, "k", "ts", "k", "vt", ["o"], ["p"], "v", "left", ttl_seconds=86_400)
    assert matches(got) == {0: None, 1: "new"}


def test_forward_direction_takes_the_earliest_at_or_after(spark):
    facts = facts_df(spark, [("a", 5), ("a", 10), ("a", 21)])
    versions = versions_df(spark, [("a", 10, 0, "v10"), ("a", 20, 0, "v20")])
    got = as_of_join(facts, versions, "k", "ts", "k", "vt", ["o"], ["p"], "v", "left", direction="forward")
    assert matches(got) == {0: "v10", 1: "v10", 2: None}


keys = st.sampled_from(["a", "b", None])
minutes = st.one_of(st.none(), st.integers(0, 600))


@settings(max_examples=15, deadline=None)
@given(facts=st.lists(st.tuples(keys, minutes), max_size=12),
       versions=st.lists(st.tuples(keys, minutes, st.integers(0, 3)), max_size=10),
       bucket=st.sampled_from([None, 60, 3600]), slice_above=st.sampled_from([1, 3, 64]))
def test_matches_brute_force(spark, facts, versions, bucket, slice_above):
    vrows = [(k, m, o, f"v{i}") for i, (k, m, o) in enumerate(versions)]
    expected = {}
    for i, (k, m) in enumerate(facts):
        best = None
        for vk, vm, vo, vp in vrows:
            if k is None or m is None or vk != k or vm is None or vm > m:
                continue
            if best is None or (vm, vo) >= (best[0], best[1]):
                best = (vm, vo, vp)
        candidates = [v for v in vrows if best and v[0] == k and v[1] == best[0] and v[2] == best[1]]
        expected[i] = None if best is None else {c[3] for c in candidates}
    got = as_of_join(facts_df(spark, facts), versions_df(spark, vrows), "k", "ts", "k", "vt", ["o"], ["p"], "v",
                     "left", bucket_seconds=bucket, slice_above=slice_above)
    rows = got.collect()
    assert len(rows) == len(facts)
    for r in rows:
        want = expected[r["id"]]
        if want is None:
            assert r["v"] is None
        else:
            assert r["v"]["p"] in want


def test_shuffle_plan_with_a_hot_key_matches_brute_force(spark):
    settings_ = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings_}
    for k, v in settings_.items():
        spark.conf.set(k, v)
    try:
        # A third of the facts belong to one key.
        facts = [("hot", m) for m in range(0, 3000, 3)] + [(f"k{i % 50}", i % 600) for i in range(2000)]
        versions = [("hot", m, 0, f"h{m}") for m in range(0, 3000, 97)] + \
                   [(f"k{i}", 100 + i, 0, f"v{i}") for i in range(50)]
        got = as_of_join(facts_df(spark, facts), versions_df(spark, versions), "k", "ts", "k", "vt", ["o"], ["p"],
                         "v", "left")
        rows = {r["id"]: (None if r["v"] is None else r["v"]["p"]) for r in got.collect()}
        assert len(rows) == len(facts)
        for i, (k, m) in enumerate(facts):
            best = max((v for v in versions if v[0] == k and v[1] <= m), default=None, key=lambda v: v[1])
            assert rows[i] == (None if best is None else best[3])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            got.explain()
        assert "SortMergeJoin" in out.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_busy_key_is_not_compared_pair_by_pair(spark):
    # One train holds a third of all facts and versions.
    facts = [("busy", m) for m in range(2000)] + [(f"k{i % 400}", i) for i in range(4000)]
    versions = [("busy", m, 0, f"b{m}") for m in range(0, 2000, 2)] + [(f"k{i % 400}", i, 0, f"v{i}") for i in range(2000)]
    got = as_of_join(facts_df(spark, facts), versions_df(spark, versions), "k", "ts", "k", "vt", ["o"], ["p"], "v", "left")
    found = matches(got)
    for i, (k, m) in enumerate(facts):
        want = f"b{m - m % 2}" if k == "busy" else f"v{min(m, m % 400 + 1600)}"
        assert found[i] == want
    # The rows that meet in the join: those of equal key and slice.
    v = versions_df(spark, versions).select(F.col("k").alias("_v_key"), F.unix_micros("vt").alias("_v_time"))
    v = validity_intervals(v, "_v_key", "_v_time", valid_to="_v_valid_to")
    f = facts_df(spark, facts)
    f, v = with_slices(f, v, "k", F.unix_micros("ts"), cut_busy_keys(v))
    busy = v.where("_v_key = 'busy'")
    assert busy.count() < 1.1 * 1000
    pairs = f.join(busy, (F.col("k") == F.col("_v_key")) & (F.col("_f_slice") == F.col("_v_slice"))).count()
    assert pairs < 2000 * 20
