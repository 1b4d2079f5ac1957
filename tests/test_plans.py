"""Physical plans: no Python per row, no Cartesian products, scans pruned and filtered."""

import contextlib
import io

import pytest

from signalbox import jobs
from signalbox.plans import lookups
from signalbox.plans.activations import feed_messages

BATCH_JOBS = ["train_movements", "train_cancellations", "train_activations", "schedule", "train_describers",
              "berth_occupancy", "offshore_locations", "consumer_lag", "reinstated_cancellations"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_or_cartesian_products(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.lookup_end_offsets(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<partition:int,offset:bigint>" in text


def test_source_filter_reaches_the_scan(spark, data_dir):
    df = jobs.daily_updates_landing(spark, f"{data_dir}/sf0.001")
    assert "PushedFilters: [IsNotNull(source_file)" in plan_text(df)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_an_envelope_is_taken_apart_once(spark):
    feed = spark.createDataFrame([], "partition int, offset long, rowtime timestamp, text string")
    assert _plan(feed_messages(feed).where("msg.header.msg_type = '0003'")).count("from_json(ArrayType(ArrayType") == 1


def test_a_timetable_line_is_parsed_once(spark):
    lines = spark.createDataFrame([], "source_file string, line_no long, landed_at timestamp, val binary")
    plan = _plan(lookups.schedule_versions(lines))
    assert plan.count("from_json(StructField(JsonAssociationV1") == 1
    assert plan.count("from_json(ArrayType(StringType") == 1
