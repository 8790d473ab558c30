"""Test physical plan properties that affect performance at scale."""

import contextlib
import io
import re

import pytest

from meterline.jobs import find_jobs
from meterline.operators.measurements import (
    read_history,
    aggregate_daily_usage,
    aggregate_hourly_usage,
)
from meterline.plans import estimates, series, stages, usage
from meterline.sources.tables import read_table
from tests.rows import at, stored, write_tables

STAGES = [job for job in find_jobs().values() if job.__module__ == stages.__name__]


def explain_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_parses(plan):
    """Count the `from_json` calls applied to every row, excluding re-parses of failed rows."""
    return len(re.findall(r"from_json\(StructField\((?!_unparsed)", plan))


@pytest.mark.parametrize("stage", STAGES)
def test_row_level_stages_stay_in_jvm_and_do_not_shuffle(spark, small_dir, stage):
    plan = explain_plan(stage(spark, small_dir))
    assert not re.search("Exchange|Python|Pandas", plan)
    assert count_parses(plan) <= 1


def test_daily_usage_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, small_dir
):
    plan = explain_plan(aggregate_daily_usage(read_history(spark, small_dir)))
    assert (
        "struct<device_id:string,reading:bigint,timestamp:string,ingest_time:double>"
        in plan
    )
    assert "Not(EqualTo(device_id,unknown))" in plan
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [usage.top_consumers, estimates.review_sample])
def test_rankings_are_limited_before_the_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain_plan(job(spark, small_dir), "simple")
    )


def test_hourly_usage_shuffles_once_by_device_and_hour(spark, small_dir):
    plan = explain_plan(
        aggregate_hourly_usage(read_history(spark, small_dir)), "simple"
    )
    assert len(re.findall("Exchange", plan)) == 1
    assert re.search(r"hashpartitioning\(device_id#\d+, hour#", plan)


def test_smoothing_buffers_rows_only_once_per_task(spark, tmp_path):
    data_dir = write_tables(tmp_path, warehouse_readings=[stored("a", at(), 1)])
    plan = explain_plan(series.smoothed_usage(spark, data_dir), "simple")
    assert (
        re.findall(r"\b(Sort|HashAggregate|Exchange)\b", plan)
        == ["Sort", "Exchange"] * 2
    )
