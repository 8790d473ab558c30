"""Tests that status periods are independent of slicing and that long runs are efficient."""

from itertools import groupby

import pytest

from meterline.operators.measurements import read_history
from meterline.plans.health import status_periods
from tests.costs import stages_run
from tests.rows import at, stored, collect_tuples, write_tables
from tests.test_plans import explain_plan

STATUSES = {
    "alone": [None],
    "blank": [None] * 60,
    "flapping": ["ok", None, "OK", ""] * 15,
    "mixed": [None] * 30 + ["ok"] * 70 + ["fault"] + ["ok"] * 2 + [None] * 40,
    "quiet": ["ok", "ok", "ok", None],
    "steady": ["ok"] * 150,
}


def compute_expected_periods(device_id, statuses):
    start, previous_status = 0, None
    for status, run in groupby(statuses):
        end = start + len(list(run))
        is_current = end == len(statuses)
        valid_to = None if is_current else at(hours=end)
        yield device_id, at(
            hours=start
        ), valid_to, status, previous_status, end - start, is_current
        start, previous_status = end, status


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_periods_handle_nulls_duplicates_and_runs_across_slices(
    request, tmp_path, session
):
    history = [
        stored(device_id, at(hours=hour), 1, status=status)
        for device_id, statuses in STATUSES.items()
        for hour, status in enumerate(statuses)
    ]
    history += [
        *history[::3],
        stored(None, at(), 1),
        stored("steady", at(minutes=30), None),
    ]
    data_dir = write_tables(tmp_path, warehouse_readings=history)
    periods = status_periods(read_history(request.getfixturevalue(session), data_dir))
    expected = [
        period
        for item in STATUSES.items()
        for period in compute_expected_periods(*item)
    ]
    assert collect_tuples(periods, *periods.columns) == expected


def test_periods_plan_has_one_sort_and_no_aggregate(spark, tmp_path):
    data_dir = write_tables(tmp_path, warehouse_readings=[stored("a", at(), 1)])
    plan = explain_plan(status_periods(read_history(spark, data_dir)), "simple")
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_adjacent_row_structs_are_not_built_before_sort(spark, tmp_path):
    data_dir = write_tables(tmp_path, warehouse_readings=[stored("a", at(), 1)])
    plan = explain_plan(status_periods(read_history(spark, data_dir)), "simple")
    assert "struct(" not in plan.rpartition("Sort [")[2]


def test_only_run_boundaries_are_reshuffled_for_skewed_device(strained, tmp_path):
    history = [stored("a", at(minutes=minute), 1) for minute in range(1000)]
    data_dir = write_tables(tmp_path, warehouse_readings=history)
    periods = status_periods(read_history(strained, data_dir))
    with stages_run(strained) as stages:
        assert [period.measurements for period in periods.collect()] == [len(history)]
    assert max(stage.rows_shuffled for stage in stages) == 2
