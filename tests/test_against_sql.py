"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from meterline.jobs import find_jobs
from meterline.plain_sql import has_statement
from tests.compare import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_fleet(spark, medium_dir, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(JOBS[name](spark, medium_dir), medium_dir, name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    strained, awkward_dir, side_by_side, name
):
    def check_job(name):
        assert_matches_sql(JOBS[name](strained, awkward_dir), awkward_dir, name)

    side_by_side(check_job)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, side_by_side, name):
    def check_job(name):
        assert JOBS[name](spark, empty_dir).collect() == []

    side_by_side(check_job)
