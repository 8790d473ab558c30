"""Tests that external tables stay in sync with a store across batches, reruns and failures."""

import pytest
from tests.rows import at, collect_tuples
from tests.workbench import collect_examples


@pytest.mark.parametrize(
    "example", collect_examples(globals()), ids=lambda example: example.__name__
)
def test_example(run_example, example):
    run_example()
