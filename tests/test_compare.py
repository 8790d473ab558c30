"""Tests for the table comparison helper that most other tests depend on."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_table

TABLE = {
    "id": [1, 1, 2],
    "share": [0.5, 0.5, float("nan")],
    "data": ['{"a": 1}', '{"a": 1}', None],
}


def test_ignores_row_order_float_rounding_and_json_formatting():
    equivalent = {"id": [2, 1, 1], "share": [float("nan"), 0.5 + 1e-14, 0.5]}
    equivalent["data"] = [None, '{"a":1.0}', '{"a":1}']
    assert_same_table(pa.table(TABLE), pa.table(equivalent), ["data"])


@pytest.mark.parametrize(
    "change",
    [
        {"id": [1, 2, 2]},
        {"id": pa.array([1, 1, 2], pa.int32())},
        {"share": [0.5, 0.50001, float("nan")]},
        {"share": [0.5, 0.5, None]},
        {"data": ['{"a": 1}', '{"a": true}', None]},
        {"data": ['{"a": 1}', '{"a": 1}', "null"]},
        {name: values[:2] for name, values in TABLE.items()},
    ],
)
def test_raises_on_value_type_or_row_count_mismatch(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(TABLE), pa.table(TABLE | change), ["data"])
