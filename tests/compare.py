"""Helpers for comparing a job's output with its reference SQL query, ignoring row order."""

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.plain_sql import expand_sql, load_statement

# JSON string columns, parsed before comparison to ignore whitespace and number formatting.
JSON_COLUMNS = {
    "edge_upload_publish": ["data"],
    "publish_keyed": ["data"],
    "encode_json": ["data"],
    "ingest_raw": ["document"],
    "load_test_payloads": ["payload"],
    "generate_readings": ["payload"],
}
# Double columns that are passed through rather than computed, so they must match exactly.
EXACT_COLUMNS = ("ingest_time", "reading", "value")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(expand_sql(sql)).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame,
    data_dir: str,
    query_name: str,
    ignored_columns: Collection[str] = (),
) -> None:
    """Assert that column names, types and rows match those of the named reference SQL query."""
    expected = run_sql(data_dir, load_statement(query_name)).drop_columns(
        ignored_columns
    )
    assert expected.num_rows, "these tables would prove nothing about this job"
    assert_same_table(
        actual_df.drop(*ignored_columns).toArrow(),
        expected,
        JSON_COLUMNS.get(query_name, ()),
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, json_columns: Collection[str] = ()
):
    actual, expected = _in_utc(actual), _in_utc(expected)
    assert actual.column_names == expected.column_names
    assert [str(t).replace(" not null", "") for t in actual.schema.types] == [
        str(t).replace(" not null", "") for t in expected.schema.types
    ]
    actual_rows, expected_rows = (
        _sorted_rows(table, json_columns) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(name, row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _in_utc(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        f.with_type(naive_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table, json_columns: Collection[str]) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        row.update(
            {name: row[name] and [json.loads(row[name])] for name in json_columns}
        )
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    key_columns = [
        name
        for name in table.column_names
        if name not in (*float_columns, *json_columns)
    ]
    return sorted(
        rows,
        key=lambda row: [repr(row[name]) for name in key_columns]
        + [
            "" if row[name] is None else f"{row[name] + 0.0:.17g}"
            for name in float_columns
        ],
    )


def _values_match(name: str, actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(k, actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(name, a, e) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) and math.isnan(expected):
            return True
        if name not in EXACT_COLUMNS:
            return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)
