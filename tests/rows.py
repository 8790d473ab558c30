"""Builders for small input tables. All rows are synthetic test data."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterline.sources.tables import SCHEMAS

START = datetime(2025, 3, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `START`, e.g. `at(hours=2)`."""
    return START + timedelta(**offset)


def upload(
    record_id: int, body: dict | str | None, route: str = "edge", **overrides
) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    request = {
        "record_id": record_id,
        "received_at": START,
        "route": route,
        "payload": payload,
    }
    return request | overrides


def record(sequence_no: int, key: str, arrival: datetime, **payload_fields) -> dict:
    body = {
        "device_id": key,
        "timestamp": arrival.isoformat(),
        "ingest_time": arrival.timestamp(),
    }
    return {
        "sequence_no": sequence_no,
        "partition_key": key,
        "shard": f"shard-{len(key) % 2}",
        "arrival_time": arrival,
        "data": json.dumps(body | payload_fields).encode(),
    }


def stored(
    device_id: str | None, event_time: datetime, reading: int | None, **overrides
) -> dict:
    return {
        "device_type": "water_meter",
        "device_id": device_id,
        "reading": reading,
        "unit": "L",
        "battery": 80,
        "status": "normal",
        "timestamp": event_time.isoformat(),
        "anomaly": False,
        "location": "Dublin",
        "ingest_time": event_time.timestamp(),
    } | overrides


def entry(
    entry_id: int, device_id: str, valid_from: datetime = at(days=-99), **columns
) -> dict:
    return {
        "entry_id": entry_id,
        "device_id": device_id,
        "valid_from": valid_from,
    } | columns


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table_name, rows))


def append_to_tables(data_dir: Path | str, **tables: list[dict]) -> None:
    """Append one Parquet file to each of the given tables."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{uuid.uuid4().hex}.parquet"
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(as_arrow(table_name, rows), table_dir / f"_{file_name}")
        (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`, leaving unspecified tables empty."""
    append_to_tables(
        data_dir, **{table_name: tables.get(table_name, []) for table_name in SCHEMAS}
    )
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns, with timestamps in UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))
