"""Decode binary stream records into typed fields and alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import clocks, json_values
from meterline.functions.readings import is_alert
from meterline.operators.frames import evaluate_once, with_json_object
from meterline.rules import DEFAULT_RULES

# The fields that consumers read from a record, and their types.
TYPED_FIELDS = {
    "timestamp": "bigint",
    "device_type": "string",
    "device_id": "string",
    "reading": "double",
    "unit": "string",
    "battery": "int",
    "location": "string",
    "status": "string",
    "anomaly": "boolean",
}
_FIELD_TYPES = {**TYPED_FIELDS, "ingest_time": "double"}


def decode_record_text() -> Column:
    """Decode a record's bytes as UTF-8 text."""
    return F.col("data").cast("string")


def with_raw_values(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `sent`: the given keys of `data` as variants, or null if `data` is not a JSON object."""
    return with_json_object(
        records, "sent", decode_record_text(), dict.fromkeys(keys, "variant")
    )


def decode(
    records: DataFrame, fields: Sequence[str] = tuple(TYPED_FIELDS)
) -> DataFrame:
    """Add the given typed fields and `readable`. Malformed records are kept, with null fields.

    String fields accept any value. Other fields are null unless the JSON type is compatible, so
    quoted numbers are rejected, except for "NaN" and the spellings of infinity. The `event_time`
    field is parsed from the timestamp, regardless of its format.
    """
    field_types = {name: _FIELD_TYPES[name] for name in fields if name != "event_time"}
    typed_cols = {name: F.col("record")[name] for name in field_types}
    # Most timestamps are not integers, and the parser would raise an exception on each of those.
    timestamp = F.col("record.timestamp")
    if "timestamp" in fields:
        field_types["timestamp"], typed_cols["timestamp"] = (
            "variant",
            json_values.as_integer(timestamp),
        )
    if "event_time" in fields:
        field_types["timestamp"], typed_cols["time_text"] = (
            "variant",
            json_values.as_text(timestamp),
        )
    parsed = with_json_object(records, "record", decode_record_text(), field_types)
    decoded = parsed.withColumns(
        {"readable": F.col("record").isNotNull(), **typed_cols}
    ).drop("record")
    if "event_time" not in fields:
        return decoded
    event_time = clocks.event_time(F.col("time_text"))
    return evaluate_once(decoded, event_time=event_time).drop("time_text")


def alerts(
    records: DataFrame,
    threshold: float = DEFAULT_RULES.alert_threshold,
    fields: Sequence[str] = tuple(TYPED_FIELDS),
) -> DataFrame:
    """Return the decoded records whose typed reading exceeds the threshold, keeping duplicates."""
    return decode(records, fields).where(is_alert(F.col("reading"), threshold))


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `sequence_no` and the given columns, dropping redelivered records.

    Redelivered rows are identical in all columns, so only the selected ones need to be shuffled.
    """
    return records.select("sequence_no", *columns).distinct()
