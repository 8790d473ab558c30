"""Validate, normalize, flag and encode request bodies into published records.

Everything except `sort_by_device` is row-wise, so it supports both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import json_values
from meterline.functions.readings import is_anomaly
from meterline.functions.times import to_epoch_seconds
from meterline.operators.frames import evaluate_once, with_json_object
from meterline.rules import DEFAULT_RULES, UNKNOWN, Rules

# Default values for missing keys. An explicit null stays null.
DEFAULTS = {
    "device_type": UNKNOWN,
    "device_id": UNKNOWN,
    "reading": None,
    "unit": "L",
    "battery": -1,
    "status": UNKNOWN,
}
# Retained keys pass through unchanged; stamped keys are always overwritten by the service.
RETAINED_KEYS = (*DEFAULTS, "timestamp")
STAMPED_KEYS = ("anomaly", "location", "ingest_time")

RECORD_SCHEMA = (
    "sequence_no bigint, partition_key string, arrival_time timestamp, data binary"
)


def parse_bodies(uploads: DataFrame, keys: Sequence[str] = RETAINED_KEYS) -> DataFrame:
    """Parse `keys` from `payload` into a `body` struct of variants; null if not a JSON object."""
    return with_json_object(
        uploads, "body", F.col("payload"), dict.fromkeys(keys, "variant")
    )


def validate(uploads: DataFrame, keys: Sequence[str] = RETAINED_KEYS) -> DataFrame:
    """Add the parsed `body` and either a `partition_key` or a rejection `reason`."""
    return validate_bodies(parse_bodies(uploads, ("device_id", *keys)))


def validate_bodies(parsed: DataFrame) -> DataFrame:
    """Add either a `partition_key` or a rejection `reason` to each parsed upload.

    Uploads are rejected only for structural errors: `malformed`, `not_object` or `bad_key` (a
    device id that is present but not a non-empty string). Anomalous readings are accepted.
    """
    raw_device_id = F.col("body.device_id")
    key = F.when(raw_device_id.isNull(), UNKNOWN).otherwise(
        json_values.as_string(raw_device_id)
    )
    keyed = evaluate_once(parsed, partition_key=F.when(F.col("body").isNotNull(), key))
    has_valid_key = F.col("partition_key") != ""
    reason = (
        F.when(has_valid_key, None)
        .when(F.col("body").isNotNull(), "bad_key")
        .when(F.try_parse_json("payload").isNotNull(), "not_object")
        .otherwise("malformed")
    )
    return keyed.withColumns(
        {
            "reason": reason,
            "partition_key": F.when(has_valid_key, F.col("partition_key")),
        }
    )


def accepted(uploads: DataFrame, keys: Sequence[str] = RETAINED_KEYS) -> DataFrame:
    """Return the uploads that pass `validate`, with their `body` and `partition_key`."""
    return (
        validate(uploads, keys).where(F.col("partition_key").isNotNull()).drop("reason")
    )


def published_at() -> Column:
    """Return when an accepted upload reaches the record stream, or null if it never does."""
    route = F.col("route")
    return F.when(route.isin("edge", "cloud"), F.col("received_at")).when(
        route == "relay", F.col("cloud_received_at")
    )


def normalize(
    parsed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    ingest_time_col: str = "received_at",
) -> DataFrame:
    """Add `normalized`, a struct of the ten record fields for `body`, in published order.

    A missing timestamp defaults to `received_at`. This differs from the ingest time only for
    relayed uploads, which the edge receives and the cloud ingests.
    """
    body = F.col("body")
    defaults = {key: F.lit(value) for key, value in DEFAULTS.items()}
    defaults["timestamp"] = to_epoch_seconds("received_at")
    fields = F.struct(
        *(
            F.coalesce(body[key], defaults[key].cast("variant")).alias(key)
            for key in RETAINED_KEYS
        ),
        is_anomaly(body["reading"], rules).alias("anomaly"),
        F.lit(rules.site).alias("location"),
        to_epoch_seconds(ingest_time_col).alias("ingest_time"),
    )
    return evaluate_once(parsed, normalized=fields)


def record_json() -> Column:
    """Serialize `normalized` to JSON, keeping nulls. Numbers over 38 digits are already doubles."""
    record = F.col("normalized")
    timestamp = F.col("normalized.timestamp")
    keep_nulls = {"ignoreNullFields": "false"}
    # A variant serializes 5.0 as 5, so consumers would mistake a whole-second clock value for a
    # sender's integer timestamp. Casting to decimal preserves the fractional part.
    is_whole_decimal = F.schema_of_variant(timestamp).endswith(",0)")
    decimal_timestamp = F.when(is_whole_decimal, timestamp.try_cast("decimal(24,6)"))
    return F.when(decimal_timestamp.isNull(), F.to_json(record, keep_nulls)).otherwise(
        F.to_json(record.withField("timestamp", decimal_timestamp), keep_nulls)
    )


def classify_uploads(
    validated: DataFrame, rules: Rules = DEFAULT_RULES, arrival: Column | None = None
) -> DataFrame:
    """Classify each validated upload as published (with `data`) or rejected (with a `reason`).

    `arrival` is when the upload reaches the record stream, derived from its route by default. If it
    is null, a valid upload is rejected as `undelivered`. Only rejected uploads keep their payload,
    and the anomaly indicator `flagged` is set only for published ones.
    """
    reason = F.coalesce("reason", F.when(F.col("arrival_time").isNull(), "undelivered"))
    routed = validated.withColumn(
        "arrival_time", published_at() if arrival is None else arrival
    )
    is_published = F.col("reason").isNull()
    output_columns = {
        "data": F.when(is_published, record_json().cast("binary")),
        "flagged": F.when(is_published, F.col("normalized.anomaly")),
        "payload": F.when(~is_published, F.col("payload")),
    }
    normalized = normalize(routed.withColumn("reason", reason), rules, "arrival_time")
    return normalized.withColumns(output_columns).drop("body", "normalized")


def published_records(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the published records from `classify_uploads`, with `record_id` as `sequence_no`."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("record_id").alias("sequence_no"),
        "partition_key",
        "arrival_time",
        "data",
        *extra_cols,
    )


def rejected_uploads(classified: DataFrame) -> DataFrame:
    """Return the uploads rejected by `classify_uploads`, with their original columns and reason."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.drop("partition_key", "arrival_time", "data", "flagged")


def replies(validated: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build each request's response: `ok` with its sequence number or `error` with the reason."""
    is_ok = F.col("reason").isNull()
    return validated.select(
        "record_id",
        F.when(is_ok, "ok").otherwise("error").alias("status"),
        "reason",
        F.when(is_ok, F.col("record_id")).alias("sequence"),
        *extra_cols,
    )


def replies_by_route(classified: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build the response each sender receives, taking the upload's route into account.

    The relay responds `ok` to any JSON object before it reaches the cloud, so relayed responses
    have no sequence number and never report `bad_key` or `undelivered`.
    """
    is_relayed = F.col("route") == "relay"
    reason = F.col("reason")
    reported_reason = F.when(
        ~(is_relayed & reason.isin("bad_key", "undelivered")), reason
    )
    responses = replies(
        classified.withColumn("reason", reported_reason), "route", *extra_cols
    )
    return responses.withColumn("sequence", F.when(~is_relayed, F.col("sequence")))


def sort_by_device(records: DataFrame) -> DataFrame:
    """Sort records by device key, then by sequence number.

    Sorting uses range partitioning, so a hot key spans several consecutive files, whereas hash
    partitioning would send it to a single task.
    """
    return records.orderBy("partition_key", "sequence_no")
