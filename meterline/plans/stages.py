"""Each pipeline stage from request to alert as a separate table, for tracing individual readings.

None of these stages shuffles or writes data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import clocks, json_values
from meterline.functions.readings import (
    classify_anomaly,
    is_anomaly,
    parse_numeric_reading,
)
from meterline.operators.frames import evaluate_once
from meterline.operators.measurements import read_history
from meterline.operators.records import TYPED_FIELDS, alerts, decode, decode_record_text
from meterline.operators.uploads import (
    DEFAULTS,
    RETAINED_KEYS,
    accepted,
    normalize,
    parse_bodies,
    record_json,
    replies,
    validate,
)
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.tables import read_table


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request body without a schema and return its JSON type and compact JSON text."""
    uploads_df = read_table(spark, data_dir, "meter_uploads")
    return evaluate_once(uploads_df, parsed=F.try_parse_json("payload")).select(
        "record_id",
        "received_at",
        "route",
        json_values.kind(F.col("parsed"), missing="malformed").alias("kind"),
        F.to_json("parsed").alias("document"),
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return `ok` with a sequence number, or the rejection reason."""
    return replies(validate(read_table(spark, data_dir, "meter_uploads"), keys=()))


def normalize_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fixed defaults to each accepted upload and return the fields that have one.

    Reading and battery are null unless numeric. The other fields are returned as text.
    """
    record = F.col("normalized")
    output_cols = {key: json_values.as_text(record[key]) for key in DEFAULTS}
    output_cols |= {
        key: json_values.as_number(record[key]) for key in ("reading", "battery")
    }
    uploads_df = normalize(accepted(read_table(spark, data_dir, "meter_uploads")))
    return uploads_df.withColumns(output_cols).select("record_id", *output_cols)


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted upload's event time and whether it defaulted to the service clock."""
    timestamp_text = json_values.as_text(F.col("normalized.timestamp"))
    uploads_df = normalize(accepted(read_table(spark, data_dir, "meter_uploads")))
    return uploads_df.withColumn("text", timestamp_text).select(
        "record_id",
        F.col("body.timestamp").isNull().alias("defaulted"),
        clocks.event_time(F.col("text")).alias("event_time"),
    )


def stamp_site_and_time(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each accepted upload's original location and its assigned site and ingest time."""
    df = accepted(
        read_table(spark, data_dir, "meter_uploads"), (*RETAINED_KEYS, "location")
    )
    return normalize(df, rules).select(
        "record_id",
        json_values.as_string(F.col("body.location")).alias("sent_location"),
        "normalized.location",
        F.col("normalized.ingest_time").cast("double").alias("ingest_time"),
    )


def flag_anomaly(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sender-provided and computed anomaly flags for each accepted upload."""
    uploads_df = accepted(
        read_table(spark, data_dir, "meter_uploads"), keys=["reading", "anomaly"]
    )
    return uploads_df.select(
        "record_id",
        json_values.as_boolean(F.col("body.anomaly")).alias("sent_anomaly"),
        is_anomaly(F.col("body.reading"), rules).alias("anomaly"),
    )


def coerce_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading's JSON type and numeric value for each upload that is a JSON object."""
    raw = F.col("body.reading")
    uploads_df = parse_bodies(read_table(spark, data_dir, "meter_uploads"), ["reading"])
    objects_df = uploads_df.where(F.col("body").isNotNull())
    return objects_df.select(
        "record_id",
        json_values.kind(raw).alias("kind"),
        parse_numeric_reading(raw).alias("value"),
    )


def reading_verdicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each upload's coerced reading with its anomaly flag and cause."""
    cause = classify_anomaly(F.col("value"), rules)
    return coerce_reading(spark, data_dir).withColumns(
        {"cause": cause, "anomaly": cause.isNotNull()}
    )


def encode_json(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Serialize each accepted upload's record to JSON, as the first receiving service writes it."""
    uploads_df = accepted(read_table(spark, data_dir, "meter_uploads"))
    return normalize(uploads_df, rules).select("record_id", record_json().alias("data"))


def decode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stream record's bytes to text, returning null for invalid UTF-8."""
    records_df = read_table(spark, data_dir, "stream_records")
    return records_df.select(
        "sequence_no", F.try_validate_utf8(decode_record_text()).alias("text")
    )


def decode_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the record stream into a flat typed table, retaining unreadable records."""
    records_df = read_table(spark, data_dir, "stream_records")
    return decode(records_df).select("sequence_no", "readable", *TYPED_FIELDS)


def parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stream record into a struct of typed fields, or null if it is unreadable."""
    record = F.when(F.col("readable"), F.struct(*TYPED_FIELDS))
    return decode_typed_records(spark, data_dir).select(
        "sequence_no", record.alias("record")
    )


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the typed record struct into the top-level columns that the alert rule reads."""
    return parse_typed(spark, data_dir).select("record.*")


def filter_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the stream records whose typed reading exceeds the alert threshold."""
    records_df = read_table(spark, data_dir, "stream_records")
    return alerts(records_df, rules.alert_threshold).select(
        "sequence_no", *TYPED_FIELDS
    )


def record_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream record's event time and whether it is plausible given its arrival time."""
    is_valid = F.coalesce(
        clocks.is_plausible_event_time("event_time", "arrival_time"), F.lit(False)
    )
    records_df = decode(read_table(spark, data_dir, "stream_records"), ["event_time"])
    return records_df.select("sequence_no", "event_time", is_valid.alias("plausible"))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse row's parsed event time and detected timestamp format."""
    raw_ts = F.col("timestamp")
    parsed_df = evaluate_once(
        read_history(spark, data_dir), event_time=clocks.event_time(raw_ts)
    )
    ts_format = clocks.detect_timestamp_format(raw_ts, F.col("event_time"))
    return parsed_df.select(
        "device_id", "timestamp", ts_format.alias("encoding"), "event_time"
    )
