"""Data quality audits of raw payloads and the effects of normalization and decoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import json_values
from meterline.functions.readings import is_alert, is_anomaly
from meterline.functions.times import utc_day
from meterline.operators.frames import evaluate_once
from meterline.operators.measurements import has_known_device, read_history
from meterline.operators.records import decode, deduplicate_records, with_raw_values
from meterline.operators.registry import get_latest_entries, read_registry
from meterline.operators.uploads import RETAINED_KEYS, STAMPED_KEYS, accepted, normalize
from meterline.rules import DEFAULT_RULES, UNKNOWN, Rules
from meterline.sources.folders import materialize
from meterline.sources.tables import read_table

# Typed fields whose values can fail to decode. String fields accept any value.
STRICT_FIELDS = ("timestamp", "reading", "battery", "anomaly")


def profile_fields(uploads: DataFrame) -> DataFrame:
    """Count uploads and gateways per top-level key and JSON type, with first/last seen times."""
    members = F.try_parse_json("payload").try_cast("map<string,variant>")
    field_types = F.map_entries(
        F.transform_values("members", lambda _, value: json_values.kind(value))
    )
    # Append a null sentinel entry to each object so the same pass also counts the objects.
    entries = F.inline(F.array_append(field_types, F.lit(None))).alias("field", "kind")
    profile = materialize(
        evaluate_once(uploads, members=members)
        .where(F.col("members").isNotNull())
        .select("gateway_id", "received_at", entries)
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("uploads"),
            F.count_distinct("gateway_id").alias("gateways"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    object_count = profile.where(F.col("field").isNull()).select("uploads").scalar()
    return profile.where(F.col("field").isNotNull()).withColumn(
        "share", F.col("uploads") / object_count
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in upload payloads to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "meter_uploads"))


def count_normalizer_changes(
    uploads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted uploads with a missing, null or overwritten value, per day and key."""
    keys = (*RETAINED_KEYS, *STAMPED_KEYS)
    body = F.col("body")
    normalized = F.col("normalized")
    converters = {
        "anomaly": json_values.as_boolean,
        "location": json_values.as_string,
        "ingest_time": json_values.as_number,
    }

    def is_overwritten(key: str) -> Column:
        if key in RETAINED_KEYS:
            return F.lit(False)
        return body[key].isNotNull() & ~converters[key](body[key]).eqNullSafe(
            normalized[key]
        )

    def build_field_counts(key: str) -> Column:
        return F.struct(
            F.lit(key).alias("field"),
            F.count("*").alias("uploads"),
            F.count_if(body[key].isNull()).alias("absent"),
            F.count_if(F.is_variant_null(body[key])).alias("sent_null"),
            F.count_if(is_overwritten(key)).alias("overwritten"),
        )

    return (
        normalize(accepted(uploads, keys), rules)
        .groupBy(utc_day("received_at").alias("day"))
        .agg(F.array(*map(build_field_counts, keys)).alias("fields"))
        .select("day", F.inline("fields"))
    )


def normalizer_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily counts of defaults applied, nulls kept and values overwritten by normalizing."""
    return count_normalizer_changes(read_table(spark, data_dir, "meter_uploads"), rules)


def count_decode_losses(records: DataFrame) -> DataFrame:
    """Count records and non-null values that decode to null, per strict field and raw JSON type."""
    checks = (
        F.struct(
            json_values.kind(F.col("sent")[name]).alias("kind"),
            F.col(name).isNull().alias("is_null"),
        ).alias(name)
        for name in STRICT_FIELDS
    )
    readable = with_raw_values(
        decode(records, STRICT_FIELDS).where("readable"), STRICT_FIELDS
    )
    is_lost = F.col("check.is_null") & ~F.col("check.kind").isin("absent", "null")
    return (
        deduplicate_records(readable, "partition_key", *checks)
        .unpivot(
            ["sequence_no", "partition_key"], list(STRICT_FIELDS), "field", "check"
        )
        .select(
            "sequence_no",
            "partition_key",
            "field",
            "check.kind",
            is_lost.alias("is_lost"),
        )
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_lost").alias("lost"),
            F.count_distinct(F.when(F.col("is_lost"), F.col("partition_key"))).alias(
                "lost_keys"
            ),
            F.min(F.when(F.col("is_lost"), F.col("sequence_no"))).alias("first_lost"),
        )
    )


def typed_decode_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that the consumer schema silently decodes to null, such as quoted numbers."""
    return count_decode_losses(read_table(spark, data_dir, "stream_records"))


def compare_anomaly_flags(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count records and devices by device type, stored and recomputed anomaly flags, and alert."""
    group_cols = {
        "device_type": F.col("device_type"),
        "stored_anomaly": F.col("anomaly"),
        "rule_anomaly": is_anomaly(F.col("sent.reading"), rules),
        "alert": is_alert(F.col("reading"), rules.alert_threshold),
    }
    readable = decode(records, ["device_type", "reading", "anomaly"]).where("readable")
    with_flags = with_raw_values(readable, ["reading"]).withColumns(group_cols)
    return (
        deduplicate_records(with_flags, "partition_key", *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("partition_key").alias("devices"),
        )
    )


def anomaly_alert_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the stored anomaly flag, anomaly rule and alert rule to expose mismatches."""
    return compare_anomaly_flags(read_table(spark, data_dir, "stream_records"), rules)


def audit_registry(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return reading count, reported and registered type, and verdict per device in either table."""
    device_type = F.col("device_type")
    type_sort_key = F.struct((-F.col("readings")).alias("rank"), device_type)
    reported = (
        history.where(has_known_device())
        .groupBy("device_id", "device_type")
        .agg(F.count("*").alias("readings"))
        .groupBy("device_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.min(F.when(device_type != UNKNOWN, type_sort_key))["device_type"].alias(
                "reported_type"
            ),
        )
    )
    registered = get_latest_entries(
        registry.where(has_known_device()), "entry_id", "device_type"
    )
    verdict = (
        F.when(F.col("entry_id").isNull(), "unregistered")
        .when(F.col("readings").isNull(), "silent")
        .when(F.col("reported_type") != device_type, "type_mismatch")
        .otherwise("ok")
    )
    return reported.join(registered, "device_id", "full").select(
        "device_id",
        F.zeroifnull("readings").alias("readings"),
        "reported_type",
        device_type.alias("registered_type"),
        verdict.alias("verdict"),
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters that are unregistered, never report, or report a mismatched device type."""
    return audit_registry(read_history(spark, data_dir), read_registry(spark, data_dir))
