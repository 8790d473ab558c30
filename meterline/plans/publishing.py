"""Batch versions of the upload services, which convert requests to records keyed by device.

Each job parses and encodes its uploads once and writes all its outputs from that result. The only
shuffle is the sort by device.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import SECOND, micros, micros_between
from meterline.operators.records import TYPED_FIELDS, alerts, decode, decode_record_text
from meterline.operators.timeline import Timeline, position, previous_row
from meterline.operators.uploads import (
    accepted,
    sort_by_device,
    normalize,
    published_at,
    published_records,
    record_json,
    rejected_uploads,
    replies_by_route,
    classify_uploads,
    validate,
)
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import (
    cached,
    materialize,
    new_folder,
    scratch_scope,
    write_table,
)
from meterline.sources.tables import read_table

# How long the edge waits for a response from the cloud.
RELAY_TIMEOUT = 5 * SECOND


def publish(
    uploads: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the `records`, `quarantine` and `replies` tables and return the stored records."""
    with scratch_scope():
        # Materialize so each output reads only the columns it needs, without caching on executors.
        classified = materialize(classify_uploads(validate(uploads), rules))
        write_table(rejected_uploads(classified), f"{output_dir}/quarantine")
        write_table(replies_by_route(classified), f"{output_dir}/replies")
        records = sort_by_device(published_records(classified, "route"))
        return write_table(records, f"{output_dir}/records")


def edge_upload_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate, normalize, flag and publish the uploads sent to the edge service.

    Returns the published records with their JSON text and typed fields. Anomalies and duplicates
    are published like any other reading.
    """
    uploads = read_table(spark, data_dir, "meter_uploads").where(
        F.col("route") == "edge"
    )
    records = publish(uploads, output_dir or new_folder(spark, "edge"), rules)
    fields = (
        "device_type",
        "reading",
        "unit",
        "battery",
        "status",
        "anomaly",
        "location",
        "ingest_time",
    )
    return decode(records, fields).select(
        F.col("sequence_no").alias("sequence"),
        "partition_key",
        decode_record_text().alias("data"),
        *fields,
    )


def publish_keyed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish uploads from all routes to one records directory, keyed by device."""
    uploads = read_table(spark, data_dir, "meter_uploads")
    records = publish(uploads, output_dir or new_folder(spark, "records"), rules)
    return records.withColumn("data", decode_record_text())


def uploads_to_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the pipeline end to end: publish uploads from all routes, then generate alerts.

    Alerts are decoded from the stored records, as a consumer would do, and written to `alerts`.
    """
    output_dir = output_dir or new_folder(spark, "uploads-to-alerts")
    records = publish(read_table(spark, data_dir, "meter_uploads"), output_dir, rules)
    alert_records = alerts(records, rules.alert_threshold).select(
        F.col("sequence_no").alias("record_id"), "route", *TYPED_FIELDS
    )
    return write_table(alert_records, f"{output_dir}/alerts")


def forward_from_edge(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert each upload to the request that the relay's edge tier forwards to the cloud.

    The edge normalizes and forwards any JSON object; the cloud handles the partition key. If
    nothing reaches the cloud, `payload` is null and `failure` holds the reason.
    """
    failure = F.when(F.col("body").isNull(), F.col("reason")).when(
        F.col("cloud_received_at").isNull(), "lost"
    )
    return normalize(validate(uploads), rules).select(
        "record_id",
        F.col("received_at").alias("forwarded_at"),
        F.col("cloud_received_at").alias("received_at"),
        F.when(F.col("body").isNull(), "error").otherwise("ok").alias("edge_status"),
        failure.alias("failure"),
        F.when(failure.isNull(), record_json()).alias("payload"),
    )


def relay_two_tier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Normalize relayed uploads at the edge and again in the cloud, and publish those delivered.

    The edge responds `ok` before the cloud outcome is known. The result includes both the response
    and the actual outcome, exposing data loss that is never reported to senders.
    """
    output_dir = output_dir or new_folder(spark, "relay")
    uploads = read_table(spark, data_dir, "meter_uploads").where(
        F.col("route") == "relay"
    )
    forwarded = forward_from_edge(uploads, rules)
    fields = ("device_id", "reading", "anomaly", "event_time", "ingest_time")
    timed_out = micros_between("forwarded_at", "received_at") > micros(RELAY_TIMEOUT)
    with cached(
        classify_uploads(validate(forwarded), rules, arrival=F.col("received_at"))
    ) as classified:
        outcomes = decode(classified, fields).select(
            "record_id",
            "edge_status",
            F.coalesce("failure", "reason", F.lit("delivered")).alias("outcome"),
            *fields,
            F.when(F.col("readable"), timed_out).alias("timed_out"),
        )
        write_table(
            sort_by_device(published_records(classified)), f"{output_dir}/records"
        )
        return write_table(outcomes, f"{output_dir}/outcomes")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Merge producers' feeds into one sequence per device, keeping duplicates.

    Adds `position` within the partition key and `switched`, which flags a change of producer from
    the previous record.
    """
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    timeline = Timeline.of(
        merged, ["partition_key"], ["published_at", "record_id"]
    ).annotate(position=position(), before=previous_row("producer"))
    producer_changed = F.coalesce(
        F.col("before.producer") != F.col("producer"), F.lit(False)
    )
    return timeline.rows.select(
        *merged.columns, "position", producer_changed.alias("switched")
    )


def merge_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-device sequence consumers see when edge and cloud publish to one stream."""
    uploads = read_table(spark, data_dir, "meter_uploads")

    def build_feed(producer: str, *routes: str) -> DataFrame:
        delivered = uploads.where(
            F.col("route").isin(*routes) & published_at().isNotNull()
        )
        return accepted(delivered, keys=()).select(
            "record_id",
            "partition_key",
            F.lit(producer).alias("producer"),
            published_at().alias("published_at"),
        )

    return merge_feeds(
        build_feed("edge", "edge"), build_feed("cloud", "cloud", "relay")
    )
