"""The edge service as a streaming job, covering both the direct and relay routes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.records import decode
from meterline.operators.uploads import (
    published_records,
    replies_by_route,
    classify_uploads,
    validate,
)
from meterline.plans.publishing import forward_from_edge
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import new_folder
from meterline.sources.tables import Source, stored_table
from meterline.streaming.sinks import Sink, await_all_queries

ROUTES = ("edge", "relay")


def edge_records(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the records published directly by the edge, or by the cloud for relayed uploads."""
    columns = ("record_id", "received_at", "payload")
    direct = uploads.where(F.col("route") == "edge").select(*columns)
    forwarded = forward_from_edge(uploads.where(F.col("route") == "relay"), rules)
    received = direct.union(forwarded.where(F.col("failure").isNull()).select(*columns))
    return published_records(
        classify_uploads(validate(received), rules, arrival=F.col("received_at"))
    )


def edge_replies(uploads: DataFrame) -> DataFrame:
    """Build the reply to each edge or relay request. Replies depend only on the device id."""
    replies = replies_by_route(
        validate(uploads.where(F.col("route").isin(*ROUTES)), keys=())
    )
    return replies.select("record_id", "route", "status", "reason", "sequence")


def edge_service_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    source: Source | None = None,
    progress_dir: str | None = None,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
    key_column: str = "partition_key",
    data_column: str = "data",
) -> DataFrame:
    """Reply to every edge request, relay to the cloud, and publish keyed records to any sink.

    Replies are appended to `replies`, and records to `records` unless the sink is a broker. Returns
    each reply; for a file sink, it is joined with the key and main fields of its published record.
    """
    output_dir = output_dir or new_folder(spark, "edge-service")
    progress_dir = progress_dir or f"{output_dir}/_progress"
    uploads = (source or stored_table(data_dir, "meter_uploads")).stream(spark)
    replies = edge_replies(uploads)
    records = edge_records(uploads, rules)
    reply_sink = Sink(f"{output_dir}/replies")
    records_dir = f"{output_dir}/records"
    record_sink = Sink.of_records(
        records_dir, sink_format, sink_options, key_column, data_column
    )
    await_all_queries(
        record_sink.start(records, f"{progress_dir}/records", every),
        reply_sink.start(replies, f"{progress_dir}/replies", every),
    )
    stored_replies = reply_sink.read(spark, replies.schema)
    if not record_sink.path:
        return stored_replies
    fields = ("reading", "unit", "anomaly", "ingest_time")
    stored_records = decode(record_sink.read(spark, records.schema), fields).select(
        F.col("sequence_no").alias("record_id"), "partition_key", *fields
    )
    return stored_replies.join(stored_records, "record_id", "left")
