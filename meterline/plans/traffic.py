"""Ingestion traffic reports: errors, retries, lag, out-of-order records and shard load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import is_plausible_event_time
from meterline.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    period_start,
    seconds_between,
    utc_day,
)
from meterline.operators.frames import join_null_safe
from meterline.operators.measurements import read_history, with_parsed_timestamps
from meterline.operators.records import decode, deduplicate_records
from meterline.operators.sequences import build_activity_spans, sessions
from meterline.operators.timeline import Timeline, grand_total, max_preceding, total
from meterline.operators.uploads import validate
from meterline.rules import UNKNOWN
from meterline.sources.folders import materialize
from meterline.sources.tables import read_table

REJECTION_REASONS = ("malformed", "not_object", "bad_key")
LAG_PERCENTILES = (50, 95, 99)
LATE_AFTER = HOUR


def count_gateway_errors(uploads_df: DataFrame, gateways_df: DataFrame) -> DataFrame:
    """Count rejected and lost uploads per gateway and day, with gateway and site error rates."""
    is_lost = (
        F.col("reason").isNull()
        & (F.col("route") == "relay")
        & F.col("cloud_received_at").isNull()
    )
    per_gateway_df = materialize(
        validate(uploads_df, keys=())
        .groupBy("gateway_id", utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("uploads"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            F.count_if(is_lost).alias("relay_lost"),
        )
        .join(gateways_df.select("gateway_id", "site"), "gateway_id", "left")
    )
    error_cols = (*REJECTION_REASONS, "relay_lost")
    error_count = sum(map(F.col, error_cols))
    per_site_df = per_gateway_df.groupBy("site", "day").agg(
        (F.sum(error_count) / F.sum("uploads")).alias("site_error_rate")
    )
    return join_null_safe(per_gateway_df, per_site_df, ["site", "day"]).select(
        "gateway_id",
        "day",
        "site",
        "uploads",
        *error_cols,
        (error_count / F.col("uploads")).alias("error_rate"),
        "site_error_rate",
    )


def gateway_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily error rates per gateway, covering invalid uploads and lost relay uploads."""
    uploads_df = read_table(spark, data_dir, "meter_uploads")
    return count_gateway_errors(uploads_df, read_table(spark, data_dir, "gateways"))


def find_retry_bursts(uploads_df: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find bursts of two or more uploads of the same payload, each within `max_gap` of the last.

    Only each payload's SHA-256 digest and size are shuffled, regardless of its length.
    """
    payload_keys = ("digest", "size")
    hashed_df = uploads_df.where(F.col("payload").isNotNull()).withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "size": F.octet_length("payload")}
    )
    spans_df = build_activity_spans(
        hashed_df,
        [*payload_keys, "route"],
        "received_at",
        max_gap,
        attempts=F.count("*"),
        first=F.min(F.struct("received_at", "record_id")),
    )
    bursts_df = sessions(spans_df, payload_keys, max_gap).agg(
        F.min("first")["record_id"].alias("first_record_id"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.count_distinct("route").alias("routes"),
    )
    return (
        bursts_df.where(F.col("attempts") > 1)
        .withColumn("wasted_bytes", F.col("size") * (F.col("attempts") - 1))
        .drop(*payload_keys, "session")
    )


def upload_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sender retry storms and the bytes they waste."""
    return find_retry_bursts(read_table(spark, data_dir, "meter_uploads"))


def lag_percentiles(history_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingest lag per site and ingest day.

    Spark's exact `percentile` holds a group's distinct values in one task's memory. To avoid that,
    this counts rows per distinct lag, then uses a cumulative count to find the lag at each rank.
    """
    group_keys = ["location", "day"]
    lag, row_count = F.col("lag"), F.col("rows")
    lag_counts_df = (
        with_parsed_timestamps(history_df)
        .withColumn("lag", micros_between("event_time", "ingested_at"))
        .where(lag.isNotNull())
        .groupBy("location", utc_day("ingested_at").alias("day"), "lag")
        .agg(F.count("*").alias("rows"))
    )

    def compute_percentile(percent: int) -> Column:
        is_at_or_above = F.col("rank") * 100 >= F.col("readings") * percent
        return (F.min(F.when(is_at_or_above, lag)) / micros(SECOND)).alias(
            f"p{percent}_s"
        )

    return (
        Timeline.of(lag_counts_df, group_keys, ["lag"])
        .annotate(rank=total(row_count), readings=grand_total(row_count))
        .rows.groupBy(*group_keys, "readings")
        .agg(
            F.sum(F.when(lag < 0, row_count).otherwise(0)).alias("ahead"),
            F.sum(F.when(lag > micros(LATE_AFTER), row_count).otherwise(0)).alias(
                "late"
            ),
            *map(compute_percentile, LAG_PERCENTILES),
        )
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of meter-to-service lag per site and day."""
    return lag_percentiles(read_history(spark, data_dir))


def find_out_of_order_records(records_df: DataFrame) -> DataFrame:
    """Find records with an older event time than a preceding record from the same device."""
    decoded_df = decode(
        records_df.where(F.col("partition_key") != UNKNOWN), ["event_time"]
    )
    valid_df = decoded_df.where(is_plausible_event_time("event_time", "arrival_time"))
    deduped_df = deduplicate_records(valid_df, "partition_key", "event_time")
    return (
        Timeline.of(deduped_df, ["partition_key"], ["sequence_no"])
        .annotate(newest_before=max_preceding(F.col("event_time")))
        .rows.where(F.col("event_time") < F.col("newest_before"))
        .withColumn("behind_s", seconds_between("event_time", "newest_before"))
    )


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's out-of-order records, to help choose a watermark delay for consumers."""
    return find_out_of_order_records(read_table(spark, data_dir, "stream_records"))


def measure_shard_load(records_df: DataFrame) -> DataFrame:
    """Compute load, peak records per minute, hottest key and share of total load per shard-hour.

    Two grouping sets produce the per-key and per-minute counts in a single pass.
    """
    key = F.col("partition_key")
    count = F.col("count")
    deduped_df = deduplicate_records(
        records_df,
        "shard",
        key,
        period_start("arrival_time", MINUTE).alias("minute"),
        F.length("data").alias("size"),
    ).withColumn("hour", period_start("minute", HOUR))
    dims = ["shard", "hour"]
    counts_df = deduped_df.groupingSets(
        [[*dims, "partition_key"], [*dims, "minute"]], *dims, "partition_key", "minute"
    ).agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    per_shard_df = materialize(
        counts_df.groupBy("hour", "shard").agg(
            F.sum(F.when(key.isNull(), count)).alias("records"),
            F.sum(F.when(key.isNull(), F.col("size"))).alias("bytes"),
            F.count(key).alias("keys"),
            F.max(F.when(key.isNull(), count)).alias("peak_minute_records"),
            F.min(F.when(key.isNotNull(), F.struct((-count).alias("rank"), key))).alias(
                "top"
            ),
        )
    )
    per_hour_df = per_shard_df.groupBy("hour").agg(
        F.sum("records").alias("all_records")
    )
    return per_shard_df.join(per_hour_df, "hour").select(
        *dims,
        "records",
        "bytes",
        "keys",
        "peak_minute_records",
        F.col("top.partition_key").alias("top_key"),
        (-F.col("top.rank") / F.col("records")).alias("top_key_share"),
        (F.col("records") / F.col("all_records")).alias("shard_share"),
    )


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput per shard of the record stream, for capacity planning."""
    return measure_shard_load(read_table(spark, data_dir, "stream_records"))
