"""Jobs that archive the record stream, route it by meter type, or deduplicate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clocks import is_plausible_event_time
from meterline.functions.times import utc_day
from meterline.operators.frames import join_null_safe
from meterline.operators.records import decode
from meterline.rules import ELECTRICITY_METER, UNKNOWN, WATER_METER
from meterline.sources.folders import cached, rebalance_by_day, materialize, new_folder
from meterline.sources.store import (
    PendingCommit,
    Store,
    collect_distinct_days,
    build_hour_filter,
)
from meterline.sources.tables import SCHEMAS, Source, stream_table
from meterline.streaming.sinks import start_appending, start_committing

ROUTED_SCHEMA = f"{SCHEMAS['stream_records']}, device_type string, reading double, unit string, channel string"
DEDUPLICATED_SCHEMA = (
    "partition_key string, event_time timestamp, reading double, sequence_no bigint"
)


def scan_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive the record stream byte for byte, partitioned by UTC day of arrival."""
    output_dir = output_dir or new_folder(spark, "archive")
    records = stream_table(spark, data_dir, "stream_records")
    records_with_day = records.withColumn("day", utc_day("arrival_time"))
    start_appending(
        records_with_day, output_dir, "records", every, "day"
    ).awaitTermination()
    return Source("stream_records", f"{output_dir}/records").read(spark).drop("day")


def start_routing(
    records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each record, unchanged, to `channels/channel=<water|electricity|unrouted>`."""
    device_type = F.col("device_type")
    channel = (
        F.when(device_type == WATER_METER, "water")
        .when(device_type == ELECTRICITY_METER, "electricity")
        .otherwise("unrouted")
    )
    decoded = decode(records, ["device_type", "reading", "unit"]).drop("readable")
    routed = decoded.withColumn("channel", channel)
    return start_appending(routed, output_dir, "channels", every, "channel")


def read_channels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the routed records. Filtering on `channel` prunes the other partitions."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{output_dir}/channels")


def route_by_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route water and electricity records to separate consumers, and all others to a third."""
    output_dir = output_dir or new_folder(spark, "routing")
    records = stream_table(spark, data_dir, "stream_records")
    start_routing(records, output_dir, every).awaitTermination()
    return read_channels(spark, output_dir).select(
        "channel", "sequence_no", "partition_key", "device_type", "reading", "unit"
    )


def start_deduplicating(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first record per deduplication key to `kept`, and rows without one to `unkeyed`.

    The output table serves as the deduplication state, and each micro-batch reads only the keys in
    its own event hours. Unlike watermarked state, it never expires and never drops late records.
    """
    # The key includes the reading so that a correction is not treated as a duplicate.
    keys = ("event_time", "partition_key", "reading")
    has_valid_key = (F.col("partition_key") != UNKNOWN) & is_plausible_event_time(
        "event_time", "arrival_time"
    )
    first_record = F.min(F.struct("sequence_no", "arrival_time", "data")).alias("first")

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        decoded = decode(batch, ["event_time", "reading"])
        with cached(
            decoded.withColumn("day", F.when(has_valid_key, utc_day("event_time")))
        ) as df:
            commit.write(
                "unkeyed", df.where(F.col("day").isNull()).select(*batch.columns)
            )
            keyed = df.dropna(subset=["day"])
            new_df = (
                keyed.groupBy(*keys, "day")
                .agg(first_record)
                .select(*keys, "day", "first.*")
            )
            if store.holds("kept"):
                new_df = materialize(new_df)
                seen_keys = store.appended(
                    "kept",
                    new_df.select(*keys, "day").schema,
                    collect_distinct_days(new_df),
                )
                seen_keys = seen_keys.where(
                    build_hour_filter(new_df, F.col("event_time"))
                )
                duplicate_keys = materialize(
                    join_null_safe(seen_keys, new_df, keys, "left_semi")
                )
                new_df = join_null_safe(new_df, duplicate_keys, keys, "left_anti")
            commit.write("kept", rebalance_by_day(new_df), by_day=True)

    return start_committing("deduplication", records, store, write_batch, every)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate redeliveries and producer retries in the stream, keeping corrections."""
    store = Store(spark, output_dir or new_folder(spark, "deduplicated"))
    records = stream_table(spark, data_dir, "stream_records")
    start_deduplicating(records, store, every).awaitTermination()
    return store.appended("kept", DEDUPLICATED_SCHEMA)
