"""Score live readings against each meter's history to detect anomalies a fixed threshold misses.

Baselines and limits are persisted on a job's first run and are never updated by the stream.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clocks import is_plausible_event_time
from meterline.functions.readings import is_valid_usage
from meterline.functions.times import hour_of_day
from meterline.models.forecast import fit_usage_models, compute_hourly_limits
from meterline.operators.busy_keys import BusyKeys
from meterline.operators.measurements import (
    read_history,
    aggregate_hourly_usage,
    get_usage_measurements,
)
from meterline.operators.records import decode
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import new_folder
from meterline.sources.store import Store
from meterline.sources.tables import stream_table
from meterline.streaming.sinks import start_appending

OUTLIER_SCHEMA = (
    "sequence_no bigint, partition_key string, reading double, median double, spread double, "
    "score double"
)
BREACH_SCHEMA = "sequence_no bigint, partition_key string, reading double, high_limit double, learned boolean"


def learn_baselines(history: DataFrame, min_measurements: int = 48) -> DataFrame:
    """Compute each device's exact `median` usage and its median absolute deviation, `spread`.

    `spread` is at least 1. Readings are pre-aggregated into counts per value. Usage readings are
    bounded integers, so this leaves at most about a thousand rows per device, even for hot keys.
    """
    reading = F.col("reading")
    frequency = F.col("count")
    median = F.percentile(reading, 0.5, frequency).over(Window.partitionBy("device_id"))
    mad = F.percentile(F.abs(reading - F.col("median")), 0.5, frequency)
    return (
        get_usage_measurements(history)
        .groupBy("device_id", "reading")
        .count()
        .withColumn("median", median)
        .groupBy("device_id", "median")
        .agg(
            F.greatest(mad, F.lit(1.0)).alias("spread"),
            F.sum(frequency).alias("measurements"),
        )
        .where(F.col("measurements") >= min_measurements)
    )


def start_scoring(
    records: DataFrame,
    baselines: DataFrame,
    output_dir: str,
    min_score: float = 8,
    every: str | None = None,
    busy_devices: BusyKeys = BusyKeys(),
) -> StreamingQuery:
    """Append usage readings where `(reading - median) / spread > min_score` to `outliers`."""
    reading = F.col("reading")
    usage = decode(records, ["reading"]).where(is_valid_usage(reading))
    keyed_baselines = baselines.withColumnRenamed("device_id", "partition_key")
    outliers = (
        busy_devices.join(
            usage, keyed_baselines, ["partition_key"], F.col("sequence_no")
        )
        .select("sequence_no", "partition_key", "reading", "median", "spread")
        .withColumn("score", (reading - F.col("median")) / F.col("spread"))
        .where(F.col("score") > min_score)
    )
    return start_appending(outliers, output_dir, "outliers", every)


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score live readings against per-meter baselines learned from history on the first run."""
    store = Store(spark, output_dir or new_folder(spark, "baseline-scoring"))
    history = read_history(spark, data_dir)
    baselines = store.write_once("baselines", learn_baselines(history))
    records = stream_table(spark, data_dir, "stream_records")
    hot_keys = BusyKeys.of(history, "device_id")
    start_scoring(
        records, baselines, store.root, every=every, busy_devices=hot_keys
    ).awaitTermination()
    return spark.read.schema(OUTLIER_SCHEMA).parquet(f"{store.root}/outliers")


def start_limit_checks(
    records: DataFrame,
    limits: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    busy_devices: BusyKeys = BusyKeys(),
) -> StreamingQuery:
    """Append the readings above their meter's `high_limit` for that hour of day to `breaches`.

    Records without a plausible event time fall back to arrival time. The fixed alert threshold
    applies unless the meter has a learned limit below it.
    """
    is_plausible = is_plausible_event_time("event_time", "arrival_time")
    timestamp = F.when(is_plausible, F.col("event_time")).otherwise(
        F.col("arrival_time")
    )
    limit = F.least("high_limit", F.lit(rules.alert_threshold))
    keyed_limits = limits.withColumnRenamed("device_id", "partition_key")
    readings = decode(records, ["reading", "event_time"]).withColumn(
        "hour_of_day", hour_of_day(timestamp)
    )
    join_keys = ["partition_key", "hour_of_day"]
    breaches = (
        busy_devices.join(
            readings, keyed_limits, join_keys, F.col("sequence_no"), "left"
        )
        .where(F.col("reading") > limit)
        .withColumns(
            {"learned": F.col("high_limit").eqNullSafe(limit), "high_limit": limit}
        )
        .select("sequence_no", "partition_key", "reading", "high_limit", "learned")
    )
    return start_appending(breaches, output_dir, "breaches", every)


def stream_learned_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Alert on limits learned per meter and hour of day, capped at the fixed threshold.

    The limits apply to individual readings, so they are learned from each hour's maximum reading.
    """
    store = Store(spark, output_dir or new_folder(spark, "learned-alerts"))
    history = read_history(spark, data_dir)
    models = fit_usage_models(aggregate_hourly_usage(history, combine=F.max))
    limits = store.write_once("limits", compute_hourly_limits(models))
    records = stream_table(spark, data_dir, "stream_records")
    hot_keys = BusyKeys.of(history, "device_id")
    start_limit_checks(
        records, limits, store.root, rules, every, hot_keys
    ).awaitTermination()
    return spark.read.schema(BREACH_SCHEMA).parquet(f"{store.root}/breaches")
