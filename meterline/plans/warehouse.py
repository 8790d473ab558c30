"""Warehouse loading and maintenance: load, compact, reconcile, downsample and re-flag."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import MAX_FUTURE_SKEW, MAX_EVENT_DELAY, ingest_instant
from meterline.functions.readings import is_alert, is_valid_usage
from meterline.functions.times import HOUR, SECOND, period_start, utc_day
from meterline.operators.measurements import (
    exclusion_reason,
    measurements,
    read_history,
    deduplicate_measurements,
    with_parsed_timestamps,
)
from meterline.operators.warehouse_rows import (
    fit_to_warehouse,
    loadable,
    unloadable,
    warehouse_rows,
)
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources import warehouse
from meterline.sources.folders import (
    cached,
    rebalance_by_day,
    materialize,
    new_folder,
    write_table,
)
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import read_table

RETENTION_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)
SUMMARY_PERIOD = 6 * HOUR

# Columns that must match between stream and warehouse for each device and ingest time.
RECONCILED_COLUMNS = ("reading", "unit", "battery", "status", "timestamp")
RECONCILE_CLASSES = ("matching", "differing", "stream_only", "warehouse_only")


def load_records(
    records_df: DataFrame,
    output_dir: str,
    database_url: str | None = None,
    table: str = "readings",
    reading_type: str = "bigint",
) -> None:
    """Append schema-conforming records to `table` and the rest to `quarantine` with a reason.

    If a JDBC `database_url` is given, conforming rows are also appended to that database's `table`.
    """
    warehouse.create_table(
        records_df.sparkSession, f"{output_dir}/{table}", reading_type
    )
    with cached(fit_to_warehouse(records_df, reading_type)) as validated_df:
        unloadable(validated_df).write.mode("append").parquet(
            f"{output_dir}/quarantine"
        )
        warehouse.append_rows(loadable(validated_df), f"{output_dir}/{table}")
        if database_url:
            warehouse.append_to_database(loadable(validated_df), database_url, table)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database_url: str | None = None,
    table: str = "readings",
    reading_type: str = "bigint",
) -> DataFrame:
    """Load the record stream into a typed table, quarantining records that violate its schema.

    Readings are truncated to integers unless `reading_type` is `double`.
    """
    output_dir = output_dir or new_folder(spark, "warehouse")
    records_df = read_table(spark, data_dir, "stream_records")
    load_records(records_df, output_dir, database_url, table, reading_type)
    return warehouse.read_rows(spark, f"{output_dir}/{table}", reading_type)


def compact(history_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the store's `measurements` and `set_aside` tables, and return `measurements`.

    Each deduplicated measurement has a `versions` count and is flagged `corrected` if its reading
    changed. The write is skipped if the history is unchanged since the last run.
    """
    validated_df = with_parsed_timestamps(history_df).withColumn(
        "reason", exclusion_reason()
    )
    value_cols = (
        "device_type",
        "reading",
        "unit",
        "battery",
        "status",
        "location",
        "ingest_time",
    )
    deduped_df = deduplicate_measurements(
        validated_df.where(F.col("reason").isNull()),
        *value_cols,
        versions=F.count("*"),
        corrected=F.min("reading") != F.max("reading"),
    ).select("device_id", "event_time", *value_cols, "versions", "corrected")
    rebalanced_df = rebalance_by_day(
        deduped_df.withColumn("day", utc_day("event_time"))
    )

    def write_outputs(commit: PendingCommit) -> None:
        commit.write("measurements", rebalanced_df, by_day=True)
        commit.write("set_aside", validated_df.where(F.col("reason").isNotNull()))

    store.rebuild(history_df, write_outputs)
    return store.latest("measurements", deduped_df.schema)


def warehouse_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by device and event time, resolving retries and corrections."""
    store = Store(spark, output_dir or new_folder(spark, "compacted"))
    return compact(read_history(spark, data_dir), store)


def reconcile(stream_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Compare stream and warehouse rows, returning one `verdict` per device and ingest time.

    Uses a union and aggregation instead of a join, so nulls match and duplicates are combined
    before the shuffle. A key matches if each of its distinct value tuples occurs on both sides.
    """
    keys = ("ingested_at", "device_id")
    in_stream = F.col("in_stream")
    in_warehouse = F.col("in_warehouse")
    combined_df = stream_df.withColumn("in_stream", F.lit(True)).unionByName(
        warehouse_df.withColumn("in_stream", F.lit(False))
    )
    match_status = (
        F.when(~F.bool_or(in_warehouse), "stream_only")
        .when(~F.bool_or(in_stream), "warehouse_only")
        .when(F.bool_and(in_stream & in_warehouse), "matching")
        .otherwise("differing")
    )
    return (
        combined_df.withColumn("ingested_at", ingest_instant(F.col("ingest_time")))
        .groupBy(*keys, *RECONCILED_COLUMNS)
        .agg(
            F.bool_or(in_stream).alias("in_stream"),
            F.bool_or(~in_stream).alias("in_warehouse"),
        )
        .groupBy(*keys)
        .agg(match_status.alias("verdict"))
    )


def stream_warehouse_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matching, differing, stream-only and warehouse-only keys per ingest hour.

    Keys that are missing from the warehouse or have different values are written to `repairs`.
    """
    output_dir = output_dir or new_folder(spark, "reconcile")
    stream_df = warehouse_rows(read_table(spark, data_dir, "stream_records"))
    match_status = F.col("verdict")
    df = materialize(reconcile(stream_df, read_history(spark, data_dir)))
    write_table(
        df.where(match_status.isin("differing", "stream_only")), f"{output_dir}/repairs"
    )
    return df.groupBy(period_start("ingested_at", HOUR).alias("hour")).agg(
        *(F.count_if(match_status == name).alias(name) for name in RECONCILE_CLASSES)
    )


def summary_tier(measurements_df: DataFrame) -> DataFrame:
    """Aggregate measurements to one row per device and six-hour period."""
    reading = F.col("reading")
    period = period_start("event_time", SUMMARY_PERIOD).alias("period_start")
    return measurements_df.groupBy("device_id", period).agg(
        F.lit("summary").alias("tier"),
        F.count("*").alias("measurements"),
        F.count_if(is_alert(reading)).alias("alerts"),
        F.sum(F.when(is_valid_usage(reading), reading)).alias("usage"),
        F.min(reading).alias("min_reading"),
        F.max(reading).alias("max_reading"),
        F.max_by(reading, "event_time").alias("last_reading"),
        F.max_by("battery", "event_time").alias("last_battery"),
    )


def raw_tier(measurements_df: DataFrame) -> DataFrame:
    """Project each measurement onto the summary tier's schema without aggregating."""
    reading = F.col("reading")
    return measurements_df.select(
        "device_id",
        F.col("event_time").alias("period_start"),
        F.lit("raw").alias("tier"),
        F.lit(1).cast("bigint").alias("measurements"),
        is_alert(reading).cast("bigint").alias("alerts"),
        F.when(is_valid_usage(reading), reading).alias("usage"),
        reading.alias("min_reading"),
        reading.alias("max_reading"),
        reading.alias("last_reading"),
        F.col("battery").alias("last_battery"),
    )


def retention_downsample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Downsample history before `cutoff` to six-hour rows in `summary`; keep the rest in `raw`."""
    output_dir = output_dir or new_folder(spark, "retention")
    history_df = read_history(spark, data_dir)
    # Rows with a plausible event time were ingested close to it, so filtering on ingest time lets
    # each tier skip files that are well past its side of the cutoff.
    ingest_time = F.col("ingest_time")
    older_df = history_df.where(
        ingest_time < (cutoff + MAX_EVENT_DELAY + SECOND).timestamp()
    )
    newer_df = history_df.where(
        ingest_time > (cutoff - MAX_FUTURE_SKEW - SECOND).timestamp()
    )
    is_before_cutoff = F.col("event_time") < F.lit(cutoff)
    summary_df = summary_tier(measurements(older_df, "battery").where(is_before_cutoff))
    raw_df = raw_tier(measurements(newer_df, "battery").where(~is_before_cutoff))
    return write_table(summary_df, f"{output_dir}/summary").union(
        write_table(raw_df, f"{output_dir}/raw")
    )


def recompute_anomaly_flags(
    history_df: DataFrame, units_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute `anomaly` using per-unit limits, falling back to the limits in `rules`.

    Adds `was_anomaly` (the previous flag) and `listed` (whether the unit is in the lookup table).
    """
    limits_df = units_df.select(
        "unit", "low_limit", "high_limit", F.lit(True).alias("listed")
    )
    reading = F.col("reading")
    is_anomaly = (
        reading.isNull()
        | (reading < F.coalesce("low_limit", F.lit(rules.low_limit)))
        | (reading > F.coalesce("high_limit", F.lit(rules.high_limit)))
    )
    flags = {
        "was_anomaly": F.coalesce("anomaly", F.lit(False)),
        "anomaly": is_anomaly,
        "listed": F.col("listed").isNotNull(),
    }
    reflagged_df = history_df.join(limits_df, "unit", "left").withColumns(flags)
    return reflagged_df.select(*history_df.columns, "was_anomaly", "listed")


def unit_limits_reflag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a copy of the history re-flagged with per-unit limits, and summarize the changes."""
    output_dir = output_dir or new_folder(spark, "reflagged")
    history_df = read_history(spark, data_dir)
    df = recompute_anomaly_flags(
        history_df, read_table(spark, data_dir, "unit_limits"), rules
    )
    write_table(df.select(*history_df.columns), f"{output_dir}/readings")
    was_anomaly = F.col("was_anomaly")
    is_anomaly = F.col("anomaly")
    return df.groupBy("device_type", "unit", "listed").agg(
        F.count("*").alias("readings"),
        F.count_if(was_anomaly).alias("flagged_before"),
        F.count_if(is_anomaly).alias("flagged_after"),
        F.count_if(is_anomaly & ~was_anomaly).alias("raised"),
        F.count_if(was_anomaly & ~is_anomaly).alias("cleared"),
    )
