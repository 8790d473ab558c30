"""Meter and gateway health: status history, reporting gaps, outages and battery life."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import MAX_EVENT_DELAY, ingest_instant
from meterline.functions.readings import is_valid_battery_level
from meterline.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    micros,
    micros_between,
    get_period_index,
    shift_timestamp,
)
from meterline.operators.busy_keys import BusyKeys
from meterline.operators.measurements import measurements, read_history
from meterline.operators.registry import (
    read_registry,
    build_registry_timeline,
    join_registry_as_of,
)
from meterline.operators.sequences import (
    build_activity_spans,
    find_consecutive_runs,
    find_activity_gaps,
)
from meterline.operators.timeline import Timeline, forward_fill, previous_row
from meterline.sources.folders import materialize, new_folder, write_table

# A battery level increase of at least this many points counts as a battery swap.
SWAP_RISE = 20
# Minimum measurements to estimate a drain rate, and the rate (points per day) it must exceed
# to be extrapolated.
MIN_DRAIN_MEASUREMENTS = 3
MIN_DRAIN_PER_DAY = 0.01


def find_reporting_gaps(
    history: DataFrame, registry: DataFrame, tolerated_periods: float = 2.5
) -> DataFrame:
    """Find consecutive measurements more than `tolerated_periods` reporting periods apart."""
    reports = measurements(history, "battery").drop("reading")
    with_previous = (
        build_registry_timeline(reports, registry, "period_s")
        .annotate(before=previous_row("event_time", "battery", "entry"))
        .rows
    )
    period_s = F.col("before.entry.period_s")
    period_us = period_s.cast("bigint") * micros(SECOND)
    gap_us = micros_between("before.event_time", "event_time")
    rounded_periods = floor_div(2 * gap_us + period_us, 2 * period_us)
    return with_previous.where(
        (period_us > 0) & (gap_us > tolerated_periods * period_us)
    ).select(
        "device_id",
        F.col("before.event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        period_s.alias("period_s"),
        (rounded_periods - 1).alias("missed"),
        F.col("before.battery").alias("battery_before"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a meter missed its scheduled reports."""
    return find_reporting_gaps(
        read_history(spark, data_dir), read_registry(spark, data_dir)
    )


def find_outages(
    history: DataFrame, registry: DataFrame, min_gap: timedelta = 5 * HOUR
) -> DataFrame:
    """Find gateway outages, with counts of previously active devices and recovered readings.

    `devices_before` covers the 24 hours before the outage. A reading is `recovered` if it was taken
    during the outage, over an hour before its end, and ingested once the outage ended.
    """
    readings = measurements(history, "ingest_time").select(
        "device_id",
        "event_time",
        ingest_instant(F.col("ingest_time")).alias("ingested_at"),
    )
    enriched = materialize(
        join_registry_as_of(readings, registry, "gateway_id").dropna(
            subset=["gateway_id"]
        )
    )
    spans = build_activity_spans(enriched, ["gateway_id"], "ingested_at", min_gap)
    outages = materialize(find_activity_gaps(spans, ["gateway_id"], min_gap))
    hot_keys = BusyKeys.of(enriched, "gateway_id")

    start = F.col("silent_from")
    end = F.col("silent_to")
    event_time = F.col("event_time")
    ingested_at = F.col("ingested_at")
    devices_before = (
        _range_join_outages(
            enriched,
            ingested_at,
            outages,
            shift_timestamp(start, -DAY),
            start,
            hot_keys,
        )
        .groupBy(*outages.columns)
        .agg(F.count_distinct("device_id").alias("devices_before"))
    )
    late_readings = enriched.where(
        micros_between(event_time, ingested_at) > micros(HOUR)
    )
    min_event_time = F.greatest(start, shift_timestamp(end, -MAX_EVENT_DELAY))
    recovered = (
        _range_join_outages(
            late_readings, event_time, outages, min_event_time, end, hot_keys
        )
        .where(
            (ingested_at >= end)
            & (event_time > start)
            & (event_time < shift_timestamp(end, -HOUR))
        )
        .groupBy(*outages.columns)
        .agg(F.count("*").alias("recovered"))
    )
    return devices_before.join(recovered, outages.columns, "left").fillna(
        {"recovered": 0}
    )


def _range_join_outages(
    df: DataFrame,
    time_col: Column,
    outages: DataFrame,
    lower_bound: Column,
    upper_bound: Column,
    hot_keys: BusyKeys,
) -> DataFrame:
    """Join each outage to its gateway's rows whose `time_col` is within the inclusive bounds.

    The day is part of the join key, so each row is compared with only the few nearby outages.
    """
    days = F.sequence(
        get_period_index(lower_bound, DAY), get_period_index(upper_bound, DAY)
    )
    binned_rows = df.withColumn("day", get_period_index(time_col, DAY))
    binned_outages = outages.withColumn("day", F.explode(days))
    joined = hot_keys.join(
        binned_rows,
        binned_outages,
        ["gateway_id", "day"],
        F.struct("device_id", time_col),
    )
    return joined.where(time_col.between(lower_bound, upper_bound))


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals when no meter on a gateway reported, with recovered reading counts."""
    return find_outages(read_history(spark, data_dir), read_registry(spark, data_dir))


def estimate_battery_life(history: DataFrame) -> DataFrame:
    """Count battery swaps per device and estimate the current drain rate and days remaining."""
    battery = F.col("battery")
    levels = (
        measurements(history, "battery")
        .drop("reading")
        .where(is_valid_battery_level(battery))
    )
    is_cycle_start = F.col("before").isNull() | (
        battery - F.col("before.battery") >= SWAP_RISE
    )
    age_in_days = micros_between("cycle_start", "event_time") / micros(DAY)
    drain_rate = (
        F.when(F.count("*") < MIN_DRAIN_MEASUREMENTS, None)
        .when(F.min(battery) == F.max(battery), 0.0)
        .otherwise(-F.regr_slope(battery, age_in_days))
    )
    cycles = (
        Timeline.of(levels, ["device_id"], ["event_time"])
        .annotate(before=previous_row("battery"))
        .annotate(cycle_start=forward_fill(F.when(is_cycle_start, F.col("event_time"))))
        .rows.groupBy("device_id", "cycle_start")
        .agg(
            F.max_by(battery, "event_time").alias("last_battery"),
            drain_rate.alias("drain_per_day"),
        )
    )
    is_draining = F.col("drain_per_day") > MIN_DRAIN_PER_DAY
    days_left = F.when(is_draining, F.col("last_battery") / F.col("drain_per_day"))
    return (
        cycles.groupBy("device_id")
        .agg(
            (F.count("*") - 1).alias("swaps"),
            F.max(F.struct("cycle_start", "last_battery", "drain_per_day")).alias(
                "current"
            ),
        )
        .select("device_id", "swaps", "current.*")
        .withColumn("days_left", days_left)
    )


def battery_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's battery swap count and estimated days of battery life remaining."""
    return estimate_battery_life(read_history(spark, data_dir))


def status_periods(history: DataFrame) -> DataFrame:
    """Collapse each device's runs of the same status into contiguous, non-overlapping periods."""
    return find_consecutive_runs(
        measurements(history, "status").drop("reading"), "status"
    ).select(
        "device_id",
        F.col("started_at").alias("valid_from"),
        F.col("next_started_at").alias("valid_to"),
        "status",
        F.col("previous_label").alias("previous_status"),
        "measurements",
        F.col("next_started_at").isNull().alias("is_current"),
    )


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each meter's status history as an SCD Type 2 table."""
    output_dir = output_dir or new_folder(spark, "status-history")
    return write_table(
        status_periods(read_history(spark, data_dir)), f"{output_dir}/periods"
    )
