"""Historical analysis of alerts and anomalies: episodes, root causes and threshold tuning."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.readings import is_alert
from meterline.functions.times import (
    HOUR,
    micros,
    micros_between,
    get_period_index,
    seconds_between,
)
from meterline.operators.frames import join_skewed_aggregate
from meterline.operators.measurements import (
    candidates,
    measurements,
    read_history,
    deduplicate_measurements,
)
from meterline.operators.posts import get_posts_with_device_id
from meterline.operators.sequences import find_consecutive_runs
from meterline.operators.timeline import Timeline, forward_fill, backward_fill
from meterline.sources.folders import materialize
from meterline.sources.tables import read_table

SWEPT_THRESHOLDS = (100, 250, 500, 1000, 2000, 5000, 10000)
PATTERN_COLUMNS = ("device_type", "unit", "location", "status")


def find_episodes(history: DataFrame) -> DataFrame:
    """Find each device's runs of readings above the alert threshold, with peak and recovery time."""
    flagged = measurements(history).withColumn("is_high", is_alert(F.col("reading")))
    # The max struct is the highest reading, with ties broken by earliest time.
    peak = F.max(F.struct("reading", (-F.unix_micros("event_time")).alias("earliness")))
    return (
        find_consecutive_runs(flagged, "is_high", peak=peak)
        .where("is_high")
        .select(
            "device_id",
            "started_at",
            F.col("ended_at").alias("last_high_at"),
            "measurements",
            F.col("peak.reading").alias("peak_reading"),
            F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
            F.col("next_started_at").alias("cleared_at"),
        )
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive high readings into alert episodes."""
    return find_episodes(read_history(spark, data_dir))


def _measurements_near(
    posts: DataFrame, history: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Prune measurements to periods that contain or are adjacent to a post for the same device."""
    post_period = get_period_index("time", tolerance)
    periods = F.explode(F.sequence(post_period - 1, post_period + 1)).alias("period")
    join_keys = posts.select("device_id", periods).distinct()
    versions = candidates(history).withColumn(
        "period", get_period_index("event_time", tolerance)
    )
    return deduplicate_measurements(
        join_skewed_aggregate(versions, join_keys, ["device_id", "period"])
    )


def match_nearest_measurements(
    posts: DataFrame, history: DataFrame, tolerance: timedelta = 2 * HOUR
) -> DataFrame:
    """Match each post to its device's nearest measurement within `tolerance` (earlier on ties).

    Posts and measurements are unioned into one timeline per device, so each post is compared only
    with the previous and next measurement. A range join would pair it with every one in range.
    """
    device_posts = materialize(
        get_posts_with_device_id(posts).withColumnRenamed("received_at", "time")
    )
    # Measurements sort before posts with the same timestamp and use a constant tiebreaker.
    nearby_measurements = _measurements_near(device_posts, history, tolerance).select(
        "device_id",
        F.col("event_time").alias("time"),
        F.lit(False).alias("is_post"),
        F.lit(0).alias("post_id"),
        "reading",
    )
    merged = device_posts.withColumn("is_post", F.lit(True)).unionByName(
        nearby_measurements, allowMissingColumns=True
    )
    measurement = F.when(
        ~F.col("is_post"), F.struct(F.col("time").alias("event_time"), "reading")
    )
    prev_gap = micros_between("before.event_time", "time")
    next_gap = micros_between("time", "after.event_time")
    nearest = F.when(
        prev_gap <= F.least(next_gap, F.lit(micros(tolerance))), F.col("before")
    ).when(next_gap <= micros(tolerance), F.col("after"))
    verdict = (
        F.when(F.col("nearest").isNull(), "no_reading")
        .when(is_alert(F.col("nearest.reading")), "high")
        .otherwise("not_high")
    )
    return (
        Timeline.of(merged, ["device_id"], ["time", "is_post", "post_id"])
        .annotate(before=forward_fill(measurement), after=backward_fill(measurement))
        .rows.where("is_post")
        .withColumn("nearest", nearest)
        .select(
            "post_id",
            "device_id",
            "nearest.*",
            seconds_between("nearest.event_time", "time").alias("offset_s"),
            verdict.alias("verdict"),
        )
    )


def alert_post_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each posted alert against its device's stored reading that is nearest in time."""
    return match_nearest_measurements(
        read_table(spark, data_dir, "alert_posts"), read_history(spark, data_dir)
    )


def sweep_thresholds(
    history: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Compute alert count, device count, alert share and fault recall per unit and threshold.

    Rows are pre-aggregated by the highest threshold they exceed, so only the counts, not the full
    history, are exploded per threshold.
    """
    reading = F.col("reading")
    row_count = F.col("rows")
    fault_count = F.col("faults")
    max_exceeded = F.coalesce(
        *(F.when(reading > t, t) for t in sorted(thresholds, reverse=True))
    )
    exceeds_threshold = F.col("passed") >= F.col("threshold")
    alert_count = F.sum(F.when(exceeds_threshold, row_count).otherwise(0))
    detected_faults = F.sum(F.when(exceeds_threshold, fault_count).otherwise(0))
    return (
        history.where(reading.isNotNull())
        .withColumn("passed", max_exceeded)
        .withColumn(
            "device_id", F.when(F.col("passed").isNotNull(), F.col("device_id"))
        )
        .groupBy("unit", "device_id", "passed")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("status") == "fault").alias("faults"),
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("unit", "threshold")
        .agg(
            alert_count.alias("alerts"),
            F.count_distinct(F.when(exceeds_threshold, F.col("device_id"))).alias(
                "devices"
            ),
            (alert_count / F.sum(row_count)).alias("alert_share"),
            F.try_divide(detected_faults, F.sum(fault_count)).alias("fault_recall"),
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative alert thresholds against the history."""
    return sweep_thresholds(read_history(spark, data_dir))


def find_anomaly_patterns(
    history: DataFrame, min_lift: int = 2, min_percent: int = 1, max_columns: int = 3
) -> DataFrame:
    """Find value combinations whose anomaly rate is at least `min_lift` times the overall rate.

    A pattern must cover at least `min_percent` of all anomalies. Unconstrained columns are null.
    """
    base_counts = (
        history.where(F.col("anomaly").isNotNull())
        .groupBy(*PATTERN_COLUMNS)
        .agg(F.count("*").alias("readings"), F.count_if("anomaly").alias("anomalies"))
    )
    grouping_sets = [
        list(subset)
        for size in range(max_columns + 1)
        for subset in combinations(PATTERN_COLUMNS, size)
    ]
    patterns = materialize(
        base_counts.groupingSets(grouping_sets, *PATTERN_COLUMNS).agg(
            F.sum("readings").alias("readings"),
            F.sum("anomalies").alias("anomalies"),
            F.bit_count(F.grouping_id()).alias("free_columns"),
        )
    )
    free_count = F.col("free_columns")
    readings = F.col("readings")
    anomalies = F.col("anomalies")
    is_overall = free_count == len(PATTERN_COLUMNS)
    overall = patterns.where(is_overall).select(F.struct(readings, anomalies)).scalar()
    null_count = sum(F.col(name).isNull().cast("int") for name in PATTERN_COLUMNS)
    # Cross-multiply the counts to keep the comparison exact; use decimals to avoid overflow.
    observed = anomalies.cast("decimal(19,0)") * F.col("overall.readings")
    expected = readings.cast("decimal(19,0)") * F.col("overall.anomalies")
    return (
        patterns.where(~is_overall & (null_count == free_count) & (anomalies > 0))
        .withColumn("overall", overall)
        .where(100 * anomalies >= min_percent * F.col("overall.anomalies"))
        .where(observed >= min_lift * expected)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .select(*PATTERN_COLUMNS, "readings", "anomalies", "lift")
    )


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of device type, unit, site and status with unusually high anomaly rates."""
    return find_anomaly_patterns(read_history(spark, data_dir))
