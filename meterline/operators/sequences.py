"""Skew-safe sessionization and detection of consecutive runs of equal values."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterline.functions.times import micros, micros_between, get_period_index
from meterline.operators.timeline import (
    Timeline,
    forward_fill,
    next_row,
    position,
    previous_row,
)


def find_consecutive_runs(
    measurements_df: DataFrame, label: str, **aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of a device's measurements with equal `label` (null-safe).

    A run has `started_at`, `ended_at`, its number of `measurements`, the `previous_label` and the
    `next_started_at` of the adjacent runs (null if there is none), and the given `aggregates`.
    """
    before, after = F.col("before"), F.col("after")
    is_run_start = before.isNull() | ~before[label].eqNullSafe(F.col(label))
    is_run_end = after.isNull() | ~after[label].eqNullSafe(F.col(label))
    timeline = Timeline.of(measurements_df, ["device_id"], ["event_time"])
    adjacent_rows = {
        "before": previous_row(label),
        "after": next_row(label, "event_time"),
    }
    if not aggregates:
        # Only a run's first and last rows are needed, so the rows between are sorted only once.
        run_start = F.struct(
            "event_time", "position", before[label].alias("previous_label")
        )
        run_ends = (
            timeline.annotate(**adjacent_rows, position=position())
            .where(is_run_start | is_run_end)
            .annotate(first=forward_fill(F.when(is_run_start, run_start)))
            .rows.where(is_run_end)
        )
        return run_ends.select(
            "device_id",
            F.col("first.event_time").alias("started_at"),
            label,
            F.col("event_time").alias("ended_at"),
            (F.col("position") - F.col("first.position") + 1).alias("measurements"),
            "first.previous_label",
            F.col("after.event_time").alias("next_started_at"),
        )
    annotated = (
        timeline.annotate(**adjacent_rows)
        .annotate(started_at=forward_fill(F.when(is_run_start, F.col("event_time"))))
        .rows
    )
    return annotated.groupBy("device_id", "started_at", label).agg(
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("measurements"),
        F.max(F.when(is_run_start, before[label])).alias("previous_label"),
        F.max(F.when(is_run_end, F.col("after.event_time"))).alias("next_started_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def build_activity_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    **aggregates: Column
) -> DataFrame:
    """Aggregate rows into one `started_at` to `ended_at` span per key and period of length `gap`.

    No inactivity within a span can exceed `gap`, so sessions and gaps can be derived from the spans
    alone. Rows are pre-aggregated before the shuffle, and the time range bounds the spans per key.
    """
    return (
        df.groupBy(*keys, get_period_index(time_col, gap).alias("period"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("period")
    )


def sessions(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> GroupedData:
    """Group each key's spans into sessions separated by more than `gap` of inactivity."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    is_new_session = micros_between("active_until", "started_at") > micros(gap)
    session_id = F.count_if(is_new_session).over(window)
    return (
        _with_active_until(spans, keys)
        .withColumn("session", session_id)
        .groupBy(*keys, "session")
    )


def find_activity_gaps(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return gaps longer than `gap` between a key's spans, from `silent_from` to `silent_to`."""
    return (
        _with_active_until(spans, keys)
        .where(micros_between("active_until", "started_at") > micros(gap))
        .select(
            *keys,
            F.col("active_until").alias("silent_from"),
            F.col("started_at").alias("silent_to"),
        )
    )


def _with_active_until(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("active_until", F.max("ended_at").over(preceding_window))
