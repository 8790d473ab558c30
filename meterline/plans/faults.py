"""Detect faults that fixed thresholds miss: stuck values, leaks, spikes and level shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    micros,
    micros_between,
    shift_timestamp,
    utc_day,
)
from meterline.operators.measurements import (
    measurements,
    read_history,
    aggregate_daily_usage,
    get_usage_measurements,
)
from meterline.operators.sequences import find_consecutive_runs
from meterline.operators.timeline import Timeline, total
from meterline.rules import WATER_METER

# The UTC hour at which a night ends, and the minimum measurements needed to evaluate a night.
NIGHT_END_HOUR = 6
MIN_NIGHT_MEASUREMENTS = 3


def find_stuck_runs(
    history: DataFrame, min_measurements: int = 6, min_duration: timedelta = 12 * HOUR
) -> DataFrame:
    """Find long runs of identical readings, excluding zero because idle meters also repeat it."""
    is_stuck = (
        (F.col("reading") != 0)
        & (F.col("measurements") >= min_measurements)
        & (micros_between("started_at", "ended_at") >= micros(min_duration))
    )
    ongoing = F.col("next_started_at").isNull().alias("ongoing")
    return (
        find_consecutive_runs(measurements(history), "reading")
        .where(is_stuck)
        .select(
            "device_id", "started_at", "ended_at", "reading", "measurements", ongoing
        )
    )


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that keep reporting the same non-zero reading."""
    return find_stuck_runs(read_history(spark, data_dir))


def find_night_flow_streaks(history: DataFrame, min_nights: int = 3) -> DataFrame:
    """Find streaks of consecutive nights in which a water meter never read zero."""
    is_night = hour_of_day("event_time") < NIGHT_END_HOUR
    continuous_flow_nights = (
        get_usage_measurements(history, "device_type")
        .where((F.col("device_type") == WATER_METER) & is_night)
        .groupBy("device_id", utc_day("event_time").alias("night"))
        .agg(
            F.count("*").alias("measurements"),
            F.min("reading").alias("min_flow"),
            F.sum("reading").alias("usage"),
        )
        .where(
            (F.col("measurements") >= MIN_NIGHT_MEASUREMENTS) & (F.col("min_flow") > 0)
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive nights.
    row_number = F.row_number().over(Window.partitionBy("device_id").orderBy("night"))
    return (
        continuous_flow_nights.withColumn("streak", F.unix_date("night") - row_number)
        .groupBy("device_id", "streak")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            F.min("min_flow").alias("min_flow"),
            F.sum("usage").alias("night_usage"),
        )
        .where(F.col("nights") >= min_nights)
        .drop("streak")
    )


def night_flow_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely water leaks from continuous flow on several consecutive nights."""
    return find_night_flow_streaks(read_history(spark, data_dir))


def with_trailing_sums(usage: DataFrame, span: timedelta) -> DataFrame:
    """Add the `count`, `sum` and sum of `squares` of the device's readings in the preceding `span`.

    A sliding window frame is re-aggregated for every row, which is quadratic for a high-volume
    device. Instead, each reading is added to running totals at its event time and subtracted one
    `span` later.
    """
    reading = F.col("reading")
    is_expiry = F.col("leaves")
    sign = F.when(is_expiry, -1).otherwise(1)
    time = F.when(is_expiry, shift_timestamp("event_time", span)).otherwise(
        F.col("event_time")
    )

    def add_expiry_events(df: DataFrame) -> DataFrame:
        events = df.withColumn("leaves", F.explode(F.lit([False, True])))
        return events.withColumn("event_time", time)

    terms = {"count": F.lit(1), "sum": reading, "squares": reading * reading}
    return (
        Timeline.of(
            usage, ["device_id"], ["event_time", "leaves"], expand=add_expiry_events
        )
        .annotate(**{name: total(sign * term) for name, term in terms.items()})
        .rows.where(~is_expiry)
        .withColumns({name: F.col(name) - term for name, term in terms.items()})
        .drop("leaves")
    )


def find_spikes(
    history: DataFrame, span: timedelta = DAY, min_count: int = 12, min_score: int = 4
) -> DataFrame:
    """Find usage readings more than `min_score` standard deviations above their trailing mean."""
    count, reading = F.col("count"), F.col("reading")
    # Integer arithmetic keeps the test exact, so a z-score equal to `min_score` is never a spike.
    n = count.cast("decimal(19,0)")
    reading_sum = F.col("sum").cast("decimal(19,0)")
    scaled_var = n * F.col("squares") - reading_sum * reading_sum
    scaled_dev = n * reading - reading_sum
    is_spike = (scaled_var > 0) & (
        scaled_dev * scaled_dev * (n - 1) > min_score**2 * n * scaled_var
    )
    mean = F.col("sum") / count
    stddev = F.sqrt(scaled_var.cast("double") / count / (count - 1))
    return (
        with_trailing_sums(get_usage_measurements(history), span)
        .where((count >= min_count) & (count * reading > F.col("sum")) & is_spike)
        .select(
            "device_id",
            "event_time",
            "reading",
            count.alias("baseline_count"),
            mean.alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            ((reading - mean) / stddev).alias("score"),
        )
    )


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings within the fixed limits but far above the meter's trailing 24-hour baseline."""
    return find_spikes(read_history(spark, data_dir))


def find_level_shifts(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the change point that best splits each device's daily usage into two levels.

    Minimizing squared error is equivalent to maximizing the explained sum of squares. That is
    computed from integer running sums, so equally good splits tie exactly and the earliest is used.
    """
    device_window = Window.partitionBy("device_id")
    preceding_window = device_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = F.col("days_before")
    sum_before = F.col("sum_before")
    days_after = F.col("days") - days_before
    sum_after = F.col("sum") - sum_before
    candidate_splits = daily.withColumns(
        {
            "days_before": F.count("*").over(preceding_window),
            "sum_before": F.sum("usage").over(preceding_window),
            "days": F.count("*").over(device_window),
            "sum": F.sum("usage").over(device_window),
            "variance": F.var_pop("usage").over(device_window),
            "varies": F.min("usage").over(device_window)
            < F.max("usage").over(device_window),
        }
    ).where((days_before >= min_days) & (days_after >= min_days) & F.col("varies"))
    scaled_mean_diff = (sum_before * days_after - sum_after * days_before).cast(
        "double"
    )
    explained_ss = (
        scaled_mean_diff * scaled_mean_diff / (days_before * days_after) / F.col("days")
    )
    residual_share = F.greatest(
        1 - explained_ss / (F.col("variance") * F.col("days")), F.lit(0.0)
    )
    split = F.struct(
        (-explained_ss).alias("rank"),
        F.col("day").alias("shift_day"),
        (sum_before / days_before).alias("mean_before"),
        (sum_after / days_after).alias("mean_after"),
        residual_share.alias("residual_share"),
    )
    best_splits = candidate_splits.groupBy("device_id").agg(F.min(split).alias("best"))
    return best_splits.select("device_id", "best.*").drop("rank")


def usage_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of each meter's strongest usage level shift, a sign of tampering or a leak."""
    return find_level_shifts(aggregate_daily_usage(read_history(spark, data_dir)))
