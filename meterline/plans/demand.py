"""Load profiles, coincident peaks and demand correlation for capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import HOUR, hour_of_day, period_start, utc_day
from meterline.operators.measurements import (
    read_history,
    aggregate_hourly_usage,
    get_usage_measurements,
)
from meterline.operators.registry import get_latest_entries, read_registry
from meterline.rules import ELECTRICITY_METER, WATER_METER


def build_weekly_profile(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute hourly usage statistics per meter type and hour of the week.

    Usage values are low-cardinality integers, so they are pre-aggregated into a histogram. The
    exact median is computed from these frequencies, regardless of the number of meters.
    """
    group_cols = ["device_type", "weekday", "hour_of_day"]
    usage, hours = F.col("usage"), F.col("hours")
    histogram = (
        hourly.join(get_latest_entries(registry, "device_type"), "device_id", "left")
        .withColumn("weekday", F.weekday(utc_day("hour")) + 1)
        .withColumn("hour_of_day", hour_of_day("hour"))
        .groupBy(*group_cols, "usage")
        .agg(F.count("*").alias("hours"))
    )
    usage_dec = usage.cast("decimal(19,0)")
    n = F.sum(hours)
    total = F.sum(usage_dec * hours)
    sum_sq = F.sum(usage_dec * usage_dec * hours)
    variance = F.try_divide((n * sum_sq - total * total).cast("double") / n, n - 1)
    return histogram.groupBy(*group_cols).agg(
        n.alias("device_hours"),
        (total.cast("double") / n).alias("mean_usage"),
        F.sqrt(variance).alias("stddev_usage"),
        F.percentile(usage, 0.5, hours).alias("median_usage"),
        (F.sum(F.when(usage == 0, hours).otherwise(0)) / n).alias("idle_share"),
    )


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical demand per meter type for each hour of the week."""
    hourly = aggregate_hourly_usage(read_history(spark, data_dir))
    return build_weekly_profile(hourly, read_registry(spark, data_dir))


def find_coincident_peaks(history: DataFrame) -> DataFrame:
    """Compare peak-hour usage with the sum of individual meter peaks, per site, unit and day."""
    group_cols = ["location", "unit", "day"]
    hour, usage = F.col("hour"), F.col("usage")
    device_hours = (
        get_usage_measurements(history, "unit", "location")
        .groupBy(
            "location",
            "unit",
            "device_id",
            period_start("event_time", HOUR).alias("hour"),
        )
        .agg(F.sum("reading").alias("usage"))
        .withColumn("day", utc_day("hour"))
    )
    # One subtotal per hour and one per device; `hour` is null in the device subtotals.
    subtotals = device_hours.groupingSets(
        [[*group_cols, "hour"], [*group_cols, "device_id"]],
        *group_cols,
        "hour",
        "device_id",
    ).agg(F.sum(usage).alias("usage"), F.max(usage).alias("own_peak"))
    daily_stats = subtotals.groupBy(*group_cols).agg(
        F.min(F.when(hour.isNotNull(), F.struct((-usage).alias("rank"), hour))).alias(
            "peak"
        ),
        F.sum(F.when(hour.isNull(), F.col("own_peak"))).alias("device_peak_sum"),
        F.sum(F.when(hour.isNull(), usage)).alias("total"),
    )
    peak_usage = -F.col("peak.rank")
    return daily_stats.select(
        *group_cols,
        F.col("peak.hour").alias("peak_hour"),
        peak_usage.alias("peak_usage"),
        "device_peak_sum",
        F.try_divide(peak_usage, "device_peak_sum").alias("coincidence"),
        F.try_divide("total", 24 * peak_usage).alias("load_factor"),
    )


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily peak hour and coincidence factor."""
    return find_coincident_peaks(read_history(spark, data_dir))


def correlate_water_and_power(
    hourly: DataFrame, registry: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of water and power per premises, over hours with both."""
    device_type = F.col("device_type")
    meters = get_latest_entries(registry, "premises", "device_type").where(
        F.col("premises").isNotNull() & device_type.isin(WATER_METER, ELECTRICITY_METER)
    )
    # For a constant series, the built-in `corr` fails in ANSI mode and the computed standard
    # deviation can be slightly above zero, so detect constant series from the integer values.
    both_vary = (F.min("water") < F.max("water")) & (F.min("power") < F.max("power"))
    stddev_product = F.stddev_pop("water") * F.stddev_pop("power")
    correlation = F.when(both_vary, F.covar_pop("water", "power") / stddev_product)
    return (
        hourly.join(meters, "device_id")
        .groupBy("premises", "hour")
        .agg(
            F.sum(F.when(device_type == WATER_METER, F.col("usage"))).alias("water"),
            F.sum(F.when(device_type == ELECTRICITY_METER, F.col("usage"))).alias(
                "power"
            ),
        )
        .dropna(subset=["water", "power"])
        .groupBy("premises")
        .agg(
            F.count("*").alias("hours"),
            F.sum("water").alias("water_total"),
            F.sum("power").alias("power_total"),
            correlation.alias("correlation"),
        )
        .where(F.col("hours") >= min_hours)
    )


def water_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate water and electricity usage to identify premises where they diverge."""
    hourly = aggregate_hourly_usage(read_history(spark, data_dir))
    return correlate_water_and_power(hourly, read_registry(spark, data_dir))
