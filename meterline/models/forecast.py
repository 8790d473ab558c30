"""Hourly usage forecasts and high-usage alert limits for each meter.

Both models build on a meter's median usage by hour of day, which is robust to spikes. They are
fitted with windows over one meter's hourly usage, so the time range bounds the partition size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.times import HOUR, hour_of_day, micros, utc_day
from meterline.models.training import TRAINING_CUTOFF
from meterline.operators.measurements import read_history, aggregate_hourly_usage
from meterline.sources.folders import materialize, new_folder, write_table

# Minimum number of hourly observations required to fit a model for a meter.
MIN_TRAINING_HOURS = 48
# Errors are measured on the hours the medians were fitted to, so they understate out-of-sample
# errors. This slightly higher quantile compensates, estimating the 95th percentile of new usage.
ERROR_QUANTILE = 0.96


def _is_weekend(hour_col: str) -> Column:
    return F.weekday(utc_day(hour_col)) >= 5


def _error_scale(typical: Column) -> Column:
    """Return the error scale, which grows with expected usage and is positive even at zero."""
    return typical + F.col("baseline") / 4 + 1


def _get_typical_usage(hour: Column) -> Column:
    """Return the typical usage for an hour of day, or the overall median for an unseen hour."""
    return F.coalesce(F.try_element_at("typical", hour), "median")


def fit_usage_models(hourly_usage: DataFrame) -> DataFrame:
    """Fit a usage model for each meter with enough observations, returning one row per meter.

    Each row holds the mean usage as `baseline`, the `median`, the `typical` usage by hour of day,
    its `weekend_factor` multiplier, and `headroom`, the `ERROR_QUANTILE` of the scaled errors.
    """
    usage, typical = F.col("usage"), F.col("typical")
    usage_with_stats = (
        hourly_usage.repartition("device_id")
        .withColumn("hour_of_day", hour_of_day("hour"))
        .withColumn(
            "typical",
            F.median(usage).over(Window.partitionBy("device_id", "hour_of_day")),
        )
        .withColumn("baseline", F.avg(usage).over(Window.partitionBy("device_id")))
    )
    scaled_error = (usage - typical) / _error_scale(typical)
    weekend_ratio = F.when(_is_weekend("hour"), F.try_divide(usage, typical))
    return (
        usage_with_stats.groupBy("device_id", "baseline")
        .agg(
            F.count("*").alias("hours"),
            F.median(usage).alias("median"),
            F.map_from_entries(F.collect_set(F.struct("hour_of_day", typical))).alias(
                "typical"
            ),
            F.coalesce(F.median(weekend_ratio), F.lit(1.0)).alias("weekend_factor"),
            F.percentile(scaled_error, ERROR_QUANTILE).alias("headroom"),
        )
        .where(F.col("hours") >= MIN_TRAINING_HOURS)
    )


def forecast_hours(models: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return each meter's `forecast` and `baseline` for the given number of hours from `start`."""
    hour = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("step") * micros(HOUR)
    )
    factor = F.when(_is_weekend("hour"), F.col("weekend_factor")).otherwise(1.0)
    return (
        models.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
        .withColumn("hour", hour)
        .withColumn("forecast", _get_typical_usage(hour_of_day("hour")) * factor)
        .select("device_id", "hour", "forecast", "baseline")
    )


def usage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    hours: int = 72,
) -> DataFrame:
    """Train and save a `model` on usage before `cutoff`, and return its forecasts with actuals."""
    output_dir = output_dir or new_folder(spark, "forecast")
    train_df, test_df = _split_train_test(read_history(spark, data_dir), cutoff)
    models = write_table(fit_usage_models(train_df), f"{output_dir}/model")
    actuals = test_df.withColumnRenamed("usage", "actual")
    return forecast_hours(models, cutoff, hours).join(
        actuals, ["device_id", "hour"], "left"
    )


def compute_hourly_limits(models: DataFrame) -> DataFrame:
    """Compute `high_limit`, roughly the 95th percentile of usage, per meter and hour of day.

    A few days of data have too few observations per hour of day to estimate that percentile, so the
    errors of all hours are pooled into the meter's headroom.
    """
    typical = _get_typical_usage(F.col("hour_of_day"))
    limit = F.greatest(typical + F.col("headroom") * _error_scale(typical), F.lit(0.0))
    all_hours = models.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return all_hours.select("device_id", "hour_of_day", limit.alias("high_limit"))


def learned_alert_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Save upper `limits` per meter and hour of day, and count the test hours that exceed them."""
    output_dir = output_dir or new_folder(spark, "alert-limits")
    train_df, test_df = _split_train_test(read_history(spark, data_dir), cutoff)
    limits = write_table(
        compute_hourly_limits(fit_usage_models(train_df)), f"{output_dir}/limits"
    )
    test_usage = test_df.withColumn("hour_of_day", hour_of_day("hour"))
    return (
        limits.join(test_usage, ["device_id", "hour_of_day"], "left")
        .groupBy(*limits.columns)
        .agg(
            F.count("usage").alias("tested"),
            F.count_if(F.col("usage") > F.col("high_limit")).alias("exceeded"),
        )
    )


def _split_train_test(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    if cutoff.timestamp() % HOUR.total_seconds():
        raise ValueError(f"the cutoff must lie on a whole UTC hour, unlike {cutoff}")
    hourly_usage = materialize(aggregate_hourly_usage(history))
    is_train = F.col("hour") < F.lit(cutoff)
    return hourly_usage.where(is_train), hourly_usage.where(~is_train)
