"""Consumption reports by meter, premises and site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.times import hour_of_day, utc_day, week_start
from meterline.operators.frames import join_null_safe
from meterline.operators.measurements import (
    measurements,
    read_history,
    aggregate_daily_usage,
    get_usage_measurements,
)
from meterline.operators.registry import (
    get_latest_entries,
    read_registry,
    join_registry_as_of,
)
from meterline.operators.timeline import Timeline, grand_total, previous_row, total
from meterline.rules import DEFAULT_RULES
from meterline.sources.folders import materialize
from meterline.sources.tables import read_table

# Aggregation level names, indexed by grouping ID (which of location and day are rolled up).
CUBE_LEVELS = ("location_day", "location", "day", "total")

# Tariff bands by local hour, end exclusive. The first matching band applies; other hours default
# to `night`.
TARIFF_BANDS = {"peak": (17, 19), "day": (8, 23)}
TARIFF_ZONE = "Europe/Dublin"


def summarize_days(history_df: DataFrame) -> DataFrame:
    """Compute usage, peak, most frequent unit and seven-day rolling mean per device and day."""
    # Negate the reading so that the minimum struct is the highest reading, earliest first on ties.
    peak = F.min(F.struct((-F.col("reading")).alias("rank"), "event_time"))
    daily_df = (
        get_usage_measurements(history_df, "unit")
        .groupBy("device_id", utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("measurements"),
            F.sum("reading").alias("usage"),
            F.max("reading").alias("peak_reading"),
            peak["event_time"].alias("peak_at"),
            F.mode("unit", deterministic=True).alias("unit"),
        )
    )
    rolling_window = (
        Window.partitionBy("device_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_df.withColumn("week_mean", F.avg("usage").over(rolling_window))


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's daily consumption, peak reading and trailing seven-day mean."""
    return summarize_days(read_history(spark, data_dir))


def convert_to_base_units(usage_df: DataFrame, unit_limits_df: DataFrame) -> DataFrame:
    """Add each reading's `base_unit` and its `amount` in that unit; null for unlisted units."""
    conversions_df = unit_limits_df.select("unit", "base_unit", "factor")
    joined_df = usage_df.join(conversions_df, "unit", "left")
    return joined_df.withColumn("amount", F.col("reading") * F.col("factor")).drop(
        "factor"
    )


def build_cube(history_df: DataFrame, unit_limits_df: DataFrame) -> DataFrame:
    """Aggregate amounts per base unit by site and day, by site, by day and overall."""
    # Pre-aggregate per device, because the cube duplicates its input for each grouping set.
    per_device_df = (
        get_usage_measurements(history_df, "unit", "location")
        .groupBy("unit", "location", utc_day("event_time").alias("day"), "device_id")
        .agg(F.sum("reading").alias("reading"), F.count("*").alias("measurements"))
    )
    levels = [["location", "day"], ["location"], ["day"], []]
    return (
        convert_to_base_units(per_device_df, unit_limits_df)
        .where(F.col("base_unit").isNotNull())
        .groupingSets(
            [["base_unit", *level] for level in levels], "base_unit", "location", "day"
        )
        .agg(
            F.get(F.lit(list(CUBE_LEVELS)), F.grouping_id().cast("int")).alias("level"),
            F.sum("amount").alias("amount"),
            F.sum("measurements").alias("measurements"),
            F.count_distinct("device_id").alias("devices"),
        )
        .select(
            "base_unit", "level", "location", "day", "amount", "measurements", "devices"
        )
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report water and electricity usage in base units by site and day, with all subtotals."""
    return build_cube(
        read_history(spark, data_dir), read_table(spark, data_dir, "unit_limits")
    )


def rank_consumers(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` consumers per site, unit and week, with their share of the group's usage.

    Spark also applies the `row_number` limit before the shuffle, so for a large site only each
    task's top devices are shuffled for the final ranking.
    """
    group_keys = ["location", "unit", "week_start"]
    per_device_df = materialize(
        get_usage_measurements(history_df, "unit", "location")
        .withColumn("week_start", week_start(utc_day("event_time")))
        .groupBy(*group_keys, "device_id")
        .agg(F.sum("reading").alias("usage"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("usage"), "device_id")
    ranked_df = per_device_df.withColumn("rank", F.row_number().over(rank_window))
    totals_df = per_device_df.groupBy(*group_keys).agg(F.sum("usage").alias("total"))
    return join_null_safe(
        ranked_df.where(F.col("rank") <= top_n), totals_df, group_keys
    ).select(
        *group_keys,
        "rank",
        "device_id",
        "usage",
        F.try_divide("usage", "total").alias("share"),
    )


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten consumers per site, unit and week."""
    return rank_consumers(read_history(spark, data_dir))


def attribute_to_premises(
    history_df: DataFrame, registry_df: DataFrame, unit_limits_df: DataFrame
) -> DataFrame:
    """Sum litres and kWh per premises and day. Meters without a premises are grouped under null."""
    df = join_registry_as_of(
        get_usage_measurements(history_df, "unit"), registry_df, "premises"
    )
    litres = F.when(F.col("base_unit") == "L", F.col("amount"))
    kwh = F.when(F.col("base_unit") == "kWh", F.col("amount"))
    return (
        convert_to_base_units(df, unit_limits_df)
        .groupBy("premises", utc_day("event_time").alias("day"))
        .agg(
            F.sum(litres).alias("litres"),
            F.sum(kwh).alias("kwh"),
            F.count_if(litres.isNull() & kwh.isNull()).alias("unconverted"),
            F.count("*").alias("measurements"),
            F.count_distinct("device_id").alias("devices"),
        )
    )


def premises_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily water and electricity usage by each meter's premises as of the event time."""
    return attribute_to_premises(
        read_history(spark, data_dir),
        read_registry(spark, data_dir),
        read_table(spark, data_dir, "unit_limits"),
    )


def compute_electricity_usage(
    history_df: DataFrame,
    registry_df: DataFrame,
    unit_limits_df: DataFrame,
    *extra_cols: str
) -> DataFrame:
    """Compute each measurement's kWh `amount`, dropping amounts outside its unit's limits.

    For register meters, the amount is the delta from the previous cumulative reading, or the full
    reading after a reset. Missing unit limits fall back to the default anomaly limits.
    """
    amount = F.col("amount")
    previous = F.col("before.amount")
    kwh_units_df = unit_limits_df.where(F.col("base_unit") == "kWh")
    converted_df = (
        measurements(history_df, "unit", *extra_cols)
        .join(kwh_units_df, "unit")
        .select(
            "device_id",
            "event_time",
            *extra_cols,
            (F.col("reading") * F.col("factor")).alias("amount"),
            *(
                (
                    F.coalesce(name, F.lit(getattr(DEFAULT_RULES, name)))
                    * F.col("factor")
                ).alias(name)
                for name in ("low_limit", "high_limit")
            ),
        )
    )
    enriched_df = materialize(
        join_registry_as_of(converted_df, registry_df, "reading_mode")
    )
    is_register = F.col("reading_mode").eqNullSafe("register")
    deltas_df = (
        Timeline.of(
            enriched_df.where(is_register & (amount >= 0)),
            ["device_id"],
            ["event_time"],
        )
        .annotate(before=previous_row("amount"))
        .rows.withColumn(
            "amount", F.when(amount < previous, amount).otherwise(amount - previous)
        )
    )
    usage_df = enriched_df.where(~is_register).union(
        deltas_df.select(*enriched_df.columns)
    )
    return usage_df.where(amount.between(F.col("low_limit"), F.col("high_limit")))


def split_by_tariff(usage_df: DataFrame, zone: str) -> DataFrame:
    """Sum kWh per device, local day and tariff band, assigning each reading by its event time."""
    local_time = F.from_utc_timestamp("event_time", zone)
    hour = hour_of_day("wall_clock")
    bands = (
        F.when(hour.between(start, end - 1), n)
        for n, (start, end) in TARIFF_BANDS.items()
    )
    return (
        usage_df.withColumn("wall_clock", local_time)
        .groupBy(
            "device_id",
            utc_day("wall_clock").alias("local_day"),
            F.coalesce(*bands, F.lit("night")).alias("band"),
        )
        .agg(F.sum("amount").alias("kwh"), F.count("*").alias("measurements"))
    )


def time_of_use_usage(
    spark: SparkSession, data_dir: str, zone: str = TARIFF_ZONE
) -> DataFrame:
    """Report each meter's kWh per local day in the night, day and peak bands, for billing."""
    limits_df = read_table(spark, data_dir, "unit_limits")
    history_df = read_history(spark, data_dir)
    registry_df = read_registry(spark, data_dir)
    return split_by_tariff(
        compute_electricity_usage(history_df, registry_df, limits_df), zone
    )


def compare_weeks(daily_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute daily mean, week-over-week ratio and percentile within type, per device and week."""
    window = Window.partitionBy("device_id").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    ratio = F.when(
        is_consecutive, F.try_divide("daily_mean", F.lag("daily_mean").over(window))
    )
    weekly_df = materialize(
        daily_df.groupBy("device_id", week_start("day").alias("week_start"))
        .agg((F.sum("usage") / F.count("*")).alias("daily_mean"))
        .withColumn("ratio", ratio)
        .join(get_latest_entries(registry_df, "device_type"), "device_id", "left")
    )
    # Each device type covers about half the fleet, too large a partition for a plain `cume_dist`.
    # Count rows per distinct mean first, because all idle meters have the same value.
    peer_keys = ["week_start", "device_type"]
    percentiles_df = (
        Timeline.of(
            weekly_df.groupBy(*peer_keys, "daily_mean").count(),
            peer_keys,
            ["daily_mean"],
        )
        .annotate(at_most=total(F.col("count")), peers=grand_total(F.col("count")))
        .rows.withColumn("peer_percentile", F.col("at_most") / F.col("peers"))
    )
    return join_null_safe(weekly_df, percentiles_df, [*peer_keys, "daily_mean"]).select(
        "device_id", *peer_keys, "daily_mean", "ratio", "peer_percentile"
    )


def weekly_peer_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's weekly usage with its previous week and with all meters of its type."""
    daily_df = aggregate_daily_usage(read_history(spark, data_dir))
    return compare_weeks(daily_df, read_registry(spark, data_dir))
