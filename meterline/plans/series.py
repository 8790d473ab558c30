"""Per-meter time series: gap filling, exponential smoothing and cumulative register deltas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.times import (
    HOUR,
    floor_div,
    micros,
    get_period_index,
    seconds_between,
)
from meterline.operators.frames import join_skewed_aggregate
from meterline.operators.measurements import (
    measurements,
    read_history,
    aggregate_hourly_usage,
)
from meterline.operators.registry import (
    get_latest_entries,
    read_registry,
    build_registry_timeline,
)
from meterline.operators.timeline import previous_row

# Number of half-lives per block. Scaling any usage by 2**500 won't overflow a double, and weights
# older than the carried blocks are below 2**-1500, which underflows to zero.
HALVINGS_PER_BLOCK = 500
CARRIED_BLOCKS = 3


def fill_gaps(hourly_df: DataFrame, max_missing: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to `max_missing` hours, flagging new rows as `estimated`."""
    window = Window.partitionBy("device_id").orderBy("hour")
    hour_index = get_period_index("hour", HOUR)
    step = F.col("step")
    usage = F.col("usage")
    distance = F.col("distance")
    hours_to_fill = F.when(distance <= max_missing + 1, distance - 1).otherwise(0)
    return (
        hourly_df.withColumns(
            {
                "distance": F.lead(hour_index).over(window) - hour_index,
                "rise": F.lead(usage).over(window) - usage,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "device_id",
            F.timestamp_micros((hour_index + step) * micros(HOUR)).alias("hour"),
            (usage + F.zeroifnull(F.col("rise") * step / distance)).alias("usage"),
            (step > 0).alias("estimated"),
        )
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in hourly usage for meters expected to report at least hourly."""
    periods_df = get_latest_entries(read_registry(spark, data_dir), "period_s")
    eligible_df = periods_df.where(F.col("period_s").between(1, HOUR.total_seconds()))
    hourly_df = aggregate_hourly_usage(read_history(spark, data_dir))
    return fill_gaps(hourly_df.join(eligible_df.select("device_id"), "device_id"))


def smooth_exponentially(hourly_df: DataFrame, half_life_hours: int = 12) -> DataFrame:
    """Add each device's exponentially weighted moving average (EWMA) of usage as `smoothed`.

    The weight 2**(-age) is a ratio of two powers that each depend on a single hour, so two running
    sums replace the recursion. The exponent resets in each block of hours to avoid overflow.
    """
    block_hours = half_life_hours * HALVINGS_PER_BLOCK
    hour_index = get_period_index("hour", HOUR)
    weighted_df = hourly_df.withColumns(
        {
            "block": floor_div(hour_index, block_hours),
            "weight": F.pow(
                2.0, F.pmod(hour_index, F.lit(block_hours)) / half_life_hours
            ),
        }
    ).repartition("device_id")
    hour_window = Window.partitionBy("device_id", "block").orderBy("hour")
    block_window = Window.partitionBy("device_id").orderBy("block")

    def add_carry(sum_col: str) -> Column:
        carry = F.lit(0.0)
        for offset in range(-CARRIED_BLOCKS, 0):
            block_total = F.max_by(sum_col, "hour").over(
                block_window.rangeBetween(offset, offset)
            )
            carry = (carry + F.zeroifnull(block_total)) * 0.5**HALVINGS_PER_BLOCK
        return F.col(sum_col) + carry

    # Using the last running sum as the block total makes Spark compute the running sums first, so
    # the block windows reuse their sort order. Each extra sort would buffer a task's rows again.
    terms = {"usages": F.col("weight") * F.col("usage"), "weights": F.col("weight")}
    sums_df = weighted_df.withColumns(
        {k: F.sum(v).over(hour_window) for k, v in terms.items()}
    )
    is_first = F.min("hour").over(block_window) == F.col("hour")
    ewma = F.when(is_first, F.col("usage")).otherwise(
        add_carry("usages") / add_carry("weights")
    )
    return sums_df.select(*hourly_df.columns, ewma.alias("smoothed"))


def smoothed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed hourly baseline per meter, accounting for gaps."""
    return smooth_exponentially(aggregate_hourly_usage(read_history(spark, data_dir)))


def compute_register_deltas(history_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute deltas between consecutive cumulative readings. A decrease means a reset to zero."""
    reading = F.col("reading")
    prev_reading = F.col("before.reading")
    register_ids_df = registry_df.where(F.col("reading_mode") == "register").select(
        "device_id"
    )
    register_history_df = join_skewed_aggregate(
        history_df, register_ids_df.distinct(), "device_id"
    )
    cumulative_df = measurements(register_history_df).where(reading >= 0)
    lagged_df = (
        build_registry_timeline(cumulative_df, registry_df, "reading_mode")
        .where(F.col("entry.reading_mode") == "register")
        .annotate(before=previous_row("event_time", "reading"))
        .rows.where(F.col("before").isNotNull())
    )
    consumed = F.when(reading < prev_reading, reading).otherwise(reading - prev_reading)
    elapsed = seconds_between("before.event_time", "event_time")
    return lagged_df.select(
        "device_id",
        "event_time",
        "reading",
        (reading < prev_reading).alias("is_reset"),
        consumed.alias("consumed"),
        elapsed.alias("elapsed_s"),
        (consumed * HOUR.total_seconds() / elapsed).alias("hourly_rate"),
    )


def register_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative register readings to consumption per interval, handling resets."""
    return compute_register_deltas(
        read_history(spark, data_dir), read_registry(spark, data_dir)
    )
