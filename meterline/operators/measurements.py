"""Deduplicate the history, which has no primary key, to one measurement per device and event time.

A warehouse row is a candidate if it has a reading, a known device and a plausible event time.
Retries and corrections produce several candidates for one device and time; the latest ingested is
the measurement. A usage measurement is one whose reading lies within the anomaly limits.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import clocks
from meterline.functions.readings import is_valid_usage
from meterline.functions.times import HOUR, period_start, utc_day
from meterline.operators.frames import evaluate_once
from meterline.rules import UNKNOWN
from meterline.sources.tables import read_table

# Deduplication keeps the version that sorts highest by these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "ingest_time",
    "reading",
    "battery",
    "status",
    "unit",
    "device_type",
    "location",
)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse readings table."""
    return read_table(spark, data_dir, "warehouse_readings")


def has_known_device() -> Column:
    """Return whether a row has a known device ID. The result is never null."""
    return F.col("device_id").isNotNull() & (F.col("device_id") != UNKNOWN)


def with_parsed_timestamps(history: DataFrame) -> DataFrame:
    """Add the sender's `event_time` and the service's `ingested_at`, each null if unparseable."""
    return evaluate_once(
        history,
        event_time=clocks.event_time(F.col("timestamp")),
        ingested_at=clocks.ingest_instant(F.col("ingest_time")),
    )


def exclusion_reason() -> Column:
    """Return why a row from `with_parsed_timestamps` is excluded, or null for a candidate."""
    return (
        F.when(~has_known_device(), "no_device")
        .when(F.col("reading").isNull(), "no_reading")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("ingested_at").isNull(), "no_ingest_time")
        .when(
            ~clocks.is_plausible_event_time("event_time", "ingested_at"),
            "implausible_time",
        )
    )


def candidates(history: DataFrame) -> DataFrame:
    """Return the candidate measurements with parsed timestamps, before deduplication."""
    usable = history.where(has_known_device() & F.col("reading").isNotNull())
    return with_parsed_timestamps(usable).where(
        clocks.is_plausible_event_time("event_time", "ingested_at")
    )


def deduplicate_measurements(
    df: DataFrame,
    *columns: str,
    within: Sequence[str] = (),
    among: Mapping[str, Column] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest reading and `columns`, plus `aggregates`, per device and event time.

    `aggregates` cover all versions. Unlike a ranking window, an aggregation combines duplicates
    before the shuffle. Precedence columns after the last requested one cannot affect the result, so
    they are pruned. The columns in `within` extend the deduplication key. Each condition in `among`
    adds a struct of that name: the latest matching version with its `ingested_at`, or null if none.
    """
    output_cols = dict.fromkeys(("reading", *columns))
    ranking_cols = PRECEDENCE_COLUMNS[
        : 1 + max(PRECEDENCE_COLUMNS.index(name) for name in output_cols)
    ]
    for name, condition in (among or {}).items():
        latest = F.max(F.when(condition, F.struct(*ranking_cols)))
        aggregates[name] = latest.withField(
            "ingested_at", clocks.ingest_instant(latest["ingest_time"])
        )
    # Event time comes first because it decides nearly every comparison in the aggregation's sort. A
    # caller that needs a different order can list all the keys in `within`.
    leading_keys = [name for name in ("event_time", "device_id") if name not in within]
    grouped = df.groupBy(*leading_keys, *within).agg(
        F.max(F.struct(*ranking_cols)).alias("winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    values = (f"winner.{name}" for name in output_cols)
    return grouped.select(
        *dict.fromkeys(("device_id", "event_time", *within)), *values, *aggregates
    )


def measurements(history: DataFrame, *columns: str) -> DataFrame:
    """Return `device_id`, `event_time`, `reading` and the given columns of every measurement."""
    return deduplicate_measurements(candidates(history), *columns)


def get_usage_measurements(history: DataFrame, *columns: str) -> DataFrame:
    """Return the measurements that count as consumption. A correction can move one out of range."""
    return measurements(history, *columns).where(is_valid_usage(F.col("reading")))


def aggregate_hourly_usage(
    history: DataFrame, combine: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Aggregate `usage` per device and UTC `hour`, omitting hours without usage measurements.

    Even a high-volume device has at most one row per hour, so windows by device are safe from skew.
    One shuffle and one sort by device and hour serve both deduplication and the aggregation of
    readings with `combine`, which defaults to a sum.
    """
    with_hour = candidates(history).withColumn("hour", period_start("event_time", HOUR))
    keys = ("device_id", "hour")
    deduplicated = deduplicate_measurements(
        with_hour.repartition(*keys), within=[*keys, "event_time"]
    )
    # Most hours have a row or two, so grouping would hold two extra copies of most of a task's rows.
    hour_window = Window.partitionBy(*keys)
    is_first = F.min("event_time").over(hour_window) == F.col("event_time")
    return (
        deduplicated.where(is_valid_usage(F.col("reading")))
        .withColumns(
            {"usage": combine("reading").over(hour_window), "is_first": is_first}
        )
        .where("is_first")
        .select(*keys, "usage")
    )


def aggregate_daily_usage(history: DataFrame) -> DataFrame:
    """Return each device's `usage` and number of `measurements` per UTC `day`."""
    return sum_by_day(measurements(history))


def sum_by_day(measurements_df: DataFrame) -> DataFrame:
    """Aggregate like `aggregate_daily_usage`, from already deduplicated measurements."""
    return (
        measurements_df.where(is_valid_usage(F.col("reading")))
        .groupBy("device_id", utc_day("event_time").alias("day"))
        .agg(F.sum("reading").alias("usage"), F.count("*").alias("measurements"))
    )
