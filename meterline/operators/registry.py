"""Lookups in the meter registry, which has one entry per change of a meter's wiring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.timeline import Timeline, forward_fill
from meterline.sources.tables import read_table


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter registry table."""
    return read_table(spark, data_dir, "meter_registry")


def get_latest_entries(registry: DataFrame, *columns: str) -> DataFrame:
    """Return `device_id` and the given columns of each device's latest entry."""
    latest = F.max_by(F.struct(*columns), F.struct("valid_from", "entry_id"))
    return (
        registry.groupBy("device_id")
        .agg(latest.alias("entry"))
        .select("device_id", "entry.*")
    )


def build_registry_timeline(
    df: DataFrame, registry: DataFrame, *columns: str, time: str = "event_time"
) -> Timeline:
    """Build a per-device timeline ordered by `time`, with the `entry` struct valid at each row.

    Registry entries are unioned with the input rows and forward-filled. Unlike a range join, this
    never pairs a device's rows with all of its entries.
    """
    entries = registry.select(
        "device_id",
        F.col("valid_from").alias(time),
        F.lit(False).alias("_is_row"),
        F.col("entry_id").alias("_tie_break"),
        F.struct(*columns).alias("entry"),
    )
    # Rows with equal timestamps get the same entry, so any tie-breaker that distributes them works.
    tagged = df.withColumns(
        {"_is_row": F.lit(True), "_tie_break": F.spark_partition_id()}
    )
    merged = tagged.unionByName(entries, allowMissingColumns=True)
    return (
        Timeline.of(merged, ["device_id"], [time, "_is_row", "_tie_break"])
        .annotate(entry=forward_fill(F.col("entry")))
        .where(F.col("_is_row"))
    )


def join_registry_as_of(
    df: DataFrame, registry: DataFrame, *columns: str, time: str = "event_time"
) -> DataFrame:
    """Add the given columns of the device's registry entry as of `time`, or nulls if none."""
    timeline = build_registry_timeline(df, registry, *columns, time=time)
    return timeline.rows.select(*df.columns, "entry.*")
