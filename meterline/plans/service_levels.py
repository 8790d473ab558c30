"""Fleet service-level metrics: clock accuracy, reporting completeness and relay latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import ingest_instant, is_plausible_event_time
from meterline.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    micros,
    micros_between,
    period_start,
    utc_day,
)
from meterline.operators.frames import join_skewed_aggregate
from meterline.operators.measurements import (
    candidates,
    has_known_device,
    read_history,
    with_parsed_timestamps,
)
from meterline.operators.registry import get_latest_entries, read_registry
from meterline.plans.publishing import RELAY_TIMEOUT
from meterline.sources.tables import read_table


def audit_clocks(history_df: DataFrame) -> DataFrame:
    """Count timestamps that are unparseable, too far ahead or too far behind, per affected device.

    `still_wrong` is true if no row with a valid timestamp was ingested after the device's last
    invalid one. Rows without an ingest time can't be validated and are excluded.
    """
    event_time = F.col("event_time")
    ingested_at = F.col("ingested_at")
    is_valid = F.coalesce(
        is_plausible_event_time(event_time, ingested_at), F.lit(False)
    )
    last_invalid_at = F.max(F.when(~is_valid, ingested_at))
    return (
        with_parsed_timestamps(history_df.where(has_known_device()))
        .where(ingested_at.isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(event_time.isNull()).alias("unreadable"),
            F.count_if(~is_valid & (event_time > ingested_at)).alias("ahead"),
            F.count_if(~is_valid & (event_time < ingested_at)).alias("behind"),
            last_invalid_at.alias("last_bad_at"),
            (last_invalid_at == F.max(ingested_at)).alias("still_wrong"),
        )
        .dropna(subset=["last_bad_at"])
    )


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meters with readings excluded from usage reports because of invalid timestamps."""
    return audit_clocks(read_history(spark, data_dir))


def count_filled_slots(history_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Count planned and filled reporting slots per registered device and day.

    A device is expected to report from the later of its first registry entry and the history's
    first ingest, until the history's last ingest. The range extends to cover readings outside it.
    Each UTC day is bucketed into slots using the period in the device's latest registry entry.
    A slot counts once, however many readings it contains.
    """
    period = F.col("period_s").cast("bigint") * micros(SECOND)
    periods_df = get_latest_entries(registry_df, "period_s").where(period > 0)
    slot = floor_div(F.pmod(F.unix_micros("event_time"), F.lit(micros(DAY))), period)
    slot_counts_df = (
        join_skewed_aggregate(candidates(history_df), periods_df, "device_id")
        .groupBy("device_id", utc_day("event_time").alias("day"))
        .agg(F.count_distinct(slot).alias("slots"))
        .groupBy("device_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "slots"))).alias("slots")
        )
    )
    ingest_day = utc_day(ingest_instant(F.col("ingest_time")))
    min_day, max_day = map(
        F.lit, history_df.agg(F.min(ingest_day), F.max(ingest_day)).first()
    )
    start = F.greatest(utc_day(F.min("valid_from")), min_day)
    due_df = registry_df.groupBy("device_id").agg(
        F.when(start <= max_day, start).alias("due_from")
    )
    first_day = F.least("due_from", F.array_min(F.map_keys("slots")))
    last_day = F.greatest(max_day, F.array_max(F.map_keys("slots")))
    filled_slots = F.zeroifnull(F.try_element_at("slots", F.col("day")))
    planned_slots = floor_div(micros(DAY) + period - 1, period)
    return (
        periods_df.join(due_df, "device_id")
        .join(slot_counts_df, "device_id", "left")
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .select(
            "device_id",
            "day",
            planned_slots.alias("planned"),
            filled_slots.alias("filled"),
            (filled_slots / planned_slots).alias("completeness"),
        )
    )


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of planned reports received per meter and day, including days with none."""
    return count_filled_slots(
        read_history(spark, data_dir), read_registry(spark, data_dir)
    )


def measure_relay_latency(uploads_df: DataFrame) -> DataFrame:
    """Compute edge-to-cloud latency of delivered relay uploads, by hour received at the edge.

    Negative delays only indicate that the cloud clock is behind, so are counted but not averaged.
    """
    delay_us = micros_between("received_at", "cloud_received_at")
    delay_s = F.when(delay_us >= 0, delay_us / micros(SECOND))
    return (
        uploads_df.where(
            (F.col("route") == "relay") & F.col("cloud_received_at").isNotNull()
        )
        .groupBy(period_start("received_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("arrived"),
            F.count_if(delay_us < 0).alias("clock_behind"),
            F.count_if(delay_us > micros(RELAY_TIMEOUT)).alias("timed_out"),
            F.avg(delay_s).alias("mean_delay_s"),
            F.max(delay_s).alias("max_delay_s"),
        )
    )


def relay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly edge-to-cloud latency, to check whether the relay timeout is long enough."""
    return measure_relay_latency(read_table(spark, data_dir, "meter_uploads"))
