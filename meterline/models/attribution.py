"""Attribute readings stored under the id `unknown` to the meters that most likely sent them.

Meters report at a fixed interval, so a reading that lost its id leaves a gap in one meter's series
at almost exactly its event time. Each such reading is compared with the nearest missed reports at
its location and assigned to the best match on time, battery, unit and type. Chatty meters report
far more often than scheduled and leave no gaps; they are the fallback for readings close to theirs.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import is_plausible_event_time
from meterline.functions.readings import is_valid_battery_level
from meterline.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_div,
    micros,
    micros_between,
    get_period_index,
    seconds_between,
)
from meterline.operators.frames import join_null_safe
from meterline.operators.measurements import (
    measurements,
    read_history,
    with_parsed_timestamps,
)
from meterline.operators.registry import read_registry, build_registry_timeline
from meterline.operators.timeline import (
    Timeline,
    forward_fill,
    backward_fill,
    next_row,
    previous_row,
)
from meterline.rules import UNKNOWN
from meterline.sources.folders import materialize

# Attributes used to match a reading to a meter when its device id is missing.
MATCH_ATTRIBUTES = ("location", "battery", "unit", "device_type")

# Missed reports are generated in batches of this size, so row size doesn't grow with gap length.
REPORT_BATCH_SIZE = 4096
# Penalties are in seconds of deviation from the schedule. A reading stays unattributed if its best
# match exceeds MAX_PENALTY.
ATTRIBUTE_MISMATCH_PENALTY = 1.5
UNSCHEDULED_PENALTY = 3.0
MAX_PENALTY = 4.5


def build_expected_reports(
    history: DataFrame, registry: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Return the times at which known meters may have sent a reading not stored under their id.

    Each row has the meter's match attributes, a `time`, its `period_s` and an `on_beat` flag for
    scheduled reports. A chatty meter gets one unscheduled row per period in which it reports. If
    the registry has no period, the observed interval is used, rounded to the nearest minute. The
    schedule is extrapolated across each gap, and before a meter's first and after its last
    measurement. Scheduled reports are only generated for days with `orphans`, so an outlier
    timestamp that is years off doesn't generate rows for the years in between.
    """
    since_last = micros_between("before.event_time", "event_time")
    until_next = micros_between("event_time", "after.event_time")
    registry_period = F.col("entry.period_s").cast("bigint") * micros(SECOND)
    interval_minutes = F.rint(F.least(since_last, until_next) / micros(MINUTE)).cast(
        "bigint"
    )
    period = F.col("period")
    event_us = F.unix_micros("event_time")
    is_scheduled = F.col("beat") != 0
    # A null bound leaves that side of the range unbounded.
    first_missed = F.when(F.col("before").isNotNull(), 1)
    last_missed = F.rint(until_next / period).cast("bigint") - 1

    def get_missed_slots(time_range: Column) -> Column:
        first = F.greatest(
            first_missed, -floor_div(event_us - time_range["start"], period)
        )
        last = F.least(last_missed, floor_div(time_range["end"] - event_us, period))
        return F.struct(first.alias("first_beat"), last.alias("last_beat"))

    is_chatty = since_last + until_next < 1.5 * period
    chatty_range = F.when(
        is_chatty, F.struct(F.lit(0).alias("first_beat"), F.lit(0).alias("last_beat"))
    )
    slot_ranges = F.concat(
        F.transform(_get_candidate_time_ranges(orphans), get_missed_slots),
        F.array(chatty_range),
    )
    first_slot = F.col("first_beat")
    last_slot = F.col("last_beat")
    slot_batch = F.sequence(
        "beat", F.least(F.col("beat") + REPORT_BATCH_SIZE - 1, last_slot)
    )
    report_us = F.when(is_scheduled, event_us + F.col("beat") * period).otherwise(
        event_us - F.pmod(event_us, period)
    )
    return (
        build_registry_timeline(
            measurements(history, *MATCH_ATTRIBUTES).drop("reading"),
            registry,
            "period_s",
        )
        .annotate(before=previous_row("event_time"), after=next_row("event_time"))
        .rows.withColumn("observed", interval_minutes * micros(MINUTE))
        .withColumn(
            "period",
            F.when(registry_period > 0, registry_period).otherwise(F.col("observed")),
        )
        .where(period > 0)
        .select("*", F.inline(slot_ranges))
        .where(first_slot <= last_slot)
        .withColumn(
            "beat",
            F.explode(F.sequence(first_slot, last_slot, F.lit(REPORT_BATCH_SIZE))),
        )
        .withColumn("beat", F.explode(slot_batch))
        .where(is_scheduled | is_chatty)
        .withColumn("battery", F.when(is_scheduled, F.col("battery")))
        .select(
            "device_id",
            *MATCH_ATTRIBUTES,
            F.timestamp_micros(report_us).alias("time"),
            (period / micros(SECOND)).alias("period_s"),
            is_scheduled.alias("on_beat"),
        )
        .distinct()
    )


def _get_candidate_time_ranges(orphans: DataFrame) -> Column:
    """Return `start`/`end` ranges, in microseconds, where a scheduled report may match an orphan.

    Collects one row per day to the driver. Orphans less than a day apart share a range.
    """
    time_us = F.unix_micros("time")
    margin = math.ceil(MAX_PENALTY * micros(SECOND))
    daily_bounds = orphans.groupBy(get_period_index("time", DAY)).agg(
        F.min(time_us), F.max(time_us)
    )
    ranges = []
    for _, first, last in sorted(daily_bounds.collect()):
        if not ranges or first - ranges[-1]["end"] >= micros(DAY):
            ranges.append({"start": first - margin})
        ranges[-1]["end"] = last + margin
    return F.from_json(
        F.lit(json.dumps(ranges)), "array<struct<start: bigint, end: bigint>>"
    )


def find_best_matches(orphans: DataFrame, expected_reports: DataFrame) -> DataFrame:
    """Return the best report within `MAX_PENALTY` per distinct orphan `time` and match attributes.

    Each orphan is compared with the previous and next report in several blocks at its location:
    all missed reports, missed reports with a similar battery level, and chatty meters. Each
    blocking key is used both alone and combined with unit and type. This bounds the candidate count
    regardless of site size, and stops a closer report of another meter type from masking a match.
    """
    battery = F.when(
        is_valid_battery_level(F.col("battery")), F.col("battery").cast("int")
    )
    all_missed_key, chatty_key = F.lit(-2), F.lit(-3)

    def explode_blocking_keys(df: DataFrame, blocking_keys: Column) -> DataFrame:
        key_hashes = F.array(
            F.xxhash64("lane"), F.xxhash64("lane", "unit", "device_type")
        )
        exploded = df.withColumn("lane", F.explode(F.array_compact(blocking_keys)))
        return exploded.withColumn("lane", F.explode(F.array_distinct(key_hashes)))

    missed_report_keys = F.array(all_missed_key, battery - 1, battery, battery + 1)
    candidate_keys = F.when(F.col("on_beat"), missed_report_keys).otherwise(
        F.array(chatty_key)
    )
    candidates = explode_blocking_keys(expected_reports, candidate_keys).select(
        "location",
        "lane",
        "time",
        F.xxhash64(*expected_reports.columns).alias("tie_break"),
        F.struct(*expected_reports.columns).alias("offer"),
    )
    distinct_orphans = (
        orphans.select("time", *MATCH_ATTRIBUTES)
        .distinct()
        .withColumn("tie_break", F.lit(0))
    )
    keyed_orphans = explode_blocking_keys(
        distinct_orphans, F.array(all_missed_key, battery, chatty_key)
    )
    combined = keyed_orphans.unionByName(candidates, allowMissingColumns=True)
    basis = F.when(F.col("match.on_beat"), "missed_report").otherwise("chatty_meter")
    return (
        Timeline.of(combined, ["location", "lane"], ["time", "tie_break"])
        .annotate(
            before=forward_fill(F.col("offer")), after=backward_fill(F.col("offer"))
        )
        .rows.where(F.col("offer").isNull())
        .withColumn("match", F.explode(F.array_compact(F.array("before", "after"))))
        .withColumns({"penalty": _compute_match_penalty(), "basis": basis})
        .where(F.col("penalty") <= MAX_PENALTY)
        .groupBy("time", *MATCH_ATTRIBUTES)
        .agg(F.min(F.struct("penalty", "match.device_id", "basis")).alias("best"))
        .select("time", *MATCH_ATTRIBUTES, "best.*")
    )


def _compute_match_penalty() -> Column:
    """Return a reading's penalty against the expected report `match`, or null if it can't match."""
    match, battery = F.col("match"), F.col("battery")
    time_diff_s = F.abs(seconds_between("time", match["time"]))
    time_penalty = F.when(match["on_beat"], time_diff_s).when(
        time_diff_s <= match["period_s"], UNSCHEDULED_PENALTY
    )
    types = (F.col("device_type"), match["device_type"])
    mismatches = (
        is_valid_battery_level(battery)
        & is_valid_battery_level(match["battery"])
        & (F.abs(battery.cast("int") - match["battery"]) > 2),
        F.col("unit") != match["unit"],
        (types[0] != types[1]) & ~F.lit(UNKNOWN).isin(*types),
    )
    return time_penalty + sum(
        F.when(mismatch, ATTRIBUTE_MISMATCH_PENALTY).otherwise(0)
        for mismatch in mismatches
    )


def attribute_unknown_readings(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every row stored under `unknown` with its likely `device_id`, `basis` and `penalty`.

    All three are null if no meter matches. Rows without a plausible event time fall back to their
    ingestion time.
    """
    plausible_time = F.when(
        is_plausible_event_time("event_time", "ingested_at"), F.col("event_time")
    )
    unknown = with_parsed_timestamps(history.where(F.col("device_id") == UNKNOWN)).drop(
        "device_id"
    )
    orphans = materialize(
        unknown.withColumn("time", F.coalesce(plausible_time, "ingested_at"))
    )
    timestamped = orphans.dropna(subset=["time"])
    matches = find_best_matches(
        timestamped, build_expected_reports(history, registry, timestamped)
    )
    attributed = join_null_safe(orphans, matches, ["time", *MATCH_ATTRIBUTES], "left")
    return attributed.select(*history.columns, "basis", "penalty")


def unknown_id_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reading stored without a device id to the meter that most likely sent it."""
    return attribute_unknown_readings(
        read_history(spark, data_dir), read_registry(spark, data_dir)
    )
