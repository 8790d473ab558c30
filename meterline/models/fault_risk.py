"""Predict which meters are leaking, stuck or tampered with, based on past field visits.

Features compare a meter's last few days before a visit with all earlier days: tampering lowers mean
usage, a leak raises minimum usage and removes idle hours, and a stuck meter loses variability. For
point-in-time correctness, only rows ingested before the hour of the visit are used, without later
corrections.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clocks import ingest_instant
from meterline.functions.readings import is_valid_usage
from meterline.functions.times import HOUR, floor_div, get_period_index
from meterline.models.training import TRAINING_CUTOFF, LogisticModel
from meterline.operators.frames import evaluate_once, join_skewed_aggregate
from meterline.operators.measurements import has_known_device, read_history
from meterline.sources.folders import materialize, new_folder
from meterline.sources.tables import read_table

FEATURES = (
    "level_drop",
    "floor_rise",
    "idle_loss",
    "spread_loss",
    "was_flat",
    "has_readings",
)
RECENT_DAYS = 3
# Number of daily windows aligned to the hour of the visit. Older history uses calendar days.
ALIGNED_DAYS = RECENT_DAYS + 1


def _compute_daily_stats_before_visits(
    visits: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute daily reading statistics over a meter's history before each `visit_hour`."""
    log_reading = F.log1p("reading")
    hour = F.col("hour")
    visit_hour = F.col("visit_hour")
    usage = history.where(has_known_device() & is_valid_usage(F.col("reading")))
    visited_usage = join_skewed_aggregate(
        usage, visits.select("device_id").distinct(), "device_id"
    )
    hourly_stats = materialize(
        evaluate_once(
            visited_usage,
            hour=get_period_index(ingest_instant(F.col("ingest_time")), HOUR),
        )
        .groupBy("device_id", "hour")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("reading") == 0).alias("idle"),
            F.sum(log_reading).alias("levels"),
            F.min(log_reading).alias("floor"),
            F.max(log_reading).alias("ceiling"),
        )
        .withColumn("day", floor_div(hour, 24))
    )
    daily_aggs = (
        F.sum("rows").alias("rows"),
        (F.sum("levels") / F.sum("rows")).alias("level"),
        (F.sum("idle") / F.sum("rows")).alias("idle"),
        F.percentile("floor", 0.1).alias("floor"),
        (F.percentile("ceiling", 0.85) - F.percentile("floor", 0.1)).alias("spread"),
    )
    # Join only the last few days at hourly grain. Older days are aggregated once for all visits.
    visit_day = floor_div(visit_hour, 24)
    lookback_days = visits.withColumn(
        "day", F.explode(F.sequence(visit_day - ALIGNED_DAYS, visit_day))
    )
    aligned_stats = (
        hourly_stats.join(lookback_days, ["device_id", "day"])
        .where(hour < visit_hour)
        .groupBy(
            "device_id",
            "visit_hour",
            floor_div(visit_hour - hour - 1, 24).alias("days_back"),
        )
        .agg(*daily_aggs)
    )
    calendar_stats = (
        hourly_stats.groupBy("device_id", "day")
        .agg(*daily_aggs)
        .join(visits, "device_id")
        .withColumn("days_back", visit_day - F.col("day"))
        .where(F.col("days_back") > ALIGNED_DAYS)
    )
    return aligned_stats.union(calendar_stats.select(*aligned_stats.columns))


def build_inspection_features(inspections: DataFrame, history: DataFrame) -> DataFrame:
    """Add the `faulty` label and the features, which are 0 if the meter had no prior readings."""
    is_recent = F.col("days_back") < RECENT_DAYS
    is_flat = (F.col("spread") < 1e-9) & (F.col("floor") > 0) & (F.col("rows") > 2)

    def compute_decrease(metric: Column) -> Column:
        baseline = F.median(F.when(~is_recent, metric))
        recent = F.avg(F.when(is_recent, metric))
        return F.greatest(baseline - recent, F.lit(0.0))

    visit_keys = ["device_id", "visit_hour"]
    visits = inspections.withColumn(
        "visit_hour", get_period_index("inspected_at", HOUR)
    )
    features = (
        _compute_daily_stats_before_visits(
            visits.select(*visit_keys).distinct(), history
        )
        .groupBy(*visit_keys)
        .agg(
            compute_decrease(F.col("level")).alias("level_drop"),
            compute_decrease(-F.col("floor")).alias("floor_rise"),
            compute_decrease(F.col("idle")).alias("idle_loss"),
            compute_decrease(F.col("spread")).alias("spread_loss"),
            F.max(is_flat & (F.col("days_back") <= RECENT_DAYS))
            .cast("double")
            .alias("was_flat"),
            F.lit(1.0).alias("has_readings"),
        )
    )
    examples = visits.join(features, visit_keys, "left").fillna(0.0, list(FEATURES))
    return examples.withColumn("faulty", F.col("finding") != "ok")


def fault_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a `model` on visits before `cutoff`, then score the risk of later visits."""
    model_dir = f"{output_dir or new_folder(spark, 'fault-risk')}/model"
    inspections = read_table(spark, data_dir, "meter_inspections")
    examples = materialize(
        build_inspection_features(inspections, read_history(spark, data_dir))
    )
    is_train = F.col("inspected_at") < F.lit(cutoff)
    model = LogisticModel.fit(
        examples.where(is_train), "inspection_id", FEATURES, F.col("faulty")
    )
    model.save(spark, model_dir)
    risk = LogisticModel.load(spark, model_dir).probability()
    test_df = examples.where(~is_train)
    return test_df.select("inspection_id", "device_id", "faulty", risk.alias("risk"))
