"""Classify meters as water or electricity using only their readings and event times.

Water usage is bursty and often zero, while electricity has a base load. The features capture this
on a logarithmic scale, so that spikes and unusual units don't dominate.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from meterline.functions.times import hour_of_day
from meterline.models.training import LogisticModel
from meterline.operators.measurements import read_history, get_usage_measurements
from meterline.operators.registry import get_latest_entries, read_registry
from meterline.rules import ELECTRICITY_METER, WATER_METER
from meterline.sources.folders import materialize, new_folder

FEATURES = ("idle_share", "level", "spread", "night_dip")
NUM_FOLDS = 5
MIN_MEASUREMENTS = 48


def build_device_features(history: DataFrame) -> DataFrame:
    """Compute features and a cross-validation `fold` per device with enough usage measurements."""
    log_reading = F.log1p("reading")
    night_mean = F.avg(F.when(hour_of_day("event_time") < 5, log_reading))
    # Derive the fold from the measurements so that the result is independent of the device id.
    fold = F.pmod(
        F.xxhash64(F.sum("reading"), F.min("event_time")), F.lit(NUM_FOLDS)
    ).cast("int")
    return (
        get_usage_measurements(history)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("measurements"),
            F.avg((F.col("reading") == 0).cast("double")).alias("idle_share"),
            F.avg(log_reading).alias("level"),
            F.stddev_pop(log_reading).alias("spread"),
            F.zeroifnull(F.avg(log_reading) - night_mean).alias("night_dip"),
            fold.alias("fold"),
        )
        .where(F.col("measurements") >= MIN_MEASUREMENTS)
    )


def fit_with_cross_validation(devices: DataFrame) -> tuple[LogisticModel, Column]:
    """Return a model fitted on all labelled devices and a column of out-of-fold probabilities."""

    @inheritable_thread_target(devices.sparkSession)
    def fit(train_df: DataFrame) -> LogisticModel:
        return LogisticModel.fit(
            train_df, "device_id", FEATURES, F.col("label") == WATER_METER
        )

    training_sets = [
        devices,
        *(devices.where(F.col("fold") != fold) for fold in range(NUM_FOLDS)),
    ]
    with ThreadPoolExecutor(len(training_sets)) as pool:
        model, *fold_models = pool.map(fit, training_sets)
    return model, F.get(
        F.array(*(fold_model.probability() for fold_model in fold_models)), "fold"
    )


def device_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each meter's predicted and registered type, and save a `model` for new meters."""
    output_dir = output_dir or new_folder(spark, "device-types")
    registered_types = get_latest_entries(read_registry(spark, data_dir), "device_type")
    labels = registered_types.toDF("device_id", "label").where(
        F.col("label").isin(WATER_METER, ELECTRICITY_METER)
    )
    features = build_device_features(read_history(spark, data_dir))
    devices = materialize(features.join(labels, "device_id", "left"))
    model, probability = fit_with_cross_validation(devices)
    model.save(spark, f"{output_dir}/model")
    predicted = F.when(F.col("water_probability") >= 0.5, WATER_METER).otherwise(
        ELECTRICITY_METER
    )
    scored = devices.select(
        "device_id", "label", probability.alias("water_probability")
    )
    return scored.withColumn("predicted", predicted)
