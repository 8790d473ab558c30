"""Approximate queries using sketches and samples that don't grow with the number of readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clocks import ingest_instant
from meterline.functions.times import utc_day
from meterline.operators.bloom import build_filter, probe_filter
from meterline.operators.frames import evaluate_once, join_null_safe
from meterline.operators.measurements import has_known_device, read_history
from meterline.operators.records import decode, deduplicate_records
from meterline.operators.warehouse_rows import IDENTITY, warehouse_rows
from meterline.sources.folders import materialize, new_folder, write_table
from meterline.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB.
DEVICE_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.0002 with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# Per-partition sketches are first merged in groups of this size, so no single task has to merge
# them all.
SKETCHES_PER_MERGE = 1000

# With this many counters, a frequent-items sketch's error is at most 0.05 percent of the row count.
HOT_KEY_COUNTERS = 6000
# This threshold on the estimated share reports every key with 1 percent or more and none under 0.8.
HOT_KEY_SHARE = 0.009


def sketch_daily_devices(history: DataFrame) -> DataFrame:
    """Count `readings` and build a mergeable HLL `sketch` of devices per site and ingest day."""
    known_device_rows = history.where(has_known_device())
    with_day = evaluate_once(
        known_device_rows, day=utc_day(ingest_instant(F.col("ingest_time")))
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), DEVICE_SKETCH_BITS)
    return (
        with_day.dropna(subset=["day"])
        .groupBy("location", "day")
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct devices per site from the daily sketches."""
    week_window = (
        Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "location",
        "day",
        "readings",
        F.hll_sketch_estimate("sketch").alias("devices_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "devices_week"
        ),
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing-week active devices per site from small stored `sketches`."""
    output_dir = output_dir or new_folder(spark, "active-devices")
    sketches = sketch_daily_devices(read_history(spark, data_dir))
    return estimate_active_devices(write_table(sketches, f"{output_dir}/sketches"))


def estimate_quantiles(history: DataFrame) -> DataFrame:
    """Estimate reading quantiles per device type and unit, with the exact count, min and max.

    Unlike `percentile_approx`, a KLL sketch preserves 64-bit integer precision, so even very large
    estimates are actual observed readings.
    """
    group_cols = ["device_type", "unit"]
    partial_aggs = (
        history.where(F.col("reading").isNotNull())
        .select(*group_cols, "reading")
        .withColumn("lane", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(*group_cols, "lane")
        .agg(
            F.count("*").alias("readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.kll_sketch_agg_bigint("reading", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return partial_aggs.groupBy(*group_cols).agg(
        F.sum("readings").alias("readings"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        *(
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(quantile)).alias(name)
            for name, quantile in QUANTILES.items()
        ),
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of readings per meter type and unit, as a basis for limits."""
    return estimate_quantiles(read_history(spark, data_dir))


def estimate_hot_keys(records: DataFrame) -> DataFrame:
    """Find keys with roughly 1 percent or more of an arrival day's rows, with estimated counts."""
    top_k = int(1 / HOT_KEY_SHARE) + 16
    frequent_keys = F.call_function(
        "approx_top_k", F.col("partition_key"), F.lit(top_k), F.lit(HOT_KEY_COUNTERS)
    )
    return (
        records.groupBy(utc_day("arrival_time").alias("day"))
        .agg(frequent_keys.alias("frequent"), F.count("*").alias("day_records"))
        .select(
            "day",
            F.inline("frequent").alias("partition_key", "estimated_records"),
            "day_records",
        )
        .where(F.col("estimated_records") >= HOT_KEY_SHARE * F.col("day_records"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the stream's hot device keys per day without counting every key."""
    return estimate_hot_keys(read_table(spark, data_dir, "stream_records"))


def screen_records(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag whether `bloom_filter` may contain each loadable record's warehouse row."""
    rows = warehouse_rows(records, "sequence_no", "partition_key")
    deduplicated = deduplicate_records(rows, "partition_key", *IDENTITY)
    return probe_filter(deduplicated, IDENTITY, bloom_filter, "maybe_loaded").drop(
        *IDENTITY
    )


def approx_loaded_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen records against a stored warehouse Bloom filter; only hits need an exact check."""
    output_dir = output_dir or new_folder(spark, "loaded-screen")
    bloom_filter = build_filter(read_history(spark, data_dir), IDENTITY)
    stored_filter = write_table(bloom_filter, f"{output_dir}/filter")
    return screen_records(read_table(spark, data_dir, "stream_records"), stored_filter)


def sample_stratified(
    records: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` readable records per device type and anomaly flag, with weights.

    Selecting the lowest sequence number hashes makes the sample reproducible in any row order.
    Spark also applies the limit before the shuffle, so no task receives a large stratum in full.
    """
    stratum_cols = ["device_type", "anomaly"]
    readable = decode(records, [*stratum_cols, "reading"]).where("readable")
    population = materialize(deduplicate_records(readable, *stratum_cols, "reading"))
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "sequence_no"), "sequence_no"
    )
    ranked = population.withColumn("place", F.row_number().over(sample_window))
    sizes = population.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_null_safe(
        ranked.where(F.col("place") <= per_stratum), sizes, stratum_cols
    ).select(*population.columns, "stratum_size", weight.alias("weight"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample for manual review that covers rare meter types and anomalies."""
    return sample_stratified(read_table(spark, data_dir, "stream_records"))
