"""SparkSession setup for the CLI. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parsing JSON costs far more than opening a file, so small inputs are worth splitting too.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Median and mode aggregation buffers are small, so far more groups than the default 128 fit in
    # memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative jobs and micro-batches repeat the same stages, so reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("meterline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def copy_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply extra settings. Changes to the clone do not affect the original.

    Unlike `newSession`, this preserves configuration set after the session was created.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session
