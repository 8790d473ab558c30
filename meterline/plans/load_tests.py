"""Synthetic load test data for the upload jobs, scaled by the number of gateways."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import SECOND
from meterline.sources.generator import (
    DEFAULT_START,
    DEFAULT_STEPS,
    generate_fleet_payloads,
)
from meterline.sources.tables import read_table


def load_test_payloads(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_STEPS,
    start: datetime = DEFAULT_START,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Generate a water and an electricity payload per gateway and step, with their field values."""
    payloads = generate_fleet_payloads(
        read_table(spark, data_dir, "gateways"), steps, start, interval
    )
    return payloads.select(
        "device_id",
        "step",
        "gateway_id",
        "sent_at",
        "device_type",
        "reading",
        "unit",
        "battery",
        "payload",
    )


def generate_readings(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_STEPS,
    start: datetime = DEFAULT_START,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Generate the load test payloads as edge service requests in the `meter_uploads` schema."""
    payloads = generate_fleet_payloads(
        read_table(spark, data_dir, "gateways"), steps, start, interval
    )
    return payloads.select(
        F.col("serial").alias("record_id"),
        F.col("sent_at").alias("received_at"),
        F.lit("edge").alias("route"),
        "payload",
        "gateway_id",
        F.lit(None).cast("timestamp").alias("cloud_received_at"),
    )
