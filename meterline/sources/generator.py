"""Synthetic payloads for load tests, with one water and one electricity meter per gateway."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.times import SECOND, micros
from meterline.operators.timeline import Timeline, position
from meterline.rules import ELECTRICITY_METER, WATER_METER

DEFAULT_STEPS = 100
DEFAULT_START = datetime(2025, 3, 23, tzinfo=UTC)

# The two meters at each site: type, id prefix, base id, initial reading, increment per step,
# decimal scale, unit and initial battery level. Water readings trigger alerts from the first step.
METERS = (
    (WATER_METER, "WM", 1001, 15000, 1, 0, "L", 92),
    (ELECTRICITY_METER, "EM", 2001, 3.0, 0.5, 2, "kWh", 85),
)


def generate_fleet_payloads(
    gateways: DataFrame,
    steps: int = DEFAULT_STEPS,
    start: datetime = DEFAULT_START,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Generate two readings per gateway and step, each with its meter's JSON `payload`.

    Sites are numbered from 0 in gateway id order, and `serial` is a 0-based index over all rows.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    sites = (
        Timeline.of(gateways.withColumn("fleet", F.lit(0)), ["fleet"], ["gateway_id"])
        .annotate(place=position())
        .rows.select("gateway_id", "site", (F.col("place") - 1).alias("site_number"))
    )
    sent_at_micros = F.unix_micros(F.lit(start)) + F.col("step").cast(
        "bigint"
    ) * micros(interval)
    serial = (F.col("site_number") * steps + F.col("step")) * len(METERS) + F.col(
        "slot"
    )
    # Repartition while the data is still small: each site explodes into `2 * steps` rows.
    return (
        sites.repartition(
            gateways.sparkSession.sparkContext.defaultParallelism, "gateway_id"
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
        .withColumn("sent_at", F.timestamp_micros(sent_at_micros))
        .select(
            "*", F.posexplode(F.array(*map(_reading, METERS))).alias("slot", "meter")
        )
        .select(serial.alias("serial"), "step", "gateway_id", "sent_at", "meter.*")
    )


def _reading(meter: tuple) -> Column:
    (
        device_type,
        prefix,
        base_id,
        initial_reading,
        increment,
        scale,
        unit,
        initial_battery,
    ) = meter
    step = F.col("step")
    device_number = (F.col("site_number") + base_id).cast("string")
    reading = (initial_reading + increment * step).cast(f"decimal(18,{scale})")
    fields = F.struct(
        F.lit(device_type).alias("device_type"),
        F.concat(F.lit(prefix), device_number).alias("device_id"),
        reading.alias("reading"),
        F.lit(unit).alias("unit"),
        F.greatest(initial_battery - step, F.lit(0)).alias("battery"),
    )
    payload_struct = (
        fields.withField("timestamp", F.unix_millis("sent_at").cast("string"))
        .withField("location", F.col("site"))
        .withField("status", F.lit("normal"))
        .withField("anomaly", F.lit(False))
    )
    payload = F.to_json(payload_struct, {"ignoreNullFields": "false"})
    return fields.withField("reading", reading.cast("double")).withField(
        "payload", payload
    )
