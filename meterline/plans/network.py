"""Gateway network analysis: uplink paths, subtree load and alert incidents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.readings import is_alert
from meterline.functions.times import HOUR, micros, get_period_index
from meterline.operators.graphs import (
    connected_components,
    compute_subtree_totals,
    trace_to_roots,
)
from meterline.operators.measurements import measurements, read_history
from meterline.operators.registry import read_registry, join_registry_as_of
from meterline.sources.folders import materialize
from meterline.sources.tables import read_table

_NODE_COLUMN_MAPPING = {"gateway_id": "node", "parent_id": "parent"}


def trace_uplinks(gateways: DataFrame) -> DataFrame:
    """Classify gateways as connected (with root, hops and latency), orphaned or in a cycle."""
    weighted = gateways.withColumn("weight", F.zeroifnull("uplink_latency_ms"))
    return trace_to_roots(
        weighted.withColumnsRenamed(_NODE_COLUMN_MAPPING)
    ).withColumnsRenamed(
        {"node": "gateway_id", "root": "root_id", "weight": "latency_ms"}
    )


def gateway_uplink_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gateway to its root to detect broken uplink chains."""
    return trace_uplinks(read_table(spark, data_dir, "gateways"))


def total_subtree_load(gateways: DataFrame, uploads: DataFrame) -> DataFrame:
    """Sum gateway, upload and byte counts over each gateway's subtree, including itself."""
    upload_totals = uploads.groupBy("gateway_id").agg(
        F.count("*").alias("total_uploads"),
        F.sum(F.octet_length("payload")).alias("total_bytes"),
    )
    nodes = materialize(
        gateways.select(
            "gateway_id", "parent_id", F.lit(1).cast("bigint").alias("gateways_behind")
        )
        .join(upload_totals, "gateway_id", "left")
        .fillna(0, ["total_uploads", "total_bytes"])
        .withColumnsRenamed(_NODE_COLUMN_MAPPING)
    )
    subtree_totals = compute_subtree_totals(
        nodes, ["gateways_behind", "total_uploads", "total_bytes"]
    )
    own_uploads = nodes.select("node", F.col("total_uploads").alias("own_uploads"))
    return subtree_totals.join(own_uploads, "node").select(
        F.col("node").alias("gateway_id"),
        "gateways_behind",
        "own_uploads",
        "total_uploads",
        "total_bytes",
    )


def gateway_subtree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic routed through each gateway, which shows the impact of its failure."""
    gateways = read_table(spark, data_dir, "gateways")
    return total_subtree_load(gateways, read_table(spark, data_dir, "meter_uploads"))


def find_incidents(
    history: DataFrame, registry: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Group alert readings from interval meters into incidents.

    A cell is a (gateway, hour) pair with alerts. Two cells are adjacent if their hours differ by at
    most one and their gateways are the same or parent and child. An incident is a connected
    component of the resulting graph.
    """
    alert_readings = measurements(history).where(is_alert(F.col("reading")))
    device_hours = materialize(
        join_registry_as_of(alert_readings, registry, "gateway_id", "reading_mode")
        .where(F.col("gateway_id").isNotNull() & (F.col("reading_mode") == "interval"))
        .groupBy(
            "gateway_id",
            get_period_index("event_time", HOUR).alias("hour"),
            "device_id",
        )
        .agg(F.count("*").alias("alerts"), F.max("reading").alias("peak_reading"))
    )
    cells = _label_cells(device_hours.select("gateway_id", "hour").distinct(), gateways)
    hour_start = F.timestamp_micros(F.col("incident.hour") * micros(HOUR))
    return (
        device_hours.join(cells, ["gateway_id", "hour"])
        .groupBy(
            hour_start.alias("first_hour"),
            F.col("incident.gateway_id").alias("first_gateway_id"),
        )
        .agg(
            F.timestamp_micros(F.max("hour") * micros(HOUR)).alias("last_hour"),
            F.count_distinct("gateway_id").alias("gateways"),
            F.count_distinct("device_id").alias("devices"),
            F.sum("alerts").alias("alerts"),
            F.max("peak_reading").alias("peak_reading"),
        )
    )


def _label_cells(cells: DataFrame, gateways: DataFrame) -> DataFrame:
    """Label each cell with its `incident`, the minimum (hour, gateway_id) in its component.

    Each gateway's consecutive hours are first merged into runs, which greatly reduces graph depth.
    """
    hour = F.col("hour")
    gateway_window = Window.partitionBy("gateway_id").orderBy("hour")
    is_consecutive = F.lag(hour).over(gateway_window) == hour - 1
    first_hour = F.max("starts_at").over(gateway_window)
    runs = materialize(
        cells.withColumn(
            "starts_at", F.when(is_consecutive, None).otherwise(hour)
        ).select(
            "gateway_id",
            "hour",
            F.struct(first_hour.alias("hour"), "gateway_id").alias("spell"),
        )
    )
    parent_cells = runs.join(
        gateways.dropna(subset=["parent_id"]), "gateway_id"
    ).select(
        F.col("spell").alias("a"),
        F.col("parent_id").alias("gateway_id"),
        F.explode(F.sequence(hour - 1, hour + 1)).alias("hour"),
    )
    edges = parent_cells.join(
        runs.withColumnRenamed("spell", "b"), ["gateway_id", "hour"]
    )
    components = connected_components(edges).withColumnRenamed("node", "spell")
    return runs.join(components, "spell", "left").select(
        "gateway_id", "hour", F.coalesce("component", "spell").alias("incident")
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts that are adjacent in time and network topology into incidents."""
    return find_incidents(
        read_history(spark, data_dir),
        read_registry(spark, data_dir),
        read_table(spark, data_dir, "gateways"),
    )
