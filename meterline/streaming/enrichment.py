"""Enrich live alerts with the metadata that field crews need and normalization overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.frames import join_skewed_aggregate
from meterline.operators.records import alerts
from meterline.operators.registry import join_registry_as_of
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import materialize, new_folder
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import Source, stored_table, stream_table
from meterline.streaming.sinks import start_committing

ENRICHED_SCHEMA = (
    "sequence_no bigint, partition_key string, reading double, premises string, "
    "gateway_id bigint, site string, expected boolean"
)


def enrich(alerts_df: DataFrame, registry: DataFrame, gateways: DataFrame) -> DataFrame:
    """Enrich each alert with its device's premises, gateway and site as of its arrival time.

    An alert is `expected` if the meter reports cumulative readings, which are normally high.
    """
    alerts_df = materialize(alerts_df.withColumnRenamed("partition_key", "device_id"))
    entries = join_skewed_aggregate(
        registry, alerts_df.select("device_id").distinct(), "device_id"
    )
    enriched_df = join_registry_as_of(
        alerts_df,
        entries,
        "premises",
        "gateway_id",
        "reading_mode",
        time="arrival_time",
    )
    return enriched_df.join(
        gateways.select("gateway_id", "site"), "gateway_id", "left"
    ).select(
        "sequence_no",
        F.col("device_id").alias("partition_key"),
        "reading",
        "premises",
        "gateway_id",
        "site",
        F.col("reading_mode").eqNullSafe("register").alias("expected"),
    )


def start_enriching(
    records: DataFrame,
    registry: Source,
    gateways: Source,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append enriched alerts to `alerts`. Each micro-batch reloads the registry and gateways."""

    def write_batch(df: DataFrame, commit: PendingCommit) -> None:
        commit.write(
            "alerts", enrich(df, registry.read(store.spark), gateways.read(store.spark))
        )

    alerts_df = alerts(records, rules.alert_threshold, ["reading"])
    columns = ("sequence_no", "partition_key", "arrival_time", "reading")
    return start_committing(
        "enrichment", alerts_df.select(*columns), store, write_batch, every
    )


def stream_enriched_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Enrich each live alert with the premises and gateway that a field crew needs."""
    store = Store(spark, output_dir or new_folder(spark, "enriched-alerts"))
    records = stream_table(spark, data_dir, "stream_records")
    registry, gateways = (
        stored_table(data_dir, name) for name in ("meter_registry", "gateways")
    )
    start_enriching(records, registry, gateways, store, rules, every).awaitTermination()
    return store.appended("alerts", ENRICHED_SCHEMA)
