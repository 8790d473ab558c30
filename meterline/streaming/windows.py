"""Streaming window aggregations per site. Each batch upserts only the windows that it changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clocks import is_plausible_event_time
from meterline.functions.readings import is_alert, is_valid_usage
from meterline.functions.times import (
    HOUR,
    micros,
    micros_between,
    period_start,
    utc_day,
)
from meterline.operators.records import decode
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import new_folder
from meterline.sources.store import Days, PendingCommit, Store, collect_distinct_days
from meterline.sources.tables import stream_table
from meterline.streaming.device_state import first_deliveries
from meterline.streaming.sinks import start_committing

HOURLY_KEY = ("window_start", "location", "unit", "day")
HOURLY_SCHEMA = (
    "window_start timestamp, location string, unit string, timely bigint, late bigint, "
    "usage double, alerts bigint, day date"
)
RATE_SCHEMA = "window_start timestamp, location string, records bigint, anomalies bigint, anomaly_rate double"


def read_hourly_totals(store: Store, days: Days | None = None) -> DataFrame:
    """Read the current snapshot of the `hourly` table."""
    return store.upserted("hourly", HOURLY_SCHEMA, HOURLY_KEY, days)


def start_hourly_totals(
    records: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    allowed_lateness: timedelta = 2 * HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert `hourly` totals per site and unit by event time, counting each record once.

    A record is late if it arrives more than `allowed_lateness` after its event time. This is
    checked per row rather than with a watermark, so it doesn't depend on batch boundaries. Late
    records are counted but not summed. Records that are late or lack a plausible event time are
    quarantined in `set_aside` with their raw payload.
    """
    reading = F.col("reading")
    reason = F.col("reason")
    is_late = micros_between("event_time", "arrival_time") > micros(allowed_lateness)
    quarantine_reason = F.when(
        is_plausible_event_time("event_time", "arrival_time"), F.when(is_late, "late")
    ).otherwise("no_plausible_time")
    metrics = {
        "timely": reason.isNull().cast("bigint"),
        "late": reason.isNotNull().cast("bigint"),
        "usage": F.when(reason.isNull() & is_valid_usage(reading, rules), reading),
        "alerts": (reason.isNull() & is_alert(reading, rules.alert_threshold)).cast(
            "bigint"
        ),
    }

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        new_events = first_deliveries(batch, store, commit)
        commit.write("set_aside", new_events.where(reason.isNotNull()).drop("day"))
        partial_totals = new_events.where(
            reason.isNull() | (reason == "late")
        ).withColumns(
            {
                "window_start": period_start("event_time", HOUR),
                "day": utc_day("event_time"),
                **metrics,
            }
        )
        if store.holds("hourly"):
            existing_totals = read_hourly_totals(
                store, collect_distinct_days(partial_totals)
            )
            partial_totals = partial_totals.unionByName(
                existing_totals, allowMissingColumns=True
            )
        totals = partial_totals.groupBy(*HOURLY_KEY).agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("sequence_no").alias("arrivals")
        )
        commit.write(
            "hourly", totals.where(F.col("arrivals") > 0).drop("arrivals"), by_day=True
        )

    fields = ("event_time", "location", "unit", "reading")
    events = (
        decode(records, fields)
        .select("sequence_no", "partition_key", "arrival_time", *fields, "data")
        .withColumn("reason", quarantine_reason)
        .withColumn("data", F.when(reason.isNotNull(), F.col("data")))
    )
    return start_committing("hourly_totals", events, store, write_batch, every)


def stream_window_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly totals per site and unit by event time, allowing two hours of lateness."""
    store = Store(spark, output_dir or new_folder(spark, "hourly-totals"))
    records = stream_table(spark, data_dir, "stream_records")
    start_hourly_totals(records, store, rules, every=every).awaitTermination()
    return read_hourly_totals(store).drop("day")


def start_anomaly_rates(
    records: DataFrame,
    store: Store,
    max_disorder: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each site's anomaly `rates` over one-hour arrival-time windows sliding by 15 minutes.

    The state is two counters per site and window regardless of record volume, so by default there
    is no watermark and no row is dropped. If the source is known to be out of order by at most
    `max_disorder`, such as "1 day", pass it to set a watermark that evicts older window state.
    """
    decoded = decode(records, ["location", "anomaly"])
    if max_disorder:
        decoded = decoded.withWatermark("arrival_time", max_disorder)
    rates = (
        decoded.groupBy(
            F.window("arrival_time", "60 minutes", "15 minutes"), "location"
        )
        .agg(F.count("*").alias("records"), F.count_if("anomaly").alias("anomalies"))
        .withColumn("window_start", F.col("window.start"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("records"))
        .drop("window")
    )

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        commit.write("rates", batch)

    return start_committing("anomaly_rates", rates, store, write_batch, every, "update")


def stream_sliding_anomaly_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_disorder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each site's anomaly rate over one-hour windows sliding by 15 minutes."""
    store = Store(spark, output_dir or new_folder(spark, "anomaly-rates"))
    records = stream_table(spark, data_dir, "stream_records")
    start_anomaly_rates(records, store, max_disorder, every).awaitTermination()
    return store.upserted("rates", RATE_SCHEMA, ["window_start", "location"])
