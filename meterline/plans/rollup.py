"""Daily usage rollup, updated incrementally with new, late-arriving and corrected rows.

Correcting an aggregate requires its inputs, so the store keeps two tables partitioned by day:
`versions`, the deduplicated measurements from each batch, and `daily`, the totals. A refresh reads
only the affected day partitions and writes only the totals that change. A day with no remaining
usage is deleted by writing a tombstone row with null usage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import utc_day
from meterline.operators.measurements import (
    measurements,
    read_history,
    sum_by_day,
    deduplicate_measurements,
)
from meterline.operators.warehouse_rows import warehouse_rows
from meterline.sources.folders import (
    rebalance_by_day,
    materialize,
    new_folder,
    scratch_scope,
)
from meterline.sources.store import Days, Store, collect_distinct_days
from meterline.sources.tables import read_table

KEY = ["device_id", "day"]
DAILY_SCHEMA = "device_id string, day date, usage bigint, measurements bigint"


def read_rollup(store: Store, days: Days | None = None) -> DataFrame:
    """Read the current daily table, excluding tombstones."""
    return store.upserted("daily", DAILY_SCHEMA, KEY, days).where(
        F.col("usage").isNotNull()
    )


def build_rollup(history: DataFrame, store: Store) -> None:
    """Write the initial daily table as commit 0."""
    with store.commit(0) as commit:
        versions = commit.write(
            "versions", rebalance_by_day(_measurement_versions(history)), by_day=True
        )
        daily_totals = sum_by_day(versions)
        commit.write("daily", rebalance_by_day(daily_totals), by_day=True)


def refresh_rollup(new_rows: DataFrame, store: Store) -> None:
    """Merge warehouse rows into the daily table. Reprocessing the same rows is idempotent."""
    with scratch_scope(), store.commit() as commit:
        incoming = materialize(_measurement_versions(new_rows))
        days = collect_distinct_days(incoming)
        existing = store.appended("versions", incoming.schema, days)
        new_versions = incoming.join(existing, incoming.columns, "left_anti")
        appended = commit.write("versions", rebalance_by_day(new_versions), by_day=True)
        affected_keys = appended.select(*KEY).distinct()
        existing = existing.join(affected_keys, KEY, "left_semi")
        new_totals = sum_by_day(
            deduplicate_measurements(appended.unionByName(existing))
        )
        old_totals = read_rollup(store, days).join(affected_keys, KEY, "left_semi")
        changed = _diff_daily_totals(new_totals, old_totals, "full").where(
            F.col("change") != "unchanged"
        )
        commit.write(
            "daily", rebalance_by_day(changed.select(*new_totals.columns)), by_day=True
        )


def daily_rollup_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily usage table from the record stream.

    Returns the full table, with each row's change type relative to the initial build from history.
    """
    store = Store(spark, output_dir or new_folder(spark, "rollup"))
    if not store.has(0):
        build_rollup(read_history(spark, data_dir), store)
    refresh_rollup(warehouse_rows(read_table(spark, data_dir, "stream_records")), store)
    initial_totals = store.changes("daily", DAILY_SCHEMA).where(F.col("commit") == 0)
    return _diff_daily_totals(read_rollup(store), initial_totals, "left")


def _measurement_versions(df: DataFrame) -> DataFrame:
    return measurements(df, "ingest_time").withColumn("day", utc_day("event_time"))


def _diff_daily_totals(
    new_totals: DataFrame, old_totals: DataFrame, how: str
) -> DataFrame:
    metrics = F.struct("usage", "measurements")
    change_type = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(F.col("usage").isNull(), "deleted")
        .when(F.col("previous") != metrics, "updated")
        .otherwise("unchanged")
    )
    return new_totals.join(
        old_totals.select(*KEY, metrics.alias("previous")), KEY, how
    ).select(
        *new_totals.columns,
        F.col("previous.usage").alias("previous_usage"),
        change_type.alias("change")
    )
