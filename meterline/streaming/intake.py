"""Streaming jobs for the cloud endpoints: uploads, alert posts, and the end-to-end pipeline."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.times import utc_day
from meterline.operators.posts import filter_json_posts
from meterline.operators.records import TYPED_FIELDS, alerts
from meterline.operators.uploads import (
    sort_by_device,
    published_records,
    rejected_uploads,
    replies,
    classify_uploads,
    validate,
)
from meterline.operators.warehouse_rows import fit_to_warehouse, loadable, unloadable
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import cached, new_folder
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import SCHEMAS, stream_table
from meterline.streaming.sinks import start_appending, start_committing

REPLY_SCHEMA = (
    "record_id bigint, status string, reason string, sequence bigint, partition_key string, "
    "anomaly boolean"
)


def start_upload_service(
    uploads: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid uploads to `records` and all responses to `replies` in the same commit."""

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        with cached(classify_uploads(validate(batch), rules)) as classified:
            anomaly = F.col("flagged").alias("anomaly")
            commit.write("replies", replies(classified, "partition_key", anomaly))
            commit.write("records", sort_by_device(published_records(classified)))

    return start_committing("upload_service", uploads, store, write_batch, every)


def cloud_upload_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Publish each valid reading sent to the cloud service and return a reply per request."""
    store = Store(spark, output_dir or new_folder(spark, "cloud"))
    uploads = stream_table(spark, data_dir, "meter_uploads").where(
        F.col("route") == "cloud"
    )
    start_upload_service(uploads, store, rules, every).awaitTermination()
    return store.appended("replies", REPLY_SCHEMA)


def start_alert_intake(
    posts: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the posts whose body is JSON to `alert_log`."""
    return start_appending(filter_json_posts(posts), output_dir, "alert_log", every)


def alert_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log every posted JSON alert with the time it was received."""
    output_dir = output_dir or new_folder(spark, "alert-intake")
    posts = stream_table(spark, data_dir, "alert_posts")
    start_alert_intake(posts, output_dir, every).awaitTermination()
    reader = spark.read.schema(f"{SCHEMAS['alert_posts']}, status string")
    return reader.parquet(f"{output_dir}/alert_log")


def start_full_pipeline(
    uploads: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest uploads from all routes into `records`, `alerts` and `warehouse`.

    Each batch is one commit. Rejected and undelivered uploads go to `refused`, and records that
    don't fit the warehouse schema go to `unloadable`. Every row has its upload's `day` and `route`.
    """
    lineage_cols = ("day", "route")

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        with_day = batch.withColumn("day", utc_day("received_at"))
        with cached(classify_uploads(validate(with_day), rules)) as classified:
            commit.write("refused", rejected_uploads(classified))
            published = published_records(classified, *lineage_cols, "flagged")
            records = commit.write("records", sort_by_device(published))
        alerts_df = alerts(records, rules.alert_threshold)
        commit.write(
            "alerts", alerts_df.select("sequence_no", *TYPED_FIELDS, *lineage_cols)
        )
        with cached(fit_to_warehouse(records)) as conformed:
            commit.write("warehouse", loadable(conformed, *lineage_cols))
            commit.write("unloadable", unloadable(conformed))

    return start_committing("whole_system", uploads, store, write_batch, every)


def count_upload_outcomes(store: Store) -> DataFrame:
    """Count upload outcomes per day and route from the pipeline's output tables."""

    def read_outcomes(table: str, outcome: Column) -> DataFrame:
        df = store.appended(
            table, "day date, route string, reason string, flagged boolean"
        )
        return df.select("day", "route", "flagged", outcome.alias("fate"))

    def count_outcomes(*names: str) -> Column:
        return F.count_if(F.col("fate").isin(*names))

    refused_outcome = F.when(F.col("reason") == "undelivered", "undelivered").otherwise(
        "rejected"
    )
    outcome_dfs = [
        read_outcomes("refused", refused_outcome),
        read_outcomes("records", F.lit("published")),
        read_outcomes("alerts", F.lit("alerts")),
        read_outcomes("warehouse", F.lit("loaded")),
        read_outcomes("unloadable", F.lit("unloadable")),
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("day", "route")
        .agg(
            count_outcomes("rejected", "undelivered", "published").alias("received"),
            *(
                count_outcomes(name).alias(name)
                for name in ("rejected", "undelivered", "published")
            ),
            F.count_if((F.col("fate") == "published") & F.col("flagged")).alias(
                "anomalies"
            ),
            *(
                count_outcomes(name).alias(name)
                for name in ("alerts", "loaded", "unloadable")
            ),
        )
    )


def uploads_to_warehouse_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Run the full pipeline from uploads to alerts and warehouse rows; return outcome counts."""
    store = Store(spark, output_dir or new_folder(spark, "whole-system"))
    uploads = stream_table(spark, data_dir, "meter_uploads")
    start_full_pipeline(uploads, store, rules, every).awaitTermination()
    return count_upload_outcomes(store)
