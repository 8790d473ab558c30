"""History repair jobs: correct misspelled device ids and backfill missing readings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import utc_day
from meterline.operators.measurements import (
    exclusion_reason,
    has_known_device,
    read_history,
    deduplicate_measurements,
    with_parsed_timestamps,
)
from meterline.operators.registry import read_registry
from meterline.operators.uploads import published_at, classify_uploads, validate
from meterline.operators.warehouse_rows import fit_to_warehouse
from meterline.rules import DEFAULT_RULES, Rules
from meterline.session import copy_session
from meterline.sources.dumps import split_dumps
from meterline.sources.folders import (
    rebalance_by_day,
    materialize,
    new_folder,
    scratch_scope,
    write_table,
)
from meterline.sources.store import PendingCommit, Store, observe_fingerprint
from meterline.sources.tables import read_table
from meterline.sources.warehouse import COLUMNS

# Sources of readings, in tie-breaking priority order.
SOURCES = ("warehouse", "stream", "upload", "lost_relay", "dump")
# A task that writes to fewer partitions than this doesn't sort its rows by partition first.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def find_nearest_cores(unregistered: DataFrame, registered: DataFrame) -> DataFrame:
    """Find the closest `registered_core` values within one edit of each normalized id (`core`).

    Ids within one edit share a blocking key: the id with a wildcard substituted or inserted at one
    position. A key matches only ids that vary at that position, which avoids hot keys in the join.
    """
    normalized_id = F.col("core")

    def build_blocking_keys(df: DataFrame) -> DataFrame:
        def hash_pattern(pos: Column, skip_chars: int) -> Column:
            return F.xxhash64(
                F.left(normalized_id, pos),
                F.lit("?"),
                F.substr(normalized_id, pos + skip_chars + 1),
            )

        positions = F.sequence(F.lit(0), F.length(normalized_id))
        hashes = F.flatten(
            F.transform(
                positions, lambda i: F.array(hash_pattern(i, 0), hash_pattern(i, 1))
            )
        )
        distinct_ids = df.select("core").where(normalized_id != "").distinct()
        return distinct_ids.withColumn("pattern", F.explode(F.array_distinct(hashes)))

    matches = materialize(
        build_blocking_keys(unregistered)
        .join(
            build_blocking_keys(registered).withColumnRenamed(
                "core", "registered_core"
            ),
            "pattern",
        )
        .select("core", "registered_core")
        .distinct()
        .withColumn("distance", F.levenshtein("core", "registered_core", 1))
        .where(F.col("distance") >= 0)
    )
    min_distances = matches.groupBy("core").agg(F.min("distance").alias("distance"))
    return matches.join(min_distances, ["core", "distance"])


def device_id_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match unregistered device ids to registered meters and repair unique exact matches.

    Ids are normalized to uppercase ASCII letters and digits (`core`) for comparison. The action is
    `repair` if the normalized id equals that of exactly one meter, `review` if there are other
    candidates within one edit, and `unmatched` otherwise. Writes the repaired readings and
    inspections, and a `review` table with one row per id and candidate.
    """
    output_dir = output_dir or new_folder(spark, "id-repair")
    tables = {"readings": "warehouse_readings", "inspections": "meter_inspections"}
    inputs = {
        name: read_table(spark, data_dir, table) for name, table in tables.items()
    }
    normalized_id = F.upper(F.regexp_replace("device_id", "[^A-Za-z0-9]", "")).alias(
        "core"
    )
    registered = materialize(
        read_registry(spark, data_dir).select("device_id", normalized_id).distinct()
    )
    tagged_ids = (
        df.select("device_id", F.lit(name).alias("in")) for name, df in inputs.items()
    )
    unregistered = materialize(
        reduce(DataFrame.union, tagged_ids)
        .where(has_known_device())
        .groupBy("device_id")
        .agg(*(F.count_if(F.col("in") == name).alias(name) for name in inputs))
        .join(registered, "device_id", "left_anti")
        .withColumn("core", normalized_id)
    )
    matches = find_nearest_cores(unregistered, registered)
    meters = registered.toDF("registered_id", "registered_core")
    meter_counts = meters.groupBy("registered_core").agg(
        F.count("*").alias("meters"), F.min("registered_id").alias("registered_id")
    )
    match_counts = (
        matches.join(meter_counts, "registered_core")
        .groupBy("core", "distance")
        .agg(
            F.sum("meters").alias("candidates"),
            F.min("registered_id").alias("registered_id"),
        )
    )
    candidate_count = F.zeroifnull("candidates")
    is_repairable = (F.col("distance") == 0) & (candidate_count == 1)
    action = (
        F.when(is_repairable, "repair")
        .when(candidate_count > 0, "review")
        .otherwise("unmatched")
    )
    verdicts = unregistered.join(match_counts, "core", "left").select(
        "device_id",
        *inputs,
        "distance",
        candidate_count.alias("candidates"),
        F.when(candidate_count == 1, F.col("registered_id")).alias("registered_id"),
        action.alias("action"),
    )
    verdicts = write_table(verdicts, f"{output_dir}/verdicts")
    review_ids = verdicts.where(F.col("action") == "review").select(
        "device_id", normalized_id
    )
    review = review_ids.join(matches, "core").join(meters, "registered_core")
    write_table(
        review.select("device_id", "registered_id", "distance"), f"{output_dir}/review"
    )
    id_mapping = verdicts.where(F.col("action") == "repair").select(
        "device_id", "registered_id"
    )
    for name, df in inputs.items():
        joined = df.join(id_mapping, "device_id", "left")
        repaired = joined.withColumn(
            "device_id", F.coalesce("registered_id", "device_id")
        )
        write_table(
            repaired.select(*df.columns), f"{output_dir}/{tables[name]}.parquet"
        )
    return verdicts


def union_sources(
    history: DataFrame,
    records: DataFrame,
    uploads: DataFrame,
    dumps: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Union all inputs in the warehouse schema, adding `source` and, for invalid rows, `reason`.

    Input that could not be converted to a warehouse row retains its raw `payload`.
    """
    is_lost = (F.col("route") == "relay") & F.col("cloud_received_at").isNull()
    requests = uploads.select(
        F.when(is_lost, "lost_relay").otherwise("upload").alias("source"),
        "payload",
        "received_at",
        F.when(is_lost, F.col("received_at"))
        .otherwise(published_at())
        .alias("ingested"),
    ).union(split_dumps(dumps).select(F.lit("dump"), "payload", "saved_at", "saved_at"))
    # Reject dump readings without a timestamp: the file's save time is no proxy for event time.
    timestamp_error = F.when(
        (F.col("source") == "dump") & F.col("body.timestamp").isNull(), "no_timestamp"
    )
    validated = validate(requests).withColumn(
        "reason", F.coalesce("reason", timestamp_error)
    )
    encoded = classify_uploads(validated, rules, F.col("ingested")).select(
        "source", "data", F.col("reason").alias("refusal"), "payload"
    )
    stream_rows = records.select(F.lit("stream").alias("source"), "data")
    conformed = fit_to_warehouse(
        encoded.unionByName(stream_rows, allowMissingColumns=True)
    ).select(
        "source",
        *COLUMNS,
        F.coalesce("refusal", "reason").alias("reason"),
        F.coalesce(F.col("payload").cast("binary"), "data").alias("payload"),
    )
    history_rows = history.withColumn("source", F.lit("warehouse"))
    combined = with_parsed_timestamps(
        conformed.unionByName(history_rows, allowMissingColumns=True)
    )
    return combined.withColumn("reason", F.coalesce("reason", exclusion_reason()))


def deduplicate_sources(df: DataFrame) -> DataFrame:
    """Keep the last ingested measurement per device and event time, using dumps as a fallback."""
    value_cols = ("reading", "unit", "battery", "status")

    def build_ranked_candidate(source: str) -> Column:
        measurement = F.col(source)
        sort_key = (
            F.lit(source != "dump"),
            measurement["ingested_at"],
            F.lit(-SOURCES.index(source)),
        )
        candidate = F.struct(
            *sort_key, F.lit(source).alias("source"), measurement.alias("found")
        )
        return F.when(measurement.isNotNull(), candidate)

    # Pivot each source's measurement into its own column to compare them without a second shuffle.
    source_filters = {source: F.col("source") == source for source in SOURCES}
    reading_cols = [f"{source}.reading" for source in SOURCES]
    reconciled = deduplicate_measurements(df, *value_cols, among=source_filters).select(
        "device_id",
        "event_time",
        F.greatest(*map(build_ranked_candidate, SOURCES)).alias("best"),
        sum(F.isnotnull(source).cast("int") for source in SOURCES).alias("sources"),
        (F.least(*reading_cols) != F.greatest(*reading_cols)).alias("conflicting"),
    )
    best_cols = (
        "best.source",
        *(f"best.found.{name}" for name in (*value_cols, "ingested_at")),
    )
    return reconciled.select(
        "device_id", "event_time", *best_cols, "sources", "conflicting"
    )


def history_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild `history` from the warehouse, the stream, the request log and gateway dump files.

    Recovers readings that the relay lost or gateways never sent. Invalid input is quarantined in
    `set_aside`. A rerun overwrites both tables, or skips the write if its input is unchanged.
    """
    store = Store(spark, output_dir or new_folder(spark, "rebuilt-history"))
    # Use a separate session: Spark 4.1 can't serialize one that has used an Observation, and
    # fitted models need a serializable session.
    spark = copy_session(spark, _UNSORTED_WRITES)
    table_names = ("stream_records", "meter_uploads", "reading_dumps")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    with scratch_scope():
        combined = union_sources(read_history(spark, data_dir), *tables, rules)
        df, fingerprint = observe_fingerprint(combined)
        df = materialize(
            df.withColumn("usable", F.isnull("reason")), partition_by="usable"
        )
        deduplicated = deduplicate_sources(df.where("usable"))

        def write_tables(commit: PendingCommit) -> None:
            rebalanced = rebalance_by_day(
                deduplicated.withColumn("day", utc_day("event_time"))
            )
            commit.write("history", rebalanced, by_day=True)
            commit.write("set_aside", df.where(~F.col("usable")).drop("usable"))

        store.rebuild(fingerprint, write_tables)
    return store.latest("history", deduplicated.schema)
