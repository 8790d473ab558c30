"""Replay the records a consumer missed after losing its position in the record stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.measurements import read_history
from meterline.operators.uploads import sort_by_device
from meterline.operators.warehouse_rows import IDENTITY, warehouse_rows
from meterline.sources.folders import new_folder
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import Source, stored_table
from meterline.streaming.device_state import first_deliveries
from meterline.streaming.sinks import Sink, await_all_queries, start_committing

RECORD_COLUMNS = ("sequence_no", "shard", "partition_key", "arrival_time", "data")


def starting_positions(
    records: DataFrame,
    start: str,
    history: DataFrame | None,
    overrides: Mapping[str, int],
) -> DataFrame:
    """Return each `shard` with its `start_after` sequence number; null means from the beginning.

    `start` selects the position: the last record found in `history` for `stored`, the last record
    in the shard for `latest`, or null for `earliest`. Positions in `overrides` take precedence.
    """
    if start == "stored":
        warehouse_df = warehouse_rows(records, "sequence_no", "shard")
        consumed = warehouse_df.join(history, list(IDENTITY), "left_semi")
    elif start in ("earliest", "latest"):
        consumed = records.where(F.lit(start == "latest"))
    else:
        raise ValueError(f"start at stored, earliest or latest, not {start}")
    last_positions = consumed.groupBy("shard").agg(F.max("sequence_no").alias("last"))
    shards = records.select("shard").distinct().join(last_positions, "shard", "left")
    if not overrides:
        return shards.withColumnRenamed("last", "start_after")
    overrides_df = records.sparkSession.createDataFrame(
        [*overrides.items()], "shard string, given bigint"
    )
    position = F.coalesce("given", "last").alias("start_after")
    return shards.join(overrides_df, "shard", "full").select("shard", position)


def consumer_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    start: str = "stored",
    positions: Mapping[str, int] | None = None,
    source: Source | None = None,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
    key_column: str = "partition_key",
    data_column: str = "data",
) -> DataFrame:
    """Find each shard's position from the warehouse, and republish every record after it once.

    Positions are persisted on the first run and reused on restart. Records are deduplicated into
    the `outbox` table, then forwarded to `records` or a broker. Returns the contents of the
    `records` directory, or of the outbox for a broker sink.
    """
    store = Store(spark, output_dir or new_folder(spark, "recovery"))
    source = source or stored_table(data_dir, "stream_records")
    history = read_history(spark, data_dir) if start == "stored" else None
    initial_positions = starting_positions(
        _as_records(source.read(spark)), start, history, positions or {}
    )
    saved_positions = store.write_once("positions", initial_positions)
    if source.takes_position:
        source = source.starting_at(dict(saved_positions.collect()))
    needs_replay = F.coalesce(F.col("sequence_no") > F.col("start_after"), F.lit(True))
    replay_df = (
        _as_records(source.stream(spark))
        .join(saved_positions, "shard", "left")
        .where(needs_replay)
    )

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        commit.write(
            "outbox", sort_by_device(first_deliveries(batch, store, commit).drop("day"))
        )

    outbox_query = start_committing("recovery", replay_df, store, write_batch, every)
    if not every:
        outbox_query.awaitTermination()
    outbox = spark.readStream.schema(replay_df.schema).parquet(
        f"{store.root}/commit=*/table=outbox"
    )
    records_dir = f"{store.root}/records"
    sink = Sink.of_records(
        records_dir, sink_format, sink_options, key_column, data_column
    )
    await_all_queries(
        outbox_query, sink.start(outbox, f"{store.root}/_progress/records", every)
    )
    published = (
        sink.read(spark, replay_df.schema)
        if sink.path
        else store.appended("outbox", replay_df.schema)
    )
    data_hex = F.hex("data").alias("data_hex")
    return published.select(
        "sequence_no", "shard", "start_after", "partition_key", data_hex
    )


def _as_records(df: DataFrame) -> DataFrame:
    """Select the record columns, casting a broker's numeric shards and binary keys to strings."""
    string_cols = {
        name: F.col(name).cast("string") for name in ("shard", "partition_key")
    }
    return df.withColumns(string_cols).select(*RECORD_COLUMNS)
