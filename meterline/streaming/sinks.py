"""Exactly-once writes for streaming jobs, through Spark's file sink or idempotent store commits.

`every` is the trigger interval, such as "1 minute". Without it, a query processes all available
input and stops.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from meterline.sources.folders import SharedPath, scratch_scope
from meterline.sources.store import PendingCommit, Store

FILE_FORMATS = ("parquet", "orc", "json", "avro")


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to the given directory."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Sink:
    """The destination of a record stream; the counterpart of `Source`.

    File sinks are exactly-once. Broker sinks are at-least-once: a batch may be redelivered after a
    restart, and consumers can deduplicate by sequence number.

    Attributes:
        path: Output directory. Omit for a message broker, which is configured through `options`.
        format: Any Spark streaming sink format.
        options: Options passed to the sink.
        renames: Mapping from our column names to the connector's, such as `{"data": "value"}`.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_records(
        cls,
        output_dir: str,
        format: str,
        options: Mapping[str, str] | None,
        key_column: str,
        data_column: str,
    ) -> "Sink":
        """Create a sink with the given key and data columns. Only file formats use `output_dir`."""
        path = output_dir if format in FILE_FORMATS else None
        return cls(
            path,
            format,
            options or {},
            {"partition_key": key_column, "data": data_column},
        )

    def start(
        self, df: DataFrame, checkpoint_dir: str, every: str | None
    ) -> StreamingQuery:
        writer = df.withColumnsRenamed(dict(self.renames)).writeStream.format(
            self.format
        )
        return start(writer.options(**self._all_options()), checkpoint_dir, every)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read a file sink's output, restoring the original column names."""
        fields = [
            StructField(self.renames.get(f.name, f.name), f.dataType) for f in schema
        ]
        reader = spark.read.format(self.format).options(**self._all_options())
        return reader.schema(StructType(fields)).load().toDF(*schema.names)

    def _all_options(self) -> dict[str, str]:
        return ({"path": self.path} if self.path else {}) | dict(self.options)


def start_appending(
    df: DataFrame, output_dir: str, table: str, every: str | None, *partition_by: str
) -> StreamingQuery:
    """Append a stream to one Parquet table through Spark's file sink."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{table}")
    return start(
        writer.partitionBy(*partition_by), f"{output_dir}/_progress/{table}", every
    )


def start_committing(
    job_name: str,
    df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, PendingCommit], None],
    every: str | None,
    output_mode: str = "append",
    after_commit: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Write the output of `write_batch` to the store as one atomic commit per micro-batch.

    Spark replays the last batch after a restart. If it was committed, the replay writes nothing;
    otherwise nothing from the first attempt is visible. Commit 0 is reserved for seed data.
    `after_commit` also runs for a replayed batch, so it can finish interrupted work.
    """
    checkpoint_dir = f"{store.root}/_progress/{job_name}"
    if store.has(1) and not SharedPath(store.spark, checkpoint_dir).exists():
        # Without a checkpoint, batch IDs restart at 0 and new batches would be dropped as replays.
        raise ValueError(
            f"{store.root} holds commits, but no progress of the job {job_name}"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id + 1):
            # Stateful operators upstream only advance if their output is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(), store.commit(batch_id + 1) as commit:
                write_batch(batch, commit)
        if after_commit:
            after_commit()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(writer, checkpoint_dir, every)
