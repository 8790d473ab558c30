"""Emit an alert for every reading in the record stream that exceeds a threshold."""

import sys
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.records import TYPED_FIELDS, alerts
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import SharedPath, materialize, new_folder, scratch_scope
from meterline.sources.store import Store
from meterline.sources.tables import Source, stored_table
from meterline.streaming.sinks import Sink, start

CONSOLE = "console"
# Approximate rows per partition for console output. The driver fetches one partition at a time.
CONSOLE_PAGE_ROWS = 100_000
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class AlertProcessor:
    """Decodes a record stream and emits every reading above a threshold.

    It is stateless, so late, retried and redelivered records trigger alerts like any other.

    Attributes:
        source: The record source. Only the `data` column is required.
        sink: A Parquet output directory, or `console` to print the alerts.
        threshold: Decoded readings above this value trigger an alert.
        carried: Source columns to pass through, placed before the typed fields.
    """

    source: Source
    sink: str = CONSOLE
    threshold: float = DEFAULT_RULES.alert_threshold
    carried: tuple[str, ...] = ()

    def run_batch(self, spark: SparkSession) -> None:
        """Append the alerts for all records currently in the source."""
        alerts_df = self._alerts(self.source.read(spark))
        if self.sink == CONSOLE:
            print_rows(alerts_df)
        else:
            alerts_df.write.mode("append").parquet(self.sink)

    def start(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        skip_before: datetime | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        `skip_before` excludes records that arrived earlier. Only the value from the first start is
        used, so a restart still processes everything that arrived while the job was down.
        Connectors that support starting offsets use those instead and checkpoint them themselves.
        """
        records = self.source.starting_at(
            "latest" if skip_before else "earliest"
        ).stream(spark)
        if not self.source.takes_position:
            start_time = _starting_position(spark, checkpoint_dir, skip_before)
            if start_time is not None:
                records = records.where(F.col("arrival_time") >= start_time)
        alerts_df = self._alerts(records)
        checkpoint_dir = f"{checkpoint_dir}/stream"
        if self.sink != CONSOLE:
            return Sink(self.sink).start(alerts_df, checkpoint_dir, every)
        console_writer = alerts_df.writeStream.foreachBatch(
            lambda batch, _: print_rows(batch)
        )
        return start(console_writer, checkpoint_dir, every)

    def read_back(self, spark: SparkSession) -> DataFrame:
        """Read the alerts from the sink directory."""
        return spark.read.schema(self._alerts(self.source.read(spark)).schema).parquet(
            self.sink
        )

    def _alerts(self, records: DataFrame) -> DataFrame:
        return alerts(records, self.threshold).select(*self.carried, *TYPED_FIELDS)


def print_rows(df: DataFrame) -> None:
    """Print each row as an untruncated JSON line, fetching one partition at a time."""
    with scratch_scope():
        lines = materialize(
            df.select(F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS).alias("line"))
        )
        for row in lines.repartition(
            lines.count() // CONSOLE_PAGE_ROWS + 1
        ).toLocalIterator():
            print(row.line)
    sys.stdout.flush()


def _starting_position(
    spark: SparkSession, checkpoint_dir: str, skip_before: datetime | None
) -> Column | None:
    """Return the arrival time cutoff saved on the first start, or None if that start had none."""
    store = Store(spark, f"{checkpoint_dir}/start")
    if not store.has(0):
        if (
            skip_before is None
            or SharedPath(spark, f"{checkpoint_dir}/stream").exists()
        ):
            return None
        with store.commit(0) as commit:
            start_micros = F.unix_micros(F.lit(skip_before)).alias("micros")
            commit.write(
                "position", spark.range(1, numPartitions=1).select(start_micros)
            )
    return F.timestamp_micros(
        F.lit(store.latest("position", "micros bigint").first().micros)
    )


def _build_alert_processor(
    data_dir: str, output_dir: str, rules: Rules, *passthrough_cols: str
) -> AlertProcessor:
    source = stored_table(data_dir, "stream_records")
    return AlertProcessor(
        source, f"{output_dir}/alerts", rules.alert_threshold, passthrough_cols
    )


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Read the record stream from the beginning and emit every reading above the threshold."""
    output_dir = output_dir or new_folder(spark, "alerts")
    processor = _build_alert_processor(data_dir, output_dir, rules)
    processor.start(spark, f"{output_dir}/_progress", every=every).awaitTermination()
    return processor.read_back(spark)


def alert_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the alerts for all stored records to a directory in a single batch."""
    processor = _build_alert_processor(
        data_dir, output_dir or new_folder(spark, "alerts"), rules
    )
    processor.run_batch(spark)
    return processor.read_back(spark)


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the alert processor on a live stream, skipping the backlog on the first start only."""
    output_dir = output_dir or new_folder(spark, "live-alerts")
    processor = _build_alert_processor(
        data_dir, output_dir, rules, "sequence_no", "arrival_time"
    )
    query = processor.start(
        spark, f"{output_dir}/_progress", now or datetime.now(UTC), every
    )
    query.awaitTermination()
    return processor.read_back(spark)
