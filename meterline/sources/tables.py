"""Input tables and their explicit schemas. Schemas are never inferred."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.sources.folders import SharedPath

# Maximum bytes per micro-batch when a stream processes a backlog of files.
BATCH_BYTES_SETTING = "spark.meterline.batchBytes"
DEFAULT_BATCH_BYTES = 2**37

SCHEMAS = {
    # One row per upload request. The route is edge, cloud or relay.
    "meter_uploads": (
        "record_id bigint, received_at timestamp, route string, payload string, "
        "gateway_id bigint, cloud_received_at timestamp"
    ),
    # Published records as consumers receive them. Redeliveries are exact duplicates.
    "stream_records": (
        "sequence_no bigint, partition_key string, shard string, arrival_time timestamp, "
        "data binary"
    ),
    # Historical readings, without keys or constraints.
    "warehouse_readings": (
        "device_type string, device_id string, reading bigint, unit string, battery smallint, "
        "status string, timestamp string, anomaly boolean, location string, ingest_time double"
    ),
    # One row per request to the alert endpoint.
    "alert_posts": "post_id bigint, received_at timestamp, payload string",
    # Files of upload payloads that gateways saved instead of sending.
    "reading_dumps": (
        "file_id bigint, gateway_id bigint, saved_at timestamp, layout string, content string"
    ),
    # Meter configuration history, with one entry per change.
    "meter_registry": (
        "entry_id bigint, device_id string, valid_from timestamp, device_type string, "
        "premises string, gateway_id bigint, period_s int, reading_mode string"
    ),
    # The uplink topology. A gateway without a parent connects directly to the edge service.
    "gateways": "gateway_id bigint, parent_id bigint, site string, uplink_latency_ms int",
    # Field inspections and their findings.
    "meter_inspections": (
        "inspection_id bigint, device_id string, inspected_at timestamp, finding string"
    ),
    # Conversion factor and limits per spelling of a unit.
    "unit_limits": (
        "unit string, base_unit string, factor double, low_limit double, high_limit double"
    ),
    # Cents per kWh by site and local hours, with one row per band and price change.
    "tariffs": (
        "tariff_id bigint, site string, time_zone string, valid_from timestamp, band string, "
        "from_hour int, to_hour int, price double"
    ),
}


@dataclass(frozen=True)
class Source:
    """A data source for one of the input tables, readable as a batch or as a stream.

    Attributes:
        table: The table's key in `SCHEMAS`.
        path: A file, directory or glob pattern. Omit it for a message broker, whose connector
            provides its own schema and is configured through `options`.
        format: Any Spark data source format.
        options: Reader options, such as `maxBytesPerTrigger`.
        renames: Maps connector column names to table column names, such as `{"value": "data"}`.
    """

    table: str
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a stream. A file backlog is split into bounded micro-batches."""
        path, reader = self.path, spark.readStream
        if path and SharedPath(spark, path).is_file():
            # The file stream source accepts directories and globs, but not a single file path.
            path = f"{path[:-1]}[{path[-1]}]"
        if path and "maxfilespertrigger" not in map(str.lower, self.options):
            max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return self._load(reader, path)

    @property
    def takes_position(self) -> bool:
        """Whether the connector supports starting offsets. File sources do not."""
        return self.format == "kafka"

    def starting_at(self, position: str | Mapping[str, int | None]) -> "Source":
        """Configure the connector to start at `earliest`, `latest`, or after per-shard offsets.

        A shard whose offset is None starts at its earliest record.
        """
        if not self.takes_position:
            return self
        if not isinstance(position, str):
            offsets = {
                shard: -2 if last is None else last + 1
                for shard, last in position.items()
            }
            position = json.dumps({self.options["subscribe"]: offsets})
        return replace(self, options={"startingOffsets": position, **self.options})

    def _load(self, reader, path: str | None) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        df = reader.schema(SCHEMAS[self.table]).load(path) if path else reader.load()
        return df.withColumnsRenamed(dict(self.renames)) if self.renames else df


def stored_table(data_dir: str, table: str) -> Source:
    """Return the source for `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return Source(table, f"{data_dir}/{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored table as a batch DataFrame."""
    return stored_table(data_dir, table).read(spark)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored table as a stream that picks up new files."""
    return stored_table(data_dir, table).stream(spark)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so it can optimize away joins and unions."""
    columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).limit(0).select(*columns)
