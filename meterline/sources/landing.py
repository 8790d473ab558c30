"""The landing zone: raw requests stored as JSON Lines, partitioned by UTC day of receipt."""

from pyspark.sql import DataFrame

from meterline.functions.json_values import PARSER_OPTIONS
from meterline.functions.times import utc_day
from meterline.sources.folders import rebalance_by_day
from meterline.sources.tables import Source

# Spark's default format would truncate timestamps to milliseconds.
_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def land_uploads(uploads: DataFrame, path: str) -> None:
    """Append one JSON line per upload. The payload is stored as a string regardless of content."""
    output_df = rebalance_by_day(uploads.withColumn("day", utc_day("received_at")))
    output_df.write.mode("append").partitionBy("day").options(**_TIME_OPTIONS).json(
        path
    )


def landed_uploads(path: str) -> Source:
    """Return the landing zone as a source for any of the upload jobs."""
    options = {**PARSER_OPTIONS, **_TIME_OPTIONS, "mode": "FAILFAST"}
    return Source("meter_uploads", path, "json", options)
