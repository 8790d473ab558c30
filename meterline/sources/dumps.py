"""Extract upload payloads from the dump files that gateways saved instead of sending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.json_values import array_elements


def split_dumps(dumps: DataFrame) -> DataFrame:
    """Explode dumps into one row per `payload`, with its 1-based `position` and the file metadata.

    The `lines` layout has one payload per non-blank line; a malformed line does not affect others.
    The `commas` layout is a JSON array without its brackets. If parsing fails, payload boundaries
    are unknown, so the whole bracketed text becomes a single payload at position 0.
    """
    content = F.col("content")
    layout = F.col("layout")
    parts = F.col("parts")
    bracketed = F.concat(F.lit("["), content, F.lit("]"))
    payloads = F.when(layout == "lines", F.split(content, "\n")).otherwise(
        array_elements(bracketed)
    )
    metadata_columns = [name for name in dumps.columns if name != "content"]
    return (
        dumps.where(layout.isin("lines", "commas") & content.isNotNull())
        .withColumn("parts", payloads)
        .select(
            *metadata_columns,
            parts.isNotNull().cast("int").alias("first_position"),
            F.coalesce(parts, F.array(bracketed)).alias("parts"),
        )
        .select("*", F.posexplode_outer(parts).alias("index", "payload"))
        .where(F.col("payload").rlike(r"[^ \t\r]"))
        .withColumn("position", F.col("first_position") + F.col("index"))
        .select(*metadata_columns, "position", "payload")
    )
