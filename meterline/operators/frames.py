"""DataFrame helpers used by the other operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.json_values import PARSER_OPTIONS
from meterline.sources.folders import materialize

_JSON_OPTIONS = {**PARSER_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that it pushes down. A
    generator blocks this, and one over a single-element array leaves the rows unchanged.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def with_json_object(
    df: DataFrame, output_col: str, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse selected keys of `json_text` into a struct column, or null if it isn't a JSON object.

    `fields` maps each key to its SQL type. A value of the wrong type becomes null without affecting
    other fields. Keys not in `fields` are checked for syntax but never materialized.
    """
    schema = ", ".join(f"`{key}` {sql_type}" for key, sql_type in fields.items())
    parsed = F.from_json(json_text, f"{schema}, _unparsed string", _JSON_OPTIONS)
    # The parser flags both type mismatches and malformed JSON as corrupt records. Reparse with no
    # data fields to tell them apart: only malformed JSON fails again.
    corrupt_record = F.col("_parsed._unparsed")
    malformed_json = F.from_json(corrupt_record, "_unparsed string", _JSON_OPTIONS)[
        "_unparsed"
    ]
    valid_object = F.when(
        corrupt_record.isNull() | malformed_json.isNull(), F.col("_parsed")
    )
    return evaluate_once(
        df.withColumn("_parsed", parsed), **{output_col: valid_object}
    ).drop("_parsed")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(renamed)) for key, renamed in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may be skewed on `key` with an aggregate grouped by that key.

    Adaptive query execution cannot split a skewed partition if the join directly follows an
    aggregation. A materialized aggregate is broadcast if small, and allows the split otherwise.
    """
    return df.join(materialize(agg_df), key, how)
