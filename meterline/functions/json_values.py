"""Strictly typed accessors for JSON values stored in variant columns.

A variant preserves the original JSON type and distinguishes a missing key (SQL null) from an
explicit JSON null. Spark's built-in casts are lenient (the string "7" casts to 7), so each accessor
checks the type first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default, Spark's parser accepts single quotes and rejects strings over 20 MB.
PARSER_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}

# Maps the first three letters of a variant's SQL type to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def kind(value: Column, missing: str = "absent") -> Column:
    """Return the JSON type (null, boolean, number, string, array, object); `missing` if absent."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair)
    )
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return F.coalesce(F.try_element_at(type_map, type_prefix), F.lit(missing))


def is_integer(value: Column) -> Column:
    """Check whether the value is a JSON integer that fits in 64 bits."""
    return F.schema_of_variant(value) == "BIGINT"


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number of any size."""
    numeric_prefixes = [
        prefix for prefix, name in _JSON_TYPE_BY_PREFIX.items() if name == "number"
    ]
    return F.substring(F.schema_of_variant(value), 1, 3).isin(numeric_prefixes)


def as_integer(value: Column) -> Column:
    """Cast a JSON integer that fits in 64 bits to bigint; return null for any other value."""
    return F.when(is_integer(value), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other value."""
    return F.when(is_number(value), value.try_cast("double"))


def as_truncated_integer(value: Column, sql_type: str) -> Column:
    """Cast a JSON number to the integer type `sql_type`, truncating toward zero.

    Returns null on overflow or if the value is not a number.
    """
    # A plain cast would clamp the double 2**63 to the maximum 64-bit integer.
    overflows = (F.schema_of_variant(value) == "DOUBLE") & (
        value.try_cast("double") >= 2.0**63
    )
    return F.when(overflows, None).when(is_number(value), value.try_cast(sql_type))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_string(value: Column) -> Column:
    """Extract and unescape a JSON string; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON. JSON null becomes SQL null."""
    return value.try_cast("string")


def array_elements(json_text: Column) -> Column:
    """Parse a JSON array into JSON-encoded elements; return null for any other input."""
    elements = F.from_json(json_text, "array<variant>", PARSER_OPTIONS)
    return F.transform(elements, lambda element: F.to_json(element))
