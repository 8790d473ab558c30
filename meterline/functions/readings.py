"""Parse meter readings and classify them as anomalies, alerts or valid usage.

Anomalies and alerts follow different rules. The anomaly flag is set at ingestion using lenient
numeric coercion, so the string "2000" is an anomaly. Alerts use the typed reading, which is null
for that string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions import json_values
from meterline.rules import DEFAULT_RULES, Rules

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_NUMBER_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}*[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity){_WHITESPACE_PATTERN}*\z"
_NAN_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}*[+-]?nan{_WHITESPACE_PATTERN}*\z"


def spelled_number(text: Column) -> Column:
    """Parse a string using Python's `float` syntax (ASCII digits only); return null if invalid.

    A plain cast is not equivalent: it accepts "12d" and "0x1p3" but rejects "1_000" and "+nan".
    """
    cleaned = F.regexp_replace(text, f"[{_WHITESPACE_PATTERN}_]", "")
    return F.when(text.rlike(_NUMBER_PATTERN), cleaned.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def parse_numeric_reading(raw_reading: Column) -> Column:
    """Coerce a raw reading to double, accepting numbers, booleans and numeric strings."""
    is_string = F.schema_of_variant(raw_reading) == "STRING"
    return F.when(
        is_string, spelled_number(json_values.as_text(raw_reading))
    ).otherwise(raw_reading.try_cast("double"))


def classify_anomaly(value: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the anomaly reason (not_numeric, negative or too_high), or null if there is none.

    Spark sorts NaN above every number, but here it counts as neither too low nor too high.
    """
    return (
        F.when(value.isNull(), "not_numeric")
        .when(value < rules.low_limit, "negative")
        .when((value > rules.high_limit) & ~F.isnan(value), "too_high")
    )


def is_anomaly(raw_reading: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a raw reading is non-numeric or out of range. Never null."""
    return classify_anomaly(parse_numeric_reading(raw_reading), rules).isNotNull()


def is_alert(
    reading: Column, threshold: float = DEFAULT_RULES.alert_threshold
) -> Column:
    """Check whether a typed reading exceeds the threshold. True for NaN; never null."""
    return F.coalesce(reading > threshold, F.lit(False))


def is_valid_usage(reading: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a typed reading is within the limits and therefore counts as consumption."""
    return reading.between(rules.low_limit, rules.high_limit)


def is_valid_battery_level(battery_level: Column) -> Column:
    """Check that a battery level is a valid percentage, excluding the missing-value sentinel -1."""
    return battery_level.between(0, 100)
