"""Parse and validate timestamps from meters and services.

Meters send epoch milliseconds, epoch seconds or ISO 8601 strings, and some have unreliable clocks.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    micros,
    micros_between,
)

# Cutoff between epoch units: the year 5138 if read as seconds, 1973 if read as milliseconds.
MIN_EPOCH_MILLIS = 10**11
# Exclusive upper bound: 10000-01-01 in epoch seconds.
EPOCH_SECONDS_LIMIT = 253_402_300_800

# Maximum tolerated clock skew between a meter and the receiving service.
MAX_EVENT_DELAY = 7 * DAY
MAX_FUTURE_SKEW = HOUR

_EPOCH_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
    rf"{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def event_time(text: Column) -> Column:
    """Parse a sender's timestamp, returning null if it is malformed or outside 1970 to 9999."""
    # Fast path: most senders use integer milliseconds, so skip regex matching when a 13-byte
    # string casts to a 13-digit number.
    epoch_millis = text.try_cast("bigint")
    epoch_micros = (
        F.when(
            (F.octet_length(text) == 13) & (epoch_millis >= 10**12), epoch_millis * 1000
        )
        .when(text.rlike(_ISO_PATTERN), _parse_iso_micros(text))
        .when(text.rlike(_EPOCH_PATTERN), _parse_epoch_micros(text))
    )
    return _to_timestamp_if_in_range(epoch_micros)


def detect_timestamp_format(text: Column, parsed_ts: Column) -> Column:
    """Classify `text`, given its parsed timestamp, as millis, seconds, iso, missing or invalid."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed_ts.isNull(), "invalid")
        .when(text.contains(":"), "iso")
        .when(_parse_integer_part(text) >= MIN_EPOCH_MILLIS, "millis")
        .otherwise("seconds")
    )


def ingest_instant(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond.

    Returns null outside the years 1970 to 9999.
    """
    whole_seconds = F.floor(seconds)
    epoch_micros = whole_seconds * micros(SECOND) + F.rint(
        (seconds - whole_seconds) * micros(SECOND)
    ).cast("bigint")
    return _to_timestamp_if_in_range(
        F.when(seconds.between(-1, EPOCH_SECONDS_LIMIT), epoch_micros)
    )


def is_plausible_event_time(
    event_ts: Column | str, received_ts: Column | str
) -> Column:
    """Check that event and receive times are within the allowed skew. Null if either is null."""
    return micros_between(event_ts, received_ts).between(
        -micros(MAX_FUTURE_SKEW), micros(MAX_EVENT_DELAY)
    )


def _to_timestamp_if_in_range(epoch_micros: Column) -> Column:
    is_in_range = epoch_micros.between(0, EPOCH_SECONDS_LIMIT * micros(SECOND) - 1)
    return F.when(is_in_range, F.timestamp_micros(epoch_micros))


def _parse_integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1).try_cast("bigint")


def _parse_fractional_part(text: Column) -> Column:
    """Return the first six fractional digits, right-padded with zeros, as an integer."""
    digits = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 6, "0")
    return F.when(text.contains("."), digits.try_cast("bigint")).otherwise(0)


def _parse_epoch_micros(text: Column) -> Column:
    integer_part = _parse_integer_part(text)
    fraction = _parse_fractional_part(text)
    return F.when(
        integer_part < MIN_EPOCH_MILLIS, integer_part * micros(SECOND) + fraction
    ).when(
        integer_part < EPOCH_SECONDS_LIMIT * 1000,
        integer_part * 1000 + floor_div(fraction, 1000),
    )


def _parse_iso_micros(text: Column) -> Column:
    def parse_duration(start: int, *units: timedelta) -> Column:
        fields = (
            F.substring(text, start + 3 * index, 2) for index in range(len(units))
        )
        return sum(
            field.cast("bigint") * micros(unit) for field, unit in zip(fields, units)
        )

    midnight = F.unix_date(F.substring(text, 1, 10).try_cast("date")) * micros(DAY)
    sign = F.substring(text, -6, 1)
    signed_offset = parse_duration(-5, HOUR, MINUTE) * F.when(
        sign == "-", -1
    ).otherwise(1)
    utc_offset = F.when(sign.isin("+", "-"), signed_offset).otherwise(0)
    return (
        midnight
        + parse_duration(12, HOUR, MINUTE, SECOND)
        + _parse_fractional_part(text)
        - utc_offset
    )
