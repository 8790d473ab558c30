"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding toward negative infinity. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Add a fixed offset to a timestamp. Unlike interval addition, this ignores daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def to_epoch_seconds(time: Column | str) -> Column:
    """Return epoch seconds as an exact decimal that prints with six places and no exponent."""
    return (F.unix_micros(time).cast("decimal(19,0)") * F.expr("0.000001BD")).cast(
        "decimal(19,6)"
    )


def get_period_index(time: Column | str, period: timedelta) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing `time`."""
    return floor_div(F.unix_micros(time), micros(period))


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_micros(get_period_index(time, period) * micros(period))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(get_period_index(time, HOUR), F.lit(24)).cast("int")


def utc_day(time: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(get_period_index(time, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
