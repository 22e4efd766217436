"""UTC arithmetic on timestamp columns.

All functions operate on epoch time, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of Spark timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The only accepted timestamp format, e.g. 2024-03-18T00:00:00.000Z.
INSTANT_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z"

_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday (Monday = 0).


def shift(timestamp: Column | str, amount: Column | int, unit: int) -> Column:
    """Add `amount` units to the timestamp, where `unit` is a duration in microseconds."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(unit).cast("long") * amount
    )


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / (HOUR // SECOND))


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since the epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")


def is_whole_hour(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a UTC hour boundary."""
    return F.unix_micros(timestamp) == hour_number(timestamp) * HOUR


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(hour_number(timestamp), F.lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(day_number(timestamp))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC day."""
    return F.timestamp_micros(day_number(timestamp) * DAY)


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week."""
    epoch_day = day_number(timestamp)
    return F.date_from_unix_date(
        epoch_day - F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(7))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, flooring each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def try_parse_instant(text: Column) -> Column:
    """Parse a timestamp matching `INSTANT_PATTERN`; other formats and invalid dates return null."""
    return F.when(text.rlike(rf"\A{INSTANT_PATTERN}\z"), text.try_cast("timestamp"))
