"""Date and timestamp expressions. Throughout the library, timestamps are ``timestamp_ntz`` values in UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    hour,
    lit,
    regexp_extract,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
# Group 1 captures the local time and group 2 the UTC offset. A date without a time cannot have an offset.
_TIMESTAMP_PATTERN = (
    rf"\A *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z)))({_UTC_OFFSET_PATTERN})? *\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime, data_type: DataType = TimestampNTZType()) -> Column:
    """Build a UTC literal of ``data_type`` from a datetime. Plain ``F.lit`` would use the system time zone."""
    return lit(f"{to_naive_utc(dt).isoformat()}Z").cast(data_type)


def to_utc(value: Column, value_type: DataType) -> Column:
    """Convert a timestamp, date or string column to a UTC ``timestamp_ntz``."""
    if isinstance(value_type, TimestampType):
        return timestamp_add("MICROSECOND", unix_micros(value), utc_literal(EPOCH))
    if isinstance(value_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    return parse_utc(value.cast("string"))


def parse_utc(text: Column) -> Column:
    """Parse an ISO date or timestamp with an optional offset into UTC. Invalid input yields null."""
    local_time = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    zone = regexp_extract(text, _TIMESTAMP_PATTERN, 2)
    offset = (
        when(zone.isin("", "Z"), "00:00")
        .otherwise(zone)
        .cast("interval hour to minute")
    )
    return local_time - offset


def day_after(time: Column, zone: str = "UTC") -> Column:
    """Return the calendar date after the local date of ``time`` in ``zone``."""
    local_time = (
        time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), time)
    )
    return date_add(local_time.cast("date"), 1)


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone and is not DST-safe."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds. Avoids ``timestamp_diff``, which converts via the session time zone."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / 86_400e6
