"""Strict date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from marketsift.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_date(text: Column) -> Column:
    """Parse YYYY-MM-DD, optionally followed by a space or T and more text; null if invalid."""
    is_iso = text.rlike(rf"(?s){_DATE}(?:\z|[ T].)")
    return when(is_iso, substring(text, 1, 10).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, defaulting the time to midnight and zone to UTC; null if invalid."""
    default_suffix = (
        when(text.rlike(rf"{_DATE}{_TIME}\z"), "Z")
        .when(text.rlike(rf"{_DATE}{_TIME}{_ZONE}\z"), "")
        .when(text.rlike(rf"{_DATE}\z"), "T00:00:00Z")
    )
    return concat(text, default_suffix).try_cast("timestamp_ltz")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def add_hours(instant: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp. Interval arithmetic would be affected by DST changes."""
    return timestamp_micros(unix_micros(instant) + hours * SECONDS_PER_HOUR * 1_000_000)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(day, weekday(day))
