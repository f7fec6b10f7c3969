"""Date and time expressions.

All timestamps are stored as `timestamp_ntz` in UTC. Spark's `date_trunc` and `timestampdiff`
convert such values through the session time zone, which shifts them around daylight saving
transitions. These expressions avoid both functions, so they are independent of the time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    month,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
# Default start date for activity tracking. Jobs can override it.
HISTORY_START = datetime(2024, 1, 1)
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. A naive datetime is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` or an offset to UTC. Other input returns null."""
    instant = when(text.rlike(ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp")
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), utc_timestamp_literal(EPOCH)
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(to_date(timestamp)).cast("bigint")


def epoch_hour(timestamp: Column | str) -> Column:
    """Clock hours since 1970-01-01 00:00."""
    return epoch_day(timestamp) * 24 + hour(timestamp)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index of the calendar month (`year * 12 + month`)."""
    return (year(to_date(timestamp)) * 12 + month(to_date(timestamp))).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count hour boundaries from `start` to `end`: 10:59 to 12:01 is 2, and the reverse is -2."""
    return epoch_hour(end) - epoch_hour(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries from `start` to `end`: 23:00 to 01:00 the next day is 1."""
    return epoch_day(end) - epoch_day(start)


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to 00:00 on the Monday of its week."""
    return trunc(to_date(timestamp), "week").cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to 00:00 on the first day of its month."""
    return trunc(to_date(timestamp), "month").cast("timestamp_ntz")


def add_weeks(timestamp: Column | str, weeks: Column) -> Column:
    """Add a whole number of weeks to a timestamp."""
    return timestamp_add("WEEK", weeks, timestamp)
