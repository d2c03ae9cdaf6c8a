"""Extract date and time parts from epoch seconds.

All calculations use UTC arithmetic, so results do not depend on the session time zone. Clients
may also send milliseconds or extreme values; timestamps outside years 1-9999 yield null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayname,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from viewmart.functions import ColumnOrName, as_column

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_valid_epoch(seconds: ColumnOrName = "time_stamp") -> Column:
    """Return whether the epoch seconds fall within years 1-9999."""
    return as_column(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def usable_time(seconds: ColumnOrName = "time_stamp") -> Column:
    """Return the epoch seconds, or null if they fall outside years 1-9999."""
    return when(is_valid_epoch(seconds), as_column(seconds))


def floor_to_interval(seconds: ColumnOrName, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`."""
    return as_column(seconds) - pmod(as_column(seconds), lit(interval_seconds))


def epoch_to_timestamp(seconds: ColumnOrName = "time_stamp") -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_seconds(usable_time(seconds))


def utc_date(seconds: ColumnOrName = "time_stamp") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(usable_time(seconds) / DAY).cast("int"))


def utc_hour(seconds: ColumnOrName = "time_stamp") -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (pmod(usable_time(seconds), lit(DAY)) / HOUR).cast("int")


def time_parts(seconds: ColumnOrName = "time_stamp") -> list[Column]:
    """Return the columns `date`, `hour` and `day_of_week` ('Mon' to 'Sun')."""
    date = utc_date(seconds)
    return [
        date.alias("date"),
        utc_hour(seconds).alias("hour"),
        dayname(date).alias("day_of_week"),
    ]


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp column to a UTC date."""
    return utc_date(unix_seconds(timestamp))


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def parse_local_hour(text: ColumnOrName) -> Column:
    """Extract the hour from 'yyyy-MM-dd HH:mm:ss'; null for other formats or invalid dates."""
    text = as_column(text)
    is_valid_date = text.substr(1, 10).try_cast("date").isNotNull()
    return when(
        text.rlike(_LOCAL_TIME_PATTERN) & is_valid_date, text.substr(12, 2).cast("int")
    )
