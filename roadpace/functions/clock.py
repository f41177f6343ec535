"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_format`, `date_trunc`, `unix_timestamp` and `timestamp_diff` convert these timestamps using the session time
zone, which shifts them around daylight-saving transitions. The expressions here avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    get,
    hour,
    lit,
    rint,
    split,
    substring,
    to_date,
    translate,
    trunc,
    weekday,
)

from roadpace.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400


def interval(seconds: Column | float) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return expr("INTERVAL 1 SECOND") * seconds


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to midnight."""
    return to_date(timestamp).cast("timestamp_ntz")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return trunc(to_date(timestamp), "week")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(to_date(timestamp)) >= 5


def in_last_second(timestamp: ColumnOrName) -> Column:
    """Check whether the time is after 23:59:59.000, which an inclusive upper bound of 23:59:59 excludes."""
    return (hour(timestamp) == 23) & (
        as_column(timestamp) > start_of_day(timestamp) + interval(DAY - 1)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as a double, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncated after subtracting (59.2 s becomes 59)."""
    return (as_column(end) - as_column(start)).cast("long")


def to_micros(seconds: ColumnOrName) -> Column:
    """Convert a `seconds_between` result to integer microseconds for exact sums and comparisons."""
    return rint(as_column(seconds) * 1e6).cast("long")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp. Adjacent buckets differ by one."""
    return floor(
        whole_seconds_between(timestamp_literal(date.min), timestamp) / bucket_seconds
    )


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return hour(timestamp) * 60 + F.minute(timestamp)


def format_minute_of_day(minute: ColumnOrName) -> Column:
    """Format a minute of the day as `HH:mm`."""
    labels = ",".join(
        f"{hours:02}:{minutes:02}" for hours in range(24) for minutes in range(60)
    )
    return get(split(lit(labels), ","), as_column(minute))


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as `20230201T080005`, dropping fractional seconds. Omits colons so it is safe in folder names."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " -:", "T")
