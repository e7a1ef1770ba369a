"""Expressions for timezone-naive timestamps.

Incident timestamps have no time zone. This module avoids `unix_timestamp`, `date_format` and
`timestampdiff`, which convert through the session time zone and would shift timestamps that fall
in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, trunc

from beatledger.functions.text import as_column

# Timestamp format of the export, e.g. 03/27/2019 09:05:00 PM. The minimum year is 1900.
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
_EXPORT_TIME = (
    r"\A\d\d/\d\d/(?:19|[2-9]\d)\d\d (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def parse_export_time(column: str) -> Column:
    """Parse an export timestamp, returning null for a format mismatch or an invalid date."""
    month, day, year, hour, minute, second = (
        f"try_cast(substr({column}, {start}, {width}) AS int)"
        for start, width in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    hour = f"{hour} % 12 + if(endswith({column}, 'PM'), 12, 0)"
    timestamp = (
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})"
    )
    return expr(f"if({column} RLIKE r'{_EXPORT_TIME}', {timestamp}, NULL)")


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return expr(f"INTERVAL '{count:d}' HOUR")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_slot(timestamp: Column | str, bucket_hours: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    elapsed = seconds_between(year_start_timestamp(1), timestamp)
    return floor(elapsed / (bucket_hours * 3600))


def year_start_timestamp(year: int) -> Column:
    """Return the start of `year` as a literal. Unlike `year()`, it allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")


def day_of(timestamp: Column | str) -> Column:
    """Return the date of `timestamp`."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the first day of its month."""
    return trunc(day_of(timestamp), "month")
