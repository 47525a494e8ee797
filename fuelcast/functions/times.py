"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_REPORT_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(instant: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of length `interval`."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(interval))))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_microseconds(DAY))


def format_utc_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, with fractional seconds if non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")


def format_iso_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC."""
    return F.concat(
        F.replace(format_utc_timestamp(instant), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def parse_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day digit strings; null if the date is invalid."""
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def parse_report_date(text: ColumnOrName) -> Column:
    """Extract the date from a `dd/MM/yyyy HH:mm:ss` report timestamp; null if it is invalid."""
    text = as_column(text)
    report_date = parse_date_parts(
        text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return F.when(text.rlike(_REPORT_TIME_PATTERN), report_date)
