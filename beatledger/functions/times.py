"""Event times, UTC calendar fields and epoch-aligned windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_STRICT_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,3})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def parse_timestamp(text: Column) -> Column:
    """Read text of exactly the shape ``2023-01-15T10:00:00.000Z``; anything else, or February 30, is null."""
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def normalise_timestamp(text: Column) -> Column:
    """Rewrite a time like ``2023-01-15 11:00:00+01:00`` in the shape of ``parse_instant``; null without a zone."""
    timestamp = F.when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )
    millis = F.pmod(F.unix_millis(timestamp), F.lit(1_000 * SECONDS_PER_DAY))
    time_parts = (
        utc_hour(timestamp),
        F.floor(millis / 60_000) % 60,
        F.floor(millis / 1_000) % 60,
        millis % 1_000,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.format_string("T%02d:%02d:%02d.%03dZ", *time_parts),
    )


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def window_index(timestamp: Column | str, days: int) -> Column:
    """Return the index of the epoch-aligned window containing the timestamp. Consecutive windows differ by one."""
    return period_index(timestamp, days * SECONDS_PER_DAY)


def window_start_from_index(index: Column, days: int) -> Column:
    """Convert a ``window_index`` to the window's start timestamp."""
    return F.timestamp_seconds(index.cast("bigint") * (days * SECONDS_PER_DAY))


def window_start(timestamp: Column | str, days: int) -> Column:
    return window_start_from_index(window_index(timestamp, days), days)


def window_end(timestamp: Column | str, days: int) -> Column:
    return window_start_from_index(window_index(timestamp, days) + 1, days)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def add_days(timestamp: Column | str, days: int) -> Column:
    """Add days of exactly 24 hours. Interval arithmetic would follow daylight saving in the session time zone."""
    return add_hours(timestamp, 24 * days)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, 1))


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month. Group by this, then apply ``format_month`` to the few aggregated rows."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_midnight(date: Column) -> Column:
    return window_start_from_index(F.unix_date(date), 1)


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC month as ``yyyy-MM``."""
    return format_month(utc_date(timestamp))


def format_window_bound(bound: Column | str) -> Column:
    """Write a window bound, which is always a UTC midnight, like ``2023-01-12T00:00:00Z``."""
    return F.concat(utc_date(bound).cast("string"), F.lit("T00:00:00Z"))
