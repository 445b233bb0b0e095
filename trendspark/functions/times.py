"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.vocabulary import LOOKBACK_DAYS, RELEASE_WEEKDAY

# Patterns for yyyy-MM-dd, HH:mm:ss, and a UTC offset written as Z, +/-HHMM or +/-HH:MM.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
OFFSET_PATTERN = "Z|[+-][0-9]{2}:?[0-9]{2}"

_LOCAL_TIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")
_DAY_SECONDS = 86_400


def utc_instant(local_time: Column) -> Column:
    """Parse a timestamp string without an offset as UTC. Return null if it is invalid."""
    return F.concat(local_time, F.lit("Z")).try_cast("timestamp")


def parse_run_at(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with an optional offset. Return null for any other input.

    Timestamps without an offset are interpreted as UTC.
    """
    well_formed = text.rlike(rf"\A{DATE_PATTERN}T{CLOCK_PATTERN}({OFFSET_PATTERN})?\z")
    has_offset = F.length(text) > _LOCAL_TIME_LENGTH
    return F.when(
        well_formed,
        F.when(has_offset, text.try_cast("timestamp")).otherwise(utc_instant(text)),
    )


def parse_clock_time(text: Column) -> Column:
    """Parse like :func:`parse_run_at`, but ignore the offset and interpret the wall-clock time as UTC."""
    local_time = F.substring(text, 1, _LOCAL_TIME_LENGTH)
    return F.when(parse_run_at(text).isNotNull(), utc_instant(local_time))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for any other input."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Build a literal for a date taken from input data. Plain ``F.lit`` fails on mistyped years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def release_friday(day: Column, weekday: str = RELEASE_WEEKDAY) -> Column:
    """Return the first publication date on or after ``day``. By default, a Friday maps to itself."""
    return F.next_day(F.date_sub(day, 1), weekday)


def lookback_start(report_date: Column, days: int = LOOKBACK_DAYS) -> Column:
    """Return the start of the review lookback window for the snapshot dated ``report_date``."""
    return F.date_sub(report_date, days)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def format_file_timestamp(timestamp: datetime | None = None) -> str:
    """Format a timestamp (default: now) as a portable file name that sorts chronologically."""
    return as_utc(timestamp or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S.%fZ")
