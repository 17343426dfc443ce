"""Calendar fields and epoch conversions. Dates use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch values below this limit (year 2096) are read as seconds; values up to 1000x the limit as milliseconds.
EPOCH_SECONDS_LIMIT = 4_000_000_000


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Return the date dimension columns, keyed by name.

    Uses the ISO week but the calendar year, so 2021-01-01 is week 53 of 2021.
    """
    return {
        "day_no": F.dayofmonth(date),
        "week_no": F.weekofyear(date),
        "month_no": F.month(date),
        "quarter_no": F.quarter(date),
        "year_no": F.year(date),
    }


def decade(date: Column | str) -> Column:
    """Return the year rounded down to a multiple of ten."""
    return F.year(date) - F.pmod(F.year(date), 10)


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in months."""
    return F.year(date) * 12 + F.month(date)


def is_epoch_seconds(epoch: Column) -> Column:
    """Check whether the value is a plausible epoch in seconds, not a placeholder or milliseconds."""
    return (epoch > 0) & (epoch < EPOCH_SECONDS_LIMIT)


def epoch_millis(epoch: Column) -> Column:
    """Normalize epoch seconds or milliseconds to milliseconds, or null if out of range."""
    is_millis = (epoch >= EPOCH_SECONDS_LIMIT) & (epoch < EPOCH_SECONDS_LIMIT * 1000)
    return F.when(is_epoch_seconds(epoch), epoch * 1000).when(is_millis, epoch)


def epoch_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null if out of range."""
    return F.timestamp_millis(epoch_millis(epoch))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert valid epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
