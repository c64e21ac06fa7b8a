"""Time expressions. Every function assumes the session time zone is UTC (see session.use_utc)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 forms accepted as times: a date (midnight), or a date and time joined by 'T' or a
# space, seconds and fraction optional, then optionally 'Z' or a numeric offset of hours or hours and minutes.
ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_timestamp(col: Column | str) -> Column:
    """Parse ISO 8601 text into a UTC timestamp; any other text, empty or NULL gives NULL.

    The pattern guard rejects forms the lenient string-to-timestamp cast would accept
    (``2025``, ``2025-1-5``); ``try_cast`` then turns impossible dates into NULL.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_8601_PATTERN), F.try_to_timestamp(c)).cast("timestamp")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(_c(col))


def day_number(col: Column | str) -> Column:
    """Days since 1970-01-01 of a date; an integer axis for range windows."""
    return F.unix_date(_c(col).cast("date"))


def hour_floor(col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.date_trunc("hour", _c(col))


def hours_between(earlier: Column | str, later: Column | str) -> Column:
    """Hour boundaries crossed between two timestamps: both truncated to the hour, then differenced."""
    a = F.unix_seconds(hour_floor(earlier))
    b = F.unix_seconds(hour_floor(later))
    return ((b - a) / F.lit(3600)).cast("long")
