"""Lenient date parsing, and time arithmetic that ignores the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, translate

from docketlake.functions.text import as_column

# Match a date at the start of a string. Fields may be unpadded, and any non-digit may follow.
YEAR_FIRST_PATTERN = r"\A *((?!0000)\d{4}[-/.]\d{1,2}[-/.]\d{1,2})(?!\d)"
MONTH_FIRST_PATTERN = r"\A *(\d{1,2}[-/.]\d{1,2}[-/.](?!0000)\d{4})(?!\d)"


def parse_date(text: Column | str, *, month_first: bool = False) -> Column:
    """Parse year-month-day, or month/day/year if ``month_first``. Invalid dates return null instead of raising."""
    date_str = regexp_extract(
        text, MONTH_FIRST_PATTERN if month_first else YEAR_FIRST_PATTERN, 1
    )
    if month_first:
        date_str = regexp_replace(date_str, r"(.+)[-/.](\d{4})", "$2-$1")
    return translate(date_str, "/.", "--").try_cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
