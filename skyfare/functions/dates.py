"""Date text parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, a one- or two-digit month and day, joined by '-', nothing else.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Year-month-day text to DATE, NULL when it does not name a real day.

    Outer spaces are trimmed and unpadded months and days are accepted
    ('2026-4-6'). Anything else, an impossible day ('2026-02-30'), a trailing
    time, another layout or year 0 gives NULL. A DATE input is read through
    its ISO text, so the function is idempotent on its own output.
    """
    text = F.trim(_col(c).cast("string"))
    parsed = text.try_cast("date")  # many times faster than a date format, and as strict on texts of this pattern
    return F.when(text.rlike(DATE_TEXT_PATTERN) & (F.year(parsed) >= 1), parsed)


def date_key(c: Column | str) -> Column:
    """DATE as eight-digit yyyyMMdd text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyyMMdd")
