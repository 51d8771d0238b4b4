"""Strict parsers for the time texts found in uploads and forms.

Each parser matches the whole text with a regular expression first and then
builds the value with a function that gives NULL on error, so impossible dates such as
2024-02-30 become NULL, fields may be unpadded (``2024-1-2 3:4:5``), and the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
CLOCK_PATTERN = r"^(\d{1,2}):(\d{1,2})\z"


def _parts(text: Column, pattern: str, count: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, count + 1)]


def parse_datetime_text(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` text to TIMESTAMP_NTZ; NULL for anything else.

    The pattern match fixes the shape (field widths), as the cast alone
    takes other ones too.  The cast reads the text once; taking it apart
    field by field costs many times as much.
    """
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_text(text: Column) -> Column:
    """``yyyy-M-d`` text to the TIMESTAMP_NTZ of its midnight; NULL for anything else."""
    y, mo, d = _parts(text, DATE_PATTERN, 3)
    return F.when(text.rlike(DATE_PATTERN), F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0)))


def parse_time_of_day(text: Column) -> Column:
    """``H:m:s`` text to seconds since midnight (INT); NULL unless hour < 24, minute and second < 60."""
    h, mi, s = _parts(text, TIME_PATTERN, 3)
    ok = text.rlike(TIME_PATTERN) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, h * 3600 + mi * 60 + s)


def clock_minutes(text: Column) -> Column:
    """``H:MM`` (one or two digits each, nothing else) to minutes since midnight (INT); NULL if invalid."""
    h, mi = _parts(text, CLOCK_PATTERN, 2)
    ok = text.rlike(CLOCK_PATTERN) & (h < 24) & (mi < 60)
    return F.when(ok, (h * 60 + mi).cast("int"))


def trim_blank(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` alone leaves tabs)."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")


def utc_date(ts: Column) -> Column:
    """Calendar date of a zoned timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def full_hour(ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to its full hour (``date_trunc`` would go through the session time zone)."""
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
