"""Column expressions shared by the operators (all built-in Spark functions, no Python UDFs)."""

from trailpulse.functions.timeparse import (clock_minutes, parse_date_text, parse_datetime_text, parse_time_of_day,
                                            trim_blank, utc_date)
from trailpulse.functions.text import email_is_malformed, null_if_missing_marker

__all__ = ["clock_minutes", "email_is_malformed", "null_if_missing_marker", "parse_date_text",
           "parse_datetime_text", "parse_time_of_day", "trim_blank", "utc_date"]
