"""Staff clock settings resolved into hourly query times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.functions.timeparse import parse_date_text, parse_datetime_text, parse_time_of_day
from trailpulse.operators.cleaning import fill_forward

DEFAULT_BASE = dt.datetime(2024, 1, 21, 10, 0, 0)
# Posts are cut into blocks of this many consecutive post ids for the fill.
POST_BLOCK = 1 << 20


def resolve_query_times(posts: DataFrame, base: dt.datetime = DEFAULT_BASE) -> DataFrame:
    """The clock of each actor after each ``set_clock`` post, in post order.

    A full timestamp sets date and hour (floored); a date sets the date and
    keeps the time of day; a time sets the hour on the current date.  The
    date therefore comes from the latest full-timestamp or date post and the
    time of day from the latest full-timestamp or time post, each a forward
    fill per actor; the base fills what no post has set yet.
    """
    clock = posts.filter(F.col("action") == "set_clock").select("post_id", "actor_id", "time_text")
    full = parse_datetime_text(F.col("time_text"))
    day = parse_date_text(F.col("time_text"))
    tod = parse_time_of_day(F.col("time_text"))
    parsed = clock.select(
        "post_id", "actor_id", "time_text",
        F.coalesce(F.to_date(full), F.to_date(day)).alias("_date"),
        F.coalesce(F.hour(full) * 3600, F.floor(tod / 3600) * 3600).cast("int").alias("_tod"),
        (full.isNotNull() | day.isNotNull() | tod.isNotNull()).alias("valid"))
    filled = fill_forward(parsed, ["_date", "_tod"], keys=["actor_id"], order=["post_id"],
                          block=F.floor(F.col("post_id") / POST_BLOCK), null_keys=True)
    base_tod = base.hour * 3600 + base.minute * 60 + base.second
    date_now = F.coalesce(F.col("_date"), F.lit(base.date()))
    tod_now = F.coalesce(F.col("_tod"), F.lit(base_tod))
    return filled.select("post_id", "actor_id", "time_text",
                         F.timestamp_add("SECOND", tod_now, date_now.cast("timestamp_ntz")).alias("resolved_at"),
                         "valid")
