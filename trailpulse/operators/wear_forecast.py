"""When each trail will have carried as many riders as it can take before its next maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.operators.forecast import WEEK, hour_of_week

#: The usual week is taken from this many weeks before the forecast, so that it follows the season.
HISTORY_WEEKS = 8
#: Trails that would need longer than this are not expected to get there.
HORIZON_WEEKS = 520


def usual_week(hourly: DataFrame, as_of: dt.datetime, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """``trail_id, so_far``: riders expected 1 to 168 hours after ``as_of``, added up from its first hour on.

    Each hour of the week takes its mean over the last ``weeks`` weeks; hours without a reading take the trail's mean.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = hourly.filter((F.col("hour") <= end) & (F.col("hour") > F.timestamp_add("HOUR", F.lit(-weeks * WEEK), end)) & F.col("riders").isNotNull())
    sums = recent.groupBy("trail_id", hour_of_week(F.col("hour")).alias("how")).agg(F.sum("riders").alias("total"), F.count("riders").alias("n"))
    trails = sums.groupBy("trail_id").agg(
        F.map_from_entries(F.collect_list(F.struct("how", F.col("total") / F.col("n")))).alias("means"), (F.sum("total") / F.sum("n")).alias("mean"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(WEEK)), lambda k: F.coalesce(
        F.try_element_at("means", (hour_of_week(end) + k) % WEEK), F.col("mean")))
    add = lambda sums, riders: F.array_append(sums, F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0.0)) + riders)
    return trails.select("trail_id", F.aggregate(ahead, F.array().cast("array<double>"), add).alias("so_far"))


def maintenance_forecast(wear: DataFrame, hourly: DataFrame, as_of: dt.datetime, threshold: int) -> DataFrame:
    """``trail_id, riders, due_at`` for every trail whose wear is measured: the hour in which its riders reach ``threshold``.

    ``due_at`` is ``as_of`` where they have already, and NULL where the trail has no riders lately or would need more than
    ``HORIZON_WEEKS``.  The usual week is repeated until the missing riders are reached: whole weeks first, then hours.  A
    higher threshold therefore never gives an earlier hour.
    """
    missing = (F.lit(threshold).cast("bigint") - F.col("riders")).cast("double")
    week = F.element_at("so_far", WEEK)
    needed = F.try_divide(missing, week)
    reached = F.array_position(F.transform("so_far", lambda s: s >= missing - F.col("weeks") * week), True)
    hours = F.col("weeks") * WEEK + F.when(reached > 0, reached).otherwise(WEEK)
    end = F.lit(as_of).cast("timestamp_ntz")
    rows = wear.filter("outcome = 'ok'").select("trail_id", "riders").join(usual_week(hourly, as_of), "trail_id", "left")
    rows = rows.withColumn("weeks", F.when((week > 0) & (needed <= HORIZON_WEEKS), F.greatest(F.ceil(needed) - 1, F.lit(0))))
    return rows.select("trail_id", "riders", F.when(missing <= 0, end).otherwise(F.timestamp_add("HOUR", hours.cast("int"), end)).alias("due_at"))
