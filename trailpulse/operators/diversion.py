"""Where riders were sent against where there was most room: an audit of the trails that challenges assign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.functions.timeparse import full_hour

GROUP = ["site", "difficulty", "at"]


def _with_status_before(wanted: DataFrame, changes: DataFrame) -> DataFrame:
    """``trail_id, at`` with ``before``, the change with the highest post_id among those posted before ``at``.

    Hours and changes of a trail are merged and read once in order, so no hour is paired with every earlier change.
    """
    hours = wanted.select("trail_id", "at", F.lit(0).alias("order"), F.lit(None).cast("struct<post_id:bigint,status:string>").alias("change"))
    posts = changes.select("trail_id", F.col("hour").alias("at"), F.lit(1).alias("order"), F.struct("post_id", "status").alias("change"))
    earlier = Window.partitionBy("trail_id").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0)
    merged = hours.unionByName(posts).withColumn("before", F.max("change").over(earlier))
    return merged.filter(F.col("order") == 0).select("trail_id", "at", "before")


def _state(trail: Column, moment: Column) -> Column:
    """A trail of a group as it was at ``moment``: ``trail_id, riders, status``."""
    until = F.filter(trail["changes"], lambda c: c["posted_at"] <= moment)
    last = F.array_max(F.concat(F.array(trail["before"]), F.transform(until, lambda c: F.struct(c["post_id"], c["status"]))))
    status = F.when(last.isNotNull(), last["status"]).otherwise(trail["status"])
    return F.struct(trail["trail_id"].alias("trail_id"), trail["riders"].alias("riders"), status.alias("status"))


def diversion_audit(challenges: DataFrame, trails: DataFrame, status_changes: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each challenge's trail beside the least busy open trail of the same park and difficulty at that hour.

    ``status_changes`` has ``trail_id, post_id, posted_at, status`` and ``hourly`` has ``trail_id, hour, riders``.  A trail has the status
    of the latest post (highest post_id) made by the time of the challenge, else the one it was imported with.  Unmeasured trails
    come after all measured ones and ties go to the lowest id.  Challenges of unknown trails are left out.

    Challenges of one park, difficulty and hour choose from the same trails.  These are put together once for each such hour, with
    the status changes made within it, so the work does not grow with challenges times trails.
    """
    places = trails.select("trail_id", "site", "difficulty")
    asked = challenges.select(F.col("id").alias("challenge_id"), "trail_id", "created_date", full_hour(F.col("created_date")).alias("at")).join(places, "trail_id")
    wanted = asked.select(*GROUP).distinct().join(trails.select("site", "difficulty", "trail_id", "status"), ["site", "difficulty"])
    changes = status_changes.filter("trail_id is not null").withColumn("hour", full_hour(F.col("posted_at")))
    within = changes.groupBy("trail_id", F.col("hour").alias("at")).agg(F.collect_list(F.struct("posted_at", "post_id", "status")).alias("changes"))
    known = (wanted.join(_with_status_before(wanted, changes), ["trail_id", "at"])
             .join(within, ["trail_id", "at"], "left")
             .join(hourly.select("trail_id", F.col("hour").alias("at"), "riders"), ["trail_id", "at"], "left"))
    none = F.array().cast(within.schema["changes"].dataType)
    groups = known.groupBy(*GROUP).agg(F.collect_list(F.struct(
        "trail_id", "riders", "status", "before", F.coalesce("changes", none).alias("changes"))).alias("trails"))

    states = asked.join(groups, GROUP).withColumn("states", F.transform("trails", lambda t: _state(t, F.col("created_date"))))
    own = F.get(F.filter("states", lambda s: s["trail_id"] == F.col("trail_id")), F.lit(0))
    candidates = F.filter("states", lambda s: ~s["status"].eqNullSafe("red"))
    best = F.array_min(F.transform(candidates, lambda s: F.struct(
        s["riders"].isNull().alias("unmeasured"), s["riders"].alias("riders"), s["trail_id"].alias("trail_id"))))
    return states.withColumns({"own": own, "best": best}).select(
        "challenge_id", "trail_id", "at", "own.status", "own.riders", F.col("best.trail_id").alias("best_trail_id"), F.col("best.riders").alias("best_riders"))
