"""Maintenance records applied to the trail-sensor map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.functions.timeparse import parse_datetime_text


def _records(posts: DataFrame) -> DataFrame:
    """Maintenance posts with the trail they name and their time, NULL where it does not parse."""
    return posts.filter(F.col("action") == "record_maintenance").select(
        "post_id", "site", F.col("trail_name").alias("name"), parse_datetime_text(F.col("time_text")).alias("_time"))


def maintenance_times(trail_map: DataFrame, posts: DataFrame) -> DataFrame:
    """``trail_id, maintained_at``: every time a trail was maintained, by its map entry or by any matching record.

    Records match as in :func:`record_maintenance`, whatever their order; equal times are listed once.
    """
    recorded = trail_map.select("trail_id", "site", "name").join(_records(posts), ["site", "name"]).select(
        "trail_id", F.col("_time").alias("maintained_at"))
    mapped = trail_map.select("trail_id", F.col("last_maintenance").alias("maintained_at"))
    return mapped.unionByName(recorded).filter(F.col("maintained_at").isNotNull()).distinct()


def record_maintenance(trail_map: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set each trail's last maintenance from the latest matching record; report records naming no trail.

    A record matches the trail with the same site and exactly the same name.
    The record with the highest post_id wins even if its time is earlier;
    records whose time does not parse change nothing, but are reported too
    if they name no trail.
    """
    records = _records(posts)
    latest = records.filter(F.col("_time").isNotNull()).groupBy("site", "name").agg(F.max("post_id").alias("last_post_id"),
                                                 F.max_by("_time", "post_id").alias("_time"))
    updated = trail_map.join(latest, ["site", "name"], "left").select(
        "trail_id", "site", "name",
        F.when(F.col("last_post_id").isNotNull(), F.col("_time")).otherwise(F.col("last_maintenance"))
        .alias("last_maintenance"),
        "last_post_id")
    unknown = records.join(trail_map.select("site", "name"), ["site", "name"], "left_anti").select(
        "post_id", "site", "name")
    return updated, unknown
