"""Checks of what the park's tables say about each other: registered devices, and ids and emails named in posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.operators.cleaning import parse_readings


def reconcile_devices(registry: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Per device: registry entries, readings received, the last valid reading time and the first outcome that applies.

    ``unregistered`` without an entry, ``silent`` without a reading, ``misplaced`` when a reading came from a
    site that none of its entries names, else ``ok``.  Readings are counted per device and site first, so a busy
    device adds little to the later steps.
    """
    registry = registry.filter(F.col("dev_id").isNotNull())
    received = reduce(DataFrame.unionByName, [f.select("dev_id", "datetime", "site") for f in feeds])
    by_site = parse_readings(received.filter(F.col("dev_id").isNotNull())).groupBy("dev_id", "site").agg(
        F.count(F.lit(1)).alias("n"), F.max("_ts").alias("last"))
    named = registry.select("dev_id", "site", F.lit(True).alias("named")).distinct()
    seen = by_site.join(named, ["dev_id", "site"], "left").groupBy("dev_id").agg(
        F.sum("n").alias("readings"), F.max("last").alias("last_at"), F.count_if(F.col("named").isNull()).alias("elsewhere"))
    entries = registry.groupBy("dev_id").agg(F.count(F.lit(1)).alias("entries"))
    outcome = (F.when(F.col("entries").isNull(), "unregistered").when(F.col("readings").isNull(), "silent")
               .when(F.col("elsewhere") > 0, "misplaced").otherwise("ok"))
    return entries.join(seen, "dev_id", "full").select(
        "dev_id", F.coalesce("entries", F.lit(0)).alias("entries"), F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_at", outcome.alias("outcome"))


def resolve_references(posts: DataFrame, users: DataFrame, trails: DataFrame) -> DataFrame:
    """Every user id, email and trail id that a post names, with the number of matches and the lowest matching id."""
    kinds = {"actor_id": "user", "user_id": "user", "email": "email", "trail_id": "trail"}
    named = F.filter(F.array(*[F.struct(F.lit(c).alias("reference"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
                               for c, kind in kinds.items()]), lambda r: r["value"].isNotNull())
    targets = reduce(DataFrame.unionByName, [
        users.select(F.lit("user").alias("kind"), F.col("id").cast("string").alias("value"), "id", "role"),
        users.select(F.lit("email").alias("kind"), F.col("email").alias("value"), "id", "role"),
        trails.select(F.lit("trail").alias("kind"), F.col("trail_id").cast("string").alias("value"),
                      F.col("trail_id").alias("id"), F.lit(None).cast("string").alias("role"))])
    found = targets.groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("matched_id"), F.min_by("role", "id").alias("role"))
    return posts.select("post_id", F.explode(named).alias("r")).select("post_id", "r.*").join(found, ["kind", "value"], "left").select(
        "post_id", "reference", "value", F.coalesce("matches", F.lit(0)).alias("matches"), "matched_id", "role")
