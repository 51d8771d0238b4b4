"""Trail table operators: import from GeoJSON, staff status changes, listings and recommendation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailpulse.functions.timeparse import trim_blank
from trailpulse.sources.geojson import parse_path

# Property defaults for imported trails: name, status and difficulty.
DEFAULT_NAME = "Unnamed Trail"
DEFAULT_STATUS = "green"
DEFAULT_DIFFICULTY = "Black"

# Points thresholds of the rider skill tiers (upper bounds, inclusive), in order.
TIER_LIMITS = ((30, "Green"), (130, "Blue"), (500, "Black"))
TOP_TIER = "Double Black"

# Staff queue of worn trails: status -> queue label.
QUEUE_LABELS = {"red": "due", "yellow": "moderate"}


def _valid_points(path: Column) -> Column:
    """Non-empty list whose every point holds at least two numbers."""
    return (F.size(path) > 0) & F.forall(
        path, lambda p: p.isNotNull() & (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())


def import_trails(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trails from scanned GeoJSON features, and the rejected LineStrings.

    Only geometry type ``LineString`` is considered; other types are skipped
    silently.  A LineString is rejected unless its coordinates are a
    non-empty list of points of at least two numbers.  Accepted paths keep
    the first two numbers of each point; missing properties take defaults;
    status is stored lower-case.  A feature exported twice gives one trail
    (the copy at the lowest source position).
    """
    lines = scanned.filter(F.col("geometry_type") == "LineString").withColumn("_path", parse_path(F.col("coordinates")))
    ok = F.coalesce(_valid_points(F.col("_path")), F.lit(False))
    rejects = lines.filter(~ok).select(
        "source_file", "feature_no", "trail_id", "site",
        F.when(F.col("_path").isNull(), F.lit("not_a_point_list"))
        .when(F.size("_path") == 0, F.lit("empty_coordinates"))
        .otherwise(F.lit("short_point")).alias("reason"))
    accepted = lines.filter(ok).select(
        "trail_id", "site", "source_file", "feature_no",
        F.coalesce("name", F.lit(DEFAULT_NAME)).alias("name"),
        F.lower(F.coalesce("status", F.lit(DEFAULT_STATUS))).alias("status"),
        F.coalesce("difficulty", F.lit(DEFAULT_DIFFICULTY)).alias("difficulty"),
        F.transform("_path", lambda p: F.slice(p, 1, 2)).alias("path"))
    first_copy = F.min_by(F.struct("site", "name", "status", "difficulty", "path"), F.struct("source_file", "feature_no"))
    trails = accepted.groupBy("trail_id").agg(first_copy.alias("_t")).select(
        "trail_id", "_t.site", "_t.name", "_t.status", "_t.difficulty",
        F.col("_t.path")[0][0].alias("longitude"), F.col("_t.path")[0][1].alias("latitude"),
        "_t.path", F.lit(None).cast("bigint").alias("people_count"))
    return trails, rejects


def status_posts(posts: DataFrame) -> DataFrame:
    """Staff status changes, normalised: trimmed and lower-cased."""
    return posts.filter(F.col("action") == "set_status").select(
        "post_id", "trail_id", F.lower(trim_blank(F.col("status"))).alias("status"))


def apply_trail_status(trails: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trails with the latest staff status applied, and the status posts naming no imported trail."""
    changes = status_posts(posts)
    latest = (changes.filter(F.col("trail_id").isNotNull()).groupBy("trail_id")
              .agg(F.max("post_id").alias("last_post_id"), F.max_by("status", "post_id").alias("_new")))
    updated = trails.join(latest, "trail_id", "left").select(
        "trail_id", "site", "name", "difficulty",
        F.when(F.col("last_post_id").isNotNull(), F.col("_new")).otherwise(F.col("status")).alias("status"),
        "last_post_id")
    unknown = changes.join(trails.select("trail_id"), "trail_id", "left_anti")
    return updated, unknown.select("post_id", "trail_id", "status")


def status_after_work(trails: DataFrame, posts: DataFrame, completions: DataFrame) -> DataFrame:
    """``trail_id, status`` after staff changes and completed maintenance, whichever was posted last.

    ``completions`` has ``post_id, trail_id, freed``; one that freed a booking sets its trail green.
    """
    done = completions.filter("freed > 0").select("post_id", "trail_id", F.lit("green").alias("status"))
    latest = status_posts(posts).unionByName(done).groupBy("trail_id").agg(F.max_by(F.struct("status"), "post_id").alias("_last"))
    return trails.select("trail_id", "status").join(latest, "trail_id", "left").select(
        "trail_id", F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status")).alias("status"))


def list_trails(trails: DataFrame) -> DataFrame:
    return trails.select("trail_id", "name", "status", "difficulty")


def maintenance_queue(trails: DataFrame) -> DataFrame:
    """Red (due) and yellow (moderate) trails."""
    label = None
    for status, queue in QUEUE_LABELS.items():
        label = (F.when(F.col("status") == status, F.lit(queue)) if label is None
                 else label.when(F.col("status") == status, F.lit(queue)))
    return (trails.filter(F.col("status").isin(*QUEUE_LABELS))
            .select("trail_id", "site", "name", "status", label.alias("queue")))


def not_red() -> Column:
    return ~F.col("status").eqNullSafe("red")


def eligible_trails(trails: DataFrame, site: str | None, difficulty: str) -> DataFrame:
    """Trails of one park with exactly this difficulty and any status but red (``site`` None: already one park)."""
    keep = (F.col("difficulty") == difficulty) & not_red()
    if site is not None:
        keep = keep & (F.col("site") == site)
    return trails.filter(keep).select("trail_id", "name", "status", "difficulty")


def with_people_counts(trails: DataFrame, riders: DataFrame) -> DataFrame:
    """Trails with ``people_count`` set from measured riders (NULL when unmeasured)."""
    counts = riders.select("trail_id", F.col("riders").alias("people_count"))
    return trails.join(counts, "trail_id", "left").select(
        "trail_id", "site", "name", "difficulty", "status", "people_count")


def least_busy_trail(trails: DataFrame) -> DataFrame:
    """Per (site, difficulty), the non-red trail with the fewest people; unmeasured last; lowest id on ties."""
    rank = F.struct(F.col("people_count").isNull(), F.col("people_count"), F.col("trail_id"))
    return (trails.filter(not_red()).groupBy("site", "difficulty")
            .agg(F.min_by(F.struct("trail_id", "people_count"), rank).alias("_b"))
            .select("site", "difficulty", "_b.trail_id", "_b.people_count"))


def skill_tier(users: DataFrame) -> DataFrame:
    """Tier of every user from ``current_points`` (NULL counts as 0)."""
    points = F.coalesce(F.col("current_points"), F.lit(0.0))
    tier = None
    for limit, name in TIER_LIMITS:
        tier = F.when(points <= limit, F.lit(name)) if tier is None else tier.when(points <= limit, F.lit(name))
    return users.select(F.col("id").alias("user_id"), points.alias("points"), tier.otherwise(F.lit(TOP_TIER)).alias("tier"))


def recommend_trails(users: DataFrame, best: DataFrame, site: str) -> DataFrame:
    """Every customer gets the least busy eligible trail of its tier in ``site`` (NULL if none).

    ``best`` has one row per (site, difficulty).
    """
    customers = skill_tier(users.filter(F.col("role") == "customer"))
    choice = best.filter(F.col("site") == site).select(F.col("difficulty").alias("tier"), "trail_id", "people_count")
    return customers.join(choice, "tier", "left").select("user_id", "tier", "trail_id", "people_count")
