"""User account operators: listings, audits, ordered account changes, leaderboard and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.functions.text import email_is_malformed

USER_COLUMNS = ["id", "email", "role", "current_points", "total_points", "current_jobs"]
LEADERBOARD_SIZE = 50
DEFAULT_REWARD = 10.0


def list_users(users: DataFrame) -> DataFrame:
    return users.select("id", "email", "role")


def audit_accounts(users: DataFrame) -> DataFrame:
    """Accounts with a missing, malformed or shared email, or negative points; reasons in that order.

    Shared emails are found with a grouped count joined back, which combines
    map-side, rather than a window that would put one popular address in a
    single task.
    """
    shared = (users.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select("email", F.lit(True).alias("_shared")))
    missing = F.col("email").isNull() | (F.col("email") == "")
    reasons = F.array_compact(F.array(
        F.when(missing, F.lit("missing_email")),
        F.when(~missing & email_is_malformed(F.col("email")), F.lit("malformed_email")),
        F.when(F.col("_shared"), F.lit("repeated_email")),
        F.when((F.col("current_points") < 0) | (F.col("total_points") < 0), F.lit("negative_points"))))
    return (users.join(shared, "email", "left").select("id", "email", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def volunteer_jobs(users: DataFrame) -> DataFrame:
    """One row per volunteer and assigned job; a volunteer without jobs gives one row with NULL job."""
    return (users.filter(F.col("role") == "volunteer")
            .select(F.col("id").alias("user_id"), "email", F.explode_outer("current_jobs").alias("job")))


def leaderboard(users: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top customers by total points (NULL last, then lowest id), ranked from 1."""
    order = [F.col("total_points").desc_nulls_last(), F.col("id").asc()]
    top = users.filter(F.col("role") == "customer").orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "email",
                      "total_points")


def lookup_volunteers(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each request's ``email`` to the lowest id of a volunteer with exactly that email."""
    volunteers = (users.filter((F.col("role") == "volunteer") & F.col("email").isNotNull())
                  .groupBy("email").agg(F.min("id").alias("user_id")))
    return requests.join(volunteers, "email", "left")


def apply_user_changes(users: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply sign-ups, additions, edits and deletions in post order; returns (users, outcome per post).

    An id exists from the start (or from its insert) until the first delete
    after that.  A post applies when its id exists at that point; edits set
    email and role to the posted values, the last applied edit wins.  All of
    this is grouped aggregation and joins per id, no per-id sequential loop.
    """
    changes = posts.filter(F.col("action").isin("signup", "add_user", "edit_user", "delete_user"))
    inserts = changes.filter(F.col("action").isin("signup", "add_user")).select(
        F.col("post_id").alias("id"), "post_id", "email",
        F.when(F.col("action") == "signup", F.lit("customer")).otherwise(F.col("role")).alias("role"))
    edits = changes.filter(F.col("action").isin("edit_user", "delete_user")).select(
        "post_id", "action", F.col("user_id").alias("id"), "email", "role")

    # When each id starts to exist: -1 for stored users, else the insert post.
    starts = users.select("id", F.lit(-1).cast("bigint").alias("_start")).unionByName(
        inserts.select("id", F.col("post_id").alias("_start"))).groupBy("id").agg(F.min("_start").alias("_start"))
    timed = edits.join(starts, "id", "left")
    ends = (timed.filter((F.col("action") == "delete_user") & (F.col("post_id") > F.col("_start")))
            .groupBy("id").agg(F.min("post_id").alias("_end")))
    checked = timed.join(ends, "id", "left").withColumn(
        "_applied", F.coalesce((F.col("post_id") > F.col("_start"))
                               & (F.col("_end").isNull() | (F.col("post_id") <= F.col("_end"))), F.lit(False)))
    last_edit = (checked.filter(F.col("_applied") & (F.col("action") == "edit_user")).groupBy("id")
                 .agg(F.max_by(F.struct("email", "role"), "post_id").alias("_edit")))

    base = users.select(*USER_COLUMNS).unionByName(inserts.select(
        "id", "email", "role", F.lit(0.0).alias("current_points"), F.lit(0.0).alias("total_points"),
        F.lit(None).cast("array<string>").alias("current_jobs")))
    result = (base.join(ends, "id", "left_anti").join(last_edit, "id", "left")
              .select("id",
                      F.when(F.col("_edit").isNotNull(), F.col("_edit.email")).otherwise(F.col("email")).alias("email"),
                      F.when(F.col("_edit").isNotNull(), F.col("_edit.role")).otherwise(F.col("role")).alias("role"),
                      "current_points", "total_points", "current_jobs"))
    outcomes = (inserts.select("post_id", "id", F.lit("applied").alias("outcome"))
                .unionByName(checked.select("post_id", "id", F.when(F.col("_applied"), F.lit("applied"))
                                           .otherwise(F.lit("unknown_user")).alias("outcome"))))
    return result, outcomes


def award_points(users: DataFrame, paid: DataFrame) -> DataFrame:
    """Add each user's paid rewards to both point columns.

    ``paid`` is the ledger of paid challenges (``challenge_id, user_id,
    amount``); a challenge listed twice is counted once.  Users with nothing
    paid keep their points; otherwise NULL points count as 0.
    """
    once = paid.groupBy("challenge_id").agg(F.min_by(F.struct("user_id", "amount"), "user_id").alias("_p"))
    per_user = once.groupBy(F.col("_p.user_id").alias("id")).agg(F.sum("_p.amount").alias("awarded"))
    got = F.col("awarded").isNotNull()
    return users.join(per_user.hint("merge"), "id", "left").select(
        "id", F.coalesce("awarded", F.lit(0.0)).alias("awarded"),
        F.when(got, F.coalesce("current_points", F.lit(0.0)) + F.col("awarded"))
        .otherwise(F.col("current_points")).alias("current_points"),
        F.when(got, F.coalesce("total_points", F.lit(0.0)) + F.col("awarded"))
        .otherwise(F.col("total_points")).alias("total_points"))
