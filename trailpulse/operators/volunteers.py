"""Volunteer availability, matching of maintenance requests to slots, booking and completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.functions.timeparse import clock_minutes, trim_blank


def _parsed_times(posts: DataFrame) -> DataFrame:
    return posts.withColumns({
        "_day": trim_blank(F.col("day")),
        "_start": clock_minutes(F.col("start_time")),
        "_end": clock_minutes(F.col("end_time")),
    })


def _request_is_valid() -> Column:
    return (F.col("_day") != "") & F.col("_start").isNotNull() & F.col("_end").isNotNull()


def ingest_availability(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Availability posts to unbooked slots; rejected posts with ``missing_field`` or ``bad_time``.

    The day is trimmed of spaces and tabs and must be non-empty; times are
    ``H:MM`` with hour 0-23 and minute 0-59.  A start after the end is kept.
    """
    offers = _parsed_times(posts.filter(F.col("action") == "add_availability"))
    missing = (F.col("day").isNull() | (F.col("_day") == "") | F.col("start_time").isNull()
               | F.col("end_time").isNull())
    reason = F.when(missing, F.lit("missing_field")).when(~_request_is_valid(), F.lit("bad_time"))
    checked = offers.withColumn("reason", reason)
    slots = checked.filter(F.col("reason").isNull()).select(
        F.col("post_id").alias("availability_id"), F.col("actor_id").alias("volunteer_id"),
        F.col("_day").alias("day"), F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
        F.lit(False).alias("booked"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "post_id", "actor_id", "day", "start_time", "end_time", "reason")
    return slots, rejected


def booking_requests(posts: DataFrame) -> DataFrame:
    """Book posts with parsed day and minutes (NULL minutes when invalid) and a validity flag."""
    books = _parsed_times(posts.filter(F.col("action") == "book"))
    return books.select("post_id", "email", "trail_id", F.col("_day").alias("day"),
                        F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
                        F.coalesce(_request_is_valid(), F.lit(False)).alias("valid"))


def _hour_bucket(minutes: Column) -> Column:
    return F.floor(minutes / 60).cast("int")


def containing_slots(requests: DataFrame, slots: DataFrame, keys: tuple[str, ...] = ("day",)) -> DataFrame:
    """Pairs (request, slot) equal on ``keys`` where slot start <= request start and slot end >= request end.

    Matching only on the day would pair every request with every slot of
    that day.  For an ordinary request (start <= end) a containing slot
    covers the request's start hour, so slots are listed under every hour
    they cover and matched on that hour.  A reversed request (end before
    start) is contained by slots starting at or before its start hour with a
    late enough end, so for those slots are listed under every hour from
    their start to the end of the day.  Both paths then check the exact
    bounds; slot copies stay at most 24 per slot.
    """
    keys = list(keys)
    slot_cols = [F.col("availability_id"), F.col("start_time").alias("slot_start"), F.col("end_time").alias("slot_end"),
                 *[F.col(k) for k in dict.fromkeys([*keys, "volunteer_id"])]]
    valid = requests.filter("valid").withColumn("_hour", _hour_bucket(F.col("start_time")))
    forward = valid.filter(F.col("start_time") <= F.col("end_time"))
    reverse = valid.filter(F.col("start_time") > F.col("end_time"))
    covered = slots.filter(F.col("start_time") <= F.col("end_time")).withColumn(
        "_hour", F.explode(F.sequence(_hour_bucket(F.col("start_time")), _hour_bucket(F.col("end_time")))))
    onwards = slots.withColumn("_hour", F.explode(F.sequence(_hour_bucket(F.col("start_time")), F.lit(23))))
    inside = (F.col("slot_start") <= F.col("start_time")) & (F.col("slot_end") >= F.col("end_time"))
    pairs = []
    for reqs, listed in ((forward, covered), (reverse, onwards)):
        side = listed.select(*slot_cols, "_hour")
        pairs.append(reqs.join(side, [*keys, "_hour"]).filter(inside).drop("_hour"))
    return pairs[0].unionByName(pairs[1])


def available_volunteers(requests: DataFrame, slots: DataFrame, users: DataFrame) -> DataFrame:
    """Unbooked slots of existing volunteers that contain each request."""
    volunteers = users.filter(F.col("role") == "volunteer").select(F.col("id").alias("volunteer_id"),
                                                                   F.col("email").alias("_email"))
    pairs = containing_slots(requests.drop("email"), slots.filter(~F.col("booked")))
    return pairs.join(volunteers, "volunteer_id").select(
        "post_id", "availability_id", "volunteer_id", F.col("_email").alias("email"),
        F.col("slot_start").alias("available_start"), F.col("slot_end").alias("available_end"))


def slot_clusters(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """``volunteer_id, day, low, cluster``: slots of a volunteer's day that overlap, directly or through others, form a cluster.

    A slot is found by its earlier end ``low``, and a cluster is named by its earliest minute.  All slots that contain a request lie
    in one cluster.  For a reversed request this holds because it joins the slots it spans.  Times are minutes, so a day has
    at most 1440 rows, however many slots it holds.
    """
    spans = slots.select("volunteer_id", "day", "start_time", "end_time").unionByName(
        requests.filter("valid and start_time > end_time").select("volunteer_id", "day", "start_time", "end_time"))
    minutes = spans.groupBy("volunteer_id", "day", F.least("start_time", "end_time").alias("low")).agg(
        F.max(F.greatest("start_time", "end_time")).alias("_high"))
    day = Window.partitionBy("volunteer_id", "day").orderBy("low")
    reached = F.max("_high").over(day.rowsBetween(Window.unboundedPreceding, -1))
    begins = minutes.withColumn("_begin", F.when(reached.isNull() | (F.col("low") > reached), F.col("low")))
    return begins.select("volunteer_id", "day", "low", F.max("_begin").over(day).alias("cluster"))


def book_volunteers(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Book requests in post order; each takes the lowest-id free slot of its volunteer containing it.

    ``requests`` carries ``volunteer_id`` (NULL when the email is unknown).
    A booked slot is taken whole, so it is unavailable to later requests.
    Requests compete only for slots of one cluster (see ``slot_clusters``), so
    each cluster is folded on its own with a JVM-side ``aggregate`` over its
    requests and their candidate slots; a busy volunteer's day spreads over
    many tasks.  Requests that no slot contains take no part.
    """
    valid = requests.filter(F.col("valid") & F.col("volunteer_id").isNotNull())
    free_slots = slots.filter(~F.col("booked"))
    pairs = containing_slots(valid, free_slots, keys=("day", "volunteer_id"))
    per_request = pairs.groupBy("volunteer_id", "day", "post_id").agg(
        F.array_sort(F.collect_list("availability_id")).alias("options"), F.min(F.least("slot_start", "slot_end")).alias("low"))
    clustered = per_request.join(slot_clusters(valid, free_slots), ["volunteer_id", "day", "low"]).select(
        "volunteer_id", "day", "cluster", F.struct("post_id", "options").alias("_r"))
    groups = clustered.groupBy("volunteer_id", "day", "cluster").agg(F.array_sort(F.collect_list("_r")).alias("_rs"))
    # Fold over requests in post order, carrying the slots taken so far.  A
    # refusal records -1, never NULL, so array_contains stays two-valued.
    init = F.struct(F.array().cast("array<bigint>").alias("taken"),
                    F.array().cast("array<struct<post_id:bigint,slot:bigint>>").alias("out"))

    def step(acc, r):
        free = F.filter(r["options"], lambda s: ~F.array_contains(acc["taken"], s))
        chosen = F.coalesce(F.array_min(free), F.lit(-1).cast("bigint"))
        return F.struct(F.array_append(acc["taken"], chosen).alias("taken"),
                        F.array_append(acc["out"], F.struct(r["post_id"].alias("post_id"), chosen.alias("slot")))
                        .alias("out"))

    folded = groups.select(F.explode(F.aggregate("_rs", init, step)["out"]).alias("_o"))
    chosen = folded.select(F.col("_o.post_id").alias("post_id"),
                           F.when(F.col("_o.slot") >= 0, F.col("_o.slot")).alias("availability_id"))
    outcome = (F.when(F.col("volunteer_id").isNull(), F.lit("unknown_volunteer"))
               .when(~F.col("valid"), F.lit("bad_request"))
               .when(F.col("availability_id").isNotNull(), F.lit("booked")).otherwise(F.lit("no_slot")))
    return requests.join(chosen, "post_id", "left").select(
        "post_id", "volunteer_id", "availability_id", "trail_id", "day", "start_time", "end_time",
        outcome.alias("outcome"))


def complete_maintenance(posts: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Completions in post order; returns (outcome per completion, bookings freed with the freeing post).

    A completion frees every not yet freed booking with the same trail, day
    and requested minutes, so only the first completion of each such key
    frees anything.
    """
    done = _parsed_times(posts.filter(F.col("action") == "complete")).select(
        "post_id", "trail_id", F.col("_day").alias("day"), F.col("_start").alias("start_time"),
        F.col("_end").alias("end_time"), F.coalesce(_request_is_valid(), F.lit(False)).alias("valid"))
    key = ["trail_id", "day", "start_time", "end_time"]
    firsts = (done.filter(F.col("valid") & F.col("trail_id").isNotNull()).groupBy(*key)
              .agg(F.min("post_id").alias("freed_by")))
    booked = bookings.filter(F.col("outcome") == "booked")
    freed = booked.join(firsts, key).select("freed_by", *booked.columns)
    counts = freed.groupBy(F.col("freed_by").alias("post_id")).agg(F.count(F.lit(1)).alias("freed"))
    result = done.join(counts, "post_id", "left").select(
        "post_id", "trail_id", F.coalesce("freed", F.lit(0)).cast("bigint").alias("freed"),
        F.when(F.col("freed") > 0, F.lit("completed")).otherwise(F.lit("nothing_booked")).alias("outcome"))
    return result, freed


def slots_after(slots: DataFrame, open_bookings: DataFrame) -> DataFrame:
    """Slots that are booked exactly if an open booking holds them."""
    held = open_bookings.select("availability_id", F.lit(True).alias("_held"))
    return slots.join(held, "availability_id", "left").select(
        "availability_id", "volunteer_id", "day", "start_time", "end_time",
        F.coalesce("_held", F.lit(False)).alias("booked"))


def users_after(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Users whose ``current_jobs`` hold the trails of their open bookings and not those of freed ones.

    ``jobs`` has ``volunteer_id``, the trail's ``name`` and ``open``.  A trail with both an open and a freed
    booking stays; jobs that come from no booking stay as they are.
    """
    own = jobs.groupBy(F.col("volunteer_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.when(F.col("open"), F.col("name")))).alias("_open"),
        F.collect_set(F.when(~F.col("open"), F.col("name"))).alias("_freed"))
    before = F.coalesce("current_jobs", F.array().cast("array<string>"))
    return users.join(own, "id", "left").select(
        "id", "email", "role", "current_points", "total_points",
        F.when(F.col("_open").isNull(), F.col("current_jobs"))
        .otherwise(F.array_union(F.array_except(before, "_freed"), F.col("_open"))).alias("current_jobs"))


def offered_slots(users: DataFrame, slots: DataFrame, open_bookings: DataFrame) -> DataFrame:
    """One slot of every volunteer without an open booking: the earliest posted one that starts before it ends.

    ``slots`` has the ``site`` of its post.  Returns ``site, availability_id, volunteer_id, email, day, start_time, end_time``.
    """
    first = slots.filter("start_time < end_time").groupBy("volunteer_id").agg(F.min_by(
        F.struct("site", "availability_id", "day", "start_time", "end_time"), "availability_id").alias("_s"))
    free = users.filter(F.col("role") == "volunteer").select(F.col("id").alias("volunteer_id"), "email").join(
        open_bookings.select("volunteer_id"), "volunteer_id", "left_anti")
    return free.join(first, "volunteer_id").select("_s.site", "_s.availability_id", "volunteer_id", "email", "_s.day", "_s.start_time", "_s.end_time")


def maintenance_roster(due: DataFrame, offers: DataFrame, shares: int = 32) -> DataFrame:
    """Give the n-th most worn due trail of each park the n-th slot offered there.

    ``due`` has ``trail_id, site, name, riders_since_maintenance``; unmeasured trails come last, ties go to the lower id.  A park
    needs no more slots than it has due trails.  So each share of its offers is cut to that many before the shares are ranked
    together, and a park with very many volunteers doesn't fill one task.
    """
    ranked = due.withColumn("priority", F.row_number().over(
        Window.partitionBy("site").orderBy(F.desc_nulls_last("riders_since_maintenance"), "trail_id")))
    wanted = due.groupBy("site").agg(F.count(F.lit(1)).alias("_wanted"))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("availability_id"))
    needed = offers.join(wanted, "site").withColumn("_share", F.pmod("volunteer_id", F.lit(shares)))
    needed = needed.withColumn("priority", rank("site", "_share")).filter("priority <= _wanted")
    taken = needed.withColumn("priority", rank("site")).filter("priority <= _wanted").drop("_wanted", "_share")
    return ranked.join(taken, ["site", "priority"], "left").select(
        "trail_id", "site", "name", "riders_since_maintenance", "priority", "availability_id", "volunteer_id", "email", "day", "start_time", "end_time")
