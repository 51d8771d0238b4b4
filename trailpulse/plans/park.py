"""Park operations jobs: trail import and status, accounts, volunteers, staff clock and maintenance records."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailpulse.operators import accounts, clock, condition, maintenance, references, trails, usage, volunteers
from trailpulse.plans import sensors
from trailpulse.plans.sql_fragments import parse_datetime_sql, trail_map_sql
from trailpulse.session import checkpointed, table_root
from trailpulse.sources import geojson
from trailpulse.sources.snapshots import new_run_id, write_snapshot
from trailpulse.sources.tables import read_table

DEFAULT_DIFFICULTY = "Blue"


def _ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def _write_all(root: str, run: str, tables: dict[str, DataFrame]) -> None:
    """Write independent snapshots of one run together; each is its own Spark job sharing the cluster."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: write_snapshot(item[1], root, item[0], run), tables.items()))


# ------------------------------------------------------------------ trails

def scan_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the stored GeoJSON trail features."""
    return geojson.scan_geojson(read_table(spark, base_dir, "trail_features"))


SCAN_GEOJSON_SQL = """
SELECT source_file, feature_no, trail_id, site,
       json_extract_string(feature, '$.geometry.type') AS geometry_type,
       CAST(json_extract(feature, '$.geometry.coordinates') AS VARCHAR) AS coordinates,
       json_extract_string(feature, '$.properties.name') AS name,
       json_extract_string(feature, '$.properties.status') AS status,
       json_extract_string(feature, '$.properties.difficulty') AS difficulty
FROM trail_features"""


def imported_trails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trails as the import defines them (not stored)."""
    return trails.import_trails(scan_geojson(spark, base_dir))[0]


IMPORTED_TRAILS_SQL = """
WITH f AS (
  SELECT trail_id, site, source_file, feature_no,
         json_extract_string(feature, '$.geometry.type') AS gtype,
         TRY_CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][]) AS p,
         json_extract_string(feature, '$.properties.name') AS name,
         json_extract_string(feature, '$.properties.status') AS status,
         json_extract_string(feature, '$.properties.difficulty') AS difficulty
  FROM trail_features),
ok AS (
  SELECT * FROM f
  WHERE gtype = 'LineString' AND len(p) > 0
    AND list_bool_and(list_transform(p, lambda x: x IS NOT NULL AND len(x) >= 2 AND x[1] IS NOT NULL AND x[2] IS NOT NULL))
  QUALIFY row_number() OVER (PARTITION BY trail_id ORDER BY source_file, feature_no) = 1)
SELECT trail_id, site, coalesce(name, 'Unnamed Trail') AS name, lower(coalesce(status, 'green')) AS status,
       coalesce(difficulty, 'Black') AS difficulty, p[1][1] AS longitude, p[1][2] AS latitude,
       list_transform(p, lambda x: x[1:2]) AS path, CAST(NULL AS BIGINT) AS people_count
FROM ok"""


def import_trails(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole import: parse features, store accepted trails and rejected lines; returns the stored trails.

    Each run stores a fresh committed snapshot, so a rerun replaces the trail
    table by trail_id instead of adding to it.
    """
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    accepted, rejected = trails.import_trails(scan_geojson(spark, base_dir))
    path = write_snapshot(accepted, root, "trails", run)
    write_snapshot(rejected, root, "trail_rejects", run)
    return spark.read.parquet(path)


def dated_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff status changes with the time of their post."""
    posts = read_table(spark, base_dir, "form_posts")
    return trails.status_posts(posts).join(posts.select("post_id", "posted_at"), "post_id")


def trails_with_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return trails.apply_trail_status(imported_trails(spark, base_dir), read_table(spark, base_dir, "form_posts"))[0]


def apply_trail_status(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply staff status posts to the imported trails; stores the snapshot and the unknown-trail posts."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    updated, unknown = trails.apply_trail_status(imported_trails(spark, base_dir),
                                                 read_table(spark, base_dir, "form_posts"))
    path = write_snapshot(updated, root, "trail_status", run)
    write_snapshot(unknown, root, "trail_status_rejects", run)
    return spark.read.parquet(path)


TRAILS_WITH_STATUS_SQL = f"""
WITH t AS ({IMPORTED_TRAILS_SQL}),
p AS (SELECT trail_id, max(post_id) AS last_post_id, arg_max(lower(trim(status, ' ' || chr(9))), post_id) AS new_status
      FROM form_posts WHERE action = 'set_status' AND trail_id IS NOT NULL GROUP BY trail_id)
SELECT t.trail_id, t.site, t.name, t.difficulty,
       CASE WHEN p.last_post_id IS NOT NULL THEN p.new_status ELSE t.status END AS status, p.last_post_id
FROM t LEFT JOIN p ON p.trail_id = t.trail_id"""
APPLY_TRAIL_STATUS_SQL = TRAILS_WITH_STATUS_SQL


def list_trails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff listing of all trails."""
    return trails.list_trails(trails_with_status(spark, base_dir))


LIST_TRAILS_SQL = f"SELECT trail_id, name, status, difficulty FROM ({TRAILS_WITH_STATUS_SQL})"


def maintenance_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Red and yellow trails for the staff queue."""
    return trails.maintenance_queue(trails_with_status(spark, base_dir))


MAINTENANCE_QUEUE_SQL = f"""
SELECT trail_id, site, name, status, CASE status WHEN 'red' THEN 'due' ELSE 'moderate' END AS queue
FROM ({TRAILS_WITH_STATUS_SQL}) WHERE status IN ('red', 'yellow')"""


def _first_site(df: DataFrame) -> DataFrame:
    """One-row table holding the first park name in sort order (the default park)."""
    return df.agg(F.min("site").alias("site"))


def eligible_trails(spark: SparkSession, base_dir: str, site: str | None = None,
                    difficulty: str = DEFAULT_DIFFICULTY) -> DataFrame:
    """Non-red trails of one park and difficulty (the first park by name unless given)."""
    current = trails_with_status(spark, base_dir)
    if site is None:
        current = current.join(_first_site(current), "site", "left_semi")
        return trails.eligible_trails(current, None, difficulty)
    return trails.eligible_trails(current, site, difficulty)


ELIGIBLE_TRAILS_SQL = f"""
WITH t AS ({TRAILS_WITH_STATUS_SQL})
SELECT trail_id, name, status, difficulty FROM t
WHERE site = (SELECT min(site) FROM t) AND difficulty = '{DEFAULT_DIFFICULTY}' AND status IS DISTINCT FROM 'red'"""


def refresh_trail_counts(spark: SparkSession, base_dir: str, at: dt.datetime = sensors.DEFAULT_AS_OF,
                         out_root: str | None = None, store: bool = True) -> DataFrame:
    """Current trails with people_count from measured riders at hour ``at``; stored as a snapshot."""
    riders = sensors.trail_riders(spark, base_dir, at)
    refreshed = trails.with_people_counts(trails_with_status(spark, base_dir), riders)
    if not store:
        return refreshed
    path = write_snapshot(refreshed, table_root(spark, base_dir, out_root), "trail_counts", new_run_id())
    return spark.read.parquet(path)


REFRESH_TRAIL_COUNTS_SQL = f"""
SELECT t.trail_id, t.site, t.name, t.difficulty, t.status, r.riders AS people_count
FROM ({TRAILS_WITH_STATUS_SQL}) t LEFT JOIN ({sensors.TRAIL_RIDERS_SQL}) r ON r.trail_id = t.trail_id"""


def least_busy_trail(spark: SparkSession, base_dir: str, at: dt.datetime = sensors.DEFAULT_AS_OF) -> DataFrame:
    """Per park and difficulty, the non-red trail with the fewest measured riders at ``at``."""
    return trails.least_busy_trail(refresh_trail_counts(spark, base_dir, at, store=False))


LEAST_BUSY_TRAIL_SQL = f"""
SELECT site, difficulty, trail_id, people_count FROM ({REFRESH_TRAIL_COUNTS_SQL})
WHERE status IS DISTINCT FROM 'red'
QUALIFY row_number() OVER (PARTITION BY site, difficulty ORDER BY people_count IS NULL, people_count, trail_id) = 1"""


def skill_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill tier of every user from current points."""
    return trails.skill_tier(read_table(spark, base_dir, "park_users"))


SKILL_TIER_SQL = """
SELECT id AS user_id, coalesce(current_points, 0.0) AS points,
       CASE WHEN coalesce(current_points, 0.0) <= 30 THEN 'Green' WHEN coalesce(current_points, 0.0) <= 130 THEN 'Blue'
            WHEN coalesce(current_points, 0.0) <= 500 THEN 'Black' ELSE 'Double Black' END AS tier
FROM park_users"""


def recommend_trails(spark: SparkSession, base_dir: str, site: str | None = None,
                     at: dt.datetime = sensors.DEFAULT_AS_OF) -> DataFrame:
    """Every customer's least busy eligible trail of its tier in one park (the first park by name unless given)."""
    best = least_busy_trail(spark, base_dir, at)
    users = read_table(spark, base_dir, "park_users")
    if site is None:
        park = _first_site(imported_trails(spark, base_dir))
        best = best.join(park, "site", "left_semi")
        customers = trails.skill_tier(users.filter(F.col("role") == "customer"))
        choice = best.select(F.col("difficulty").alias("tier"), "trail_id", "people_count")
        return customers.join(choice, "tier", "left").select("user_id", "tier", "trail_id", "people_count")
    return trails.recommend_trails(users, best, site)


RECOMMEND_TRAILS_SQL = f"""
WITH b AS ({LEAST_BUSY_TRAIL_SQL}), s AS ({SKILL_TIER_SQL})
SELECT s.user_id, s.tier, b.trail_id, b.people_count
FROM park_users u JOIN s ON s.user_id = u.id
LEFT JOIN b ON b.difficulty = s.tier AND b.site = (SELECT min(site) FROM ({IMPORTED_TRAILS_SQL}))
WHERE u.role = 'customer'"""


def export_trails_geojson(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """GeoJSON Feature per current trail; writes one FeatureCollection file per park, ordered by trail_id."""
    current = trails_with_status(spark, base_dir)
    paths = imported_trails(spark, base_dir).select("trail_id", "path")
    features = current.join(paths, "trail_id").select(
        "trail_id", "site",
        geojson.feature_json(F.col("path"), {"name": F.col("name"), "difficulty": F.col("difficulty"),
                                             "color": F.col("status")}).alias("feature"))
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    path = write_snapshot(features, root, "trail_features_export", run)
    stored = spark.read.parquet(path)
    lines = geojson.feature_collections(stored, "site", "trail_id", "feature")
    write_snapshot(lines, root, "trail_geojson", run, partition_by=["site"], fmt="text", arranged=True)
    return stored


# ---------------------------------------------------------------- accounts

def list_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff listing of user accounts."""
    return accounts.list_users(read_table(spark, base_dir, "park_users"))


LIST_USERS_SQL = "SELECT id, email, role FROM park_users"


def audit_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with email or points problems, with reasons."""
    return accounts.audit_accounts(read_table(spark, base_dir, "park_users"))


AUDIT_ACCOUNTS_SQL = r"""
WITH u AS (SELECT *, count(*) FILTER (WHERE email IS NOT NULL) OVER (PARTITION BY email) AS n FROM park_users),
r AS (
  SELECT id, email, list_filter([
      CASE WHEN email IS NULL OR email = '' THEN 'missing_email' END,
      CASE WHEN email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN 'malformed_email' END,
      CASE WHEN email IS NOT NULL AND n > 1 THEN 'repeated_email' END,
      CASE WHEN current_points < 0 OR total_points < 0 THEN 'negative_points' END], lambda x: x IS NOT NULL) AS reasons
  FROM u)
SELECT id, email, reasons FROM r WHERE len(reasons) > 0"""


def lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volunteer emails of booking posts resolved to user ids."""
    books = read_table(spark, base_dir, "form_posts").filter(F.col("action") == "book").select("post_id", "email")
    found = accounts.lookup_volunteers(books, read_table(spark, base_dir, "park_users"))
    return found.select("post_id", "email", "user_id", F.col("user_id").isNotNull().alias("matched"))


LOOKUP_USERS_SQL = """
SELECT p.post_id, p.email, v.user_id, v.user_id IS NOT NULL AS matched
FROM form_posts p LEFT JOIN (SELECT email, min(id) AS user_id FROM park_users WHERE role = 'volunteer' GROUP BY email) v
  ON v.email = p.email
WHERE p.action = 'book'"""


def resolve_post_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user id, email and trail id in the form log, looked up, so that dangling ones are found before posts are applied."""
    return references.resolve_references(read_table(spark, base_dir, "form_posts"), read_table(spark, base_dir, "park_users"),
                                         imported_trails(spark, base_dir))


RESOLVE_POST_REFERENCES_SQL = f"""
WITH p AS (
  SELECT post_id, 'actor_id' AS reference, 'user' AS kind, CAST(actor_id AS VARCHAR) AS value FROM form_posts UNION ALL
  SELECT post_id, 'user_id', 'user', CAST(user_id AS VARCHAR) FROM form_posts UNION ALL
  SELECT post_id, 'email', 'email', email FROM form_posts UNION ALL
  SELECT post_id, 'trail_id', 'trail', CAST(trail_id AS VARCHAR) FROM form_posts),
t AS (
  SELECT 'user' AS kind, CAST(id AS VARCHAR) AS value, id, role FROM park_users UNION ALL
  SELECT 'email', email, id, role FROM park_users UNION ALL
  SELECT 'trail', CAST(trail_id AS VARCHAR), trail_id, NULL FROM ({IMPORTED_TRAILS_SQL}))
SELECT p.post_id, p.reference, p.value, count(t.id) AS matches, min(t.id) AS matched_id, first(t.role ORDER BY t.id) AS role
FROM p LEFT JOIN t ON t.kind = p.kind AND t.value = p.value WHERE p.value IS NOT NULL GROUP BY 1, 2, 3"""


def leaderboard(spark: SparkSession, base_dir: str, size: int = accounts.LEADERBOARD_SIZE) -> DataFrame:
    """Top customers by total points."""
    return accounts.leaderboard(read_table(spark, base_dir, "park_users"), size)


LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_points DESC NULLS LAST, id) AS INTEGER) AS rank, id, email, total_points
FROM park_users WHERE role = 'customer' ORDER BY total_points DESC NULLS LAST, id LIMIT 50"""


def volunteer_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each volunteer's assigned jobs."""
    return accounts.volunteer_jobs(read_table(spark, base_dir, "park_users"))


VOLUNTEER_JOBS_SQL = """
SELECT id AS user_id, email, unnest(CASE WHEN current_jobs IS NULL OR len(current_jobs) = 0 THEN [NULL::VARCHAR]
                                         ELSE current_jobs END) AS job
FROM park_users WHERE role = 'volunteer'"""


def apply_user_changes(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply account posts in order; stores the new user snapshot and an outcome per post."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    users, outcomes = accounts.apply_user_changes(read_table(spark, base_dir, "park_users"),
                                                  read_table(spark, base_dir, "form_posts"))
    path = write_snapshot(users, root, "users", run)
    write_snapshot(outcomes, root, "user_change_outcomes", run)
    return spark.read.parquet(path)


# --------------------------------------------------------- clock and maintenance

def resolve_query_times(spark: SparkSession, base_dir: str, base: dt.datetime = clock.DEFAULT_BASE) -> DataFrame:
    """Staff clock settings resolved to hourly query times."""
    return clock.resolve_query_times(read_table(spark, base_dir, "form_posts"), base)


RESOLVE_QUERY_TIMES_SQL = f"""
WITH p AS (
  SELECT post_id, actor_id, time_text,
         {parse_datetime_sql("time_text")} AS full_ts,
         CASE WHEN regexp_full_match(time_text, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN try_strptime(time_text, '%Y-%m-%d') END AS d,
         CASE WHEN regexp_full_match(time_text, '\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
               AND CAST(split_part(time_text, ':', 1) AS INT) < 24 AND CAST(split_part(time_text, ':', 2) AS INT) < 60
               AND CAST(split_part(time_text, ':', 3) AS INT) < 60
              THEN CAST(split_part(time_text, ':', 1) AS INT) END AS h
  FROM form_posts WHERE action = 'set_clock'),
q AS (
  SELECT *, coalesce(CAST(full_ts AS DATE), CAST(d AS DATE)) AS set_date,
         coalesce(hour(full_ts), h) * 3600 AS set_tod,
         (full_ts IS NOT NULL OR d IS NOT NULL OR h IS NOT NULL) AS valid
  FROM p),
f AS (
  SELECT *, last_value(set_date IGNORE NULLS) OVER w AS cur_date, last_value(set_tod IGNORE NULLS) OVER w AS cur_tod
  FROM q WINDOW w AS (PARTITION BY actor_id ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT post_id, actor_id, time_text,
       CAST(coalesce(cur_date, DATE '{clock.DEFAULT_BASE:%Y-%m-%d}') AS TIMESTAMP)
         + to_seconds(coalesce(cur_tod, {clock.DEFAULT_BASE.hour * 3600 + clock.DEFAULT_BASE.minute * 60 + clock.DEFAULT_BASE.second})) AS resolved_at,
       valid
FROM f"""


def record_maintenance(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply maintenance records to the trail-sensor map; stores the new map and unknown-trail records."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    updated, unknown = maintenance.record_maintenance(sensors.trail_sensor_map(spark, base_dir),
                                                      read_table(spark, base_dir, "form_posts"))
    path = write_snapshot(updated, root, "trail_sensor_map", run)
    write_snapshot(unknown, root, "maintenance_rejects", run)
    return spark.read.parquet(path)


RECORD_MAINTENANCE_SQL = f"""
WITH m AS ({trail_map_sql()}),
p AS (SELECT site, trail_name AS name, max(post_id) AS last_post_id, arg_max(t, post_id) AS t
      FROM (SELECT *, {parse_datetime_sql("time_text")} AS t FROM form_posts WHERE action = 'record_maintenance')
      WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT m.trail_id, m.site, m.name,
       CASE WHEN p.last_post_id IS NOT NULL THEN p.t ELSE m.last_maintenance END AS last_maintenance, p.last_post_id
FROM m LEFT JOIN p ON p.site = m.site AND p.name = m.name"""


def trail_wear_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders since the latest maintenance per trail for every hour of the record, for wear charts and thresholds."""
    trail_map = sensors.trail_sensor_map(spark, base_dir)
    times = maintenance.maintenance_times(trail_map, read_table(spark, base_dir, "form_posts"))
    return usage.wear_history(trail_map, sensors.counter_readings(spark, base_dir), times)


TRAIL_WEAR_HISTORY_SQL = f"""
WITH m AS (SELECT * FROM ({trail_map_sql()}) WHERE dev_id IS NOT NULL AND metric IS NOT NULL),
r AS (SELECT m.trail_id, r.datetime AS at,
             CASE m.metric WHEN 'count1' THEN count1 WHEN 'count2' THEN count2 WHEN 'peopleCount' THEN peopleCount END AS c
      FROM m JOIN ({sensors.READINGS_SQL}) r ON r.fam = m.fam AND r.dev_id = m.dev_id),
w AS (SELECT trail_id, last_maintenance AS t FROM m WHERE last_maintenance IS NOT NULL
      UNION SELECT m.trail_id, p.t FROM m
      JOIN (SELECT site, trail_name, {parse_datetime_sql("time_text")} AS t FROM form_posts WHERE action = 'record_maintenance') p
        ON p.site = m.site AND p.trail_name = m.name WHERE p.t IS NOT NULL)
SELECT r.trail_id, r.at, w.t AS maintained_at, b.c AS before_count, r.c AS after_count, r.c - b.c AS riders,
       CASE WHEN r.c - b.c IS NULL THEN 'no_reading' WHEN r.c < b.c THEN 'negative' ELSE 'ok' END AS outcome
FROM r ASOF LEFT JOIN w ON w.trail_id = r.trail_id AND r.at >= w.t
LEFT JOIN r b ON b.trail_id = w.trail_id AND b.at = w.t"""


# --------------------------------------------------------------- volunteers

def slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return volunteers.ingest_availability(read_table(spark, base_dir, "form_posts"))[0]


def ingest_availability(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate availability posts; stores accepted slots and rejected posts; returns the accepted slots."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    accepted, rejected = volunteers.ingest_availability(read_table(spark, base_dir, "form_posts"))
    path = write_snapshot(accepted, root, "slots", run)
    write_snapshot(rejected, root, "slot_rejects", run)
    return spark.read.parquet(path)


_CLOCK_SQL = r"""CASE WHEN regexp_full_match({c}, '\d{{1,2}}:\d{{1,2}}') AND CAST(split_part({c}, ':', 1) AS INT) < 24
  AND CAST(split_part({c}, ':', 2) AS INT) < 60
  THEN CAST(CAST(split_part({c}, ':', 1) AS INT) * 60 + CAST(split_part({c}, ':', 2) AS INT) AS INTEGER) END"""
_DAY_SQL = "regexp_replace(day, '^[ \\t]+|[ \\t]+$', '', 'g')"

INGEST_AVAILABILITY_SQL = f"""
SELECT post_id AS availability_id, actor_id AS volunteer_id, dd AS day, s AS start_time, e AS end_time, false AS booked
FROM (SELECT *, {_DAY_SQL} AS dd, {_CLOCK_SQL.format(c="start_time")} AS s, {_CLOCK_SQL.format(c="end_time")} AS e
      FROM form_posts WHERE action = 'add_availability')
WHERE dd <> '' AND s IS NOT NULL AND e IS NOT NULL"""


def available_volunteers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each booking request, the volunteer slots that day containing it."""
    posts = read_table(spark, base_dir, "form_posts")
    return volunteers.available_volunteers(volunteers.booking_requests(posts),
                                           volunteers.ingest_availability(posts)[0],
                                           read_table(spark, base_dir, "park_users"))


AVAILABLE_VOLUNTEERS_SQL = f"""
WITH s AS ({INGEST_AVAILABILITY_SQL}),
r AS (SELECT post_id, {_DAY_SQL} AS dd, {_CLOCK_SQL.format(c="start_time")} AS rs, {_CLOCK_SQL.format(c="end_time")} AS re
      FROM form_posts WHERE action = 'book')
SELECT r.post_id, s.availability_id, s.volunteer_id, u.email, s.start_time AS available_start, s.end_time AS available_end
FROM r JOIN s ON s.day = r.dd AND s.start_time <= r.rs AND s.end_time >= r.re
JOIN park_users u ON u.id = s.volunteer_id AND u.role = 'volunteer'
WHERE r.dd <> '' AND r.rs IS NOT NULL AND r.re IS NOT NULL AND NOT s.booked"""


def _booking_inputs(spark: SparkSession, base_dir: str):
    posts = read_table(spark, base_dir, "form_posts")
    users = read_table(spark, base_dir, "park_users")
    requests = accounts.lookup_volunteers(volunteers.booking_requests(posts), users).withColumnRenamed(
        "user_id", "volunteer_id")
    return posts, users, requests, volunteers.ingest_availability(posts)[0]


def bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, requests, open_slots = _booking_inputs(spark, base_dir)
    return volunteers.book_volunteers(requests, open_slots)


def book_volunteers(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Book volunteers in post order; stores bookings, booked slots, slot-to-trail links and volunteers' jobs."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    posts, users, requests, open_slots = _booking_inputs(spark, base_dir)
    booked = _stored_bookings(root, run, requests, open_slots)
    done = booked.filter(F.col("outcome") == "booked")
    jobs = done.join(imported_trails(spark, base_dir).select("trail_id", "name"), "trail_id").withColumn("open", F.lit(True))
    _write_all(root, run, {"slots_booked": volunteers.slots_after(open_slots, done),
                           "availability_trail": done.select("availability_id", "trail_id"),
                           "users_with_jobs": volunteers.users_after(users, jobs)})
    return booked


def _stored_bookings(root: str, run: str, requests: DataFrame, open_slots: DataFrame) -> DataFrame:
    """Bookings stored once and read back, as several tables are made from them."""
    result = volunteers.book_volunteers(requests, open_slots)
    return result.sparkSession.read.parquet(write_snapshot(result, root, "bookings", run))


def job_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful bookings with day, requested times and trail name."""
    names = imported_trails(spark, base_dir).select("trail_id", F.col("name").alias("trail_name"))
    done = bookings(spark, base_dir).filter(F.col("outcome") == "booked")
    return done.join(names, "trail_id", "left").select(
        "post_id", "volunteer_id", "availability_id", "trail_id", "trail_name", "day", "start_time", "end_time")


def complete_maintenance(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Close completed maintenance: free bookings, remove jobs, set trails green; stores the new tables."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    posts, users, requests, open_slots = _booking_inputs(spark, base_dir)
    booked = _stored_bookings(root, run, requests, open_slots)
    result, freed = volunteers.complete_maintenance(posts, booked)
    result_path = write_snapshot(result, root, "completions", run)
    freed = spark.read.parquet(write_snapshot(freed, root, "freed_bookings", run))
    done = booked.filter(F.col("outcome") == "booked").join(
        freed.select("post_id", F.lit(False).alias("_open")), "post_id", "left").withColumn(
        "open", F.coalesce("_open", F.lit(True)))
    jobs = done.join(imported_trails(spark, base_dir).select("trail_id", "name"), "trail_id")
    greened = freed.select("trail_id").distinct().withColumn("_green", F.lit(True))
    trails_after = trails_with_status(spark, base_dir).join(greened, "trail_id", "left").select(
        "trail_id", "site", "name", "difficulty",
        F.when(F.col("_green"), F.lit("green")).otherwise(F.col("status")).alias("status"))
    _write_all(root, run, {"slots_after_completion": volunteers.slots_after(open_slots, done.filter("open")),
                           "users_after_completion": volunteers.users_after(users, jobs),
                           "trails_after_completion": trails_after})
    return spark.read.parquet(result_path)


# ---------------------------------------------------------- staff overview

def _overview(spark: SparkSession, base_dir: str, at: dt.datetime, root: str, run: str) -> tuple[DataFrame, DataFrame]:
    """The dashboard rows at hour ``at`` and the open bookings; bookings are made once and stored."""
    posts, _, requests, open_slots = _booking_inputs(spark, base_dir)
    booked = _stored_bookings(root, run, requests, open_slots)
    completions, freed = volunteers.complete_maintenance(posts, booked)
    still_open = booked.filter(F.col("outcome") == "booked").join(freed.select("post_id"), "post_id", "left_anti")

    imported = imported_trails(spark, base_dir).select("trail_id", "site", "name", "difficulty", "status")
    trail_map = sensors.trail_sensor_map(spark, base_dir)
    maintained = maintenance.record_maintenance(trail_map, posts)[0].select("trail_id", "last_maintenance")
    trail_map = checkpointed(trail_map.drop("last_maintenance").join(maintained, "trail_id"))
    until = usage.reading_limits(trail_map, F.col("last_maintenance"), F.lit(at).cast("timestamp_ntz"))
    riders = usage.riders_and_wear(trail_map, sensors.counter_readings(spark, base_dir, until), at)
    people = sensors.park_occupancy(spark, base_dir, at).select("site", F.col("occupancy").alias("park_people"))
    work = still_open.groupBy("trail_id").agg(F.count(F.lit(1)).alias("open_bookings"))
    rows = imported.drop("status").join(trails.status_after_work(imported, posts, completions), "trail_id")
    for part in (trail_map.select("trail_id", "last_maintenance"), riders, work):
        rows = rows.join(part, "trail_id", "left")
    return rows.join(people, "site", "left").select(
        "trail_id", "site", "name", "difficulty", "status", "riders_now", "last_maintenance", "riders_since_maintenance",
        F.coalesce("open_bookings", F.lit(0)).cast("bigint").alias("open_bookings"), "park_people"), still_open


def operations_dashboard(spark: SparkSession, base_dir: str, at: dt.datetime = sensors.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Every trail's status, traffic, wear and open bookings at hour ``at``, after the whole form log; stored as a table."""
    root, run = table_root(spark, base_dir, out_root), new_run_id()
    return spark.read.parquet(write_snapshot(_overview(spark, base_dir, at, root, run)[0], root, "operations_dashboard", run))


def maintenance_roster(spark: SparkSession, base_dir: str, at: dt.datetime = sensors.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """A free volunteer slot for each red trail without a booking, most worn trails first; stored as a table."""
    root, run = table_root(spark, base_dir, out_root), new_run_id()
    overview, still_open = _overview(spark, base_dir, at, root, run)
    posts = read_table(spark, base_dir, "form_posts").select(F.col("post_id").alias("availability_id"), "site")
    offers = volunteers.offered_slots(read_table(spark, base_dir, "park_users"), slots(spark, base_dir).join(posts, "availability_id"), still_open)
    due = checkpointed(overview.filter("status = 'red' and open_bookings = 0").select("trail_id", "site", "name", "riders_since_maintenance"))
    return spark.read.parquet(write_snapshot(volunteers.maintenance_roster(due, offers), root, "maintenance_roster", run))


# ---------------------------------------------------------- condition model

def condition_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trail-day features and labels of the condition model; daily riders are stored first, as their span is asked for too."""
    return condition.condition_panel(checkpointed(sensors.trail_daily_riders(spark, base_dir)),
                                     sensors.trail_sensor_map(spark, base_dir),
                                     sensors.clean_weather(spark, base_dir), dated_status_changes(spark, base_dir))


def trail_condition_model(spark: SparkSession, base_dir: str,
                          threshold: float | None = None) -> DataFrame:
    """Per trail: probability that staff mark it red within a week, from wear, weather and status history."""
    return condition.condition_alerts(condition_panel(spark, base_dir), threshold)
