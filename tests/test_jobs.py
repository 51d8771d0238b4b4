"""Whole jobs: what they return and what they store."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from trailpulse.functions.text import email_is_malformed
from trailpulse.functions.timeparse import clock_minutes, parse_date_text, parse_datetime_text
from trailpulse.plans import park, sensors, streams
from trailpulse.schemas import ALL_FEEDS, BIDIRECTIONAL
from trailpulse.session import table_root
from trailpulse.sources.feeds import read_feed_csv
from trailpulse.sources.snapshots import read_latest


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def stored(spark, base, out, name):
    return read_latest(spark, table_root(spark, base, out), name)


def test_text_that_ends_in_a_line_break_is_rejected(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05\n", "2024-01-02\n", "9:05\n", "a@b.io\n")], "t string, d string, c string, e string")
    row = texts.select(parse_datetime_text(F.col("t")), parse_date_text(F.col("d")), clock_minutes(F.col("c")), email_is_malformed(F.col("e"))).first()
    assert tuple(row) == (None, None, None, True)


def test_open_bookings_keep_their_jobs_and_freed_ones_lose_them(spark, small, tmp_path):
    out = str(tmp_path)
    booked = park.book_volunteers(spark, small, out)
    with_jobs = {r.id: r.current_jobs for r in stored(spark, small, out, "users_with_jobs").collect()}
    names = {r.trail_id: r.name for r in park.imported_trails(spark, small).collect()}
    done = [r for r in booked.collect() if r.outcome == "booked"]
    assert done and all(names[r.trail_id] in with_jobs[r.volunteer_id] for r in done if r.trail_id in names)
    park.complete_maintenance(spark, small, out)
    freed = {r.post_id for r in stored(spark, small, out, "freed_bookings").collect()}
    after = {r.id: r.current_jobs or [] for r in stored(spark, small, out, "users_after_completion").collect()}
    slots = {r.availability_id: r.booked for r in stored(spark, small, out, "slots_after_completion").collect()}
    status = {r.trail_id: r.status for r in stored(spark, small, out, "trails_after_completion").collect()}
    still = {(r.volunteer_id, names.get(r.trail_id)) for r in done if r.post_id not in freed}
    assert freed and still
    for r in done:
        name = names.get(r.trail_id)
        assert slots[r.availability_id] == (r.post_id not in freed)
        if name:
            assert (name in after[r.volunteer_id]) == ((r.volunteer_id, name) in still)
            assert r.post_id not in freed or status[r.trail_id] == "green"


def test_each_valid_time_of_a_bad_request_is_returned(spark, small):
    posts = {r.post_id: r for r in spark.read.parquet(f"{small}/form_posts.parquet").filter("action = 'book'").select(
        "post_id", clock_minutes(F.col("start_time")).alias("s"), clock_minutes(F.col("end_time")).alias("e")).collect()}
    assert all((r.start_time, r.end_time) == (posts[r.post_id].s, posts[r.post_id].e) for r in park.bookings(spark, small).collect())


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{base}/bidir_readings.parquet").repartition(3).write.parquet(f"{tmp_path}/src/bidir_readings.parquet")
    got = streams.clean_feeds_stream(spark, base, out_root=f"{tmp_path}/out", source_dir=f"{tmp_path}/src")
    assert got.count() == sensors.clean_bidirectional(spark, base).count() > 0


def test_lookups_filter_readings_below_the_fill(spark, small):
    for job in (sensors.trail_wear, sensors.trail_riders, sensors.park_occupancy, sensors.time_slice):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Window ["):]
        assert "<= until" in below or "<= 2024-" in below


def test_stored_folders_hold_few_files(spark, small, tmp_path):
    sensors.split_by_device(spark, small, str(tmp_path))
    folders = [files for path, _, files in os.walk(tmp_path) if "dev_id=" in os.path.basename(path)]
    assert folders and all(sum(f.endswith(".parquet") for f in files) == 1 for files in folders)


@pytest.mark.parametrize("job, sql", [(sensors.reconcile_devices, sensors.RECONCILE_DEVICES_SQL), (sensors.trail_usage_profile, sensors.TRAIL_USAGE_PROFILE_SQL),
                                      (park.resolve_post_references, park.RESOLVE_POST_REFERENCES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_its_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_uploads_equal_a_plain_csv_reader(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    found = {(r.upload_id, r.record): r.asDict() for r in sensors.load_feed_catalog(spark, base, str(tmp_path)).collect()}
    number = lambda text: None if text in ("", "NA", "NaN") else text
    count = 0
    for upload in spark.read.parquet(f"{base}/feed_uploads.parquet").collect():
        spec = next(s for s in ALL_FEEDS if s.family == upload.family)
        for record, row in enumerate(csv.DictReader(io.StringIO(upload.content.lstrip("﻿"), newline="")), 1):
            mine, count = found[upload.upload_id, record], count + 1
            assert (mine["family"], mine["site"], mine["dev_id"], mine["datetime"]) == (upload.family, upload.site, number(row["dev_id"]), number(row["datetime"]))
            for measure in spec.measures:
                text = number(row.get(measure, ""))
                assert mine[measure] == (None if text is None else float(text))
    assert count == len(found) > 0
    assert stored(spark, base, str(tmp_path), "wifi_readings").count() == sum(r["family"] == "wifi_counter" for r in found.values())


def test_csv_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("dev_id,datetime,count1,count2\nx,2024-01-01 00:00:00,1,2.5\n")
    (tmp_path / "b.csv").write_text('count2,"count1",dev_id,datetime\r\n4,3.0,y,2024-01-01 00:00:00\r\n')
    rows = read_feed_csv(spark, str(tmp_path), BIDIRECTIONAL).orderBy("seq").select("seq", "dev_id", "count1", "count2").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 1, None), (2, "y", 3, 4)]


def test_collections_hold_trails_in_order(spark, data_root, tmp_path):
    import json
    base = os.path.join(data_root, "sf0.001")
    exported = park.export_trails_geojson(spark, base, str(tmp_path)).orderBy("trail_id").collect()
    for path, _, files in os.walk(tmp_path):
        if os.path.basename(path).startswith("site="):
            texts = [open(os.path.join(path, f)).read() for f in files if f.startswith("part-")]
            site = os.path.basename(path)[5:]
            assert len(texts) == 1 and json.loads(texts[0])["features"] == [json.loads(r.feature) for r in exported if r.site == site]
