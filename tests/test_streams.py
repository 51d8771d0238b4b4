"""Streaming jobs equal their batch results however the input is split, including across a restart."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import normalise
from trailpulse.operators import cleaning, usage
from trailpulse.plans import sensors, streams


def _stage(src_dir, table, order_by, dest, parts, first_n):
    """Split a stored table into ``parts`` files ordered by ``order_by``; stage the first ``first_n`` now."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order_by, "ascending")]))
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        files.append((path, data.slice(i * size, size)))

    def release(chunk):
        for path, rows in chunk:
            pq.write_table(rows, path)
            stamp = 1_700_000_000 + files.index((path, rows))
            os.utime(path, (stamp, stamp))
    release(files[:first_n])
    return lambda: release(files[first_n:])


@pytest.fixture
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_clean_stream_equals_batch_across_restart(spark, small_dir, tmp_path):
    source, out = tmp_path / "src", tmp_path / "out"
    source.mkdir()
    rest = _stage(small_dir, "bidir_readings", "seq", str(source), parts=6, first_n=2)
    streams.clean_feeds_stream(spark, small_dir, out_root=str(out), source_dir=str(source), max_files_per_trigger=1, compact_every=2)
    rest()
    got = streams.clean_feeds_stream(spark, small_dir, out_root=str(out), source_dir=str(source),
                                     max_files_per_trigger=2, compact_every=2)
    assert _rows(got) == _rows(sensors.clean_bidirectional(spark, small_dir))
    bad = streams.clean_feeds_stream_quarantine(spark, small_dir, out_root=str(out))
    raw = spark.read.parquet(os.path.join(small_dir, "bidir_readings.parquet"))
    assert _rows(bad) == _rows(cleaning.quarantine(raw, "bidir_readings"))


def test_occupancy_and_riders_streams_equal_batch(spark, small_dir, tmp_path):
    source, out = tmp_path / "src", tmp_path / "out"
    source.mkdir()
    rests = [_stage(small_dir, t, "seq", str(source), parts=4, first_n=1)
             for t in ("wifi_readings", "bidir_readings", "people_readings")]
    streams.occupancy_stream(spark, small_dir, out_root=str(out), source_dir=str(source), max_files_per_trigger=1, compact_every=2)
    streams.trail_riders_stream(spark, small_dir, out_root=str(out), source_dir=str(source), max_files_per_trigger=1, compact_every=2)
    streams.live_trail_wear(spark, small_dir, out_root=str(out), source_dir=str(source), max_files_per_trigger=1, compact_every=2)
    for rest in rests:
        rest()
    occupancy = streams.occupancy_stream(spark, small_dir, out_root=str(out), source_dir=str(source),
                                         max_files_per_trigger=1, compact_every=2)
    from tests.helpers import duck
    _, want = duck(small_dir, streams.OCCUPANCY_STREAM_SQL)
    assert _rows(occupancy) == normalise(want)
    riders = streams.trail_riders_stream(spark, small_dir, out_root=str(out), source_dir=str(source),
                                         max_files_per_trigger=1, compact_every=2)
    assert _rows(riders) == _rows(sensors.hourly_riders(spark, small_dir))
    wear = streams.live_trail_wear(spark, small_dir, out_root=str(out), source_dir=str(source),
                                   max_files_per_trigger=1, compact_every=2)
    readings = sensors.counter_readings(spark, small_dir)
    trail_map = sensors.trail_sensor_map(spark, small_dir)
    from pyspark.sql import functions as F
    latest = readings.groupBy("dev_id").agg(F.max("datetime").alias("latest_at"))
    batch = usage.trail_wear(trail_map.join(latest, "dev_id", "left"), readings, F.col("latest_at"))
    batch = batch.join(trail_map.join(latest, "dev_id", "left").select("trail_id", "latest_at"), "trail_id").select(
        "trail_id", "dev_id", "metric", F.when(F.col("outcome") != "no_sensor", F.col("latest_at")).alias("latest_at"),
        "before_count", "after_count", "riders", "outcome")
    assert _rows(wear) == _rows(batch)
