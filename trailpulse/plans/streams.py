"""Streaming jobs: keep cleaned feeds, occupancy, trail riders, wear and ride progress current.

Each job reads its source folder as a file stream, processes what is there
in micro-batches and returns the current state of its output table.  Run it
again after new files land and it continues from its checkpoint.  The
stored state lives under the job's own folder; ``out_root`` and
``source_dir`` let callers point a job at other inputs and outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType, TimestampNTZType)

from trailpulse.operators import rides as ride_ops
from trailpulse.plans import sensors
from trailpulse.plans.park import imported_trails
from trailpulse.plans.rides import completed_rewards, pay_once
from trailpulse.schemas import BIDIRECTIONAL, INFRARED, WIFI
from trailpulse.session import table_root
from trailpulse.sources.tables import read_table
from trailpulse.streaming import feeds, store
from trailpulse.streaming import rides as ride_stream

CLEAN_COLUMNS = ["seq", "dev_id", "datetime", *BIDIRECTIONAL.kept, "site"]

OCCUPANCY_SCHEMA = StructType([StructField("site", StringType()), StructField("hour", TimestampNTZType()),
                               StructField("dev_id", StringType()), StructField("occupancy", LongType()),
                               StructField("date", DateType())])
RIDERS_SCHEMA = StructType([StructField("trail_id", LongType()), StructField("hour", TimestampNTZType()),
                            StructField("riders", LongType()), StructField("date", DateType())])
WEAR_SCHEMA = StructType([StructField("trail_id", LongType()), StructField("dev_id", StringType()),
                          StructField("metric", StringType()), StructField("latest_at", TimestampNTZType()),
                          StructField("before_count", LongType()), StructField("after_count", LongType()),
                          StructField("riders", LongType()), StructField("outcome", StringType())])


# Versioned tables are compacted after every this many micro-batches.
COMPACT_EVERY = 50


def _cached(step):
    """``step`` with the micro-batch cached, for steps that read it several times."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            step(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _handler(step, compact=None, every: int = COMPACT_EVERY):
    """foreachBatch callback that runs ``step`` and compacts the stream's versioned tables every ``every`` batches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        step(batch, batch_id)
        if compact is not None and (batch_id + 1) % every == 0:
            compact(batch.sparkSession)
    return run


# Layout of the stored stream state (partitioning, buckets, tables).  A job resumes only from state of
# its own layout; a new layout starts its own state instead of misreading older files.
STATE_LAYOUT = 3


def _stream_root(spark: SparkSession, base_dir: str, out_root: str | None, name: str) -> str:
    return f"{table_root(spark, base_dir, out_root)}/streams/{name}/layout={STATE_LAYOUT}"


def clean_feeds_stream(spark: SparkSession, base_dir: str, out_root: str | None = None,
                       source_dir: str | None = None, max_files_per_trigger: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the cleaned two-channel counter feed current as uploads arrive."""
    root = _stream_root(spark, base_dir, out_root, "clean_feeds_stream")
    tables = feeds.FeedTables(root, BIDIRECTIONAL)
    stream = feeds.read_feed_stream(spark, source_dir or base_dir, BIDIRECTIONAL,
                                    max_files_per_trigger=max_files_per_trigger)
    feeds.run_until_caught_up(stream, _handler(lambda b, i: feeds.clean_micro_batch(tables, b, i), tables.compact,
                                               compact_every), f"{root}/_checkpoint")
    return tables.current_clean(spark).select(*CLEAN_COLUMNS)


def clean_feeds_stream_quarantine(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows the cleaning stream set aside so far."""
    return feeds.FeedTables(_stream_root(spark, base_dir, out_root, "clean_feeds_stream"), BIDIRECTIONAL).quarantined(
        spark)


def quarantine_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the cleaning stream up to date and list the rows it has set aside."""
    clean_feeds_stream(spark, base_dir)
    return clean_feeds_stream_quarantine(spark, base_dir).drop("feed")


def occupancy_stream(spark: SparkSession, base_dir: str, out_root: str | None = None,
                     source_dir: str | None = None, max_files_per_trigger: int | None = None,
                     compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Hourly park occupancy kept current from the Wi-Fi stream."""
    root = _stream_root(spark, base_dir, out_root, "occupancy_stream")
    tables = feeds.FeedTables(root, WIFI)
    occupancy = f"{root}/occupancy"

    def step(batch: DataFrame, batch_id: int) -> None:
        touched, buckets, earliest = feeds.clean_micro_batch(tables, batch, batch_id)
        if buckets:
            feeds.occupancy_micro_batch(tables, occupancy, touched, earliest, batch_id)

    def compact(session: SparkSession) -> None:
        tables.compact(session)
        store.compact(session, occupancy, OCCUPANCY_SCHEMA, ["site", "date"], "site")

    stream = feeds.read_feed_stream(spark, source_dir or base_dir, WIFI, max_files_per_trigger=max_files_per_trigger)
    feeds.run_until_caught_up(stream, _handler(step, compact, compact_every), f"{root}/_checkpoint")
    return store.read_current(spark, occupancy, OCCUPANCY_SCHEMA, ["site", "date"]).select(
        "site", "hour", "dev_id", "occupancy")


OCCUPANCY_STREAM_SQL = f"""
SELECT site, datetime AS hour, dev_id, current AS occupancy FROM ({sensors.CLEAN_WIFI_SQL})
QUALIFY row_number() OVER (PARTITION BY site, datetime ORDER BY seq) = 1"""


def _counter_streams(spark: SparkSession, base_dir: str, root: str, source_dir: str | None,
                     max_files_per_trigger: int | None, derive, derived_schema: StructType, derived_keys: list[str],
                     compact_every: int) -> None:
    trail_map = sensors.trail_sensor_map(spark, base_dir)
    for spec in (BIDIRECTIONAL, INFRARED):
        tables = feeds.FeedTables(f"{root}/{spec.family}", spec)

        def step(batch: DataFrame, batch_id: int, tables=tables, spec=spec) -> None:
            touched, buckets, earliest = feeds.clean_micro_batch(tables, batch, batch_id)
            if buckets:
                derive(tables, f"{root}/{spec.family}/derived", trail_map, touched, buckets, earliest, batch_id)

        def compact(session: SparkSession, tables=tables, spec=spec) -> None:
            tables.compact(session)
            store.compact(session, f"{root}/{spec.family}/derived", derived_schema, derived_keys, "trail_id")

        stream = feeds.read_feed_stream(spark, source_dir or base_dir, spec,
                                        max_files_per_trigger=max_files_per_trigger)
        feeds.run_until_caught_up(stream, _handler(step, compact, compact_every), f"{root}/{spec.family}/_checkpoint")


def trail_riders_stream(spark: SparkSession, base_dir: str, out_root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Hourly riders per trail kept current from both counter streams."""
    root = _stream_root(spark, base_dir, out_root, "trail_riders_stream")
    _counter_streams(spark, base_dir, root, source_dir, max_files_per_trigger, feeds.riders_micro_batch,
                     RIDERS_SCHEMA, ["trail_id", "date"], compact_every)
    parts = [store.read_current(spark, f"{root}/{spec.family}/derived", RIDERS_SCHEMA, ["trail_id", "date"])
             for spec in (BIDIRECTIONAL, INFRARED)]
    return parts[0].unionByName(parts[1]).select("trail_id", "hour", "riders")


TRAIL_RIDERS_STREAM_SQL = sensors.HOURLY_RIDERS_SQL


def live_trail_wear(spark: SparkSession, base_dir: str, out_root: str | None = None,
                    source_dir: str | None = None, max_files_per_trigger: int | None = None,
                    compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Each trail's riders since maintenance at the latest hour its device reported, kept current."""
    root = _stream_root(spark, base_dir, out_root, "live_trail_wear")
    _counter_streams(spark, base_dir, root, source_dir, max_files_per_trigger, feeds.wear_micro_batch,
                     WEAR_SCHEMA, ["trail_id"], compact_every)
    stored = [store.read_current(spark, f"{root}/{spec.family}/derived", WEAR_SCHEMA, ["trail_id"])
              for spec in (BIDIRECTIONAL, INFRARED)]
    wear = stored[0].unionByName(stored[1])
    trail_map = sensors.trail_sensor_map(spark, base_dir)
    sensed = (trail_map.withColumn("_f", F.col("dev_id").isNotNull() & F.col("metric").isNotNull())
              .select("trail_id", "_f", F.col("dev_id").alias("_dev"), F.col("metric").alias("_metric")))
    joined = sensed.join(wear, "trail_id", "left")
    return joined.select(
        "trail_id",
        F.when(F.col("_f"), F.coalesce("dev_id", "_dev")).alias("dev_id"),
        F.when(F.col("_f"), F.coalesce("metric", "_metric")).alias("metric"),
        F.when(F.col("_f"), F.col("latest_at")).alias("latest_at"),
        F.when(F.col("_f"), F.col("before_count")).alias("before_count"),
        F.when(F.col("_f"), F.col("after_count")).alias("after_count"),
        F.when(F.col("_f"), F.col("riders")).alias("riders"),
        F.when(~F.col("_f"), F.lit("no_sensor")).otherwise(F.coalesce("outcome", F.lit("no_reading"))).alias("outcome"))


def ride_progress_stream(spark: SparkSession, base_dir: str, out_root: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None,
                         radius: float = ride_ops.DEFAULT_RADIUS,
                         lateness: dt.timedelta = ride_stream.DEFAULT_LATENESS,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Track rides from the ping stream, paying each completion once; returns progress per challenge."""
    base = table_root(spark, base_dir, out_root)
    root = _stream_root(spark, base_dir, out_root, "ride_progress_stream")
    tables = ride_stream.RideTables(root)
    challenges = read_table(spark, base_dir, "challenges")
    users = read_table(spark, base_dir, "park_users")
    trails = imported_trails(spark, base_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        changed = ride_stream.ride_micro_batch(tables, batch, batch_id, challenges, trails, radius, lateness)
        pay_once(spark, completed_rewards(changed, challenges, users), f"{base}/award_ledger")

    stream = ride_stream.read_ping_stream(spark, source_dir or base_dir, max_files_per_trigger=max_files_per_trigger)
    feeds.run_until_caught_up(stream, _handler(_cached(step), tables.compact, compact_every), f"{root}/_checkpoint")
    return ride_stream.final_progress(tables, spark, challenges, trails)


def ride_status_events(spark: SparkSession, base_dir: str, out_root: str | None = None,
                       source_dir: str | None = None, max_files_per_trigger: int | None = None,
                       radius: float = ride_ops.DEFAULT_RADIUS,
                       lateness: dt.timedelta = ride_stream.DEFAULT_LATENESS,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Status of each ride after every ping that counts, reported once and in order from the ping stream."""
    root = _stream_root(spark, base_dir, out_root, "ride_status_events")
    tables = ride_stream.StatusTables(root)
    challenges = read_table(spark, base_dir, "challenges")
    trails = imported_trails(spark, base_dir)
    stream = ride_stream.read_ping_stream(spark, source_dir or base_dir, max_files_per_trigger=max_files_per_trigger)
    feeds.run_until_caught_up(stream, _handler(
        _cached(lambda batch, batch_id: ride_stream.status_micro_batch(tables, batch, batch_id, challenges, trails, radius, lateness)),
        tables.compact, compact_every), f"{root}/_checkpoint")
    return ride_stream.status_events(tables, spark, challenges, trails, radius)
