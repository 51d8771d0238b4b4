"""Live ride tracking from the ping stream.

Each micro-batch appends its pings to a bronze table once (by bucket and
UTC month, with the day kept for row filters), then replays the challenges it touched over their counted pings,
reading only the days since the earliest first ping of those challenges: a ping copy counts if it
arrived within the lateness allowance of its measurement time, and a
ping_id counts once.  Progress is written as a new version per challenge,
a status event (``in_progress`` or ``complete``) is emitted for every
challenge whose progress changed, and new completions are paid through the
award ledger, which pays each challenge at most once across replays and
restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from trailpulse.functions.timeparse import utc_date
from trailpulse.operators import rides
from trailpulse.schemas import RIDE_PINGS
from trailpulse.session import checkpointed
from trailpulse.streaming import store

DEFAULT_LATENESS = dt.timedelta(minutes=10)

PROGRESS_SCHEMA = StructType([
    StructField("challenge_id", LongType()), StructField("user_id", LongType()), StructField("trail_id", LongType()),
    StructField("waypoints", IntegerType()), StructField("pings", LongType()), StructField("cursor", IntegerType()),
    StructField("complete", BooleanType()), StructField("completed_at", TimestampType())])

EVENT_SCHEMA = StructType([StructField("challenge_id", LongType()), StructField("status", StringType()),
                           StructField("cursor", IntegerType()), StructField("pings", LongType())])


def read_ping_stream(spark: SparkSession, source_dir: str, file_glob: str = "ride_pings*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The ping log as a file stream; ``file_glob`` names files of ``source_dir``, or folders of files."""
    reader = spark.readStream.schema(RIDE_PINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def on_time(pings: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Ping copies received within ``lateness`` of their measurement."""
    seconds = int(lateness.total_seconds())
    return pings.filter(F.col("received_at") <= F.col("ts") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)")))


FIRST_DAY_SCHEMA = StructType([StructField("challenge_id", LongType()), StructField("first_day", DateType())])
BRONZE_SCHEMA = StructType(list(RIDE_PINGS.fields) + [StructField("_day", DateType()), StructField("_month", DateType())])


class RideTables:
    """``bronze`` holds pings by bucket and UTC month; ``first_days`` the first ping day of each challenge."""

    def __init__(self, root: str):
        self.bronze = f"{root}/bronze"
        self.progress = f"{root}/progress"
        self.events = f"{root}/events"
        self.first_days = f"{root}/first_days"

    def compact(self, spark: SparkSession) -> None:
        store.compact(spark, self.progress, PROGRESS_SCHEMA, ["challenge_id"], "challenge_id")
        store.compact(spark, self.first_days, FIRST_DAY_SCHEMA, ["challenge_id"], "challenge_id")

    def current_progress(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        return store.read_current(spark, self.progress, PROGRESS_SCHEMA, ["challenge_id"], buckets)

    def events_log(self, spark: SparkSession) -> DataFrame:
        return store.read_committed(spark, self.events, EVENT_SCHEMA)


def ride_micro_batch(tables: RideTables, batch: DataFrame, batch_id: int, challenges: DataFrame, trails: DataFrame,
                     radius: float, lateness: dt.timedelta) -> DataFrame:
    """Apply one micro-batch of pings; returns the progress rows of challenges that changed."""
    spark = batch.sparkSession
    day = utc_date(F.col("ts"))
    store.append_batch(batch.withColumn("_day", day).withColumn("_month", F.trunc(day, "month")), tables.bronze,
                       batch_id, "challenge_id", partition_by=("_month",))
    starts = checkpointed(batch.groupBy("challenge_id").agg(F.min(day).alias("first_day")))
    touched = starts.select("challenge_id")
    buckets = store.buckets_of(touched, "challenge_id")
    if not buckets:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    known = store.read_current(spark, tables.first_days, FIRST_DAY_SCHEMA, ["challenge_id"], buckets).join(
        touched, "challenge_id", "left_semi")
    firsts = starts.unionByName(known).groupBy("challenge_id").agg(F.min("first_day").alias("first_day"))
    store.append_batch(firsts, tables.first_days, batch_id, "challenge_id")
    # Only bronze days from the earliest first ping of a touched challenge on can hold its pings.
    earliest = firsts.agg(F.min("first_day")).first()[0]
    recent = (F.col("_month") >= F.trunc(F.lit(earliest), "month")) & (F.col("_day") >= F.lit(earliest))
    history = (store.read_committed(spark, tables.bronze, BRONZE_SCHEMA, buckets, recent)
               .drop("batch", "_day", "_month").join(touched, "challenge_id", "left_semi"))
    mine = challenges.join(touched.withColumnRenamed("challenge_id", "id"), "id", "left_semi")
    progress = rides.ride_progress(mine, on_time(history, lateness), trails, radius)
    before = tables.current_progress(spark, buckets).join(touched, "challenge_id", "left_semi").select(
        "challenge_id", F.col("cursor").alias("_c0"), F.col("pings").alias("_p0")).hint("merge")
    changed = (progress.join(before, "challenge_id", "left")
               .filter(F.col("_c0").isNull() | (F.col("cursor") != F.col("_c0")) | (F.col("pings") != F.col("_p0")))
               .select(*PROGRESS_SCHEMA.fieldNames()))
    store.append_batch(changed, tables.progress, batch_id, "challenge_id")
    # Read back, so that rides are replayed once, and a batch that stopped here still reports its events when run again.
    written = store.read_committed(spark, tables.progress, PROGRESS_SCHEMA, buckets, F.col("batch") == batch_id).drop("batch")
    events = written.select("challenge_id", F.when(F.col("complete"), F.lit("complete"))
                            .otherwise(F.lit("in_progress")).alias("status"), "cursor", "pings")
    store.append_batch(events, tables.events, batch_id, "challenge_id")
    return written


def final_progress(tables: RideTables, spark: SparkSession, challenges: DataFrame, trails: DataFrame) -> DataFrame:
    """Progress of every challenge: stored progress, or the untouched state for challenges without pings."""
    stored = tables.current_progress(spark)
    idle = rides.ride_progress(challenges, spark.createDataFrame([], RIDE_PINGS), trails)
    return (idle.join(stored.select("challenge_id").hint("merge"), "challenge_id", "left_anti").unionByName(
        stored.join(challenges.select(F.col("id").alias("challenge_id")).hint("merge"), "challenge_id", "left_semi")))


STATUS_EVENT_SCHEMA = StructType([
    StructField("challenge_id", LongType()), StructField("event_no", LongType()), StructField("ping_id", LongType()),
    StructField("ts", TimestampType()), StructField("cursor", IntegerType()), StructField("status", StringType())])
CURSOR_SCHEMA = StructType([StructField("challenge_id", LongType()), StructField("cursor", IntegerType()), StructField("events", LongType())])


class StatusTables:
    """``waiting`` holds the pings that earlier ones may still overtake, ``cursors`` the state of each ride, ``events`` what was reported."""

    def __init__(self, root: str):
        self.waiting = f"{root}/waiting"
        self.cursors = f"{root}/cursors"
        self.events = f"{root}/events"

    def compact(self, spark: SparkSession) -> None:
        store.compact(spark, self.cursors, CURSOR_SCHEMA, ["challenge_id"], "challenge_id")

    def waiting_after(self, spark: SparkSession, batch: int | None) -> DataFrame:
        """Pings still waiting after a batch; batches are numbered without gaps, and each stores its whole remainder."""
        return store.read_committed(spark, self.waiting, RIDE_PINGS, where=F.col("batch") == F.lit(-1 if batch is None else batch)).drop("batch")


def _known_rides(pings: DataFrame, challenges: DataFrame, cursors: DataFrame) -> DataFrame:
    """The rides that ``pings`` belong to, with their trail and what was reported of them so far."""
    own = challenges.select(F.col("id").alias("challenge_id"), "trail_id").join(pings.select("challenge_id"), "challenge_id", "left_semi")
    return own.join(cursors, "challenge_id", "left").select(
        "challenge_id", "trail_id", F.coalesce("cursor", F.lit(0)).alias("cursor"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def status_micro_batch(tables: StatusTables, batch: DataFrame, batch_id: int, challenges: DataFrame, trails: DataFrame,
                       radius: float, lateness: dt.timedelta) -> None:
    """Report one event for every ping that no ping still to come can precede.

    Pings arrive in the order of ``received_at`` and count up to ``lateness`` after they were measured.  So once the stream has
    passed a ping's latest arrival, all counted pings measured before it are here; it then applies, and until then it waits.  Events and their
    numbers thus don't depend on how the stream is cut into batches.
    """
    spark = batch.sparkSession
    reached = batch.agg(F.max("received_at")).first()[0]
    if reached is None:
        store.append_batch(tables.waiting_after(spark, batch_id - 1), tables.waiting, batch_id, "challenge_id")
        return
    usable = on_time(batch, lateness).filter("latitude is not null and longitude is not null").join(
        challenges.select(F.col("id").alias("challenge_id")), "challenge_id", "left_semi")
    pings = checkpointed(rides.unique_pings(tables.waiting_after(spark, batch_id - 1).unionByName(usable.select(*RIDE_PINGS.fieldNames()))))
    # As if each ping arrived only now: one that would still count can be preceded by a ping to come.
    early = on_time(pings.withColumn("received_at", F.lit(reached)), lateness).select("ping_id")
    waiting, ready = pings.join(early, "ping_id", "left_semi"), pings.join(early, "ping_id", "left_anti")
    known = _known_rides(ready, challenges, store.read_current(spark, tables.cursors, CURSOR_SCHEMA, ["challenge_id"], before=batch_id))
    events = checkpointed(rides.ride_events(ready, known, radius, trails.select("trail_id", "path")))
    store.append_batch(events, tables.events, batch_id, "challenge_id")
    reached_now = events.groupBy("challenge_id").agg(F.max("cursor").alias("cursor"), F.max("event_no").alias("events"))
    store.append_batch(reached_now, tables.cursors, batch_id, "challenge_id")
    store.append_batch(waiting, tables.waiting, batch_id, "challenge_id")


def status_events(tables: StatusTables, spark: SparkSession, challenges: DataFrame, trails: DataFrame, radius: float) -> DataFrame:
    """All events reported so far, and those that the pings still waiting give if no earlier ones arrive."""
    waiting = tables.waiting_after(spark, store.last_batch(spark, tables.waiting))
    known = _known_rides(waiting, challenges, store.read_current(spark, tables.cursors, CURSOR_SCHEMA, ["challenge_id"]))
    reported = store.read_committed(spark, tables.events, STATUS_EVENT_SCHEMA).drop("batch")
    return reported.unionByName(rides.ride_events(waiting, known, radius, trails.select("trail_id", "path"))).select(*STATUS_EVENT_SCHEMA.fieldNames())
