"""Streaming upkeep of cleaned feeds and the tables derived from them.

Each micro-batch (``foreachBatch``) appends its raw rows to a bronze table
once, recomputes only what those rows can change, and writes the new
versions of the changed keys:

* cleaned rows of each touched device from the earliest reading date the
  batch touched onwards, with the fill carried in from older rows, so a
  late upload corrects the stored days instead of duplicating them;
* from those, the derived tables (occupancy per park and hour, riders per
  trail and hour, wear per trail) for the same devices and days.

Readers take the newest version of every key, so the final tables equal the
batch queries over the whole input however the input was split into
micro-batches, and a restart from the checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from trailpulse.operators import cleaning, usage
from trailpulse.schemas import BIDIRECTIONAL, FeedSpec
from trailpulse.session import checkpointed
from trailpulse.streaming import store


def read_feed_stream(spark: SparkSession, source_dir: str, spec: FeedSpec, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a file stream (files are taken oldest first, so uploads arrive in order).

    ``file_glob`` names files of ``source_dir``, or folders of files.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob or f'{spec.table}*.parquet'}")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, resuming from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def clean_schema(spec: FeedSpec) -> StructType:
    fields = [StructField("seq", spec.schema["seq"].dataType), StructField("dev_id", spec.schema["dev_id"].dataType),
              StructField("datetime", TimestampNTZType())]
    fields += [StructField(c, spec.dtype(c)) for c in spec.kept]
    fields += [StructField("site", spec.schema["site"].dataType), StructField("date", DateType())]
    return StructType(fields)


def _stored_clean_schema(spec: FeedSpec) -> StructType:
    return StructType(list(clean_schema(spec).fields) + [StructField("_month", DateType())])


def _bronze_schema(spec: FeedSpec) -> StructType:
    return StructType(list(spec.schema.fields) + [StructField("_day", DateType()), StructField("_month", DateType())])


def since(day_column: str, earliest) -> Column:
    """Rows on or after day ``earliest``: month partitions are pruned, the day is checked per row."""
    return (F.col("_month") >= F.trunc(F.lit(earliest), "month")) & (F.col(day_column) >= F.lit(earliest))


def _tails_schema(spec: FeedSpec) -> StructType:
    return StructType([StructField("dev_id", StringType()), StructField("date", DateType())]
                      + [StructField(c, spec.dtype(c)) for c in spec.kept])


LATEST_SCHEMA = StructType([StructField("dev_id", StringType()), StructField("latest_at", TimestampNTZType())])


class FeedTables:
    """Folders of one streamed feed under ``root``.

    ``bronze`` holds the raw rows by bucket and reading month, ``clean`` the
    cleaned rows by bucket and month (newest version per device and date),
    ``tails`` the last value of each measure per device and day (what a day
    carries into later days), ``latest`` each device's latest reading hour.
    """

    def __init__(self, root: str, spec: FeedSpec):
        self.root, self.spec = root, spec
        self.bronze = f"{root}/bronze"
        self.quarantine = f"{root}/quarantine"
        self.clean = f"{root}/clean"
        self.tails = f"{root}/tails"
        self.latest = f"{root}/latest"

    def current_clean(self, spark: SparkSession, buckets: list[int] | None = None,
                      where: Column | None = None) -> DataFrame:
        return store.read_current(spark, self.clean, _stored_clean_schema(self.spec), ["dev_id", "date"], buckets,
                                  where).drop("_month")

    def compact(self, spark: SparkSession) -> None:
        """Compact the versioned tables of this feed (see :func:`store.compact`)."""
        store.compact(spark, self.clean, _stored_clean_schema(self.spec), ["dev_id", "date"], "dev_id", ("_month",))
        store.compact(spark, self.tails, _tails_schema(self.spec), ["dev_id", "date"], "dev_id")
        store.compact(spark, self.latest, LATEST_SCHEMA, ["dev_id"], "dev_id")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField("feed", StringType()),
                             StructField("seq", self.spec.schema["seq"].dataType),
                             StructField("dev_id", self.spec.schema["dev_id"].dataType),
                             StructField("datetime_text", self.spec.schema["datetime"].dataType),
                             StructField("reason", StringType())])
        return store.read_committed(spark, self.quarantine, schema).drop("batch")


def clean_micro_batch(tables: FeedTables, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list[int], object]:
    """Store one raw micro-batch and re-clean the touched devices from their earliest touched day.

    The micro-batch itself is read once, to store it; all else starts from
    the stored rows, of which each step reads only the columns it needs.
    Only bronze days from that day on are read (partition pruning); the
    values carried into it come from the stored day tails.  Returns the
    touched devices (``dev_id, _from, _last``), their buckets and the
    earliest touched day.
    """
    spark, spec = batch.sparkSession, tables.spec
    day = F.to_date(cleaning.parse_datetime_text(F.col("datetime")))
    store.append_batch(batch.withColumn("_day", day).withColumn("_month", F.trunc(day, "month")), tables.bronze,
                       batch_id, "dev_id", partition_by=("_month",))
    stored = store.read_committed(spark, tables.bronze, _bronze_schema(spec), where=F.col("batch") == batch_id)
    valid = F.col("dev_id").isNotNull() & F.col("_day").isNotNull()
    store.append_batch(cleaning.quarantine(stored.filter(~valid), spec.table), tables.quarantine, batch_id, "seq")
    parsed = cleaning.parse_readings(stored.filter(valid).select("dev_id", "datetime", "_day"))
    # One row per device, which many steps below start from.
    touched = checkpointed(parsed.groupBy("dev_id").agg(F.min("_day").alias("_from"), F.max("_ts").alias("_last")))
    buckets = store.buckets_of(touched, "dev_id")
    if not buckets:
        return touched, buckets, None
    earliest = touched.agg(F.min("_from")).first()[0]
    starts = touched.select("dev_id", "_from")
    recent = (store.read_committed(spark, tables.bronze, _bronze_schema(spec), buckets, since("_day", earliest))
              .join(starts, "dev_id").filter(F.col("_day") >= F.col("_from")).drop("_from", "_day", "_month", "batch"))
    carried_tails = (store.read_current(spark, tables.tails, _tails_schema(spec), ["dev_id", "date"], buckets)
                     .join(starts, "dev_id").filter(F.col("date") < F.col("_from")))
    initial = cleaning.carry_from_tails(carried_tails, spec.kept)
    store.append_batch(cleaning.day_tails(recent, spec), tables.tails, batch_id, "dev_id")
    tails = store.read_committed(spark, tables.tails, _tails_schema(spec), buckets, F.col("batch") == batch_id).drop("batch")
    cleaned = cleaning.clean_feed(recent, spec, initial=initial, tasks=cleaning.fill_tasks(recent), tails=tails).withColumn(
        "date", F.to_date("datetime"))
    store.append_batch(cleaned.withColumn("_month", F.trunc("date", "month")), tables.clean, batch_id, "dev_id",
                       partition_by=("_month",))
    return touched, buckets, earliest


def occupancy_micro_batch(tables: FeedTables, occupancy_table: str, touched: DataFrame, earliest,
                          batch_id: int) -> None:
    """Recompute park occupancy for the parks and days a Wi-Fi micro-batch touched.

    The parks are those of all rows cleaned again: a device may have moved between parks, and a late row can change what is
    filled in at a park that the batch doesn't name.
    """
    spark = touched.sparkSession
    clean = tables.current_clean(spark, where=since("date", earliest))
    sites = (clean.join(touched.select("dev_id", F.col("_from").alias("_since")), "dev_id").filter(F.col("date") >= F.col("_since"))
             .groupBy("site").agg(F.min("date").alias("_from")))
    rows = clean.join(sites, "site").filter(F.col("date") >= F.col("_from"))
    first = rows.groupBy("site", F.col("datetime").alias("hour")).agg(
        F.min_by(F.struct("dev_id", "current"), F.col("seq")).alias("_r"))
    out = first.select("site", "hour", "_r.dev_id", F.col("_r.current").alias("occupancy"),
                       F.to_date("hour").alias("date"))
    store.append_batch(out, occupancy_table, batch_id, "site")


def riders_micro_batch(tables: FeedTables, riders_table: str, trail_map: DataFrame, touched: DataFrame,
                       buckets: list[int], earliest, batch_id: int) -> None:
    """Recompute hourly riders for trails whose device a counter micro-batch touched, from the touched days on."""
    spark = touched.sparkSession
    rows = (tables.current_clean(spark, buckets, since("date", earliest))
            .join(touched.select("dev_id", "_from"), "dev_id").filter(F.col("date") >= F.col("_from")))
    readings = _as_counter_readings(rows, tables.spec)
    hourly = usage.hourly_trail_riders(trail_map, readings)
    store.append_batch(hourly.withColumn("date", F.to_date("hour")), riders_table, batch_id, "trail_id")


def wear_micro_batch(tables: FeedTables, wear_table: str, trail_map: DataFrame, touched: DataFrame,
                     buckets: list[int], earliest, batch_id: int) -> None:
    """Recompute wear at the latest reported hour for trails whose device a micro-batch touched.

    Each device's latest hour is kept in a small table, so the lookups read
    only the cleaned days holding a maintenance time or a latest hour.
    """
    spark = touched.sparkSession
    stored = store.read_current(spark, tables.latest, LATEST_SCHEMA, ["dev_id"], buckets)
    latest = (touched.select("dev_id", F.col("_last").alias("latest_at")).unionByName(stored)
              .join(touched.select("dev_id"), "dev_id", "left_semi")
              .groupBy("dev_id").agg(F.max("latest_at").alias("latest_at")))
    store.append_batch(latest, tables.latest, batch_id, "dev_id")
    latest = store.read_current(spark, tables.latest, LATEST_SCHEMA, ["dev_id"], buckets).join(
        touched.select("dev_id"), "dev_id", "left_semi")
    # A device can send to both counter feeds; each trail is counted by one of them.
    own = [counter for counter, family in usage.COUNTER_FAMILY.items() if family == tables.spec.family]
    trails = trail_map.filter(F.col("counter").isin(*own)).join(latest, "dev_id")
    days = [r[0] for r in trails.select(F.explode(F.array(F.to_date("last_maintenance"), F.to_date("latest_at"))))
            .filter(F.col("col").isNotNull()).distinct().collect()]
    months = sorted({d.replace(day=1) for d in days})
    wanted = F.col("_month").isin(*months) & F.col("date").isin(*days) if days else F.lit(False)
    rows = tables.current_clean(spark, buckets, wanted).join(
        touched.select("dev_id"), "dev_id", "left_semi")
    wear = usage.trail_wear(trails, _as_counter_readings(rows, tables.spec), F.col("latest_at"))
    out = wear.join(trails.select("trail_id", "latest_at"), "trail_id").select(
        "trail_id", "dev_id", "metric", "latest_at", "before_count", "after_count", "riders", "outcome")
    store.append_batch(out, wear_table, batch_id, "trail_id")


def _as_counter_readings(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cleaned rows of one counter feed in the shape of :func:`usage.counter_readings`."""
    if spec.family == BIDIRECTIONAL.family:
        return usage.counter_readings(rows, rows.limit(0).select(
            "seq", "dev_id", "datetime", F.lit(None).cast("bigint").alias("peopleCount"),
            F.lit(None).cast("bigint").alias("nonNegPeopleCount")))
    empty = rows.limit(0).select("seq", "dev_id", "datetime", *[F.lit(None).cast("bigint").alias(c) for c in (
        "count1", "count2", "nonNegDifCount1", "nonNegDifCount2")])
    return usage.counter_readings(empty, rows)
