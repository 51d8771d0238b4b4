"""Trail and park usage from cleaned counter feeds: riders, wear since maintenance, occupancy.

Every lookup is an exact match on (device, hour); there is no nearest-time
fallback.  Where a device sent several rows for one hour, the earliest
uploaded (lowest seq) counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.functions.text import null_if_missing_marker
from trailpulse.operators.gaps import fill_gap_days
from trailpulse.functions.timeparse import parse_datetime_text
from trailpulse.schemas import BIDIRECTIONAL, INFRARED
from trailpulse.session import checkpointed

# Hourly counter column named in the trail map -> the cumulative counter of
# the same channel, and the feed family that carries both.
COUNTER_METRIC = {"nonNegDifCount1": "count1", "nonNegDifCount2": "count2", "nonNegPeopleCount": "peopleCount"}
COUNTER_FAMILY = {"nonNegDifCount1": BIDIRECTIONAL.family, "nonNegDifCount2": BIDIRECTIONAL.family,
                  "nonNegPeopleCount": INFRARED.family}
COUNTER_COLUMNS = list(COUNTER_METRIC) + list(dict.fromkeys(COUNTER_METRIC.values()))

# Wi-Fi lookups before this time are read 14 hours later (the park's
# occupancy convention for the early record).
OCCUPANCY_CUTOFF = dt.datetime(2024, 3, 1, 0, 0, 0)
OCCUPANCY_SHIFT_HOURS = 14


def _lookup(mapping: dict[str, str], column: Column) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(column == key, F.lit(value)) if expr is None
                else expr.when(column == key, F.lit(value)))
    return expr


def trail_sensor_map(sensors: DataFrame) -> DataFrame:
    """Normalised trail-to-sensor map.

    ``NA`` or empty device and counter become NULL, ``last_maintenance`` is
    parsed (``NA`` gives NULL), and ``metric`` names the cumulative counter of
    the counted channel.
    """
    counter = null_if_missing_marker(F.col("counter"))
    return sensors.select(
        "trail_id", "name", "difficulty", "trail_type",
        null_if_missing_marker(F.col("device")).alias("dev_id"),
        counter.alias("counter"),
        _lookup(COUNTER_METRIC, counter).alias("metric"),
        F.when(F.col("last_maintenance") != "NA", parse_datetime_text(F.col("last_maintenance")))
        .alias("last_maintenance"),
        "site")


def counter_readings(bidir_clean: DataFrame, people_clean: DataFrame) -> DataFrame:
    """Cleaned rows of both counter feeds in one table, tagged with their family."""
    bidir = bidir_clean.select(F.lit(BIDIRECTIONAL.family).alias("family"), "seq", "dev_id", "datetime",
                               "count1", "count2", "nonNegDifCount1", "nonNegDifCount2")
    people = people_clean.select(F.lit(INFRARED.family).alias("family"), "seq", "dev_id", "datetime",
                                 "peopleCount", "nonNegPeopleCount")
    return bidir.unionByName(people, allowMissingColumns=True)


def first_per_hour(readings: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` group: the values of its lowest-seq row.

    A grouped ``min_by`` is combined map-side, so a device that re-sends an
    hour many times adds little shuffle.
    """
    best = F.min_by(F.struct(*values), F.col("seq"))
    return readings.groupBy(*keys).agg(F.min("seq").alias("seq"), best.alias("_v")).select(
        *keys, "seq", *[F.col(f"_v.{v}").alias(v) for v in values])


def _sensor_requests(trail_map: DataFrame) -> DataFrame:
    return trail_map.withColumn("family", _lookup(COUNTER_FAMILY, F.col("counter"))).withColumn(
        "has_sensor", F.col("dev_id").isNotNull() & F.col("metric").isNotNull() & F.col("family").isNotNull())


def reading_limits(trail_map: DataFrame, *times: Column) -> DataFrame:
    """``dev_id, until``: each trail sensor with the latest of ``times`` (columns of the map) that a lookup asks of it."""
    latest = F.max(F.array_max(F.array(*times))).alias("until")
    return trail_map.filter(F.col("dev_id").isNotNull()).groupBy("dev_id").agg(latest)


def readings_at(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """First reading per (family, dev_id, datetime) for the requested (family, dev_id, at) triples only."""
    wanted = requests.select("family", "dev_id", F.col("at").alias("datetime")).distinct()
    hits = readings.join(wanted, ["family", "dev_id", "datetime"], "left_semi")
    return first_per_hour(hits, ["family", "dev_id", "datetime"], COUNTER_COLUMNS)


def trail_riders(trail_map: DataFrame, readings: DataFrame, at: dt.datetime) -> DataFrame:
    """Riders on every trail during hour ``at``, from the hourly column its map names.

    ``outcome`` is ``no_sensor`` without device or counter, ``no_reading``
    when the device has no row at that hour or the value is NULL, else ``ok``.
    """
    trails = _sensor_requests(trail_map).withColumn("at", F.lit(at).cast("timestamp_ntz"))
    found = readings_at(readings, trails.filter("has_sensor"))
    joined = trails.join(found.withColumnRenamed("datetime", "at"), ["family", "dev_id", "at"], "left")
    riders = _counter_value()
    sensed = F.col("has_sensor")
    return joined.select(
        "trail_id", "site", "name",
        F.when(sensed, F.col("dev_id")).alias("dev_id"),
        F.when(sensed, F.col("counter")).alias("counter"),
        "at",
        F.when(sensed, riders).alias("riders"),
        F.when(~sensed, F.lit("no_sensor")).when(riders.isNull(), F.lit("no_reading")).otherwise(F.lit("ok"))
        .alias("outcome"))


def _counter_value() -> Column:
    """Value of the hourly column named by ``counter``."""
    expr = None
    for c in COUNTER_METRIC:
        expr = F.when(F.col("counter") == c, F.col(c)) if expr is None else expr.when(F.col("counter") == c, F.col(c))
    return expr


def _cumulative_value() -> Column:
    """Value of the cumulative counter named by ``metric``."""
    return F.coalesce(*[F.when(F.col("metric") == c, F.col(c)) for c in dict.fromkeys(COUNTER_METRIC.values())])


def trail_wear(trail_map: DataFrame, readings: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Riders each trail carried since its last maintenance.

    The cumulative counter of the trail's channel is read at the maintenance
    time and at ``as_of`` (a fixed hour, or a column of ``trail_map`` giving
    one per trail); ``riders`` is the difference.  ``outcome``: ``no_sensor``;
    ``no_reading`` when the maintenance time or either reading is missing;
    ``negative`` when the counter went down (e.g. after a reset); else ``ok``.
    Both lookups are rows of one request table, so the readings are joined
    (and cleaned) once.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    trails = (_sensor_requests(trail_map).withColumn("maintained_at", F.col("last_maintenance"))
              .withColumn("as_of", as_of_col))
    lookups = F.array(F.struct(F.lit("before").alias("role"), F.col("maintained_at").alias("at")),
                      F.struct(F.lit("after").alias("role"), F.col("as_of").alias("at")))
    requests = (trails.filter("has_sensor").select("trail_id", "family", "dev_id", "metric",
                                                   F.explode(lookups).alias("_l"))
                .select("trail_id", "family", "dev_id", "metric", "_l.role", "_l.at")
                .filter(F.col("at").isNotNull()))
    found = readings_at(readings, requests)
    value = _cumulative_value()
    values = (requests.join(found.withColumnRenamed("datetime", "at"), ["family", "dev_id", "at"])
              .groupBy("trail_id")
              .agg(F.max(F.when(F.col("role") == "before", value)).alias("_before"),
                   F.max(F.when(F.col("role") == "after", value)).alias("_after")))
    joined = trails.join(values, "trail_id", "left")
    has = F.col("has_sensor")
    before, after = F.col("_before"), F.col("_after")
    riders = after - before
    return joined.select(
        "trail_id", "site", "name",
        F.when(has, F.col("dev_id")).alias("dev_id"),
        F.when(has, F.col("metric")).alias("metric"),
        "maintained_at",
        F.when(has, before).alias("before_count"),
        F.when(has, after).alias("after_count"),
        F.when(has, riders).alias("riders"),
        F.when(~has, F.lit("no_sensor")).when(riders.isNull(), F.lit("no_reading"))
        .when(riders < 0, F.lit("negative")).otherwise(F.lit("ok")).alias("outcome"))


def riders_and_wear(trail_map: DataFrame, readings: DataFrame, at: dt.datetime) -> DataFrame:
    """``trail_id, riders_now, riders_since_maintenance`` at hour ``at``; NULL where the outcome is not ``ok``.

    :func:`trail_riders` and :func:`trail_wear` ask for two readings of each trail.  Those are looked up and stored first, so
    the feeds are cleaned once for both.
    """
    times = F.array(F.col("last_maintenance"), F.lit(at).cast("timestamp_ntz"))
    wanted = _sensor_requests(trail_map).filter("has_sensor").select("family", "dev_id", F.explode(times).alias("at")).filter("at is not null")
    found = checkpointed(readings_at(readings, wanted))
    now, wear = trail_riders(trail_map, found, at), trail_wear(trail_map, found, at)
    measured = lambda name: F.when(F.col("outcome") == "ok", F.col("riders")).alias(name)
    return now.select("trail_id", measured("riders_now")).join(wear.select("trail_id", measured("riders_since_maintenance")), "trail_id")


def wear_history(trail_map: DataFrame, readings: DataFrame, maintained: DataFrame) -> DataFrame:
    """Riders since the latest maintenance for every trail with a sensor and every time its device reported.

    ``maintained`` has ``trail_id, maintained_at``.  Readings and maintenance times of a trail are merged into one row
    per time and read once in order: each row takes the latest maintenance up to it, with the counter read at exactly that
    time.  ``outcome`` is ``no_reading`` before the first maintenance or where either counter is missing, ``negative`` where
    the counter went down, else ``ok``.  The ordered group of a trail has one row for each distinct time, however often its
    device repeats a reading.
    """
    trails = _sensor_requests(trail_map).filter("has_sensor").select("trail_id", "family", "dev_id", "metric")
    hourly = first_per_hour(readings, ["family", "dev_id", "datetime"], COUNTER_COLUMNS)
    counts = hourly.join(trails, ["family", "dev_id"]).select(
        "trail_id", F.col("datetime").alias("at"), _cumulative_value().alias("count"), F.lit(True).alias("read"), F.lit(False).alias("kept_up"))
    works = maintained.join(trails.select("trail_id"), "trail_id").select(
        "trail_id", F.col("maintained_at").alias("at"), F.lit(None).cast("bigint").alias("count"), F.lit(False).alias("read"), F.lit(True).alias("kept_up"))
    merged = counts.unionByName(works).groupBy("trail_id", "at").agg(
        F.max("count").alias("count"), F.max("read").alias("read"), F.max("kept_up").alias("kept_up"))
    so_far = Window.partitionBy("trail_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("kept_up"), F.struct("at", "count")), ignorenulls=True).over(so_far)
    rows = merged.withColumn("_m", latest).filter("read")
    riders = F.col("count") - F.col("_m.count")
    return rows.select(
        "trail_id", "at", F.col("_m.at").alias("maintained_at"), F.col("_m.count").alias("before_count"),
        F.col("count").alias("after_count"), riders.alias("riders"),
        F.when(riders.isNull(), "no_reading").when(riders < 0, "negative").otherwise("ok").alias("outcome"))


def wear_alerts(wear: DataFrame, threshold: int) -> DataFrame:
    """Trails whose measured wear reached ``threshold`` (outcome ok only)."""
    return (wear.filter((F.col("outcome") == "ok") & (F.col("riders") >= F.lit(threshold)))
            .select("trail_id", "site", "name", "riders"))


def occupancy_hour(at: dt.datetime, cutoff: dt.datetime = OCCUPANCY_CUTOFF, shift_hours: int = OCCUPANCY_SHIFT_HOURS) -> dt.datetime:
    """The hour at which occupancy asked for ``at`` is read."""
    return at + dt.timedelta(hours=shift_hours) if at < cutoff else at


def park_occupancy(wifi_clean: DataFrame, at: dt.datetime, cutoff: dt.datetime = OCCUPANCY_CUTOFF,
                   shift_hours: int = OCCUPANCY_SHIFT_HOURS, sites: DataFrame | None = None) -> DataFrame:
    """People present in each park at hour ``at`` from Wi-Fi ``current``.

    A request before ``cutoff`` is read ``shift_hours`` later (see
    :func:`occupancy_hour`).  The reading is the lowest-seq cleaned row of the
    site at exactly that hour.  ``sites`` lists the parks to report, by
    default those of the cleaned rows.
    """
    requested = F.lit(at).cast("timestamp_ntz")
    lookup = F.lit(occupancy_hour(at, cutoff, shift_hours)).cast("timestamp_ntz")
    sites = wifi_clean.select("site").distinct() if sites is None else sites
    hits = wifi_clean.filter(F.col("datetime") == lookup)
    first = hits.groupBy("site").agg(F.min_by(F.struct("dev_id", "current"), F.col("seq")).alias("_r"))
    ok = F.col("_r.current").isNotNull()
    return (sites.join(first, "site", "left")
            .select("site", requested.alias("requested_at"), lookup.alias("lookup_at"),
                    F.when(ok, F.col("_r.dev_id")).alias("dev_id"), F.col("_r.current").alias("occupancy"),
                    F.when(ok, F.lit("ok")).otherwise(F.lit("no_reading")).alias("outcome")))


def hourly_trail_riders(trail_map: DataFrame, readings: DataFrame) -> DataFrame:
    """Riders per trail and hour over the whole record: one row per trail with a sensor and hour its device reported."""
    trails = _sensor_requests(trail_map).filter("has_sensor").select("trail_id", "family", "dev_id", "counter")
    hourly = first_per_hour(readings, ["family", "dev_id", "datetime"], COUNTER_COLUMNS)
    riders = _counter_value()
    return (hourly.join(trails, ["family", "dev_id"], "inner")
            .select("trail_id", F.col("datetime").alias("hour"), riders.alias("riders")))


def trail_daily_riders(hourly: DataFrame) -> DataFrame:
    """Riders per trail and calendar day from hourly riders, every day between a trail's first and last included (0 when empty)."""
    daily = hourly.groupBy("trail_id", F.to_date("hour").alias("date")).agg(
        F.coalesce(F.sum("riders"), F.lit(0)).cast("bigint").alias("riders"))
    return fill_gap_days(daily, ["trail_id"], ["riders"]).select("trail_id", "date", "riders")


def usage_profile(hourly: DataFrame) -> DataFrame:
    """Mean riders per trail, weekday and hour of day over the hours that have a value."""
    return hourly.filter(F.col("riders").isNotNull()).groupBy(
        "trail_id", F.date_format("hour", "EEEE").alias("weekday"), F.hour("hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("riders").alias("mean_riders"))


def traffic_quantiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of hourly riders per trail (exact count ``n``)."""
    values = hourly.filter(F.col("riders").isNotNull())
    return values.groupBy("trail_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("riders", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("riders", 0.95, accuracy).cast("bigint").alias("p95"))


__all__ = ["COUNTER_METRIC", "counter_readings", "first_per_hour", "hourly_trail_riders", "park_occupancy",
           "readings_at", "riders_and_wear", "traffic_quantiles", "trail_daily_riders", "trail_riders", "trail_sensor_map",
           "trail_wear", "wear_alerts", "wear_history"]
