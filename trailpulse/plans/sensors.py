"""Sensor jobs: cleaning, data-quality reports, trail usage and wear."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailpulse.operators import cleaning, forecast, readings, references, usage, wear_forecast
from trailpulse.plans.sql_fragments import clean_feed_sql, counter_readings_sql, parse_datetime_sql, trail_map_sql
from trailpulse.schemas import (ALL_FEEDS, BIDIRECTIONAL, INFRARED, OBJECTS, STACK_ORDER, VIBRATION, WEATHER, WIFI,
                                FeedSpec)
from trailpulse.session import checkpointed, table_root, workspace_dir
from trailpulse.sources.snapshots import new_run_id, write_snapshot
from trailpulse.sources.tables import read_table
from trailpulse.sources.uploads import upload_records

# Default query hour of the usage reports; the record always spans it.
DEFAULT_AS_OF = dt.datetime(2024, 3, 1, 0, 0, 0)


def cleaned(spark: SparkSession, base_dir: str, spec: FeedSpec,
            until: dt.datetime | DataFrame | None = None) -> DataFrame:
    """A cleaned feed, or the part of it up to ``until`` (see :func:`cleaning.readings_until`)."""
    raw = read_table(spark, base_dir, spec.table)
    return cleaning.clean_feed(raw if until is None else cleaning.readings_until(raw, until), spec, tasks=cleaning.fill_tasks(raw))


def clean_bidirectional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned two-channel infrared trail counters."""
    return cleaned(spark, base_dir, BIDIRECTIONAL)


def clean_infrared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned single-beam people counters."""
    return cleaned(spark, base_dir, INFRARED)


def clean_wifi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned Wi-Fi presence counts (park occupancy)."""
    return cleaned(spark, base_dir, WIFI)


def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned weather station readings."""
    return cleaned(spark, base_dir, WEATHER)


def clean_object_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned camera counts of bikes, cars and buses."""
    return cleaned(spark, base_dir, OBJECTS)


def clean_vibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned vibration work counts."""
    return cleaned(spark, base_dir, VIBRATION)


CLEAN_BIDIRECTIONAL_SQL = clean_feed_sql(BIDIRECTIONAL)
CLEAN_INFRARED_SQL = clean_feed_sql(INFRARED)
CLEAN_WIFI_SQL = clean_feed_sql(WIFI)
CLEAN_WEATHER_SQL = clean_feed_sql(WEATHER)
CLEAN_OBJECT_COUNTS_SQL = clean_feed_sql(OBJECTS)
CLEAN_VIBRATION_SQL = clean_feed_sql(VIBRATION)


def _per_feed(spark: SparkSession, base_dir: str, build) -> DataFrame:
    parts = [build(read_table(spark, base_dir, spec.table), spec.table) for spec in ALL_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def validate_feeds(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Every raw row of the six feeds that cannot be cleaned, with its reason; stored as the quarantine table."""
    path = write_snapshot(_per_feed(spark, base_dir, cleaning.quarantine), table_root(spark, base_dir, out_root),
                          "quarantine", new_run_id())
    return spark.read.parquet(path)


VALIDATE_FEEDS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.table}' AS feed, seq, dev_id, datetime AS datetime_text,
       CASE WHEN dev_id IS NULL THEN 'no_device' ELSE 'bad_datetime' END AS reason
FROM {spec.table}
WHERE dev_id IS NULL OR ({parse_datetime_sql("datetime")}) IS NULL""" for spec in ALL_FEEDS)


def null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per raw feed and column."""
    return _per_feed(spark, base_dir, cleaning.null_check)


def distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices of each raw feed in order of first appearance."""
    return _per_feed(spark, base_dir, cleaning.distinct_devices)


DISTINCT_DEVICES_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.table}' AS feed, dev_id, min(seq) AS first_seq,
       CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS position, count(*) AS rows
FROM {spec.table} WHERE dev_id IS NOT NULL GROUP BY dev_id""" for spec in ALL_FEEDS)


NULL_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.table}' AS feed, '{f.name}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{f.name}" IS NULL{f' OR isnan("{f.name}")' if f.dataType.typeName() == 'double' else ''}) AS null_count,
       count(*) FILTER (WHERE "{f.name}" IS NULL{f' OR isnan("{f.name}")' if f.dataType.typeName() == 'double' else ''}) > 0 AS has_nulls
FROM {spec.table}""" for spec in ALL_FEEDS for f in spec.schema.fields)


def feed_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, devices and valid time span per raw feed and site."""
    return _per_feed(spark, base_dir, cleaning.feed_inventory)


FEED_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.table}' AS feed, site, count(*) AS rows, count(DISTINCT dev_id) AS devices,
       min({parse_datetime_sql("datetime")}) AS first_at, max({parse_datetime_sql("datetime")}) AS last_at
FROM {spec.table} GROUP BY site""" for spec in ALL_FEEDS)


def first_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` raw two-channel counter rows in upload order."""
    return cleaning.first_rows(read_table(spark, base_dir, BIDIRECTIONAL.table), n)


FIRST_ROWS_SQL = "SELECT * FROM bidir_readings ORDER BY seq LIMIT 5"


def counter_readings(spark: SparkSession, base_dir: str, until: DataFrame | None = None) -> DataFrame:
    return usage.counter_readings(cleaned(spark, base_dir, BIDIRECTIONAL, until), cleaned(spark, base_dir, INFRARED, until))


def trail_sensor_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised trail-to-sensor map."""
    return usage.trail_sensor_map(read_table(spark, base_dir, "trail_sensors"))


TRAIL_SENSOR_MAP_SQL = f"""
SELECT trail_id, name, difficulty, trail_type, dev_id, counter, metric, last_maintenance, site
FROM ({trail_map_sql()})"""


def trail_wear(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Riders each trail carried since its last maintenance, at ``as_of``."""
    return wear_of(spark, base_dir, trail_sensor_map(spark, base_dir), as_of)


def wear_of(spark: SparkSession, base_dir: str, trail_map: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Riders since the maintenance times of ``trail_map``; only readings that matter are cleaned."""
    until = usage.reading_limits(trail_map, F.col("last_maintenance"), F.lit(as_of).cast("timestamp_ntz"))
    return usage.trail_wear(trail_map, counter_readings(spark, base_dir, until), as_of)


READINGS_SQL = counter_readings_sql(CLEAN_BIDIRECTIONAL_SQL, CLEAN_INFRARED_SQL)

TRAIL_WEAR_SQL = f"""
WITH m AS ({trail_map_sql()}), r AS ({READINGS_SQL}),
j AS (
  SELECT m.trail_id, m.site, m.name, m.dev_id, m.metric, m.last_maintenance AS maintained_at,
         (m.dev_id IS NOT NULL AND m.metric IS NOT NULL) AS has,
         CASE m.metric WHEN 'count1' THEN b.count1 WHEN 'count2' THEN b.count2 WHEN 'peopleCount' THEN b.peopleCount END AS bv,
         CASE m.metric WHEN 'count1' THEN a.count1 WHEN 'count2' THEN a.count2 WHEN 'peopleCount' THEN a.peopleCount END AS av
  FROM m
  LEFT JOIN r b ON b.fam = m.fam AND b.dev_id = m.dev_id AND b.datetime = m.last_maintenance
  LEFT JOIN r a ON a.fam = m.fam AND a.dev_id = m.dev_id AND a.datetime = TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}')
SELECT trail_id, site, name, CASE WHEN has THEN dev_id END AS dev_id, CASE WHEN has THEN metric END AS metric,
       maintained_at, CASE WHEN has THEN bv END AS before_count, CASE WHEN has THEN av END AS after_count,
       CASE WHEN has THEN av - bv END AS riders,
       CASE WHEN NOT has THEN 'no_sensor' WHEN av - bv IS NULL THEN 'no_reading'
            WHEN av - bv < 0 THEN 'negative' ELSE 'ok' END AS outcome
FROM j"""


# ---------------------------------------------------------------- readings

DEFAULT_SLICE_START = dt.datetime(2024, 2, 1)
DEFAULT_SLICE_DAYS = 3
DEFAULT_FREQ = "W"
DEFAULT_WEEKDAY = "Sunday"
DEFAULT_DEVICE = "fpc-0a17"
DEFAULT_MEASURE = "nonNegDifCount1"
DEFAULT_OCCUPANCY_AT = dt.datetime(2024, 2, 29, 10, 0, 0)
DEFAULT_WEAR_THRESHOLD = 100


def _ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def first_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned two-channel reading per device and hour, the earliest uploaded."""
    return readings.first_reading(clean_bidirectional(spark, base_dir))


FIRST_READING_SQL = f"""
SELECT dev_id, datetime, seq, count1, count2, nonNegDifCount1, nonNegDifCount2, nonNegDigActivity, site
FROM ({CLEAN_BIDIRECTIONAL_SQL})
QUALIFY row_number() OVER (PARTITION BY dev_id, datetime ORDER BY seq) = 1"""


def time_slice(spark: SparkSession, base_dir: str, start: dt.datetime = DEFAULT_SLICE_START,
               days: int = DEFAULT_SLICE_DAYS) -> DataFrame:
    """Cleaned two-channel readings from ``start`` through ``start + days`` days."""
    until = start + dt.timedelta(days=days)
    return readings.time_slice(cleaned(spark, base_dir, BIDIRECTIONAL, until), start, days)


TIME_SLICE_SQL = f"""
SELECT * FROM ({CLEAN_BIDIRECTIONAL_SQL})
WHERE datetime BETWEEN {_ts(DEFAULT_SLICE_START)} AND {_ts(DEFAULT_SLICE_START + dt.timedelta(days=DEFAULT_SLICE_DAYS))}"""


def period_totals(spark: SparkSession, base_dir: str, freq: str = DEFAULT_FREQ) -> DataFrame:
    """Two-channel counter totals per device and calendar period."""
    return readings.period_totals(clean_bidirectional(spark, base_dir), freq, BIDIRECTIONAL.kept)


_BIDIR_SUMS = ", ".join(f"CAST(coalesce(s.{c}, 0) AS BIGINT) AS {c}" for c in BIDIRECTIONAL.kept)
PERIOD_TOTALS_SQL = f"""
WITH c AS ({CLEAN_BIDIRECTIONAL_SQL}),
l AS (SELECT *, CAST(date_trunc('week', datetime) + INTERVAL 6 DAY AS TIMESTAMP) AS period FROM c),
s AS (SELECT dev_id, period, {", ".join(f"sum({c}) AS {c}" for c in BIDIRECTIONAL.kept)} FROM l GROUP BY dev_id, period),
b AS (SELECT dev_id, max(site) AS site, min(period) AS lo, max(period) AS hi FROM l GROUP BY dev_id),
sp AS (SELECT dev_id, site, unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS period FROM b)
SELECT sp.dev_id, CAST(sp.period AS TIMESTAMP) AS period, CAST(sp.period AS DATE) AS date, dayname(sp.period) AS day_name,
       {_BIDIR_SUMS}, sp.site
FROM sp LEFT JOIN s ON s.dev_id = sp.dev_id AND s.period = sp.period"""


def _stack_parts(spark: SparkSession, base_dir: str) -> list[tuple[FeedSpec, DataFrame]]:
    return [(spec, cleaned(spark, base_dir, spec)) for spec in STACK_ORDER]


def _stack_devices(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [cleaning.valid_values(read_table(spark, base_dir, spec.table), "dev_id") for spec in STACK_ORDER]


def all_device_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned readings of five feeds stacked, a device kept only in the last family that lists it."""
    measures = readings.stacked_measures(STACK_ORDER)
    stacked = readings.stack_families(_stack_parts(spark, base_dir), measures, _stack_devices(spark, base_dir))
    return stacked.select("family", "seq", "dev_id", "datetime", "site", *measures)


def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals of every measure per device across five cleaned feeds, gap days as 0 (not stored)."""
    measures = readings.stacked_measures(STACK_ORDER)
    parts = [(spec, readings.daily_totals(df, spec.kept)) for spec, df in _stack_parts(spark, base_dir)]
    stacked = readings.stack_families(parts, measures, _stack_devices(spark, base_dir))
    return stacked.select("family", "dev_id", "site", "date", "day_name", *measures)


def device_daily_rollup(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The daily rollup, stored as a table partitioned by date; returns what was stored."""
    daily = daily_rollup(spark, base_dir)
    path = write_snapshot(daily, table_root(spark, base_dir, out_root), "device_daily", new_run_id(), partition_by=["date"])
    return spark.read.schema(daily.schema).parquet(path).select(*daily.columns)


def filter_weekday(spark: SparkSession, base_dir: str, day: str = DEFAULT_WEEKDAY) -> DataFrame:
    """Daily device totals on one weekday only (full English name, exact case)."""
    return daily_rollup(spark, base_dir).filter(F.col("day_name") == day)


def _stack_sql(per_family: dict[str, str], columns_of, key_cols: str) -> str:
    measures = readings.stacked_measures(STACK_ORDER)
    parts = []
    for rank, spec in enumerate(STACK_ORDER):
        cols = ", ".join(columns_of(spec, c) for c in measures)
        parts.append(f"SELECT '{spec.family}' AS family, {rank} AS rnk, {key_cols}, {cols} FROM ({per_family[spec.family]})")
    union = " UNION ALL ".join(parts)
    return f"""SELECT family, {key_cols}, {", ".join(measures)} FROM ({union})
QUALIFY rnk = max(rnk) OVER (PARTITION BY dev_id)"""


def _null_or(spec: FeedSpec, column: str) -> str:
    if column in spec.kept:
        return column
    for other in STACK_ORDER:
        if column in other.kept:
            sql_type = "DOUBLE" if other.dtype(column).typeName() == "double" else "BIGINT"
            return f"CAST(NULL AS {sql_type}) AS {column}"
    raise KeyError(column)


ALL_DEVICE_READINGS_SQL = _stack_sql({spec.family: clean_feed_sql(spec) for spec in STACK_ORDER}, _null_or,
                                     "seq, dev_id, datetime, site")


def _daily_sql(spec: FeedSpec) -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in spec.kept)
    outs = ", ".join(f"CAST(coalesce(d.{c}, 0) AS {'DOUBLE' if spec.dtype(c).typeName() == 'double' else 'BIGINT'}) AS {c}"
                     for c in spec.kept)
    return f"""
WITH c AS ({clean_feed_sql(spec)}),
d AS (SELECT dev_id, CAST(datetime AS DATE) AS date, {sums} FROM c GROUP BY 1, 2),
b AS (SELECT dev_id, max(site) AS site, min(CAST(datetime AS DATE)) AS lo, max(CAST(datetime AS DATE)) AS hi FROM c GROUP BY 1),
sp AS (SELECT dev_id, site, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT sp.dev_id, sp.site, sp.date, dayname(sp.date) AS day_name, {outs}
FROM sp LEFT JOIN d ON d.dev_id = sp.dev_id AND d.date = sp.date"""


DEVICE_DAILY_ROLLUP_SQL = _stack_sql({spec.family: _daily_sql(spec) for spec in STACK_ORDER}, _null_or,
                                     "dev_id, site, date, day_name")
FILTER_WEEKDAY_SQL = f"SELECT * FROM ({DEVICE_DAILY_ROLLUP_SQL}) WHERE day_name = '{DEFAULT_WEEKDAY}'"


def device_reading_at(spark: SparkSession, base_dir: str, dev_id: str = DEFAULT_DEVICE,
                      measure: str = DEFAULT_MEASURE, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One measure of one device at exactly one hour, from that device's cleaned feed."""
    one = spark.createDataFrame([(dev_id, at)], "dev_id string, until timestamp_ntz")
    parts = [(spec, cleaned(spark, base_dir, spec, one)) for spec in ALL_FEEDS]
    return readings.device_value_at(parts, dev_id, measure, at)


DEVICE_READING_AT_SQL = f"""
SELECT '{DEFAULT_DEVICE}' AS dev_id, '{DEFAULT_MEASURE}' AS measure, {_ts(DEFAULT_AS_OF)} AS at,
       v AS value, CASE WHEN v IS NULL THEN 'no_reading' ELSE 'ok' END AS outcome
FROM (SELECT (SELECT CAST({DEFAULT_MEASURE} AS DOUBLE) FROM ({CLEAN_BIDIRECTIONAL_SQL})
              WHERE dev_id = '{DEFAULT_DEVICE}' AND datetime = {_ts(DEFAULT_AS_OF)} ORDER BY seq LIMIT 1) AS v)"""


def split_by_device(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store cleaned two-channel readings as one folder per device; rows written per device."""
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()
    data = clean_bidirectional(spark, base_dir)
    path = write_snapshot(data, root, "bidir_by_device", run, partition_by=["dev_id"])
    stored = spark.read.schema(data.schema).parquet(path)
    return stored.groupBy("dev_id").agg(F.count(F.lit(1)).alias("rows"))


SPLIT_BY_DEVICE_SQL = f"SELECT dev_id, count(*) AS rows FROM ({CLEAN_BIDIRECTIONAL_SQL}) GROUP BY dev_id"


def load_feed_catalog(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the CSV uploads of all six feeds and store one raw table per feed, ready for cleaning; returns all records."""
    root, run = table_root(spark, base_dir, out_root), new_run_id()
    records = upload_records(read_table(spark, base_dir, "feed_uploads"))

    def store_feed(spec: FeedSpec) -> DataFrame:
        own = records.filter(F.col("family") == spec.family).select("upload_id", "record", "family", *spec.schema.fieldNames())
        return spark.read.parquet(write_snapshot(own, root, spec.table, run))

    with ThreadPoolExecutor(max_workers=len(ALL_FEEDS)) as pool:
        stored = list(pool.map(store_feed, ALL_FEEDS))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored).select(*records.columns)


def reconcile_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device registry against what the six feeds received: silent, unregistered and misplaced devices."""
    return references.reconcile_devices(read_table(spark, base_dir, "device_registry"),
                                        [read_table(spark, base_dir, spec.table) for spec in ALL_FEEDS])


RECONCILE_DEVICES_SQL = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT dev_id, site, {parse_datetime_sql('datetime')} AS ts FROM {spec.table}" for spec in ALL_FEEDS)}),
g AS (SELECT dev_id, count(*) AS entries, list(site) AS sites FROM device_registry WHERE dev_id IS NOT NULL GROUP BY dev_id),
s AS (SELECT dev_id, count(*) AS readings, max(ts) AS last_at, list(DISTINCT site) AS sites FROM r WHERE dev_id IS NOT NULL GROUP BY dev_id)
SELECT coalesce(g.dev_id, s.dev_id) AS dev_id, coalesce(entries, 0) AS entries, coalesce(readings, 0) AS readings, last_at,
       CASE WHEN entries IS NULL THEN 'unregistered' WHEN readings IS NULL THEN 'silent'
            WHEN NOT list_has_all(g.sites, s.sites) THEN 'misplaced' ELSE 'ok' END AS outcome
FROM g FULL JOIN s ON g.dev_id = s.dev_id"""


def clean_all_feeds(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean all six feeds, store cleaned tables (by reading date) and quarantined rows; counts per feed.

    Each run writes fresh snapshots and commits them, so a rerun replaces
    what readers see.  The six feeds are independent, so their jobs are
    submitted together and share the cluster.  The returned counts are read
    back from what was stored.
    """
    root = table_root(spark, base_dir, out_root)
    run = new_run_id()

    def store_feed(spec: FeedSpec) -> DataFrame:
        raw = read_table(spark, base_dir, spec.table)
        clean_path = write_snapshot(cleaning.clean_feed(raw, spec, tasks=cleaning.fill_tasks(raw)).withColumn("date", F.to_date("datetime")),
                                    root, f"clean_{spec.family}", run, partition_by=["date"])
        bad_path = write_snapshot(cleaning.quarantine(raw, spec.table), root, f"quarantine_{spec.family}", run)
        family = F.lit(spec.family).alias("family")
        return (raw.agg(F.count(F.lit(1)).alias("rows_in")).select(family, "rows_in")
                .join(spark.read.parquet(bad_path).agg(F.count(F.lit(1)).alias("rows_quarantined"))
                      .select(family, "rows_quarantined"), "family")
                .join(spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("rows_out"))
                      .select(family, "rows_out"), "family"))

    with ThreadPoolExecutor(max_workers=len(ALL_FEEDS)) as pool:
        reports = list(pool.map(store_feed, ALL_FEEDS))
    return reduce(DataFrame.unionByName, reports)


CLEAN_ALL_FEEDS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.family}' AS family, (SELECT count(*) FROM {spec.table}) AS rows_in,
       (SELECT count(*) FROM {spec.table} WHERE dev_id IS NULL OR ({parse_datetime_sql('datetime')}) IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM ({clean_feed_sql(spec)})) AS rows_out""" for spec in ALL_FEEDS)


# ------------------------------------------------------------ trail usage

def trail_riders(spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Riders on every trail during hour ``at``."""
    trail_map = trail_sensor_map(spark, base_dir)
    until = usage.reading_limits(trail_map, F.lit(at).cast("timestamp_ntz"))
    return usage.trail_riders(trail_map, counter_readings(spark, base_dir, until), at)


TRAIL_RIDERS_SQL = f"""
WITH m AS ({trail_map_sql()}), r AS ({READINGS_SQL}),
j AS (SELECT m.*, (m.dev_id IS NOT NULL AND m.metric IS NOT NULL) AS has,
             CASE m.counter WHEN 'nonNegDifCount1' THEN r.nonNegDifCount1 WHEN 'nonNegDifCount2' THEN r.nonNegDifCount2
                            WHEN 'nonNegPeopleCount' THEN r.nonNegPeopleCount END AS v
      FROM m LEFT JOIN r ON r.fam = m.fam AND r.dev_id = m.dev_id AND r.datetime = {_ts(DEFAULT_AS_OF)})
SELECT trail_id, site, name, CASE WHEN has THEN dev_id END AS dev_id, CASE WHEN has THEN counter END AS counter,
       {_ts(DEFAULT_AS_OF)} AS at, CASE WHEN has THEN v END AS riders,
       CASE WHEN NOT has THEN 'no_sensor' WHEN v IS NULL THEN 'no_reading' ELSE 'ok' END AS outcome
FROM j"""


def wear_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                threshold: int = DEFAULT_WEAR_THRESHOLD) -> DataFrame:
    """Trails whose riders since maintenance reached ``threshold`` at ``as_of``."""
    return usage.wear_alerts(trail_wear(spark, base_dir, as_of), threshold)


WEAR_ALERTS_SQL = f"""SELECT trail_id, site, name, riders FROM ({TRAIL_WEAR_SQL})
WHERE outcome = 'ok' AND riders >= {DEFAULT_WEAR_THRESHOLD}"""


def maintenance_forecast(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         threshold: int = DEFAULT_WEAR_THRESHOLD) -> DataFrame:
    """The hour in which each trail will have carried ``threshold`` riders since its last maintenance.

    The trail counters are cleaned once, for their wear as well as for their usual week.
    """
    trail_map = trail_sensor_map(spark, base_dir)
    until = usage.reading_limits(trail_map, F.col("last_maintenance"), F.lit(as_of).cast("timestamp_ntz"))
    readings_so_far = checkpointed(usage.first_per_hour(
        counter_readings(spark, base_dir, until), ["family", "dev_id", "datetime"], usage.COUNTER_COLUMNS))
    return wear_forecast.maintenance_forecast(usage.trail_wear(trail_map, readings_so_far, as_of),
                                              usage.hourly_trail_riders(trail_map, readings_so_far), as_of, threshold)


def park_occupancy(spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_OCCUPANCY_AT,
                   cutoff: dt.datetime = usage.OCCUPANCY_CUTOFF) -> DataFrame:
    """Wi-Fi occupancy of each park at hour ``at`` (shifted 14 hours before ``cutoff``)."""
    wifi = cleaned(spark, base_dir, WIFI, usage.occupancy_hour(at, cutoff))
    sites = cleaning.valid_values(read_table(spark, base_dir, WIFI.table), "site")
    return usage.park_occupancy(wifi, at, cutoff, sites=sites)


_LOOKUP_AT = DEFAULT_OCCUPANCY_AT + dt.timedelta(hours=usage.OCCUPANCY_SHIFT_HOURS) \
    if DEFAULT_OCCUPANCY_AT < usage.OCCUPANCY_CUTOFF else DEFAULT_OCCUPANCY_AT
PARK_OCCUPANCY_SQL = f"""
WITH c AS ({CLEAN_WIFI_SQL}),
f AS (SELECT site, dev_id, current FROM c WHERE datetime = {_ts(_LOOKUP_AT)}
      QUALIFY row_number() OVER (PARTITION BY site ORDER BY seq) = 1)
SELECT s.site, {_ts(DEFAULT_OCCUPANCY_AT)} AS requested_at, {_ts(_LOOKUP_AT)} AS lookup_at,
       CASE WHEN f.current IS NOT NULL THEN f.dev_id END AS dev_id, f.current AS occupancy,
       CASE WHEN f.current IS NOT NULL THEN 'ok' ELSE 'no_reading' END AS outcome
FROM (SELECT DISTINCT site FROM c) s LEFT JOIN f ON f.site = s.site"""


def hourly_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.hourly_trail_riders(trail_sensor_map(spark, base_dir), counter_readings(spark, base_dir))


def trail_daily_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders per trail per calendar day over the whole record."""
    return usage.trail_daily_riders(hourly_riders(spark, base_dir))


HOURLY_RIDERS_SQL = f"""
WITH m AS ({trail_map_sql()}), r AS ({READINGS_SQL})
SELECT m.trail_id, r.datetime AS hour,
       CASE m.counter WHEN 'nonNegDifCount1' THEN r.nonNegDifCount1 WHEN 'nonNegDifCount2' THEN r.nonNegDifCount2
                      WHEN 'nonNegPeopleCount' THEN r.nonNegPeopleCount END AS riders
FROM m JOIN r ON r.fam = m.fam AND r.dev_id = m.dev_id
WHERE m.dev_id IS NOT NULL AND m.metric IS NOT NULL"""

TRAIL_DAILY_RIDERS_SQL = f"""
WITH h AS ({HOURLY_RIDERS_SQL}),
d AS (SELECT trail_id, CAST(hour AS DATE) AS date, sum(riders) AS riders FROM h GROUP BY 1, 2),
b AS (SELECT trail_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY 1),
sp AS (SELECT trail_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT sp.trail_id, sp.date, CAST(coalesce(d.riders, 0) AS BIGINT) AS riders
FROM sp LEFT JOIN d ON d.trail_id = sp.trail_id AND d.date = sp.date"""


def trail_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical riders per trail for each weekday and hour of day, to plan diversion and closures."""
    return usage.usage_profile(hourly_riders(spark, base_dir))


TRAIL_USAGE_PROFILE_SQL = f"""
SELECT trail_id, dayname(hour) AS weekday, CAST(extract('hour' FROM hour) AS INTEGER) AS hour, count(*) AS hours, avg(riders) AS mean_riders
FROM ({HOURLY_RIDERS_SQL}) h WHERE riders IS NOT NULL GROUP BY trail_id, dayname(h.hour), extract('hour' FROM h.hour)"""


def hourly_traffic_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly riders per trail."""
    return usage.traffic_quantiles(hourly_riders(spark, base_dir))


HOURLY_TRAFFIC_EXACT_SQL = f"""
SELECT trail_id, count(*) AS n, list(riders ORDER BY riders) AS sorted_values
FROM ({HOURLY_RIDERS_SQL}) WHERE riders IS NOT NULL GROUP BY trail_id"""


def trail_traffic_forecast(spark: SparkSession, base_dir: str, horizon_hours: int = 168) -> DataFrame:
    """Next week's hourly riders per trail from counter history and park weather."""
    workspace_dir(spark)
    trail_map = trail_sensor_map(spark, base_dir)
    # The fit makes many passes; cut the lineage so they read stored inputs, not the raw feeds.
    weather = forecast.site_weather(clean_weather(spark, base_dir)).checkpoint()
    hourly = hourly_riders(spark, base_dir).checkpoint()
    return forecast.fit_and_forecast(hourly, trail_map, weather, horizon_hours=horizon_hours)


LIVE_TRAIL_WEAR_SQL = f"""
WITH m AS ({trail_map_sql()}), r AS ({READINGS_SQL}),
latest AS (SELECT fam, dev_id, max(datetime) AS latest_at FROM r GROUP BY 1, 2),
j AS (
  SELECT m.trail_id, m.dev_id, m.metric, (m.dev_id IS NOT NULL AND m.metric IS NOT NULL) AS has, l.latest_at,
         CASE m.metric WHEN 'count1' THEN b.count1 WHEN 'count2' THEN b.count2 WHEN 'peopleCount' THEN b.peopleCount END AS bv,
         CASE m.metric WHEN 'count1' THEN a.count1 WHEN 'count2' THEN a.count2 WHEN 'peopleCount' THEN a.peopleCount END AS av
  FROM m
  LEFT JOIN latest l ON l.fam = m.fam AND l.dev_id = m.dev_id
  LEFT JOIN r b ON b.fam = m.fam AND b.dev_id = m.dev_id AND b.datetime = m.last_maintenance
  LEFT JOIN r a ON a.fam = m.fam AND a.dev_id = m.dev_id AND a.datetime = l.latest_at)
SELECT trail_id, CASE WHEN has THEN dev_id END AS dev_id, CASE WHEN has THEN metric END AS metric,
       CASE WHEN has THEN latest_at END AS latest_at, CASE WHEN has THEN bv END AS before_count,
       CASE WHEN has THEN av END AS after_count, CASE WHEN has THEN av - bv END AS riders,
       CASE WHEN NOT has THEN 'no_sensor' WHEN av - bv IS NULL THEN 'no_reading'
            WHEN av - bv < 0 THEN 'negative' ELSE 'ok' END AS outcome
FROM j"""
