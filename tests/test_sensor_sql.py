"""Sensor jobs agree with their plain-SQL statements on clean and dirty tables."""

import pytest

from tests.helpers import assert_matches_sql
from trailpulse.plans import sensors

CASES = [
    (sensors.clean_bidirectional, sensors.CLEAN_BIDIRECTIONAL_SQL),
    (sensors.clean_infrared, sensors.CLEAN_INFRARED_SQL),
    (sensors.clean_wifi, sensors.CLEAN_WIFI_SQL),
    (sensors.clean_weather, sensors.CLEAN_WEATHER_SQL),
    (sensors.clean_object_counts, sensors.CLEAN_OBJECT_COUNTS_SQL),
    (sensors.clean_vibration, sensors.CLEAN_VIBRATION_SQL),
    (sensors.validate_feeds, sensors.VALIDATE_FEEDS_SQL),
    (sensors.distinct_devices, sensors.DISTINCT_DEVICES_SQL),
    (sensors.first_rows, sensors.FIRST_ROWS_SQL),
    (sensors.trail_sensor_map, sensors.TRAIL_SENSOR_MAP_SQL),
    (sensors.trail_wear, sensors.TRAIL_WEAR_SQL),
    (sensors.trail_riders, sensors.TRAIL_RIDERS_SQL),
    (sensors.wear_alerts, sensors.WEAR_ALERTS_SQL),
    (sensors.park_occupancy, sensors.PARK_OCCUPANCY_SQL),
    (sensors.first_reading, sensors.FIRST_READING_SQL),
    (sensors.time_slice, sensors.TIME_SLICE_SQL),
    (sensors.period_totals, sensors.PERIOD_TOTALS_SQL),
    (sensors.all_device_readings, sensors.ALL_DEVICE_READINGS_SQL),
    (sensors.device_daily_rollup, sensors.DEVICE_DAILY_ROLLUP_SQL),
    (sensors.filter_weekday, sensors.FILTER_WEEKDAY_SQL),
    (sensors.device_reading_at, sensors.DEVICE_READING_AT_SQL),
    (sensors.trail_daily_riders, sensors.TRAIL_DAILY_RIDERS_SQL),
    (sensors.split_by_device, sensors.SPLIT_BY_DEVICE_SQL),
    (sensors.clean_all_feeds, sensors.CLEAN_ALL_FEEDS_SQL),
    (sensors.null_check, sensors.NULL_CHECK_SQL),
    (sensors.feed_inventory, sensors.FEED_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_null_check_counts_every_column(spark, tables_dir):
    from tests.helpers import duck
    result = {(r.feed, r.column_name): (r.rows, r.null_count, r.has_nulls)
              for r in sensors.null_check(spark, tables_dir).collect()}
    from trailpulse.schemas import ALL_FEEDS
    for spec in ALL_FEEDS:
        for field in spec.schema.fields:
            c = f'"{field.name}"'
            cond = f"{c} IS NULL OR isnan({c})" if field.dataType.typeName() == "double" else f"{c} IS NULL"
            _, [(rows, nulls)] = duck(tables_dir, f"SELECT count(*), count(*) FILTER (WHERE {cond}) FROM {spec.table}")
            assert result[(spec.table, field.name)] == (rows, nulls, nulls > 0)


def test_traffic_quantiles_within_rank_tolerance(spark, tables_dir):
    from tests.helpers import duck
    _, exact = duck(tables_dir, sensors.HOURLY_TRAFFIC_EXACT_SQL)
    got = {r.trail_id: r for r in sensors.hourly_traffic_quantiles(spark, tables_dir).collect()}
    assert set(got) == {trail for trail, _, _ in exact}
    for trail, n, values in exact:
        row = got[trail]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
