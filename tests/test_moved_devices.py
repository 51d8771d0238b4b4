"""Streams over devices that move between parks or send to both counter feeds.  All readings are made up for the tests."""

import os

from tests.helpers import duck, normalise
from trailpulse.plans import sensors, streams
from trailpulse.schemas import BIDIRECTIONAL, INFRARED, TABLE_SCHEMAS, WIFI


def _write(spark, folder, table, rows):
    schema = TABLE_SCHEMAS[table]
    full = [tuple(r.get(n) for n in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))


def test_occupancy_of_a_device_that_moves_between_parks(spark, tmp_path):
    base, source, out = (str(tmp_path / n) for n in ("base", "source", "out"))
    first = [{"seq": 1, "dev_id": "w1", "datetime": "2024-01-01 10:00:00", "current": 5, "site": "a"},
             {"seq": 2, "dev_id": "w1", "datetime": "2024-01-01 11:00:00", "current": 7, "site": "b"},
             {"seq": 3, "dev_id": "w1", "datetime": "2024-01-02 09:00:00", "current": None, "site": "a"}]
    late = [{"seq": 4, "dev_id": "w1", "datetime": "2024-01-01 12:00:00", "current": 9, "site": "b"}]
    os.makedirs(source)
    _write(spark, base, WIFI.table, first + late)
    for number, rows in enumerate((first, late)):
        _write(spark, f"{source}/{number}", WIFI.table, rows)
        part = next(f for f in os.listdir(f"{source}/{number}/{WIFI.table}.parquet") if f.endswith(".parquet"))
        os.link(f"{source}/{number}/{WIFI.table}.parquet/{part}", f"{source}/{WIFI.table}-{number}.parquet")
        found = streams.occupancy_stream(spark, base, out_root=out, source_dir=source)
    got = normalise(tuple(r) for r in found.collect())
    spark.read.parquet(f"{base}/{WIFI.table}.parquet").toPandas().to_parquet(f"{source}/whole.parquet")
    sql = streams.OCCUPANCY_STREAM_SQL.replace(WIFI.table, f"read_parquet('{source}/whole.parquet')")
    assert got == normalise(duck(source + "/none", sql)[1]) and len(got) == 4


def test_wear_of_a_device_in_both_counter_feeds(spark, tmp_path):
    base = str(tmp_path / "base")
    at = ["2024-01-01 10:00:00", "2024-01-01 12:00:00"]
    _write(spark, base, BIDIRECTIONAL.table, [{"seq": k, "dev_id": "d", "datetime": t, "count1": 10 * k, "site": "a"} for k, t in enumerate(at, 1)])
    _write(spark, base, INFRARED.table, [{"seq": k, "dev_id": "d", "datetime": t, "peopleCount": 100 * k, "site": "a"} for k, t in enumerate(at, 1)])
    sensor = {"difficulty": "Blue", "trail_type": "x", "device": "d", "last_maintenance": at[0], "site": "a"}
    _write(spark, base, "trail_sensors", [sensor | {"trail_id": 1, "name": "one", "counter": "nonNegDifCount1"},
                                          sensor | {"trail_id": 2, "name": "two", "counter": "nonNegPeopleCount"}])
    found = streams.live_trail_wear(spark, base, out_root=str(tmp_path / "out"))
    assert sorted((r.trail_id, r.riders, r.outcome) for r in found.collect()) == [(1, 10, "ok"), (2, 100, "ok")]
    assert sensors.trail_wear(spark, base).count() == 2
