"""Wear over time against a plain look-up of every hour, with backdated, equal and unread maintenance times."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from trailpulse.operators import maintenance, usage
from trailpulse.plans import park
from trailpulse.schemas import FORM_POSTS

DAY = dt.datetime(2024, 1, 1)
MAP = ("trail_id long, name string, difficulty string, trail_type string, dev_id string, counter string, metric string, "
       "last_maintenance timestamp_ntz, site string")


def _hour(k):
    return DAY + dt.timedelta(hours=k)


def test_matches_a_look_up_of_every_hour(spark):
    rng = random.Random(8)
    trails = [(1, "a", None, None, "d1", "nonNegDifCount1", "count1", _hour(5), "s"), (2, "b", None, None, "d1", "nonNegDifCount2", "count2", None, "s"),
              (3, "a", None, None, "d2", "nonNegPeopleCount", "peopleCount", _hour(2), "t"), (4, "c", None, None, None, None, None, _hour(1), "s")]
    bidir = [(seq, "d1", _hour(rng.randrange(30)), *[rng.choice([None, rng.randrange(50)]) for _ in range(4)]) for seq in range(60)]
    people = [(seq, "d2", _hour(rng.randrange(30)), seq, 1) for seq in range(40)]
    records = [("s", "a", 20), ("s", "a", 5), ("s", "a", 11), ("s", "b", 40), ("s", "b", 0), ("t", "a", 9), ("t", "x", 1), ("s", "c", 3)]
    names = FORM_POSTS.fieldNames()
    posts = [{"post_id": 100 - k, "action": "record_maintenance", "site": site, "trail_name": name, "time_text": f"{_hour(h):%Y-%m-%d %H:%M:%S}"}
             for k, (site, name, h) in enumerate(records)] + [{"post_id": 1, "action": "record_maintenance", "site": "s", "trail_name": "a", "time_text": "soon"}]
    readings = usage.counter_readings(
        spark.createDataFrame(bidir, "seq long, dev_id string, datetime timestamp_ntz, count1 long, count2 long, nonNegDifCount1 long, nonNegDifCount2 long"),
        spark.createDataFrame(people, "seq long, dev_id string, datetime timestamp_ntz, peopleCount long, nonNegPeopleCount long"))
    trail_map = spark.createDataFrame(trails, MAP)
    times = maintenance.maintenance_times(trail_map, spark.createDataFrame([tuple(p.get(n) for n in names) for p in posts], FORM_POSTS))
    got = {tuple(r) for r in usage.wear_history(trail_map, readings, times).collect()}

    want = set()
    for trail, column, rows in ((1, 3, bidir), (2, 4, bidir), (3, 3, people)):
        first = {}
        for row in sorted(rows, reverse=True):
            first[row[2]] = row[column]
        own = next(t for t in trails if t[0] == trail)
        done = [t for t in [own[7]] if t] + [_hour(h) for site, name, h in records if (site, name) == (own[8], own[1])]
        for at, after in first.items():
            last = max((t for t in done if t <= at), default=None)
            before = first.get(last)
            riders = None if before is None or after is None else after - before
            want.add((trail, at, last, before, after, riders, "no_reading" if riders is None else "negative" if riders < 0 else "ok"))
    assert got == want


def test_matches_sql(spark, tables_dir):
    assert_matches_sql(park.trail_wear_history(spark, tables_dir), tables_dir, park.TRAIL_WEAR_HISTORY_SQL)


def test_last_hour_agrees_with_trail_wear(spark, data_root):
    """At any one time the history says what the report for this time says, if no record changes the map."""
    base = f"{data_root}/sf0.001"
    from trailpulse.plans import sensors
    trail_map, readings = sensors.trail_sensor_map(spark, base), sensors.counter_readings(spark, base)
    mapped = trail_map.filter("last_maintenance is not null").select("trail_id", F.col("last_maintenance").alias("maintained_at"))
    at = sensors.DEFAULT_AS_OF
    history = usage.wear_history(trail_map, readings, mapped).filter(F.col("at") == at)
    report = usage.trail_wear(trail_map, readings, at).filter(F.col("maintained_at") <= at).filter("after_count is not null")
    columns = ["trail_id", "maintained_at", "before_count", "after_count", "riders", "outcome"]
    assert sorted(map(str, history.filter("maintained_at is not null and after_count is not null").select(*columns).collect())) == sorted(map(str, report.select(*columns).collect()))
