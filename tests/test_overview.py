"""Staff dashboard and maintenance roster against plain replays in Python."""

import datetime as dt
import os

import pytest

from trailpulse.operators import volunteers
from trailpulse.plans import park, sensors

AT = sensors.DEFAULT_AS_OF


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dashboard_agrees_with_the_single_reports(spark, base, tmp_path):
    posts = [r for r in spark.read.parquet(f"{base}/form_posts.parquet").collect()]
    booked = [b for b in park.bookings(spark, base).collect() if b.outcome == "booked"]
    completions = park.complete_maintenance(spark, base, out_root=str(tmp_path)).collect()
    status = {t.trail_id: t.status for t in park.imported_trails(spark, base).collect()}
    changes = [(p.post_id, p.trail_id, p.status.strip(" \t").lower()) for p in posts if p.action == "set_status"]
    for _, trail, new in sorted(changes + [(c.post_id, c.trail_id, "green") for c in completions if c.freed]):
        status[trail] = new
    times = {(p.trail_id, p.day.strip(" \t"), *(int(t.split(":")[0]) * 60 + int(t.split(":")[1]) for t in (p.start_time, p.end_time)))
             for p in posts if p.action == "complete" and p.trail_id and all(volunteer_time(t) for t in (p.start_time, p.end_time))}
    still_open = [b for b in booked if (b.trail_id, b.day, b.start_time, b.end_time) not in times]
    last = {r.trail_id: r.last_maintenance for r in park.record_maintenance(spark, base, out_root=str(tmp_path)).collect()}
    now = {r.trail_id: r.riders for r in sensors.trail_riders(spark, base, AT).collect()}
    people = {r.site: r.occupancy for r in sensors.park_occupancy(spark, base, AT).collect()}

    rows = park.operations_dashboard(spark, base, out_root=str(tmp_path)).collect()
    assert len(rows) == park.imported_trails(spark, base).count()
    history = {(r.trail_id, r.at): r for r in park.trail_wear_history(spark, base).filter(f"at = timestamp_ntz'{AT}'").collect()}
    for r in rows:
        assert (r.status, r.riders_now, r.last_maintenance, r.park_people) == (status[r.trail_id], now.get(r.trail_id), last.get(r.trail_id), people.get(r.site))
        assert r.open_bookings == sum(b.trail_id == r.trail_id for b in still_open)
        wear = history.get((r.trail_id, AT))
        if wear and wear.maintained_at == r.last_maintenance:
            assert r.riders_since_maintenance == (wear.riders if wear.outcome == "ok" else None)


def volunteer_time(text):
    try:
        dt.datetime.strptime(text or "", "%H:%M")
        return True
    except ValueError:
        return False


def test_roster_gives_the_nth_trail_the_nth_slot(spark):
    due = [(k, "s" if k % 3 else "t", f"n{k}", [None, 5, 9, 5][k % 4]) for k in range(12)] + [(99, "u", "n", 1)]
    users = [(v, f"v{v}@x.io", "volunteer" if v % 7 else "admin") for v in range(60)]
    slots = [(1000 - 3 * v - k, v, "4", 60 * k, 90, "t" if v % 5 == 0 else "s") for v in range(70) for k in range(3)]
    busy = {5, 11, 58}
    offers = volunteers.offered_slots(
        spark.createDataFrame(users, "id long, email string, role string"),
        spark.createDataFrame(slots, "availability_id long, volunteer_id long, day string, start_time int, end_time int, site string"),
        spark.createDataFrame([(v,) for v in busy], "volunteer_id long"))
    found = volunteers.maintenance_roster(spark.createDataFrame(due, "trail_id long, site string, name string, riders_since_maintenance long"), offers, shares=4)
    want = []
    for site in "stu":
        own = sorted((d for d in due if d[1] == site), key=lambda d: (d[3] is None, -(d[3] or 0), d[0]))
        free = sorted(min(s for s in slots if s[1] == v and s[3] < s[4]) for v, _, role in users if role == "volunteer" and v not in busy)
        free = [s for s in free if s[5] == site]
        for n, trail in enumerate(own):
            want.append((trail[0], n + 1, *(free[n][:2] if n < len(free) else (None, None))))
    rows = found.collect()
    assert sorted((r.trail_id, r.priority, r.availability_id, r.volunteer_id) for r in rows) == sorted(want)
    taken = [r.volunteer_id for r in rows if r.volunteer_id is not None]
    assert len(taken) == len(set(taken)) > 0


def test_roster_covers_the_due_trails_of_the_dashboard(spark, base, tmp_path):
    due = park.operations_dashboard(spark, base, out_root=str(tmp_path)).filter("status = 'red' and open_bookings = 0")
    roster = park.maintenance_roster(spark, base, out_root=str(tmp_path))
    columns = ["trail_id", "site", "name", "riders_since_maintenance"]
    assert sorted(map(str, roster.select(*columns).collect())) == sorted(map(str, due.select(*columns).collect()))
