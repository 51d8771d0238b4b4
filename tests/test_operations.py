"""Sequential park operations checked against brute-force replays on hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trailpulse.operators import accounts, network, trails, volunteers
from trailpulse.schemas import FORM_POSTS, PARK_USERS, RIDE_PINGS

UTC = dt.timezone.utc


def _posts(spark, rows):
    """Form posts from partial dicts (all other fields NULL)."""
    names = FORM_POSTS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, FORM_POSTS)


def _post(post_id, action, **fields):
    return {"post_id": post_id, "posted_at": dt.datetime(2024, 1, 1), "action": action, "site": "s", **fields}


def test_availability_rules(spark):
    rows = [_post(1, "add_availability", actor_id=7, day=" \t12\t", start_time="9:05", end_time="17:00"),
            _post(2, "add_availability", actor_id=7, day="12", start_time="9am", end_time="17:00"),
            _post(3, "add_availability", actor_id=7, day="12", start_time=None, end_time="17:00"),
            _post(4, "add_availability", actor_id=7, day="  ", start_time="9:00", end_time="17:00"),
            _post(5, "add_availability", actor_id=7, day="12", start_time="18:00", end_time="08:00"),
            _post(6, "add_availability", actor_id=7, day="12", start_time="24:00", end_time="25:00"),
            _post(7, "add_availability", actor_id=7, day="12", start_time="", end_time="10:30:00")]
    slots, rejected = volunteers.ingest_availability(_posts(spark, rows))
    assert {(r.availability_id, r.day, r.start_time, r.end_time) for r in slots.collect()} == {
        (1, "12", 545, 1020), (5, "12", 1080, 480)}
    assert {r.post_id: r.reason for r in rejected.collect()} == {
        2: "bad_time", 3: "missing_field", 4: "missing_field", 6: "bad_time", 7: "bad_time"}


def _slot_rows(spark, rows):
    return spark.createDataFrame(rows, "availability_id long, volunteer_id long, day string, start_time int, "
                                       "end_time int, booked boolean")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "post_id long, email string, trail_id long, day string, start_time int, "
                                       "end_time int, valid boolean, volunteer_id long")


def test_containment_is_inclusive(spark):
    slots = _slot_rows(spark, [(1, 5, "3", 540, 720, False)])
    reqs = _requests(spark, [(10, None, 1, "3", 540, 720, True, None), (11, None, 1, "3", 600, 660, True, None),
                             (12, None, 1, "3", 539, 600, True, None)])
    pairs = volunteers.containing_slots(reqs.drop("volunteer_id"), slots)
    assert sorted(r.post_id for r in pairs.collect()) == [10, 11]


def _brute_force_book(requests, slots):
    taken, out = set(), {}
    for r in sorted(requests, key=lambda r: r[0]):
        post_id, _, _, day, start, end, valid, volunteer = r
        if volunteer is None or not valid:
            out[post_id] = None
            continue
        options = sorted(s[0] for s in slots if s[1] == volunteer and s[2] == day and s[3] <= start and s[4] >= end
                         and s[0] not in taken)
        out[post_id] = options[0] if options else None
        if options:
            taken.add(options[0])
    return out


def test_booking_takes_first_free_slot_in_request_order(spark):
    slots = [(1, 5, "3", 480, 1020, False), (2, 5, "3", 540, 660, False)]
    reqs = [(10, None, 1, "3", 540, 600, True, 5), (11, None, 1, "3", 780, 840, True, 5),
            (12, None, 1, "3", 600, 660, True, 5)]
    got = {r.post_id: (r.availability_id, r.outcome) for r in
           volunteers.book_volunteers(_requests(spark, reqs), _slot_rows(spark, slots)).collect()}
    assert got == {10: (1, "booked"), 11: (None, "no_slot"), 12: (2, "booked")}


def test_booking_matches_brute_force_on_random_requests(spark):
    rng = random.Random(3)
    slots, reqs = [], []
    for i in range(120):
        start = rng.randrange(0, 1400)
        end = start + rng.randrange(-60, 600) if rng.random() > 0.1 else start - 30
        slots.append((i + 1, rng.randrange(4), str(rng.randrange(3)), start, min(end, 1439), False))
    for i in range(200):
        start = rng.randrange(0, 1400)
        end = start + rng.randrange(-120, 300)
        valid = rng.random() > 0.1
        reqs.append((1000 + i, None, 1, str(rng.randrange(3)), start, max(0, min(end, 1439)), valid,
                     rng.choice([0, 1, 2, 3, None])))
    got = {r.post_id: r.availability_id for r in
           volunteers.book_volunteers(_requests(spark, reqs), _slot_rows(spark, slots)).collect()}
    assert got == _brute_force_book(reqs, slots)


def test_a_busy_day_is_booked_in_small_clusters(spark):
    rng = random.Random(5)
    slots = [(i + 1, 7, "1", at, at + rng.randrange(5, 19), False) for i, at in enumerate(rng.choice(range(0, 1420, 20)) for _ in range(300))]
    reqs = [(1000 + i, None, 1, "1", at, at + 3, True, 7) for i, at in enumerate(rng.randrange(0, 1430) for _ in range(400))]
    clusters = volunteers.slot_clusters(_requests(spark, reqs), _slot_rows(spark, slots))
    assert {(r.low, r.cluster) for r in clusters.collect()} == {(s[3], s[3]) for s in slots}
    got = {r.post_id: r.availability_id for r in volunteers.book_volunteers(_requests(spark, reqs), _slot_rows(spark, slots)).collect()}
    assert got == _brute_force_book(reqs, slots)


def test_completion_frees_matching_bookings_once(spark):
    bookings = spark.createDataFrame(
        [(10, 5, 1, 7, "3", 540, 600, "booked"), (12, 5, 2, 7, "3", 600, 660, "booked")],
        "post_id long, volunteer_id long, availability_id long, trail_id long, day string, start_time int, "
        "end_time int, outcome string")
    posts = _posts(spark, [_post(20, "complete", trail_id=7, day=" 3", start_time="9:00", end_time="10:00"),
                           _post(21, "complete", trail_id=7, day="3", start_time="9:00", end_time="10:00"),
                           _post(5, "complete", trail_id=8, day="3", start_time="10:00", end_time="11:00")])
    result, freed = volunteers.complete_maintenance(posts, bookings)
    assert {r.post_id: (r.freed, r.outcome) for r in result.collect()} == {
        20: (1, "completed"), 21: (0, "nothing_booked"), 5: (0, "nothing_booked")}
    assert [r.availability_id for r in freed.collect()] == [1]


def _pings(spark, rows):
    return spark.createDataFrame(rows, RIDE_PINGS)


def _users(spark, rows):
    return spark.createDataFrame(rows, PARK_USERS)


def test_user_changes_follow_post_order(spark):
    users = _users(spark, [(1, "a@x.io", "customer", 5.0, 5.0, None), (2, "b@x.io", "volunteer", 0.0, 0.0, ["T"])])
    posts = _posts(spark, [
        _post(10, "edit_user", user_id=1, email="a2@x.io", role="admin"),
        _post(11, "delete_user", user_id=2),
        _post(12, "edit_user", user_id=2, email="late@x.io", role="customer"),
        _post(13, "edit_user", user_id=20, email="early@x.io", role="admin"),
        _post(20, "signup", email="new@x.io"),
        _post(21, "edit_user", user_id=20, email="new2@x.io", role="admin"),
        _post(22, "add_user", email="staff@x.io", role="volunteer"),
        _post(23, "delete_user", user_id=99)])
    result, outcomes = accounts.apply_user_changes(users, posts)
    assert {r.id: (r.email, r.role, r.current_points) for r in result.collect()} == {
        1: ("a2@x.io", "admin", 5.0), 20: ("new2@x.io", "admin", 0.0), 22: ("staff@x.io", "volunteer", 0.0)}
    assert {r.post_id: r.outcome for r in outcomes.collect()} == {
        10: "applied", 11: "applied", 12: "unknown_user", 13: "unknown_user", 20: "applied", 21: "applied",
        22: "applied", 23: "unknown_user"}


def test_awards_count_each_challenge_once(spark):
    users = _users(spark, [(1, "a@x.io", "customer", None, 3.0, None), (2, "b@x.io", "customer", 1.0, 1.0, None)])
    ledger = spark.createDataFrame([(100, 1, 10.0), (100, 1, 10.0), (101, 1, 5.0)],
                                   "challenge_id long, user_id long, amount double")
    got = {r.id: (r.awarded, r.current_points, r.total_points) for r in accounts.award_points(users, ledger).collect()}
    assert got == {1: (15.0, 15.0, 18.0), 2: (0.0, 1.0, 1.0)}


def test_skill_tiers_at_boundaries(spark):
    pts = [30.0, 30.5, 130.0, 131.0, 500.0, 501.0, None, -4.0]
    users = _users(spark, [(i, None, "customer", p, 0.0, None) for i, p in enumerate(pts)])
    tiers = [r.tier for r in trails.skill_tier(users).orderBy("user_id").collect()]
    assert tiers == ["Green", "Blue", "Blue", "Black", "Black", "Double Black", "Green", "Green"]


def test_least_busy_prefers_measured_and_skips_red(spark):
    rows = [(1, "s", "n1", "Blue", "red", 0), (2, "s", "n2", "Blue", "Red", 0), (3, "s", "n3", "Blue", "yellow", 4),
            (4, "s", "n4", "Blue", "green", 4), (5, "s", "n5", "Blue", "green", None)]
    df = spark.createDataFrame(rows, "trail_id long, site string, name string, difficulty string, status string, "
                                     "people_count long")
    df = df.withColumn("status", F.lower("status"))
    assert [r.trail_id for r in trails.least_busy_trail(df).collect()] == [3]


def _trails(spark, paths):
    return spark.createDataFrame([(k, f"t{k}", [list(map(float, p)) for p in path]) for k, path in paths.items()],
                                 "trail_id long, name string, path array<array<double>>")


def test_routes_follow_example(spark):
    a, b, c = (0, 0), (1, 0), (2, 0)
    tr = _trails(spark, {1: [a, b], 2: [b, c], 3: [a, c], 4: [c]})
    starts = network.trail_start_nodes(tr, [1, 4])
    routes = network.routes_via_trail(tr, starts, target_trail_id=2).collect()
    assert [(r.from_position, r.to_position, r.hops, r.route) for r in routes] == [(0, 1, 2, ["t1", "t2"])]


def _plain_routes(paths, order, target, hop_limit):
    """All routes by following every edge of every path, depth first."""
    label = {}
    for k, path in sorted(paths.items()):
        label.update({(a, b): k for a, b in zip(path, path[1:])})
    found = []

    def walk(i, nodes):
        names = [label[e] for e in zip(nodes, nodes[1:])]
        if target in names:
            found.extend((i, j, len(names), tuple(nodes), tuple(f"t{n}" for n in names))
                         for j, k in enumerate(order) if j > i and paths[k][0] == nodes[-1])
        if hop_limit is None or len(names) < hop_limit:
            for a, b in label:
                if a == nodes[-1] and b not in nodes:
                    walk(i, [*nodes, b])

    for i, k in enumerate(order):
        walk(i, [paths[k][0]])
    return sorted(found)


@pytest.mark.parametrize("seed,hop_limit", [(1, None), (2, None), (3, 5), (4, None)])
def test_routes_match_depth_first_search(spark, seed, hop_limit):
    """Trails on a small grid, with loops, shared runs, repeated points and a copy of one trail."""
    rng = random.Random(seed)
    paths = {}
    for k in range(7):
        at = (rng.randrange(4), rng.randrange(3))
        paths[k] = [at]
        for _ in range(rng.randrange(0, 9)):
            at = (min(3, max(0, at[0] + rng.choice([-1, 0, 1]))), min(2, max(0, at[1] + rng.choice([-1, 0, 1]))))
            paths[k].append(at)
    paths[7], paths[8] = list(paths[2]), [(3, 2), (9, 9), (9, 8), (9, 7), (0, 0)]
    order = rng.sample(sorted(paths), 6)
    tr = _trails(spark, paths)
    for target in (8, 2, 7):
        got = network.routes_via_trail(tr, network.trail_start_nodes(tr, order), target, hop_limit).collect()
        rows = sorted((r.from_position, r.to_position, r.hops, tuple(tuple(map(int, n)) for n in r.nodes), tuple(r.route)) for r in got)
        assert rows == _plain_routes(paths, order, target, hop_limit)


def _replay(path, pings, radius):
    cursor, done = 0, None
    for ts, _, x, y in sorted(pings):
        if cursor < len(path) and ((x - path[cursor][0]) ** 2 + (y - path[cursor][1]) ** 2) ** 0.5 < radius:
            cursor += 1
            if cursor == len(path):
                done = ts
    return cursor, done
