"""Diversion audit, rider counts by position and maintenance forecast on small built tables, against plain Python."""

import datetime as dt
import math
import random

from trailpulse.operators import diversion, wear_forecast

T = dt.datetime


def test_audit_sees_each_trail_as_it_was_at_the_challenge(spark):
    trails = spark.createDataFrame([(1, "s", "Blue", "green"), (2, "s", "Blue", "green"), (3, "s", "Black", "red"), (4, "t", "Blue", None)],
                                   "trail_id long, site string, difficulty string, status string")
    posts = [(2, 1, T(2024, 1, 1, 9, 30), "red"), (2, 5, T(2024, 1, 1, 10, 20), "green"), (2, 3, T(2024, 1, 1, 10, 40), "red"), (1, 9, T(2024, 1, 2), None)]
    hourly = [(1, T(2024, 1, 1, 10), 7), (2, T(2024, 1, 1, 10), 3), (2, T(2024, 1, 2), 8)]
    challenges = [(10, 1, T(2024, 1, 1, 10, 10)), (11, 1, T(2024, 1, 1, 10, 20)), (12, 1, T(2024, 1, 1, 10, 59)), (13, 2, T(2024, 1, 1, 9, 10)),
                  (14, 3, T(2024, 1, 1, 10)), (15, 4, T(2024, 1, 1, 10)), (16, 1, T(2024, 1, 2, 0, 5)), (17, 99, T(2024, 1, 1)), (18, None, T(2024, 1, 1))]
    rows = diversion.diversion_audit(
        spark.createDataFrame(challenges, "id long, trail_id long, created_date timestamp_ntz"), trails,
        spark.createDataFrame(posts, "trail_id long, post_id long, posted_at timestamp_ntz, status string"),
        spark.createDataFrame(hourly, "trail_id long, hour timestamp_ntz, riders long")).collect()
    assert {r.challenge_id: (r.status, r.riders, r.best_trail_id, r.best_riders) for r in rows} == {
        10: ("green", 7, 1, 7), 11: ("green", 7, 2, 3), 12: ("green", 7, 2, 3), 13: ("green", None, 1, None),
        14: ("red", None, None, None), 15: (None, None, 4, None), 16: (None, None, 2, 8)}


def test_forecast_repeats_the_usual_week(spark):
    as_of = T(2024, 3, 1, 5)
    # Trail 1 has 10 riders at noon of every day, trail 2 none at all, trail 3 no readings lately.
    hours = [as_of - dt.timedelta(hours=h) for h in range(24 * 21)]
    hourly = [(1, h, 10 if h.hour == 12 else 0) for h in hours] + [(2, h, 0) for h in hours] + [(3, T(2023, 1, 1), 50), (1, T(2024, 3, 2), 10 ** 6)]
    wear = spark.createDataFrame([(1, 100, "ok"), (2, 100, "ok"), (3, 100, "ok"), (4, None, "no_reading")], "trail_id long, riders long, outcome string")
    table = spark.createDataFrame(hourly, "trail_id long, hour timestamp_ntz, riders long")

    def due(threshold):
        return {r.trail_id: r.due_at for r in wear_forecast.maintenance_forecast(wear, table, as_of, threshold).collect()}

    assert due(100) == due(1) == {1: as_of, 2: as_of, 3: as_of}
    assert due(101) == due(110) == {1: T(2024, 3, 1, 12), 2: None, 3: None}
    assert due(111)[1] == T(2024, 3, 2, 12)
    assert due(170)[1] == T(2024, 3, 7, 12)
    assert due(171)[1] == T(2024, 3, 8, 12)
    assert due(100 + 70 * 52 + 5)[1] == T(2024, 3, 1, 12) + dt.timedelta(weeks=52)
    assert due(2 ** 63 - 1) == {1: None, 2: None, 3: None}
