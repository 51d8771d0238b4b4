"""Condition-model panel features and labels checked by hand on a small built input."""

import datetime as dt

from trailpulse.operators import condition

D = dt.date


def test_panel_features_and_labels(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    daily = spark.createDataFrame([(1, d, 10 * (i + 1)) for i, d in enumerate(days)],
                                  "trail_id long, date date, riders long")
    trail_map = spark.createDataFrame([(1, "s", "T", dt.datetime(2024, 1, 3, 5, 0))],
                                      "trail_id long, site string, name string, last_maintenance timestamp_ntz")
    weather = spark.createDataFrame([(1, "w", dt.datetime(2024, 1, 1, 0), 10.0, 50.0, 2.0, "s")],
                                    "seq long, dev_id string, datetime timestamp_ntz, airTemperature double, "
                                    "relativeHumidity double, windSpeed double, site string")
    posts = spark.createDataFrame([(1, "yellow", dt.datetime(2024, 1, 2, 9)), (1, "red", dt.datetime(2024, 1, 9, 9))],
                                  "trail_id long, status string, posted_at timestamp_ntz")
    rows = {r.date: r for r in condition.condition_panel(daily, trail_map, weather, posts).collect()}
    riders = {d: 10 * (i + 1) for i, d in enumerate(days)}
    for d, r in rows.items():
        window = [riders[x] for x in riders if d - dt.timedelta(days=6) <= x <= d]
        assert r.riders_7d == sum(window)
        assert r.wear == sum(v for x, v in riders.items() if D(2024, 1, 3) <= x <= d)
        assert r.red_next_7d == (1.0 if d < D(2024, 1, 9) and d >= D(2024, 1, 2) else 0.0)
        assert r.status_posts_30d == (d >= D(2024, 1, 2)) + (d >= D(2024, 1, 9))
        assert r._labelled == (d <= D(2024, 1, 5))
    assert rows[D(2024, 1, 1)].humidity_7d == 50.0
    assert rows[D(2024, 1, 10)].humidity_7d == 50.0


def test_alerts_give_probabilities_per_trail(spark):
    rows = []
    for trail in (1, 2, 3, 4):
        for i in range(40):
            red = 1.0 if (trail % 2 == 0 and i % 3 == 0) else 0.0
            rows.append((trail, "s", "T", D(2024, 1, 1) + dt.timedelta(days=i), float(100 * trail + i), float(i),
                         50.0, 2.0, 10.0, float(trail), red, i < 33))
    panel = spark.createDataFrame(rows, "trail_id long, site string, name string, date date, riders_7d double, "
                                        "wear double, humidity_7d double, wind_7d double, temperature_7d double, "
                                        "status_posts_30d double, red_next_7d double, _labelled boolean")
    out = condition.condition_alerts(panel).collect()
    assert sorted(r.trail_id for r in out) == [1, 2, 3, 4]
    assert all(0.0 <= r.red_probability <= 1.0 for r in out)


def test_worn_trails_raise_alerts(spark):
    """Made-up panel: a trail is marked red within a week exactly when its wear is high, which is rare."""
    rows = [(trail, "s", "T", D(2024, 1, 1) + dt.timedelta(days=i), 10.0, wear, 50.0, 2.0, 10.0, 0.0, float(wear > 900), i < 33)
            for trail in range(20) for i in range(40) for wear in [float((trail * 97 + i * 25) % 1000)]]
    panel = spark.createDataFrame(rows, "trail_id long, site string, name string, date date, riders_7d double, "
                                        "wear double, humidity_7d double, wind_7d double, temperature_7d double, "
                                        "status_posts_30d double, red_next_7d double, _labelled boolean")
    out = condition.condition_alerts(panel).collect()
    assert len(out) == 20 and condition.held_out_auc(panel) > 0.95
    assert all(r.alert for r in out if r.wear > 900) and not any(r.alert for r in out if r.wear < 700)
    assert any(r.alert for r in out)


def test_trails_without_a_sensor_are_covered(spark):
    daily = spark.createDataFrame([(1, D(2024, 1, 1), 10), (1, D(2024, 1, 2), 30)], "trail_id long, date date, riders long")
    trails = spark.createDataFrame([(1, "s", "T", None), (2, "s", "U", None)], "trail_id long, site string, name string, last_maintenance timestamp_ntz")
    weather = spark.createDataFrame([], "datetime timestamp_ntz, airTemperature double, relativeHumidity double, windSpeed double, site string")
    posts = spark.createDataFrame([], "trail_id long, status string, posted_at timestamp_ntz")
    rows = condition.condition_panel(daily, trails, weather, posts).collect()
    assert len(rows) == 4 and all(r.riders_7d == 25 for r in rows if r.trail_id == 2)
