"""The traffic forecast covers every trail-hour of the horizon and beats the trail mean on a held-out week."""

import datetime as dt
import os

from pyspark.sql import functions as F

from trailpulse.operators import forecast
from trailpulse.plans import sensors


def test_forecast_beats_trail_mean_on_held_out_week(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    hourly = sensors.hourly_riders(spark, base).filter(F.col("riders").isNotNull())
    cut = hourly.agg(F.max("hour")).first()[0] - dt.timedelta(hours=168)
    train = hourly.filter(F.col("hour") <= F.lit(cut).cast("timestamp_ntz"))
    weather = forecast.site_weather(sensors.clean_weather(spark, base))
    predicted = forecast.fit_and_forecast(train, sensors.trail_sensor_map(spark, base), weather, cut)
    assert predicted.count() == train.select("trail_id").distinct().count() * 168
    assert predicted.agg(F.min("hour")).first()[0] == cut + dt.timedelta(hours=1)
    held_out = hourly.filter(F.col("hour") > F.lit(cut).cast("timestamp_ntz"))
    mean = train.groupBy("trail_id").agg(F.avg("riders").alias("mean"))
    scored = held_out.join(predicted, ["trail_id", "hour"]).join(mean, "trail_id")
    row = scored.agg(F.avg(F.abs(F.col("riders") - F.col("forecast_riders"))).alias("model"),
                     F.avg(F.abs(F.col("riders") - F.col("mean"))).alias("mean")).first()
    assert row["model"] < row["mean"]


def test_old_history_counts_and_dead_sensors_share_the_start(spark):
    """Trail 1 has riders at noon only, the more recent weeks of trail 2 are missing, and there is no weather."""
    start = dt.datetime(2024, 1, 1)
    hours = [start + dt.timedelta(hours=k) for k in range(168 * 12)]
    rows = [(1, h, 50 if h.hour == 12 else 0) for h in hours] + [(2, h, 20 if h.hour == 12 else 0) for h in hours[: 168 * 4]]
    hourly = spark.createDataFrame(rows, "trail_id long, hour timestamp_ntz, riders long")
    sites = spark.createDataFrame([(1, "s"), (2, "s")], "trail_id long, site string")
    weather = spark.createDataFrame([], "site string, hour timestamp_ntz, airTemperature double, relativeHumidity double, windSpeed double")
    found = forecast.fit_and_forecast(hourly, sites, weather).collect()
    assert {r.hour for r in found if r.trail_id == 2} == {hours[-1] + dt.timedelta(hours=k) for k in range(1, 169)}
    for trail, riders in ((1, 50), (2, 20)):
        assert all(abs(r.forecast_riders - (riders if r.hour.hour == 12 else 0)) < 3 for r in found if r.trail_id == trail)
