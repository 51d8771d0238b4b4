"""Next-week hourly rider forecast per trail from counter history and weather.

For every trail the whole record gives an hour-of-week profile (mean riders
at that hour of the week) and a level (the last week's mean over the trail's
mean).  A linear regression fitted across all trails combines profile,
level-adjusted profile and the park's weather at the same hour a week earlier.
Each past hour is described as a future one is: its own value is left out of
its profile, and its level comes from the week before.  Everything is grouped
aggregation, joins and one distributed regression fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 168
HORIZON_HOURS = WEEK
WEATHER_FEATURES = ("airTemperature", "relativeHumidity", "windSpeed")
FEATURES = ("profile", "level_profile", *WEATHER_FEATURES)


def hour_of_week(ts: Column) -> Column:
    """0 = Monday 00:00 ... 167 = Sunday 23:00."""
    return ((F.dayofweek(ts) + 5) % 7) * 24 + F.hour(ts)


def site_weather(weather_clean: DataFrame) -> DataFrame:
    """Mean weather per park and hour (several stations per park average)."""
    return weather_clean.groupBy("site", F.col("datetime").alias("hour")).agg(
        *[F.avg(c).alias(c) for c in WEATHER_FEATURES])


def _with_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the weather one week before each row's hour; a missing value takes the park's mean, else that of all parks."""
    lagged = weather.select("site", F.timestamp_add("HOUR", F.lit(WEEK), "hour").alias("hour"), *WEATHER_FEATURES)
    usual = weather.groupBy("site").agg(*[F.avg(c).alias(f"_{c}") for c in WEATHER_FEATURES])
    overall = weather.agg(*[F.avg(c).alias(c) for c in WEATHER_FEATURES]).first()
    return rows.join(lagged, ["site", "hour"], "left").join(usual, "site", "left").withColumns(
        {c: F.coalesce(c, f"_{c}", F.lit(overall[c] or 0.0)) for c in WEATHER_FEATURES})


def fit_and_forecast(hourly: DataFrame, trail_sites: DataFrame, weather: DataFrame, last: dt.datetime | None = None,
                     horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Forecast riders of every trail for ``horizon_hours`` after ``last`` (default: the last hour of the whole record).

    ``hourly`` has (trail_id, hour, riders); ``trail_sites`` maps trail_id to
    site; ``weather`` is :func:`site_weather`.  Later hours are not used.  Without any riders there is no forecast.
    """
    history = hourly.filter(F.col("riders").isNotNull())
    last = last or history.agg(F.max("hour")).first()[0]
    if last is None:
        return history.select("trail_id", "hour", F.lit(0.0).alias("forecast_riders"))
    end = F.lit(last).cast("timestamp_ntz")
    rows = history.filter(F.col("hour") <= end).select(
        "trail_id", "hour", "riders", hour_of_week(F.col("hour")).alias("how"),
        F.floor(F.timestamp_diff("HOUR", F.col("hour"), end) / WEEK).alias("week"))
    sites = trail_sites.select("trail_id", "site").distinct()
    trails = rows.groupBy("trail_id").agg(F.avg("riders").alias("mean")).join(sites, "trail_id")
    same_hour = rows.groupBy("trail_id", "how").agg(F.sum("riders").alias("total"), F.count("riders").alias("n"))
    recent = rows.groupBy("trail_id", (F.col("week") - 1).alias("week")).agg(F.avg("riders").alias("recent"))

    def described(wanted: DataFrame, own: Column, own_count: int) -> DataFrame:
        others = F.col("n") - own_count
        profile = F.coalesce(F.when(others > 0, (F.col("total") - own) / others), F.col("mean"))
        level = F.coalesce(F.col("recent") / F.greatest("mean", F.lit(1e-9)), F.lit(1.0))
        joined = wanted.join(trails, "trail_id").join(same_hour, ["trail_id", "how"], "left").join(recent, ["trail_id", "week"], "left")
        features = joined.withColumn("profile", profile).withColumn("level_profile", F.col("profile") * level)
        return assembler.transform(_with_weather(features, weather))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="riders", regParam=0.1).fit(described(rows, F.col("riders"), 1))
    future = (trails.select("trail_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("k"))
              .select("trail_id", F.timestamp_add("HOUR", F.col("k"), end).alias("hour"), F.lit(-1).cast("bigint").alias("week"))
              .withColumn("how", hour_of_week(F.col("hour"))))
    scored = model.transform(described(future, F.lit(0), 0))
    return scored.select("trail_id", "hour", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_riders"))
