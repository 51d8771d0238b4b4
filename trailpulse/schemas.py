"""Explicit schemas of the stored tables and the specs of the six sensor feeds.

Tables are always read with these schemas rather than inferred ones, so a
device ID never turns into a number and a new upload cannot change types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

KEY_COLUMNS = ("seq", "dev_id", "datetime", "site")


def _feed_schema(measures: list[tuple[str, DataType]]) -> StructType:
    return StructType(
        [StructField("seq", LongType()), StructField("dev_id", StringType()), StructField("datetime", StringType())]
        + [StructField(name, dtype) for name, dtype in measures]
        + [StructField("site", StringType())])


def _longs(*names: str) -> list[tuple[str, DataType]]:
    return [(n, LongType()) for n in names]


def _doubles(*names: str) -> list[tuple[str, DataType]]:
    return [(n, DoubleType()) for n in names]


@dataclass(frozen=True)
class FeedSpec:
    """How one sensor family is stored and cleaned.

    ``drop`` lists columns removed during cleaning (absent ones are ignored),
    ``floor_zero`` columns whose negatives become 0 and ``clamp`` columns held
    to ``clamp_range``.  Every other measure passes through unchanged.
    """

    family: str
    table: str
    schema: StructType
    drop: tuple[str, ...] = ()
    floor_zero: tuple[str, ...] = ()
    clamp: tuple[str, ...] = ()
    clamp_range: tuple[int, int] = (0, 200)

    @property
    def measures(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in KEY_COLUMNS]

    @property
    def kept(self) -> list[str]:
        return [m for m in self.measures if m not in self.drop]

    def dtype(self, column: str) -> DataType:
        return self.schema[column].dataType


# Measures and cleaning rules per family.  Column names (typos included) are
# those the park's sensor uploads carry; the dropped and clamped lists are the
# documented cleaning rules for each family.
BIDIRECTIONAL = FeedSpec(
    family="infrared_bi_directional", table="bidir_readings",
    schema=_feed_schema(_longs("count1", "count2", "nonNegDifCount1", "nonNegDifCount2", "nonNegDigActivity")
                        + _doubles("battery") + _longs("activity")),
    drop=("battery", "activity"),
    clamp=("nonNegDifCount1", "nonNegDifCount2", "nonNegDigActivity"))

INFRARED = FeedSpec(
    family="infrared_counters", table="people_readings",
    schema=_feed_schema(_longs("peopleCount", "nonNegPeopleCount") + _doubles("battery")),
    drop=("battery",),
    floor_zero=("peopleCount", "nonNegPeopleCount"))

WIFI = FeedSpec(
    family="wifi_counter", table="wifi_readings",
    schema=_feed_schema(_longs("new", "current", "total", "newDiff", "currentDiff", "totalDiff")),
    drop=("newDiff", "currentDiff", "totalDiff"),
    floor_zero=("new", "current", "total"))

WEATHER = FeedSpec(
    family="weather_station", table="weather_readings",
    schema=_feed_schema(_doubles("airTemperature", "airTemeratureDiff", "atmosphericPressure",
                                 "atmosphericPressureDiff", "gustSpeed", "gustSpeedDiff", "relativeHumidity",
                                 "relativeHumidityDiff", "windSpeed", "windSpeedDiff", "windDirection",
                                 "windDirectionDiff")),
    drop=("airTemeratureDiff", "airTemperatureDiff", "atmosphericPressureDiff", "gustSpeedDiff",
          "relativeHumidityDiff", "windSpeedDiff", "windDirectionDiff", "windDirection"))

OBJECTS = FeedSpec(
    family="object_detection", table="object_readings",
    schema=_feed_schema(_longs("peopleLeftUp", "peopleRightDown", "bikesLeftUp", "bikesRightDown", "carsLeftUp",
                               "carsRightDown", "busesLeftUp", "busesRightDown", "trucksLeftUp", "trucksRightDown")),
    drop=("peopleLeftUp", "peopleRightDown", "trucksLeftUp", "trucksRightDown"),
    floor_zero=("bikesLeftUp", "bikesRightDown", "carsLeftUp", "carsRightDown", "busesLeftUp", "busesRightDown"))

VIBRATION = FeedSpec(
    family="vibration_counters", table="vibration_readings",
    schema=_feed_schema(_longs("workCount", "workCountDiff") + _doubles("battery", "batteryDiff")),
    drop=("battery", "batteryDiff", "workCount"),
    floor_zero=("workCountDiff",))

# All six feeds, in the order the whole cleaning job reports them.
ALL_FEEDS = (BIDIRECTIONAL, INFRARED, WIFI, WEATHER, OBJECTS, VIBRATION)
FEEDS_BY_TABLE = {spec.table: spec for spec in ALL_FEEDS}
FEEDS_BY_FAMILY = {spec.family: spec for spec in ALL_FEEDS}

# Families stacked into the combined device tables, in precedence order: a
# device listed by a later family replaces its rows from earlier ones.
STACK_ORDER = (WEATHER, WIFI, OBJECTS, BIDIRECTIONAL, INFRARED)

TRAIL_SENSORS = StructType([
    StructField("trail_id", LongType()), StructField("name", StringType()), StructField("difficulty", StringType()),
    StructField("trail_type", StringType()), StructField("device", StringType()), StructField("counter", StringType()),
    StructField("last_maintenance", StringType()), StructField("site", StringType())])

TRAIL_FEATURES = StructType([
    StructField("trail_id", LongType()), StructField("site", StringType()), StructField("source_file", StringType()),
    StructField("feature_no", IntegerType()), StructField("feature", StringType())])

PARK_USERS = StructType([
    StructField("id", LongType()), StructField("email", StringType()), StructField("role", StringType()),
    StructField("current_points", DoubleType()), StructField("total_points", DoubleType()),
    StructField("current_jobs", ArrayType(StringType()))])

CHALLENGES = StructType([
    StructField("id", LongType()), StructField("user_id", LongType()), StructField("created_date", TimestampNTZType()),
    StructField("point_adder", DoubleType()), StructField("trail_id", LongType())])

RIDE_PINGS = StructType([
    StructField("ping_id", LongType()), StructField("challenge_id", LongType()), StructField("user_id", LongType()),
    StructField("ts", TimestampType()), StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("received_at", TimestampType())])

FORM_POSTS = StructType([
    StructField("post_id", LongType()), StructField("posted_at", TimestampNTZType()), StructField("action", StringType()),
    StructField("actor_id", LongType()), StructField("user_id", LongType()), StructField("email", StringType()),
    StructField("role", StringType()), StructField("trail_id", LongType()), StructField("trail_name", StringType()),
    StructField("status", StringType()), StructField("day", StringType()), StructField("start_time", StringType()),
    StructField("end_time", StringType()), StructField("time_text", StringType()), StructField("site", StringType())])

FEED_UPLOADS = StructType([
    StructField("upload_id", LongType()), StructField("family", StringType()), StructField("site", StringType()),
    StructField("file_name", StringType()), StructField("content", StringType())])

DEVICE_REGISTRY = StructType([
    StructField("object_id", LongType()), StructField("dev_id", StringType()), StructField("device_type", StringType()),
    StructField("site", StringType()), StructField("latitude", DoubleType()), StructField("longitude", DoubleType())])

AVAILABILITY = StructType([
    StructField("availability_id", LongType()), StructField("volunteer_id", LongType()), StructField("day", StringType()),
    StructField("start_time", IntegerType()), StructField("end_time", IntegerType()),
    StructField("booked", BooleanType())])

TABLE_SCHEMAS: dict[str, StructType] = {
    **{spec.table: spec.schema for spec in ALL_FEEDS},
    "trail_sensors": TRAIL_SENSORS,
    "trail_features": TRAIL_FEATURES,
    "park_users": PARK_USERS,
    "challenges": CHALLENGES,
    "ride_pings": RIDE_PINGS,
    "form_posts": FORM_POSTS,
    "feed_uploads": FEED_UPLOADS,
    "device_registry": DEVICE_REGISTRY,
}
