"""Tables that can grow are joined by key and never pass through the driver."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trailpulse.streaming import store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(spark, tmp_path):
    """Challenges, users and trails as small files, which Spark takes for small tables."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))
    return {
        "challenges": save("challenges", [(1, 7, 5.0, 3), (2, 8, None, 3)], "id long, user_id long, point_adder double, trail_id long"),
        "users": save("users", [(7, 1.0, 1.0), (9, None, None)], "id long, current_points double, total_points double"),
        "trails": save("trails", [(3, [[0.0, 0.0], [1.0, 1.0]])], "trail_id long, path array<array<double>>"),
        "progress": save("progress", [(1, True), (2, True)], "challenge_id long, complete boolean")}


def test_a_batch_adds_one_file_to_each_folder(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 3).alias("month"))
    store.append_batch(rows, str(tmp_path), 0, "id", partition_by=("month",))
    files = list((tmp_path / "data").rglob("*.parquet"))
    assert len(files) == len({f.parent for f in files}) == store.BUCKETS * 3
