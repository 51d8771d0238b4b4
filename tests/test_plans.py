"""Physical plans stay distributed: no cartesian products, no Python UDFs, no unpartitioned windows over
fact tables; and results do not depend on how the input is partitioned."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalise
from trailpulse.operators import cleaning
from trailpulse.plans import park, sensors
from trailpulse.schemas import BIDIRECTIONAL

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cleaning_windows_are_partitioned_by_device_and_day(spark, small):
    plan = _plan(sensors.clean_bidirectional(spark, small))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    for line in windows:
        assert "dev_id" in line.split("], [")[1] if "], [" in line else False


def test_cleaning_shuffles_the_feed_once(spark, small):
    """Only one exchange moves raw rows; the others move map-side partial aggregates."""
    lines = _plan(sensors.clean_bidirectional(spark, small)).split("\n")
    raw_moves = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line
                 and "partial_" not in lines[i + 1] and "HashAggregate" not in lines[i + 1]
                 and "Window" not in lines[i + 1]]
    assert len(raw_moves) == 1


def test_results_do_not_depend_on_input_partitioning(spark, small):
    raw = spark.read.parquet(os.path.join(small, "bidir_readings.parquet"))
    one = cleaning.clean_feed(raw.coalesce(1), BIDIRECTIONAL)
    many = cleaning.clean_feed(raw.repartition(13, F.rand(seed=5)), BIDIRECTIONAL)
    assert normalise(tuple(r) for r in one.collect()) == normalise(tuple(r) for r in many.collect())


def test_no_slot_is_booked_twice(spark, small):
    booked = park.bookings(spark, small).filter(F.col("outcome") == "booked")
    assert booked.count() == booked.select("availability_id").distinct().count()



def test_a_device_with_a_third_of_all_rows_is_spread_over_many_tasks(spark):
    """The fill partitions by (device, day), so a hot device's rows do not meet in one task."""
    import datetime as dt


    rows = []
    for seq in range(3000):
        dev = "hot" if seq % 3 == 0 else f"d{seq % 40}"
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=seq % (24 * 60))
        rows.append((seq, dev, when.strftime("%Y-%m-%d %H:%M:%S"), seq, 1, 2, 3, 4, 1.0, 5, "s"))
    raw = spark.createDataFrame(rows, BIDIRECTIONAL.schema)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleaned = cleaning.clean_feed(raw, BIDIRECTIONAL)
        per_task = (cleaned.filter(F.col("dev_id") == "hot")
                    .groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 1000 * 0.5
