"""Large feeds are cleaned in tasks of bounded size."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import normalise
from trailpulse.operators import cleaning
from trailpulse.schemas import BIDIRECTIONAL
from trailpulse.streaming import feeds, store


def _readings(spark, days):
    start = dt.datetime(2024, 1, 1)
    rows = [(n, f"d{n % 3}", (start + dt.timedelta(hours=n)).strftime("%Y-%m-%d %H:%M:%S"), n if n % 5 else None, 1, 2, 3, 4, 1.0, 5, "s")
            for n in range(24 * days)]
    return spark.createDataFrame(rows, BIDIRECTIONAL.schema)


def test_cleaning_deals_a_large_feed_to_more_tasks(spark, monkeypatch):
    """However well the rows compress, a task of the fill gets a bounded number of them."""
    raw = _readings(spark, 40)
    few = cleaning.clean_feed(raw, BIDIRECTIONAL, tasks=cleaning.fill_tasks(raw))
    assert cleaning.fill_tasks(raw) is None
    monkeypatch.setattr(cleaning, "FILL_TASK_ROWS", 40)
    assert cleaning.fill_tasks(raw) == 24
    many = cleaning.clean_feed(raw, BIDIRECTIONAL, tasks=cleaning.fill_tasks(raw))
    per_task = many.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(per_task) > 12
    assert normalise(tuple(r) for r in many.collect()) == normalise(tuple(r) for r in few.collect())


def test_a_micro_batch_is_read_once(spark, tmp_path):
    """Storing, quarantine and cleaning of a micro-batch share one pass over its source."""
    raw = _readings(spark, 4)
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(raw.collect(), 2).map(counted), BIDIRECTIONAL.schema)
    tables = feeds.FeedTables(str(tmp_path), BIDIRECTIONAL)
    feeds.clean_micro_batch(tables, batch, 0)
    assert reads.value == 96
    want = cleaning.clean_feed(raw, BIDIRECTIONAL)
    got = tables.current_clean(spark).select(*want.columns)
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


def test_versions_are_compared_only_once_there_are_several(spark, tmp_path):
    """A table written by one batch is read as it is; from the second on, the newest version of each key counts."""
    table, schema = str(tmp_path), spark.createDataFrame([], "k long, v string").schema

    def current():
        return store.read_current(spark, table, schema, ["k"])

    store.append_batch(spark.createDataFrame([(1, "a"), (2, "a"), (None, "a")], schema), table, 0, "k")
    first = current()
    assert "Aggregate [k" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, "a")]
    store.append_batch(spark.createDataFrame([(2, "b")], schema), table, 1, "k")
    assert sorted(map(tuple, current().collect())) == [(1, "a"), (2, "b")]
    store.compact(spark, table, schema, ["k"], "k")
    assert sorted(map(tuple, current().collect())) == [(1, "a"), (2, "b")]
    store.append_batch(spark.createDataFrame([(1, "c")], schema), table, 2, "k")
    assert sorted(map(tuple, current().collect())) == [(1, "c"), (2, "b")]
