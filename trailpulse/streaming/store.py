"""Append-only tables written by micro-batches, with exactly-once commits and newest-version reads.

Every micro-batch writes its rows into a fresh ``attempt`` folder of a table
and then appends a commit record ``(batch, attempt)``.  A batch that is
replayed after a restart finds its commit and writes nothing again; an
attempt that died before committing is ignored by readers.  Nothing is
deleted or overwritten.  Rows carry a ``_bucket`` (hash of the table's key)
so a micro-batch reads back only the buckets its keys fall in.

A *versioned* table keeps, for each key, the rows of the newest committed
batch that wrote that key: writing all rows of a key replaces the key.
:func:`compact` stores the current view as a base that later reads start
from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from trailpulse.sources.snapshots import latest_snapshot_path, write_snapshot

BUCKETS = 8
COMMIT_SCHEMA = "batch long, attempt string"


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, table: str) -> DataFrame:
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{table}/_commits")
        commits.limit(0).collect()
        return commits
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def is_committed(spark: SparkSession, table: str, batch: int) -> bool:
    return _commits(spark, table).filter(F.col("batch") == batch).limit(1).count() > 0


def append_batch(df: DataFrame, table: str, batch: int, bucket_key: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as micro-batch ``batch`` of ``table`` exactly once (a committed batch is skipped).

    ``partition_by`` names further columns of ``df`` to partition by (e.g. a
    day), so readers can prune on them as well as on the bucket.  Rows are first
    gathered by these folders; otherwise each task would add a file to every one.
    """
    spark = df.sparkSession
    if is_committed(spark, table, batch):
        return
    attempt = "a" + uuid.uuid4().hex
    folders = ["_bucket", *partition_by]
    (df.withColumn("_bucket", bucket_of(F.col(bucket_key))).hint("rebalance", *map(F.col, folders))
     .withColumn("batch", F.lit(batch).cast("long")).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy(*folders, "batch", "attempt").parquet(f"{table}/data"))
    spark.createDataFrame([(batch, attempt)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table}/_commits")


def read_committed(spark: SparkSession, table: str, schema: StructType, buckets: list[int] | None = None,
                   where: Column | None = None) -> DataFrame:
    """All committed rows of ``table`` (optionally only some buckets, and rows matching ``where``), with ``batch``.

    ``schema`` lists the stored columns including extra partition columns;
    conditions on partition columns in ``where`` prune whole folders.
    """
    full = StructType(list(schema.fields) + [StructField("_bucket", IntegerType()), StructField("batch", LongType()),
                                             StructField("attempt", StringType())])
    commits = _commits(spark, table)
    try:
        data = spark.read.schema(full).parquet(f"{table}/data")
        data.limit(0).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full).drop("_bucket", "attempt")
        raise
    if buckets is not None:
        data = data.filter(F.col("_bucket").isin(*buckets))
    if where is not None:
        data = data.filter(where)
    # One commit row per micro-batch: small for a long time, but it grows with the stream's age, so
    # adaptive execution decides from its measured size whether to broadcast it.
    first = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return data.join(first, ["batch", "attempt"], "left_semi").drop("_bucket", "attempt")


def _base(spark: SparkSession, table: str) -> tuple[str | None, int]:
    """Folder and covered batch of the newest committed compaction of ``table`` (None, -1 before any)."""
    path = latest_snapshot_path(spark, f"{table}/_base", "view")
    if path is None:
        return None, -1
    return path, int(path.rsplit("run=", 1)[1].split("-", 1)[0])


def read_current(spark: SparkSession, table: str, schema: StructType, keys: list[str],
                 buckets: list[int] | None = None, where: Column | None = None, before: int | None = None) -> DataFrame:
    """Rows of the newest committed batch for each key of a versioned table (``where`` may only test keys).

    ``before`` leaves out this batch and later ones, so that a batch that is run again starts from the same rows.

    Reading starts from the newest compaction (see :func:`compact`) and adds
    only the versions written after it; the batch is a partition column, so
    older versions are not even listed.
    """
    base_path, upto = _base(spark, table)
    later = F.col("batch") > F.lit(upto)
    if before is not None:
        later = later & (F.col("batch") < F.lit(before))
    rows = read_committed(spark, table, schema, buckets, later if where is None else (later & where))
    if base_path is not None:
        stored = StructType(list(schema.fields) + [StructField("_bucket", IntegerType())])
        base = spark.read.schema(stored).parquet(base_path)
        if buckets is not None:
            base = base.filter(F.col("_bucket").isin(*buckets))
        if where is not None:
            base = base.filter(where)
        rows = rows.unionByName(base.drop("_bucket").withColumn("batch", F.lit(upto).cast("long")))
    if (base_path is not None) + _commits(spark, table).filter(later).select("batch").distinct().limit(2).count() < 2:
        # Nothing was written twice yet, as after the first load of a long record.
        return rows.dropna(subset=keys).drop("batch")
    # Stored keys compress so well that Spark would take millions of them for a small table and broadcast it.
    newest = rows.groupBy(*keys).agg(F.max("batch").alias("batch")).hint("merge")
    return rows.join(newest, [*keys, "batch"], "left_semi").drop("batch")


def compact(spark: SparkSession, table: str, schema: StructType, keys: list[str], bucket_key: str,
            partition_by: tuple[str, ...] = ()) -> int | None:
    """Store the current view of a versioned table as its new base; returns the batch it covers.

    Later reads start from this base, so the versions they scan stay few
    however long the stream runs.  The base is written and committed like
    any snapshot; nothing older is removed.
    """
    commits = _commits(spark, table)
    upto = commits.agg(F.max("batch")).first()[0]
    _, covered = _base(spark, table)
    if upto is None or upto <= covered:
        return None
    view = read_current(spark, table, schema, keys).withColumn("_bucket", bucket_of(F.col(bucket_key)))
    run = f"{upto:020d}-{uuid.uuid4().hex[:8]}"
    write_snapshot(view, f"{table}/_base", "view", run, partition_by=["_bucket", *partition_by])
    return upto


def last_batch(spark: SparkSession, table: str) -> int | None:
    """Number of the newest committed batch, also if it had no rows."""
    return _commits(spark, table).agg(F.max("batch")).first()[0]


def buckets_of(keys: DataFrame, column: str) -> list[int]:
    """Buckets touched by a micro-batch's keys (at most ``BUCKETS`` small integers)."""
    return [r[0] for r in keys.select(bucket_of(F.col(column)).alias("b")).distinct().collect()]
