"""Versioned table snapshots in a shared folder.

Each run writes a table to a fresh folder ``<root>/<name>/run=<run_id>`` and
then appends one commit record to ``<root>/<name>/_commits``.  Readers take
the newest committed run, so a rerun replaces what readers see without
deleting or duplicating anything, and a run that dies before its commit is
never read.  Nothing is ever overwritten in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """Sortable, unique identifier of one job run."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}-" + uuid.uuid4().hex[:8]


def write_snapshot(df: DataFrame, root: str, name: str, run_id: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet", arranged: bool = False) -> str:
    """Write ``df`` as run ``run_id`` of table ``name`` and commit it; returns the data folder.

    Rows are first gathered by ``partition_by``, so that a folder gets few files however many tasks made them, and a
    large one is still split.  ``arranged`` keeps rows in the tasks and order they are in.
    """
    path = f"{root}/{name}/run={run_id}"
    if partition_by and not arranged:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit = df.sparkSession.createDataFrame([(run_id, path, fmt)], "run_id string, path string, format string")
    commit.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").json(
        f"{root}/{name}/_commits")
    return path


def latest_snapshot_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Data folder of the newest committed run of ``name``, or None before the first commit."""
    try:
        commits = spark.read.schema("run_id string, path string, format string").json(f"{root}/{name}/_commits")
        row = commits.orderBy(F.desc("run_id")).select("path").first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["path"] if row else None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = latest_snapshot_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot of {name} under {root}")
    return spark.read.format(fmt).load(path)
