"""Session construction and the shared working folder for jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_LOCAL_WORKSPACES: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "trailpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume: UTC session time and AQE on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, so tests run
    anywhere; on a cluster a missing setting is an error, because executors
    cannot share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORKSPACES:
        folder = tempfile.mkdtemp(prefix="trailpulse-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_WORKSPACES[app] = folder
    return _LOCAL_WORKSPACES[app]


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows stored in the shared folder, so that later steps start from them and survive lost executors."""
    workspace_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Folder under the workspace where jobs store their tables."""
    return f"{workspace_dir(spark)}/trailpulse-tables"


def data_key(base_dir: str) -> str:
    """Short stable name of an input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def table_root(spark: SparkSession, base_dir: str, out_root: str | None = None) -> str:
    """Folder of the tables stored from one input folder, so that jobs over different inputs keep theirs apart."""
    return f"{out_root or output_root(spark)}/{data_key(base_dir)}"
