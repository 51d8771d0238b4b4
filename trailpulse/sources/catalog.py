"""The feed catalog of a site: every raw sensor feed loaded with its declared schema, optionally as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailpulse.schemas import ALL_FEEDS
from trailpulse.sources.feeds import read_feed_csv
from trailpulse.sources.tables import read_table


def load_feed_catalog(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                      register_views: bool = True) -> dict[str, DataFrame]:
    """All six raw feeds of ``base_dir`` by family name.

    ``fmt`` is ``parquet`` for stored tables (``<table>.parquet``) or ``csv``
    for raw uploads (``<table>/`` folders of CSV files with a header).  With
    ``register_views`` each feed is also a temporary view named after its
    table, so it can be queried with Spark SQL.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported feed format {fmt!r}: use parquet or csv")
    catalog = {}
    for spec in ALL_FEEDS:
        if fmt == "parquet":
            df = read_table(spark, base_dir, spec.table)
        else:
            df = read_feed_csv(spark, f"{base_dir.rstrip('/')}/{spec.table}", spec)
        if register_views:
            df.createOrReplaceTempView(spec.table)
        catalog[spec.family] = df
    return catalog
