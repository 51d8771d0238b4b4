"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.session import workspace_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows stored in the shared checkpoint folder, so lost executors cost no recomputation."""
    workspace_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternating star steps: a node hangs its larger neighbours, then its smaller
    ones and itself, under the smallest of them.  Each step is one grouped minimum and one
    join, the number of links never grows, and the steps needed grow with the logarithm of
    the longest chain.  Nulls and links from a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.filter("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = both.join(least, "a").filter("b > a and b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(least, "a")
        links = saved(hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).filter("a != b").distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
