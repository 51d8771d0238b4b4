"""Trail network: directed edges between consecutive path points, segments between junctions, start nodes and route search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.session import checkpointed


def trail_edges(trails: DataFrame) -> DataFrame:
    """One directed edge per distinct pair of consecutive points; the highest trail_id labels a shared pair."""
    leaving = F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0)))
    pairs = F.transform(leaving, lambda p, i: F.struct(
        F.get(p, 0).alias("from_lon"), F.get(p, 1).alias("from_lat"),
        F.get(F.get("path", i + 1), 0).alias("to_lon"), F.get(F.get("path", i + 1), 1).alias("to_lat")))
    edges = trails.select("trail_id", "name", F.explode(pairs).alias("e")).select("trail_id", "name", "e.*")
    key = ["from_lon", "from_lat", "to_lon", "to_lat"]
    return edges.groupBy(*key).agg(F.max_by(F.struct("trail_id", "name"), "trail_id").alias("_t")).select(
        *key, "_t.trail_id", "_t.name")


def trail_start_nodes(trails: DataFrame, trail_ids: Sequence[int] | DataFrame) -> DataFrame:
    """First path point of each listed trail, by list position; unknown trails give no row.

    ``trail_ids`` is an ordered list, or a table of (position, trail_id).
    """
    if isinstance(trail_ids, DataFrame):
        wanted = trail_ids.select(F.col("position").cast("int"), F.col("trail_id").cast("bigint"))
    else:
        wanted = trails.sparkSession.createDataFrame([(i, int(t)) for i, t in enumerate(trail_ids)],
                                                     "position int, trail_id bigint")
    return wanted.join(trails.select("trail_id", "path"), "trail_id").select(
        "position", "trail_id", F.col("path")[0][0].alias("lon"), F.col("path")[0][1].alias("lat"))


def trail_segments(trails: DataFrame) -> DataFrame:
    """The network with every run of points between two junctions as one edge: ``nodes, route, trail_ids``.

    A junction is a point where a trail begins or ends, or one that does not have exactly one edge in and one out.
    Between junctions there is only one way on, so a segment is known by its first edge, and each trail that takes
    this edge follows the whole segment.  Paths are cut in place; nothing is followed point by point.
    ``route`` and ``trail_ids`` label the edges as :func:`trail_edges` does.
    """
    edges = trail_edges(trails).select(
        F.array("from_lon", "from_lat").alias("a"), F.array("to_lon", "to_lat").alias("b"), F.struct("trail_id", "name").alias("label"))
    ways = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("w"))
    junctions = ways.groupBy("w.node").agg(F.sum("w.out").alias("out"), F.sum("w.in").alias("in")).filter("out != 1 or in != 1").select("node")
    ends = trails.select(F.explode(F.array(F.element_at("path", 1), F.element_at("path", -1))).alias("node"))
    junctions = junctions.unionByName(ends).distinct().withColumn("junction", F.lit(1))

    steps = trails.select("trail_id", F.posexplode("path").alias("at", "a"), "path").select(
        F.col("trail_id").alias("along"), "at", "a", F.get("path", F.col("at") + 1).alias("b")).filter("b is not null")
    steps = steps.join(edges, ["a", "b"]).join(junctions.withColumnRenamed("node", "a"), "a", "left")
    number = F.count("junction").over(Window.partitionBy("along").orderBy("at"))
    parts = steps.withColumn("part", number).groupBy("along", "part").agg(
        F.sort_array(F.collect_list(F.struct("at", "a", "b", "label"))).alias("steps"))
    segments = parts.select(F.concat(F.array(F.col("steps")[0]["a"]), F.col("steps.b")).alias("nodes"),
                            F.col("steps.label.name").alias("route"), F.col("steps.label.trail_id").alias("trail_ids"))
    return segments.groupBy(F.slice("nodes", 1, 2).alias("_first")).agg(F.first(F.struct("nodes", "route", "trail_ids")).alias("s")).select("s.*")


def routes_via_trail(trails: DataFrame, starts: DataFrame, target_trail_id: int, hop_limit: int | None = None) -> DataFrame:
    """Simple directed routes of at least one edge from start i to start j (i < j) that use the target trail.

    ``starts`` comes from :func:`trail_start_nodes` for trails of ``trails``; ``hop_limit`` bounds the edges of a route,
    and without it all routes are found.  The search runs over :func:`trail_segments` and begins at the segments that use the target
    trail: it first goes on to all starts ahead, then from each of those routes back to all starts behind, there
    without the target trail, so that every route is found once, from its first target segment.  Parts of the
    network that the target trail doesn't lead to are never visited.  Each round of the search takes one more segment.
    """
    if hop_limit is not None and hop_limit < 1:
        raise ValueError("hop_limit must be at least 1")
    first, last = F.element_at("nodes", 1), F.element_at("nodes", -1)
    short = F.lit(True) if hop_limit is None else F.size("route") <= hop_limit
    segments = checkpointed(trail_segments(trails).filter(first != last).filter(short).select(
        "nodes", "route", F.array_contains("trail_ids", F.lit(target_trail_id)).alias("target")))
    points = starts.select(F.array("lon", "lat").alias("node"), F.col("position"))

    def at_start(routes: DataFrame, end: Column) -> DataFrame:
        return routes.join(points.select(F.col("node").alias("_node")).distinct(), end == F.col("_node"), "left_semi")

    def grown(frontier: DataFrame, forward: bool) -> DataFrame:
        """All longer routes by any number of segments, and those of ``frontier``."""
        more = segments.select(F.col("nodes").alias("_nodes"), F.col("route").alias("_route"), "target")
        old_end, new_end = (F.col("_nodes")[0], F.element_at("_nodes", -1)) if forward else (F.element_at("_nodes", -1), F.col("_nodes")[0])
        more = more.select("_nodes", "_route", "target", old_end.alias("_at"), new_end.alias("_to"))
        more = more if forward else more.filter(~F.col("target"))
        found = frontier
        while not frontier.isEmpty():
            pair = frontier.join(more, (last if forward else first) == F.col("_at")).filter(~F.array_contains("passed", F.col("_to")))
            ahead = F.concat("nodes", F.slice("_nodes", 2, F.size("_nodes"))), F.concat("route", "_route")
            behind = F.concat("_nodes", F.slice("nodes", 2, F.size("nodes"))), F.concat("_route", "route")
            nodes, route = ahead if forward else behind
            frontier = checkpointed(pair.select(nodes.alias("nodes"), route.alias("route"), F.array_append("passed", F.col("_to")).alias("passed")).filter(short))
            found = found.unionByName(frontier)
        return found

    roots = segments.filter("target").select("nodes", "route", F.array(first, last).alias("passed"))
    arrived = checkpointed(at_start(grown(roots, True), last))
    routes = grown(arrived, False)
    begin = points.select(F.col("node").alias("_first"), F.col("position").alias("from_position"))
    end = points.select(F.col("node").alias("_last"), F.col("position").alias("to_position"))
    return routes.join(begin, first == F.col("_first")).join(end, last == F.col("_last")).filter("from_position < to_position").select(
        "from_position", "to_position", F.size("route").alias("hops"), "nodes", "route")
