"""GeoJSON FeatureCollection files of any size, read by many tasks.

A collection is often a single line, so it can't be cut at line ends.  The reader cuts it at every closing brace
instead, which Spark's text source does for each block of a file on its own.  Whether such a piece begins inside a
quoted string, and how deep it lies in nested objects, depends on everything before it.  Both are running
totals: each block is summed up on its own, and only the totals of blocks are added up over a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailpulse.session import checkpointed

_IN_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING = f'"{_IN_STRING}(?:"|\\z)'
#: What stands before the first object of a piece: separators, keys and other values.
_BEFORE_OBJECT = f'^[^"{{]*+(?:"{_IN_STRING}"[^"{{]*+)*+'


def _with_running_total(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier pieces of the same file."""
    pieces = pieces.withColumn("_value", value)
    earlier = Window.partitionBy("source_file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("source_file", "block").agg(F.sum("_value").alias("_sum")).select(
        "source_file", "block", F.coalesce(F.sum("_sum").over(blocks_before), F.lit(0)).alias("_before"))
    own = F.coalesce(F.sum("_value").over(earlier), F.lit(0))
    return pieces.withColumn(name, own).join(blocks, ["source_file", "block"]).withColumn(name, F.col(name) + F.col("_before")).drop("_value", "_before")


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, feature_no, feature``: every feature of the collection files under ``path`` as JSON text.

    Features are numbered from 1 in the order of their file.  Files may be laid out and indented in any way, and their members may
    come in any order; objects of a collection that aren't features are left out.  A file without features gives no
    row.  One feature must fit into one row, a file needn't fit anywhere.
    """
    text = spark.read.option("lineSep", "}").text(path)
    pieces = checkpointed(text.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value"))

    quotes = F.length(F.regexp_replace(F.regexp_replace("value", r"\\.", ""), '[^"]++', ""))
    pieces = _with_running_total(pieces, quotes, "quotes")
    begins_quoted = F.col("quotes") % 2 == 1
    bare = F.regexp_replace(F.when(begins_quoted, F.concat(F.lit('"'), "value")).otherwise(F.col("value")), _STRING, "")
    ends_quoted = (F.col("quotes") + quotes) % 2 == 1
    pieces = pieces.withColumn("opened", F.length(F.regexp_replace(bare, r"[^{]++", ""))).withColumn("closed", F.when(ends_quoted, 0).otherwise(1))

    pieces = _with_running_total(pieces, F.col("opened") - F.col("closed"), "depth")
    ends_object = (F.col("closed") == 1) & (F.col("depth") + F.col("opened") == 2)
    pieces = _with_running_total(pieces, ends_object.cast("int"), "number")

    inside = F.when(F.col("depth") == 0, F.regexp_replace("value", r"^[^{]*+\{", "")).otherwise(F.col("value"))
    part = F.when((F.col("depth") < 2) & ~begins_quoted, F.regexp_replace(inside, _BEFORE_OBJECT, "")).otherwise(inside)
    objects = pieces.filter(F.col("depth") + F.col("opened") >= 2).groupBy("source_file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", part.alias("part")))).alias("parts"))
    objects = objects.select("source_file", "number", F.concat(F.array_join("parts.part", "}"), F.lit("}")).alias("feature"))
    features = objects.filter(F.get_json_object("feature", "$.type") == "Feature")
    return _with_running_total(features.withColumns({"block": F.floor(F.col("number") / (1 << 20)), "place": F.col("number")}), F.lit(1), "before").select(
        "source_file", (F.col("before") + 1).alias("feature_no"), "feature")
