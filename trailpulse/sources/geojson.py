"""GeoJSON trail features: parsing stored Feature text and rendering Features and collections.

Features are stored one per row as JSON text, so parsing is a plain
``from_json`` over many rows (a single multi-line file would be read by one
task).  ``coordinates`` is first read as raw JSON text because its depth
depends on the geometry type; it is typed only after the type is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

FEATURE_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("properties", MapType(StringType(), StringType())),
    StructField("geometry", StructType([StructField("type", StringType()), StructField("coordinates", StringType())])),
])

PATH_TYPE = ArrayType(ArrayType(DoubleType()))


def scan_geojson(features: DataFrame) -> DataFrame:
    """One typed row per stored feature: geometry type, coordinates as JSON text and the three trail properties."""
    parsed = features.withColumn("_f", F.from_json("feature", FEATURE_SCHEMA))
    props = F.col("_f.properties")
    return parsed.select(
        "source_file", "feature_no", "trail_id", "site",
        F.col("_f.geometry.type").alias("geometry_type"),
        F.col("_f.geometry.coordinates").alias("coordinates"),
        *[F.try_element_at(props, F.lit(key)).alias(key) for key in ("name", "status", "difficulty")])


def parse_path(coordinates: Column) -> Column:
    """LineString coordinates text to ``array<array<double>>``; NULL when not a list of lists."""
    return F.from_json(coordinates, PATH_TYPE)


def feature_json(path: Column, properties: dict[str, Column]) -> Column:
    """A GeoJSON LineString Feature as JSON text; NULL properties are written as null, not dropped."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), path.alias("coordinates")).alias("geometry"),
        F.struct(*[value.alias(key) for key, value in properties.items()]).alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def feature_collections(features: DataFrame, group: str, order: str, text: str) -> DataFrame:
    """Lines ``group, value`` of one FeatureCollection per ``group`` value, features ordered by ``order``.

    The lines of a group lie in order in one task, which writes them to one file line by line.
    """
    last = features.groupBy(group).agg(F.max(order).alias("_last"))
    items = features.join(last, group).select(
        group, F.lit(1).alias("_part"), F.col(order).alias("_order"),
        F.concat(F.col(text), F.when(F.col(order) < F.col("_last"), ",").otherwise("")).alias("value"))
    frame = last.select(group, F.explode(F.array(
        F.struct(F.lit(0).alias("_part"), F.lit('{"type":"FeatureCollection","features":[').alias("value")),
        F.struct(F.lit(2).alias("_part"), F.lit("]}").alias("value")))).alias("_f")).select(
        group, "_f._part", F.lit(None).cast(features.schema[order].dataType).alias("_order"), "_f.value")
    return items.unionByName(frame).repartition(group).sortWithinPartitions(group, "_part", "_order").select(group, "value")
