"""Raw sensor uploads in a folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailpulse.schemas import FeedSpec
from trailpulse.sources.uploads import upload_records


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """One raw feed from CSV files with a header each, in the feed's declared schema.

    ``seq`` is the upload order: file name, then position in the file.  Files may order their columns
    differently.  Only the names and record counts of the files meet in one task.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("upload_id"), F.col("value").alias("content"))
    by_name = Window.orderBy("upload_id")
    numbers = files.select("upload_id").withColumn("number", F.row_number().over(by_name).cast("bigint"))
    named = files.join(numbers, "upload_id").select(
        F.col("number").alias("upload_id"), F.lit(spec.family).alias("family"), F.lit(None).cast("string").alias("site"), "content")
    records = upload_records(named)
    before = Window.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n")).select(
        "upload_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return records.join(counts, "upload_id").withColumn("seq", F.col("before") + F.col("record")).select(*spec.schema.fieldNames())
