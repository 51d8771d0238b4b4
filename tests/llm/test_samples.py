"""Samples for fits are the same wherever the texts are stored, and whole texts are not joined to labels."""

import re

from pyspark.sql import functions as F

from trailpulse.llm.quality import fit_quality_model
from trailpulse.llm.samples import bounded_texts


def test_only_chosen_texts_are_joined_to_labels(spark):
    """Texts are long and labels many, so a join of all of them would store every text again."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(id % 50 as int))").alias("text"))
    docs = docs.unionByName(docs.filter("doc_id < 40").withColumn("text", F.lit("another text"))).unionByName(
        spark.createDataFrame([(900, None), (901, "x" * 5000)], "doc_id long, text string"))
    labels = docs.select("doc_id").distinct().withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    apart = bounded_texts(labels, "quality", 60, 20_000, texts=docs)
    together = bounded_texts(docs.join(labels, "doc_id"), "quality", 60, 20_000)
    rows = [sorted(map(tuple, found.select("doc_id", "quality", "text").collect())) for found in (apart, together)]
    assert rows[0] == rows[1] and 60 < len(rows[0]) < 200
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = apart._jdf.queryExecution().explainString(mode)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_fit_reads_texts_of_another_table(spark):
    docs = spark.createDataFrame([(k, "Good words stand here.\nMore of them." if k % 2 else "$$ || $$ ||\n|| $$") for k in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    apart, together = fit_quality_model(labels, rounds=20, texts=docs), fit_quality_model(docs.join(labels, "doc_id"), rounds=20)
    assert apart.weights.tolist() == together.weights.tolist() and apart.scale == together.scale
