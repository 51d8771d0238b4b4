"""Mixing of sources to target weights by capped water-filling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.llm.components import saved

MAX_EPOCHS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column | str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    The targets share the sum of all sizes in proportion to the weights.  No target exceeds ``max_epochs`` times its source's size;
    what that cuts off is shared by the others in the same way, until none is above.  Weights must be
    positive.  The loop needs one small sum for each time that further sources reach their limit.
    """
    sources = saved(sources.withColumn("limit", F.col("source_size") * max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("limit")
        left = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("limit"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left.weight:
            break
        new = (left.all - (left.full or 0)) / left.weight
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(F.col("weight") * level, F.col("limit")).cast("double")).drop("limit")


def mix_plan(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``row, doc_id, size, source_size, target, copies, part_start, part_size``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, and ``weights`` has ``source, weight``; null is a source like others,
    and a source without a weight is not taken.  ``row`` holds all columns of the document.  Every document is repeated as often as its
    source: ``copies`` times as a whole and once more in part, a run of ``part_size`` words from word ``part_start`` on.  Where
    the part starts and how its size is rounded depend on the id and the seed only, so reruns agree.
    """
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", text_size("text").alias("size"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = sources.join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.source", "source_size", "weight")
    targets = source_targets(sources, max_epochs).alias("t")
    chance = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(k)), F.lit(1 << 40)) / (1 << 40)
    planned = docs.alias("d").join(targets, F.expr("d.source <=> t.source"), "left").select(
        "row", "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.floor((times - F.floor(times)) * F.col("size") + chance(1))
    return planned.withColumn("copies", F.floor(times)).withColumn("part_size", F.least(part, F.col("size"))).withColumn(
        "part_start", F.floor(chance(2) * (F.col("size") - F.col("part_size") + 1)))


def mixed_documents(plan: DataFrame) -> DataFrame:
    """The mix itself: each document's row once for every copy, and once more with the words of its part as ``text``."""
    copies = plan.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row")
    words = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0))
    text = F.array_join(F.slice(words, F.col("part_start").cast("int") + 1, F.col("part_size").cast("int")), "")
    parts = plan.filter("part_size > 0").select(F.col("row").withField("text", F.ltrim(text)).alias("row"))
    return copies.union(parts).select("row.*")


def turned_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source, weight``: the weights in turn for the sources of ``docs`` in the order of their names, null last.

    The order is that of UTF-8 bytes, which is the order of code points.  Only one row for each source is sorted.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), number % len(weights)).alias("weight"))
