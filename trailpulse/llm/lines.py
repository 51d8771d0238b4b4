"""Removal of lines that many documents share, such as menus, notices and footers, with DataFrame functions only.

Every line is normalised and hashed, documents are counted for each hash, and a line held by enough documents goes from all of them but
the first.  Only hashes and positions are exploded and shuffled; texts move once, to the positions that they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 10
MIN_DOCUMENTS = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """Each line of a text without white space at both ends and with A-Z in lower case; an empty text is one empty line."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, version, dropped``: the places, from 0, of the lines that a document loses; ``version`` is the hash of its text.

    Keys are compared by two 64-bit hashes with different seeds.  Counting combines rows before each shuffle, and the join splits
    the rows of a frequent line, so such a line never lands in one task.
    """
    keys = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(line_keys(F.col("text"))).alias("place", "key"))
    lines = keys.filter(F.length("key") >= min_chars).select("doc_id", "version", "place", F.xxhash64("key").alias("key"), F.xxhash64(F.lit("second"), "key").alias("second"))
    holders = lines.groupBy("key", "second").agg(F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("first"))
    shared = holders.filter(F.col("holders") >= min_documents).select("key", "second", "first")
    lost = lines.join(shared, ["key", "second"]).filter("doc_id != first")
    return lost.groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``n_lines`` (before) and ``n_dropped`` for every row.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay, except that own columns of the two new names are replaced.  A line's key
    (see ``line_keys``) that has at least ``min_chars`` characters and stands in at least ``min_documents`` documents stays in the
    document with the smallest id only, there as often as it occurs.  The other lines stay in order.  A null text counts as empty.  Rows
    that share an id count as one document; rows without an id take no part and keep all lines.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row"))
    lost = repeated_lines(rows, min_documents, min_chars)
    joined = rows.withColumn("version", F.xxhash64("text")).join(lost, ["doc_id", "version"], "left")
    split = joined.select("row", "text", "dropped", F.split("text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n"))
    made = {"text": text, "n_lines": F.size("lines").cast("long"), "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")}
    own = [F.col("row")[name].alias(name) for name in docs.columns if name not in made]
    return split.select(*own, *[column.alias(name) for name, column in made.items()]).select(
        *dict.fromkeys([*docs.columns, "n_lines", "n_dropped"]))
