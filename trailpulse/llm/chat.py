"""Conversations as training texts with a loss mask, with Spark expressions only.

Turns are marked as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Adjacent turns of one role share their marks and
are parted by ``<|im_sep|>``.  Inside texts every ``<|`` gets a backslash after the ``<``, so a text can't be mistaken for a mark,
and taking one backslash away gives it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END, BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` for every conversation in ``conv_id, turn, role, text``; other columns are ignored.

    ``segments`` cuts the formatted text into pieces, of which only texts of the learned role are in the loss.  Turns come in the order of ``turn`` (null first);
    equal numbers are ordered by role and text, and repeated rows are kept.  A null role or text counts as empty.
    A conversation becomes one value, so its length is bounded by the memory of a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda at: F.get("turns", at)["role"]
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    talks = talks.withColumn("starts", F.filter(places, lambda at: (at == 0) | (role(at) != role(at - 1))))

    def merged(start: Column, number: Column) -> Column:
        """Segments of the adjacent turns of one role that begin at ``start``."""
        end = F.coalesce(F.get("starts", number + 1), F.size("turns"))
        learned = role(start) == learned_role
        head = F.concat(F.lit(START), F.regexp_replace(escaped(role(start)), "\n", BREAK), F.lit("\n"))
        texts = F.transform(F.slice("turns", start + 1, end - start), lambda t, k: F.array(
            _segment(F.when(k > 0, BETWEEN).otherwise(""), F.lit(False)), _segment(escaped(t["text"]), learned)))
        return F.concat(F.array(_segment(head, F.lit(False))), F.flatten(texts), F.array(_segment(F.lit(END), F.lit(False))))

    talks = talks.select("conv_id", F.flatten(F.transform("starts", merged)).alias("segments"))
    return talks.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned``: roles and texts read back from ``formatted``, and all text in the loss."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = block.substr(F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        named = unescaped(F.regexp_replace(role, r"<\|im_nl\|>", "\n"))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(named.alias("role"), unescaped(text).alias("text")))

    learned = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescaped(s["text"]))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"), F.array_join(learned, "").alias("learned"))
