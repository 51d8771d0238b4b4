"""Removal of repeated lines against a plain version.  All texts are made up for the tests."""

import random
import re
import time

import pytest

from trailpulse.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, place string, n_lines string, row int"


def plain(texts, min_documents=2, min_chars=10):
    """The kept text and number of dropped lines of each document, by looking every line up in all documents."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    lost = lambda doc_id, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_documents and doc_id != min(holders[key(line)])
    kept = [[line for line in (text or "").split("\n") if not lost(doc_id, line)] for doc_id, text in texts]
    return [(doc_id, "\n".join(k), (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(k)) for (doc_id, text), k in zip(texts, kept)]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_equals_a_plain_version(spark, min_documents):
    draw = random.Random(3)
    lines = ["Read our terms of use", " read OUR terms of use\t", "ÉCOUTEZ la mer", "écoutez la mer", "short", "", "\r", "ten chars!", "nine char", "x\x0b" * 9, "a\x85b" * 5]
    texts = [(1, None), (2, ""), (3, "\n\n"), (4, "Read our terms of use"), (9, "own line here\nown line here")]
    texts += [(10 + k, "\n".join(draw.choice(lines) for _ in range(draw.randrange(1, 12)))) for k in range(60)]
    texts += [(11, "Read our terms of use\nanother text of the same id"), texts[20], texts[20]]
    docs = spark.createDataFrame([(*row, "p", "n", 1) for row in texts], SCHEMA).repartition(5)
    found = drop_repeated_lines(docs, min_documents)
    assert found.columns == ["doc_id", "text", "place", "n_lines", "row", "n_dropped"]
    rows = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    assert sorted(rows) == sorted(plain(texts, min_documents))


def test_rows_without_an_id_keep_their_lines(spark):
    docs = spark.createDataFrame([(None, "the same line"), (1, "the same line"), (None, "the same line")], "doc_id long, text string")
    assert [r.n_dropped for r in drop_repeated_lines(docs).collect()] == [0, 0, 0]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_time_grows_with_the_number_of_lines_not_its_square(spark):
    text = "\n".join(f"line number {k}" for k in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nlast")], "doc_id long, text string")
    began = time.time()
    rows = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert rows == {1: (text, 0), 2: ("last", 60_000)}
    assert time.time() - began < 60
