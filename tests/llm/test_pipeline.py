"""The corpus pipeline: what each filtering stage keeps, and a whole run over stored tables."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_text(seed, words, count=80):
    """Random words of one made-up language."""
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def languages():
    """Two made-up languages with sounds of their own."""
    rng = random.Random(0)
    return {name: ["".join(rng.choice(sounds) for _ in range(3)) for _ in range(60)] for name, sounds in (("aa", ["ka", "to", "mi"]), ("bb", ["sche", "ung", "ver"]))}


def test_language_stage_drops_long_unclear_texts_only(spark, languages):
    rows = [(k, made_up_text(k, languages[lang]), lang, "s") for k, lang in enumerate(["aa", "bb"] * 40)]
    letters = random.Random(1).choices([chr(c) for c in range(0x4E00, 0x9000)], k=400)
    odd = [(None, made_up_text(100, languages["aa"]), None, "s"), (5, made_up_text(101, languages["bb"]), None, "s"),
           (200, "katomi", None, "s"), (201, "12 34", None, "s"), (202, None, None, "s"), (203, "", None, "s")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    kept = pipeline.drop_unknown_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("doc_id is null or doc_id < 201").collect()))
    mixed = spark.createDataFrame([(300, "".join(letters), None, "s")], SCHEMA)
    nameless = pipeline.drop_unknown_language(spark, mixed.union(docs.filter("lang is null")), "")
    assert nameless.count() == 4


def test_one_row_of_each_group_stays(spark, languages):
    text, other = made_up_text(1, languages["aa"], 300), made_up_text(2, languages["bb"], 300)
    rows = [(9, text), (3, text + " end"), (None, text), (4, other), (4, other), (4, "quite another text under the same id"), (None, "a text without an id"), (None, "a text without an id")]
    docs = spark.createDataFrame([(k, t, None, "s") for k, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) == {rows[1], rows[3], rows[5], rows[6]}
    assert pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_whole_run_keeps_every_stage_in_order(spark, tables_dir):
    found = pipeline.run(spark, tables_dir)
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    assert found.count() > 0
    assert found.select("doc_id").subtract(docs.select("doc_id")).count() == 0
