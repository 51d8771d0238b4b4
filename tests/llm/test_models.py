"""Classifiers by held-out accuracy on stored documents, and their treatment of odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailpulse.llm.language import fit_language_model, identify_languages
from trailpulse.llm.neighbours import chi_square_limit, nearest_vectors
from trailpulse.llm.quality import fit_quality_model, score_quality
from trailpulse.llm.queries import document_languages, document_quality, document_toxicity
from trailpulse.llm.toxicity import _word_inputs, fit_toxicity_model, score_toxicity
from trailpulse.llm.words import text_slices


@pytest.fixture(scope="module")
def documents_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def held_out_rates(spark, scored, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("share")).collect()
    return {r[label]: r.share for r in rows}


def test_languages_of_held_out_documents(spark, documents_dir):
    found = document_languages(spark, documents_dir).filter("held_out").join(spark.read.parquet(f"{documents_dir}/documents.parquet"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, documents_dir):
    share = held_out_rates(spark, document_quality(spark, documents_dir), documents_dir, "quality")
    assert share[1] > 0.97 and share[0] < 0.1


def test_toxicity_of_held_out_documents(spark, documents_dir):
    found = document_toxicity(spark, documents_dir).cache()
    share = held_out_rates(spark, found, documents_dir, "toxic")
    assert share[0] < 0.03 and share[1] > 0.85
    languages = spark.read.parquet(f"{documents_dir}/documents.parquet").select("doc_id", "lang")
    toxic = spark.read.parquet(f"{documents_dir}/labels.parquet").filter("toxic = 1").select("doc_id").distinct()
    recall = {r.lang: r.share for r in found.filter("held_out").join(toxic, "doc_id").join(languages, "doc_id").groupBy("lang").agg(F.avg("predicted").alias("share")).collect()}
    assert min(recall.values()) > 0.75, recall


def test_every_character_of_a_word_is_read():
    texts = next(text_slices([pa.RecordBatch.from_arrays([pa.array(["abcdefgh abcdefgx", None, "réeux"])], names=["text"])]))
    ids, first, spellings = _word_inputs(texts, np.zeros(1, np.uint64))
    left, right, accented, padding = (spellings.of(ids[1][k : k + 1])[0].tolist() for k in range(4))
    assert first.tolist() == [0, 2, 2, 3] and [len(left), len(right), len(accented), padding] == [8, 8, 5, [0]]
    assert [a == b for a, b in zip(left, right)] == [True] * 5 + [False] * 3


def test_models_score_odd_texts_and_learn_from_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (4, "word " * 50_000), (4, "x\n\n\ny"), (5, "\n")], "doc_id long, text string")
    none = docs.withColumns({"lang": F.lit(None).cast("string"), "quality": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int")})
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_model(none)).collect()}
    assert all(r.lang_pred == "und" for r in found.values())
    some = docs.withColumn("lang", F.when(F.col("doc_id") > 3, "aa").otherwise("bb"))
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_model(some, rounds=5)).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 5)] == ["und"] * 4 and found[4].lang_pred in ("aa", "bb")
    for scored in (score_quality(docs, fit_quality_model(none)), score_toxicity(docs, fit_toxicity_model(none))):
        rows = scored.collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [1.0]), (9006, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [0, 20, 100, 200, 2980]
    found = nearest_vectors(table, table.filter(F.col("vec_id").isin([*asked, 9001, 9003])), 10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in asked:
        score = vectors @ vectors[query]
        order = [int(k) for k in np.lexsort((np.arange(3000), -np.round(score, 9))) if k != query][:10]
        mine = [r for r in found if r.query_id == query]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [r.score for r in mine] == pytest.approx([float(score[r.vec_id]) for r in mine])
        hits += len(set(order) & {r.vec_id for r in mine})
    assert len(found) == 50 and hits >= 45
    assert nearest_vectors(table.limit(0), table, 3).count() == 0
    few = table.filter("vec_id < 3")
    assert nearest_vectors(few, few, 10).count() == 6


def test_chi_square_limit_matches_a_simulation():
    drawn = (np.random.default_rng(1).normal(size=(200_000, 8)) ** 2).sum(axis=1)
    assert np.mean(drawn > chi_square_limit(0.97)) == pytest.approx(0.03, abs=0.003)
