"""Corpus jobs over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailpulse.llm.language import fit_language_model, identify_languages
from trailpulse.llm.licenses import license_summary, scan_licenses
from trailpulse.llm.lines import drop_repeated_lines
from trailpulse.llm.mixing import mix_plan, turned_weights
from trailpulse.llm.near_duplicates import near_duplicates
from trailpulse.llm.neighbours import nearest_vectors
from trailpulse.llm.phrases import collocations
from trailpulse.llm.pieces import checked_pieces, fit_pieces
from trailpulse.llm.quality import fit_quality_model, score_quality
from trailpulse.llm.samples import text_remainder
from trailpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from trailpulse.sources.tables import read_table


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the fit."""
    docs = read_table(spark, base_dir, "documents")
    held_out = text_remainder("doc_id", 4) == 2
    found = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_labels(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """The label of each document; one labelled more than once counts with its largest label."""
    return read_table(spark, base_dir, "labels").filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the fit."""
    held_out = text_remainder("doc_id", 3) == 1
    docs = read_table(spark, base_dir, "documents")
    found = score_toxicity(docs, fit_toxicity_model(document_labels(spark, base_dir, "toxic").filter(~held_out), texts=docs))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of the fit."""
    held_out = text_remainder("doc_id", 5) == 0
    docs = read_table(spark, base_dir, "documents")
    found = score_quality(docs, fit_quality_model(document_labels(spark, base_dir, "quality").filter(~held_out), texts=docs))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_summary(scan_licenses(read_table(spark, base_dir, "documents")))


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as pieces of a SentencePiece model, and whether decoding gives its text back."""
    docs = read_table(spark, base_dir, "documents")
    return checked_pieces(docs, fit_pieces(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each; sources in the order of their names weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, base_dir, "documents")
    plan = mix_plan(docs, turned_weights(docs))
    taken = F.col("copies") * F.col("size") + F.col("part_size")
    return plan.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines every document loses because an earlier one has them too, and a digest of what stays."""
    docs = drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(read_table(spark, base_dir, "documents"))
