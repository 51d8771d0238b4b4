"""From raw documents to training pieces: each stage works on what the one before it kept.

``STAGES`` lists names and functions of ``(spark, docs, sf_dir)``.  ``run`` writes every stage's result as Parquet
to a fresh folder under the shared checkpoint folder and reads it back for the next one.  The first three stages judge every
row by its own text, also if its ``doc_id`` is null or stands in several rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailpulse.llm.language import fit_language_model, identify_languages
from trailpulse.llm.mixing import mix_plan, mixed_documents, turned_weights
from trailpulse.llm.near_duplicates import near_duplicates
from trailpulse.llm.pieces import checked_pieces, fit_pieces
from trailpulse.llm.queries import document_labels
from trailpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from trailpulse.session import output_root
from trailpulse.sources.tables import read_table


#: A text of at least this many characters goes if the likeliest language of its positions has a mean probability below this.
#: Good documents score above 0.86, also if they mix languages; random letters and encoded data below 0.77.  Shorter texts say too little.
UNCLEAR_CHARACTERS = 200
UNCLEAR_PROBABILITY = 0.8

_KEY = "corpus_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity_model(document_labels(spark, sf_dir, "toxic"), texts=read_table(spark, sf_dir, "documents"))
    return _without(docs, score_toxicity(_keyed(docs), model).filter("predicted = 1"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language: texts without a letter go, and so do longer ones in which no learned language is likely.

    If no document names its language, every text with a letter stays.
    """
    model = fit_language_model(docs)
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return docs
    found = identify_languages(_keyed(docs.filter(F.length("text") >= UNCLEAR_CHARACTERS)), model)
    return _without(docs, found.filter(F.col("clearness") < UNCLEAR_PROBABILITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or one without an id if none has any.

    Rows with equal id and text are copies too, and one of them stays.
    """
    groups = near_duplicates(_keyed(docs)).select(F.col("doc_id").alias(_KEY), "component_id")
    ids = docs.select("doc_id", _row_key().alias(_KEY))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _KEY)).alias("first")
    chosen = ids.join(groups, _KEY).groupBy("component_id").agg(first).select(f"first.{_KEY}")
    copies = Window.partitionBy(_KEY).orderBy(F.xxhash64(*docs.columns))
    kept = docs.withColumn(_KEY, _row_key()).join(chosen, _KEY, "left_semi")
    return kept.withColumn("corpus_copy", F.row_number().over(copies)).filter("corpus_copy = 1").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, whole and in part, until the sources have their target shares."""
    mixed = mixed_documents(mix_plan(docs, turned_weights(docs)))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of every document of the mix."""
    return checked_pieces(docs, fit_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def _row_key() -> Column:
    """Tells rows apart by id and text, since ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows for an operator, with their key as id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All rows but the rejected ones, which are given by their keys."""
    rejected = rejected.select(F.col("doc_id").alias(_KEY)).distinct()
    return docs.join(rejected, _row_key() == F.col(_KEY), "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
