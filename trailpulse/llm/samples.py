"""Bounded samples of labelled rows for fitting classifiers, and calibration of their scores."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_remainder(doc_id: str | Column, divisor: int) -> Column:
    """The CRC-32 of the id written as text, modulo ``divisor``; splits documents into fixed folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % divisor


def bounded_texts(rows: DataFrame, group: str, documents: int, characters: int, key: str = "doc_id", seed: int = 0,
                  texts: DataFrame | None = None) -> DataFrame:
    """Whole texts for a fit: for each value of ``group`` about ``documents`` rows, or fewer whose ``text`` has about ``characters`` characters in all.

    Rows are chosen by a hash of the key, and reruns choose the same ones.  A text that alone holds more than a
    twentieth of the characters is not used.  The values of ``group`` come to the driver: they are the labels to be learned.

    With ``texts`` (the key and ``text``), ``rows`` needs no text: the rows are chosen by the length of their text, and only the
    chosen texts are joined to them.  Each key then stands in one row of ``rows``.
    """
    short = F.length("text") <= characters // 20
    if texts is None:
        rows = rows.filter(short).withColumn("text_size", F.length("text"))
    else:
        rows = rows.join(texts.filter(short).select(key, F.length("text").alias("text_size")).hint("merge"), key)
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum("text_size").alias("size")).collect()
    if not totals:
        return rows.drop("text_size") if texts is None else rows.select(key, group, F.lit("").alias("text"))
    rates = [x for r in totals for x in (F.lit(r[group]), F.lit(min(1.0, documents / r.n, characters / max(r.size, 1))))]
    chosen = rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) < F.create_map(*rates)[F.col(group)] * (1 << 40))
    if texts is None:
        return chosen.drop("text_size")
    return texts.filter(short).select(key, "text").join(F.broadcast(chosen.select(key, group).distinct()), key)


def fitted_in_task(sample: DataFrame, fit: Callable[[list[tuple]], object]) -> object:
    """What ``fit`` learns from the rows of a bounded sample, given in ascending order.

    It runs in one task, so the driver holds neither the texts nor what the fit makes of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit([])


def _evidence(score: np.ndarray) -> np.ndarray:
    score = np.clip(score, 1e-7, 1 - 1e-7)
    return np.log(score / (1 - score))


def calibrated(score: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    """Scores between 0 and 1 moved along the logistic curve with this slope and offset."""
    return 1 / (1 + np.exp(-(scale[0] * _evidence(score) + scale[1])))


def calibration(score: np.ndarray, labels: np.ndarray, weight_of_zeros: float = 1.0) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities of label 1, for rows the scorer was not fitted to."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    given = np.stack([_evidence(score) / 4, np.ones(len(score))], axis=1)
    weight, curve = np.where(labels == 1, 1.0, weight_of_zeros), np.array([1.0, 0.0])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(given @ curve, -30, 30)))
        slope = given.T @ (weight * (labels - guess)) - 0.05 * (curve - [1.0, 0.0])
        bend = (given * (weight * guess * (1 - guess))[:, None]).T @ given + 0.05 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(float(curve[0]), 0.1) / 4, float(curve[1])
