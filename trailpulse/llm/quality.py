"""Document quality from lines labelled good or bad by a linear-chain conditional random field.

A line is described by the characters and repeated words in it and in the lines beside it.  Neighbouring
lines tend to share a label, which the chain learns from the labelled documents.  A document's quality
is the mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.samples import bounded_texts, calibrated, calibration, fitted_in_task
from trailpulse.llm.words import NOT_SPACE, Texts, byte_class, find_words, text_slices

SAMPLE_DOCUMENTS = 3000
#: Characters of all sampled texts together.
SAMPLE_CHARACTERS = 12_000_000
#: The fit cuts the chain of a text after so many lines, so that it takes few steps however long a text is.
CHAIN_LINES = 100
THRESHOLD = 0.3

_KINDS = [byte_class((65, 90)), byte_class((97, 122), (128, 255)), byte_class((48, 57)), ~NOT_SPACE, byte_class((46, 46), (44, 44)),
          byte_class((33, 33), (63, 63)), byte_class((124, 124), (9, 9), (60, 62), (91, 95), (123, 126)), byte_class((35, 43), (64, 64))]


@dataclass
class QualityModel:
    weights: np.ndarray
    ties: tuple[float, float]
    scale: tuple[float, float]


@dataclass
class Lines:
    """Features of all lines of several texts, their bytes, and the index of each text's first line; an empty text is one empty line."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def _lines(texts: Texts) -> Lines:
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    # a text that ends in a line break has no further line, unless that is all it has
    first = np.arange(len(texts)) + np.searchsorted(breaks, texts.offsets[:-1])
    first = np.append(first, len(starts))
    ends = np.append(starts[1:] - 1, len(texts.data))
    ends[first[1:] - 1] = texts.offsets[1:]
    sizes = np.maximum(ends - starts, 0)
    share = np.maximum(sizes, 1)
    columns = []
    for kind in _KINDS:
        sums = np.zeros(len(texts.data) + 1, dtype=np.int32)
        np.cumsum(kind[texts.data], out=sums[1:])
        columns.append((sums[starts + sizes] - sums[starts]) / share)
    words = find_words(texts)
    hashes = words.hashes()
    repeats = np.zeros(len(words) + 1, dtype=np.int32)
    if len(words) > 2:
        again = np.append(False, hashes[1:] == hashes[:-1])
        again[2:] |= hashes[2:] == hashes[:-2]
        np.cumsum(again, out=repeats[1:])
    begin, end = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, starts + sizes)
    count = np.maximum(end - begin, 1)
    columns += [(repeats[end] - repeats[begin]) / count, np.minimum(sizes / count / 10, 3), np.log1p(sizes) / 5, sizes == 0]
    own = np.stack(columns, axis=1).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return Lines(np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1), sizes, first)


def _passed_on(odds: np.ndarray, ties: tuple[float, float]) -> np.ndarray:
    """Log-odds of a line being good, given those of its neighbour."""
    return np.logaddexp(odds + ties[0], 0) - np.logaddexp(odds, ties[1])


def _messages(unary: np.ndarray, first: np.ndarray, ties: tuple[float, float]) -> np.ndarray:
    """Log-odds of each line given itself and all lines before it, for all texts at once."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    out = unary.copy()
    for step in range(1, len(active)):
        at = start[: active[step]] + step
        out[at] += _passed_on(out[at - 1], ties)
    return out


def _marginals(unary: np.ndarray, first: np.ndarray, ties: tuple[float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each line being good, and the log-odds passed forwards and backwards."""
    forward = _messages(unary, first, ties)
    backward = _messages(unary[::-1], len(unary) - first[::-1], ties)[::-1]
    return 1 / (1 + np.exp(-np.clip(forward + backward - unary, -30, 30))), forward, backward


def _document_scores(good: np.ndarray, lines: Lines) -> np.ndarray:
    weight = lines.sizes + 1.0
    return np.add.reduceat(good * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])


def fit_quality_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, rounds: int = 400,
                      texts: DataFrame | None = None) -> QualityModel:
    """Learn from rows of ``doc_id, text, quality`` (0 or 1; rows with nulls are ignored).

    The fit uses a seeded sample of at most about ``sample_documents`` rows, half of them of label 0 if there
    are so many.  Every sampled text is read whole; together they have at most about 12 million characters.  Lines of good documents are good.  Lines of a bad one start as bad; those that the chain
    finds good then count as good, but for its worst line.

    If the texts are in a table of their own, give it as ``texts`` (``doc_id, text``); ``labelled`` then has one row of ``doc_id, quality`` for each
    document, and only sampled texts are joined to it.
    """
    part = bounded_texts(labelled.filter("quality in (0, 1)"), "quality", sample_documents // 2, SAMPLE_CHARACTERS // 2, texts=texts)
    return fitted_in_task(part.select("quality", "text"), lambda sample: _fitted(sample, rounds))


def _fitted(sample: list[tuple[int, str]], rounds: int) -> QualityModel:
    texts = next(text_slices([pa.RecordBatch.from_arrays([pa.array([p for _, p in sample], pa.string())], names=["text"])], slice_bytes=1 << 40), None)
    if texts is None:
        return QualityModel(np.zeros(3 * (len(_KINDS) + 4) + 1, np.float32), (0.0, 0.0), (1.0, 0.0))
    lines, quality = _lines(texts), np.array([q for q, _ in sample])
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    label = quality[owner].astype(float)
    begins = (np.arange(len(owner)) - lines.first[owner]) % CHAIN_LINES == 0
    chains, follows = np.append(np.flatnonzero(begins), len(owner)), np.flatnonzero(~begins[1:])
    values = np.zeros(lines.features.shape[1] + 2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        ties = (values[-2], values[-1])
        good, forward, backward = _marginals(lines.features @ values[:-2], chains, ties)
        if step % 50 == 0:
            worst = np.minimum.reduceat(good, lines.first[:-1])[owner]
            label = np.where(quality[owner] == 1, 1.0, (good > 0.5) & (good > worst))
        both, left, right = forward[follows] + backward[follows + 1] + ties[0], forward[follows], backward[follows + 1]
        total = np.logaddexp(np.logaddexp(both, left), np.logaddexp(right, ties[1]))
        pairs = label[follows] + label[follows + 1]
        grad = np.concatenate([lines.features.T @ (label - good), [(pairs == 2).sum() - np.exp(both - total).sum(), (pairs == 0).sum() - np.exp(ties[1] - total).sum()]])
        grad = grad / len(label) - 1e-5 * values
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        values += 0.1 * (1 - step / (rounds + 1)) * mean / (np.sqrt(square) + 1e-8)
    ties = (float(values[-2]), float(values[-1]))
    found = _document_scores(_marginals(lines.features @ values[:-2], lines.first, ties)[0], lines)
    return QualityModel(values[:-2].astype(np.float32), ties, calibration(found, quality))


def _scored(model: QualityModel):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            lines = _lines(texts)
            good = _marginals((lines.features @ model.weights).astype(float), lines.first, model.ties)[0]
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(calibrated(_document_scores(good, lines), model.scale))], names=["doc_id", "score"])

    return scores


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The score lies between 0 and 1; ``predicted`` is 1 from ``threshold`` on.  A null text is scored as an
    empty one, which is a single empty line.
    """
    scored = docs.select("doc_id", "text").mapInArrow(_scored(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
