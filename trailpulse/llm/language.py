"""Language identification by a bidirectional recurrent network over bytes.

The network reads every byte of a text in windows of 64, gives each position a probability for
each language, and a document takes the mean over its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.recurrent import Adam, Network, gradients, new_network, states
from trailpulse.llm.samples import bounded_texts, fitted_in_task
from trailpulse.llm.words import text_slices

STEPS = 64
HIDDEN = 8
SAMPLE_DOCUMENTS = 3000
#: Characters of all sampled texts together.
SAMPLE_CHARACTERS = 6_000_000
UNDETERMINED = "und"
_TOGETHER = 3000


@dataclass
class LanguageModel:
    languages: list[str]
    net: Network


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ids plus one (0 pads) of all windows as (steps, windows), and the text of each window."""
    counts = -(-np.diff(offsets) // STEPS)
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[owner] + number * STEPS)[None, :] + np.arange(STEPS)[:, None]
    ids = np.where(at < offsets[owner + 1][None, :], data[np.minimum(at, max(len(data) - 1, 0))].astype(np.int64) + 1, 0)
    return ids, owner


def _position_scores(net: Network, hidden: np.ndarray) -> np.ndarray:
    """Probabilities (steps, languages, windows)."""
    weights, bias = net.head
    scores = np.matmul(weights, hidden) + bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, rounds: int = 300, seed: int = 1) -> LanguageModel:
    """Learn from rows of ``doc_id, text, lang``; rows without a language or text are ignored.

    Every language has its own seeded sample of whole texts, so that a rare one is learned at any size of the input.
    Together the samples hold at most about ``sample_documents`` rows and 6 million characters, shared equally among the
    languages, which also count alike in the fit.
    """
    rows = labelled.filter("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    languages = max(rows.select("lang").distinct().count(), 1)
    rows = bounded_texts(rows, "lang", -(-sample_documents // languages), SAMPLE_CHARACTERS // languages)
    return fitted_in_task(rows.select("lang", "text"), lambda sample: _fitted(sample, rounds, seed))


def _fitted(sample: list[tuple[str, str]], rounds: int, seed: int) -> LanguageModel:
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], new_network([257], HIDDEN, [(1, 2 * HIDDEN), (1,)], seed))
    parts = [part.encode() for _, part in sample]
    ids, owner = _windows(np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    target = np.searchsorted(languages, [lang for lang, _ in sample])[owner]
    share = 1 / np.bincount(target, minlength=len(languages))[target]
    rng, net = np.random.default_rng(seed), new_network([257], HIDDEN, [(len(languages), 2 * HIDDEN), (len(languages),)], seed)
    adam = Adam(net, 0.02)
    for step in range(rounds):
        pick = rng.choice(len(target), 192, p=share / share.sum())
        part, trace = [ids[:, pick]], []
        hidden = states(net, part, trace)
        wrong = _position_scores(net, hidden)
        wrong[:, target[pick], np.arange(len(pick))] -= 1
        wrong *= (part[0] > 0)[:, None, :] / (part[0] > 0).sum()
        head = [np.einsum("scb,shb->ch", wrong, hidden), wrong.sum(axis=(0, 2))]
        adam.step([*gradients(net, part, trace, np.matmul(net.head[0].T, wrong)), *head], 1 - step / rounds)
    return LanguageModel(languages, net)


def _scored(model: LanguageModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            ids, owner = _windows(texts.data, texts.offsets)
            sums, clear = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
            for at in range(0, len(owner), _TOGETHER):
                part = ids[:, at : at + _TOGETHER]
                found = _position_scores(model.net, states(model.net, [part])) * (part > 0)[:, None, :]
                np.add.at(sums, owner[at : at + _TOGETHER], found.sum(axis=0).T)
                np.add.at(clear, owner[at : at + _TOGETHER], found.max(axis=1).sum(axis=0))
            sizes = np.maximum(np.diff(texts.offsets), 1)
            sums /= sizes[:, None]
            best = sums.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), texts.rows.column("has_letter"), pa.array(np.array(model.languages, dtype=object)[best], pa.string()), pa.array(sums.max(axis=1)), pa.array(clear / sizes)],
                names=["doc_id", "has_letter", "lang_pred", "score", "clearness"])

    return score


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, clearness`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A text that is null or holds no letter is ``und`` with score 0, as is every text if the model has
    learned no language.  Repeated rows are scored alike.  ``clearness`` is the mean probability of the likeliest language of each
    position, whichever it is: high for a text that mixes learned languages, low for one in none of them.
    """
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("clearness"))
    scored = docs.select("doc_id", letter.alias("has_letter"), "text").mapInArrow(_scored(model), "doc_id long, has_letter boolean, lang_pred string, score double, clearness double")
    return scored.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                         F.when(F.col("has_letter"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"),
                         F.when(F.col("has_letter"), F.least("clearness", F.lit(1.0))).otherwise(0.0).alias("clearness"))
