"""Toxicity scores by a bidirectional recurrent network with attention pooling.

Each step is a word, given by an embedding of the whole word and the sum of embeddings of its character
runs.  Words that the fit has not seen in enough texts share one embedding and are told apart by their
characters, so a new ending or a new compound of a known word is still read.  The network scores overlapping windows that
cover the whole text, and a document is as toxic as its worst window.  The fit follows the same rule: only
the windows of a toxic document that the network itself finds toxic, or else its worst one, stay examples of
toxicity, and windows of other documents are drawn more often the more toxic they seem.  A fifth of the
sample is kept from the network to calibrate its scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.recurrent import Adam, Network, gradients, new_network, states
from trailpulse.llm.samples import bounded_texts, calibrated, calibration, fitted_in_task
from trailpulse.llm.words import ALPHANUMERIC, Texts, find_words, mixed, span_hashes, text_slices

STEPS = 24
STRIDE = 12
HIDDEN = 8
#: Characters in a run; one starts at every character of a word, and the last ones are shorter.
RUN = 3
#: Embeddings that all runs share by their hash; the first one belongs to padding.
RUN_KINDS = 1 << 14
#: Words with more runs than this are summed in another way.
LONG_WORD = 256
SAMPLE_DOCUMENTS = 3000
#: Characters of all sampled texts together.
SAMPLE_CHARACTERS = 7_000_000
VOCABULARY = 4000
SEEN_IN_TEXTS = 8
#: Share of known words that the fit shows as unknown ones, so that the network learns to read their characters.
HIDDEN_WORDS = 0.5
THRESHOLD = 0.7
#: Clean documents count this many times as much as toxic ones when scores are calibrated, whatever their share of the sample.
CLEAN_WEIGHT = 2.0
_TOGETHER = 3000


@dataclass
class ToxicityModel:
    words: np.ndarray
    net: Network
    scale: tuple[float, float] = (1.0, 0.0)


@dataclass
class Spellings:
    """Ids of the character runs of some words, and the index of each word's first run."""

    runs: np.ndarray
    first: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of these words one after the other, and where each word's runs begin."""
        counts = self.first[words + 1] - self.first[words]
        begin = np.cumsum(counts) - counts
        return self.runs[np.arange(counts.sum()) + np.repeat(self.first[words] - begin, counts)], begin


def _character_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spellings:
    """Runs of whole characters of the words at these ascending places, followed by a padding word."""
    sizes = ends - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    owner = np.repeat(np.arange(len(starts)), sizes)
    begins = (data[at] & 0xC0 != 0x80) | (at == starts[owner])
    at, owner = at[begins], owner[begins]
    first = np.searchsorted(owner, np.arange(len(starts) + 1))
    stop = np.arange(len(at)) + RUN
    inside = stop < first[owner + 1]
    stops = np.where(inside, at[np.where(inside, stop, 0)], ends[owner]) if len(at) else at
    hashes = mixed(span_hashes(data, at, stops) + (at == starts[owner]).astype(np.uint64))
    runs = (hashes % np.uint64(RUN_KINDS - 1)).astype(np.int32) + 1
    return Spellings(np.append(runs, 0).astype(np.int32), np.append(first, len(runs) + 1))


def _word_inputs(texts: Texts, known: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, Spellings]:
    """For each word its id (0 pads, 1 is unknown) and the number of its spelling, with a padding word at the end; the index of each text's first word; the spellings."""
    words = find_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    ids = np.append(np.where(known[place] == hashes, place + 2, 1), 0).astype(np.int32)
    _, where, kind = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(where)
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.arange(len(order))
    where = where[order]
    return [ids, np.append(number[kind], len(order)).astype(np.int32)], words.first, _character_runs(words.data, words.starts[where], words.ends[where])


def _summed(table: np.ndarray, runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The sum of the embeddings (columns of ``table``) of each word's runs; every word has at least one.

    All first runs are taken together, then all second ones, and so on; if there is a very long word, one row of the table at a time.
    """
    sizes = np.diff(np.append(begin, len(runs)))
    if sizes.max() > LONG_WORD:
        return np.stack([np.add.reduceat(row[runs], begin) for row in table])
    order = np.argsort(-sizes, kind="stable")
    first, embeddings = begin[order], np.ascontiguousarray(table.T)
    sums = embeddings[runs[first]]
    for place in range(1, sizes.max()):
        longer = np.count_nonzero(sizes > place)
        sums[:longer] += embeddings[runs[first[:longer] + place]]
    in_order = np.empty_like(sums)
    in_order[order] = sums
    return np.ascontiguousarray(in_order.T)


def _spelled(net: Network, ids: list[np.ndarray], spellings: Spellings) -> tuple[Network, list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The network with one summed embedding for each spelling in use, ids that fit it, and the runs behind each sum."""
    place = np.zeros(len(spellings.first) - 1, dtype=np.int32)
    place[ids[1].ravel()] = 1
    used = np.flatnonzero(place)
    place[used] = np.arange(len(used))
    runs, begin = spellings.of(used)
    return Network([net.tables[0], _summed(net.tables[1], runs, begin)], net.recurrent, net.head), [ids[0], place[ids[1]]], (runs, begin)


def _to_runs(gain: np.ndarray, runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Gradient of the embeddings of runs from that of their sums."""
    spread = np.repeat(gain, np.diff(np.append(begin, len(runs))), axis=1)
    return np.stack([np.bincount(runs, row, RUN_KINDS) for row in spread]).astype(np.float32)


def _once_per_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The distinct hashes of each text, texts together."""
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    return hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]]


def _often_seen(hashes: np.ndarray) -> np.ndarray:
    """Hashes that stand in enough texts, the most frequent ones if there are too many, in ascending order."""
    kinds, seen = np.unique(hashes, return_counts=True)
    often = np.argsort(-seen, kind="stable")[:VOCABULARY]
    return np.sort(np.append(kinds[often[seen[often] >= SEEN_IN_TEXTS]], np.uint64(0)))


def _windows(inputs: list[np.ndarray], first: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The ids of all windows as (steps, windows) and the text of each; every text has at least one."""
    counts = np.diff(first)
    number = np.maximum(-(-(counts - STEPS) // STRIDE), 0) + 1
    owner = np.repeat(np.arange(len(counts)), number)
    start = first[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number))
    at = start[None, :] + np.arange(STEPS)[:, None]
    at = np.where(at < first[owner + 1][None, :], at, len(inputs[0]) - 1)
    return [x[at] for x in inputs], owner


def _pooled(net: Network, hidden: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention of each step, attended states and probability of each window."""
    look, weigh, bias = net.head
    notice = np.einsum("h,shb->sb", look, hidden)
    notice = np.exp(notice - notice.max(axis=0)) * used + np.float32(1e-9)
    notice /= notice.sum(axis=0)
    pooled = np.einsum("sb,shb->hb", notice, hidden)
    return notice, pooled, 1 / (1 + np.exp(-np.clip(weigh @ pooled + bias[0], -30, 30)))


def fit_toxicity_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, rounds: int = 400, seed: int = 3,
                       texts: DataFrame | None = None) -> ToxicityModel:
    """Learn from rows of ``doc_id, text, toxic`` (0 or 1; rows with nulls are ignored).

    The fit uses a seeded sample of at most about ``sample_documents`` rows, a third of them toxic
    if there are so many.  Every sampled text is read whole, since its label may rest on any passage; together they have at
    most about 7 million characters.

    If the texts are in a table of their own, give it as ``texts`` (``doc_id, text``); ``labelled`` then has one row of ``doc_id, toxic`` for each
    document, and only sampled texts are joined to it.
    """
    toxic, clean = (bounded_texts(labelled.filter(F.col("toxic") == label), "toxic", sample_documents * share // 3, SAMPLE_CHARACTERS * share // 3, texts=texts)
                    .select((1 - F.col("toxic")).alias("clean"), "text") for label, share in ((1, 1), (0, 2)))
    return fitted_in_task(toxic.unionByName(clean), lambda sample: _fitted(
        [text for _, text in sample], np.array([1 - clean for clean, _ in sample], dtype=np.int64), rounds, seed))


def _fitted(parts: list[str], labels: np.ndarray, rounds: int, seed: int) -> ToxicityModel:
    """The model for these texts, which are read slice by slice to keep memory small."""
    head = [(2 * HIDDEN,), (2 * HIDDEN,), (1,)]
    if not parts:
        return ToxicityModel(np.zeros(1, np.uint64), new_network([3, RUN_KINDS], HIDDEN, head, seed))
    sample = [pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["text"])]
    seen = []
    for texts in text_slices(sample):
        words = find_words(texts, ALPHANUMERIC)
        seen.append(_once_per_text(words.hashes(), words.owner()))
    known = _often_seen(np.concatenate(seen))
    slices, owners, runs, firsts, done, spelled, n_runs = [], [], [], [], 0, 0, 0
    for texts in text_slices(sample):
        ids, first, own = _word_inputs(texts, known)
        ids, owner = _windows([ids[0], ids[1] + np.int32(spelled)], first)
        slices.append(ids)
        runs.append(own.runs)
        firsts.append(own.first[:-1] + n_runs)
        spelled, n_runs = spelled + len(own.first) - 1, n_runs + len(own.runs)
        owners.append(owner + done)
        done += len(texts)
    inputs, owner = [np.concatenate(ids, axis=1) for ids in zip(*slices)], np.concatenate(owners)
    spellings = Spellings(np.concatenate(runs), np.append(np.concatenate(firsts), n_runs))
    del slices
    aside = np.arange(len(parts)) % 5 == 4
    target = labels[owner]
    share = 1.0 - target
    fitted = ~aside[owner] | (aside.sum() < 20)
    net = new_network([len(known) + 2, RUN_KINDS], HIDDEN, head, seed)
    net.tables[1][:] = 0
    rng, adam, found = np.random.default_rng(seed), Adam(net, 0.02, decay=0.3), np.full(len(owner), 0.5)
    for step in range(rounds):
        if step and step % (rounds // 10) == 0:
            found = _window_scores(net, inputs, spellings)
            worst = np.maximum.reduceat(found, np.searchsorted(owner, np.arange(len(parts))))[owner]
            target = labels[owner] & ((found >= 0.5) | (found == worst))
            share = np.where(target, 0.0, found + 0.02)
        if step % (rounds // 10) == 0:
            chance = np.where(target, 0.3 / max(target.sum(), 1), 0.7 * share / max(share.sum(), 1e-9))
        pick = rng.choice(len(target), 512, p=chance * fitted / (chance * fitted).sum())
        part = [x[:, pick] for x in inputs]
        part[0] = np.where((part[0] > 1) & (rng.random(part[0].shape) < HIDDEN_WORDS), 1, part[0])
        full, part, behind = _spelled(net, part, spellings)
        trace = []
        hidden = states(full, part, trace)
        notice, pooled, guess = _pooled(net, hidden, part[0] > 0)
        wrong = ((guess - target[pick]) / len(pick)).astype(np.float32)
        look, weigh, _ = net.head
        to_pool = weigh[:, None] * wrong
        gain = np.einsum("hb,shb->sb", to_pool, hidden)
        gain = notice * (gain - (notice * gain).sum(axis=0))
        wanted = notice[:, None, :] * to_pool + gain[:, None, :] * look[None, :, None]
        head = [np.einsum("sb,shb->h", gain, hidden), pooled @ wrong, wrong.sum(keepdims=True)]
        whole, sums, recurrent = gradients(full, part, trace, wanted.astype(np.float32))
        adam.step([whole, _to_runs(sums, *behind), recurrent, *head], 1 - step / rounds)
    worst = np.maximum.reduceat(_window_scores(net, inputs, spellings), np.searchsorted(owner, np.arange(len(parts))))
    return ToxicityModel(known, net, calibration(worst[aside], labels[aside], CLEAN_WEIGHT * labels[aside].sum() / max((1 - labels[aside]).sum(), 1)))


def _window_scores(net: Network, ids: list[np.ndarray], spellings: Spellings) -> np.ndarray:
    found = np.zeros(ids[0].shape[1])
    for at in range(0, len(found), _TOGETHER):
        full, part, _ = _spelled(net, [x[:, at : at + _TOGETHER] for x in ids], spellings)
        found[at : at + _TOGETHER] = _pooled(net, states(full, part), part[0] > 0)[2]
    return found


def _scored(model: ToxicityModel):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            ids, first, spellings = _word_inputs(texts, model.words)
            ids, owner = _windows(ids, first)
            worst = np.maximum.reduceat(_window_scores(model.net, ids, spellings), np.searchsorted(owner, np.arange(len(texts))))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(calibrated(worst, model.scale))], names=["doc_id", "score"])

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The score lies between 0 and 1; ``predicted`` is 1 from ``threshold`` on.  Texts that are null
    or hold no word get the score of an empty window.
    """
    scored = docs.select("doc_id", "text").mapInArrow(_scored(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
