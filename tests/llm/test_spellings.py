"""Embeddings of words summed from those of their character runs, against plain loops."""

import numpy as np
import pytest

from trailpulse.llm.toxicity import LONG_WORD, _summed, _to_runs, RUN_KINDS


@pytest.mark.parametrize("longest", [1, 9, LONG_WORD, LONG_WORD + 40])
def test_sums_and_their_gradients(longest):
    rng = np.random.default_rng(longest)
    table = rng.normal(size=(5, RUN_KINDS)).astype(np.float32)
    sizes = np.append(rng.integers(1, min(longest, 12) + 1, 60), [longest, 1])
    begin = np.cumsum(sizes) - sizes
    runs = rng.integers(0, RUN_KINDS, sizes.sum()).astype(np.int32)
    words = [runs[at : at + size] for at, size in zip(begin, sizes)]
    assert np.allclose(_summed(table, runs, begin), np.stack([table[:, word].sum(axis=1) for word in words], axis=1), atol=1e-4)

    gain = rng.normal(size=(5, len(words))).astype(np.float32)
    want = np.zeros_like(table)
    for k, word in enumerate(words):
        for run in word:
            want[:, run] += gain[:, k]
    assert np.allclose(_to_runs(gain, runs, begin), want, atol=1e-4)
