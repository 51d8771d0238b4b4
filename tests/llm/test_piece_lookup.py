"""Pieces are found by the prefix of their hash, also where several share one."""

import os

import numpy as np

from trailpulse.llm.pieces import _SIEVE_BITS, load_pieces


def test_every_hash_is_found_and_no_other():
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shift = np.uint64(64 - _SIEVE_BITS)
    assert pieces.sharing > 1
    assert pieces.places(pieces.hashes, pieces.hashes >> shift).tolist() == list(range(len(pieces.hashes)))
    others = np.setdiff1d(np.concatenate([pieces.hashes - np.uint64(1), pieces.hashes + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)]), pieces.hashes)
    assert not (pieces.hashes[pieces.places(others, others >> shift)] == others).any()
