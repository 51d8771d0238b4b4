"""Exact counters of fixed-width keys in counting quotient filters.

A key is one or more 64-bit numbers.  It is permuted invertibly, so that keys spread evenly, and its first 16 bits become the quotient.  The filter keeps how
many keys each quotient has, all other bits of these keys (the full remainders) and small counters.  Nothing is lost: quotient, remainder and the inverse
permutation give the key back.  Entries are sorted, so filters of many shards are merged one range of quotients at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trailpulse.llm.words import mixed

QUOTIENT_BITS = 16
_REMAINDER_BYTES = 8 - QUOTIENT_BITS // 8
_FIRST = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _unmixed(values: np.ndarray) -> np.ndarray:
    """The inverse of ``mixed``."""
    values = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    values = values * np.uint64(pow(_FIRST[1], -1, 1 << 64))
    values = values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))
    values = values * np.uint64(pow(_FIRST[0], -1, 1 << 64))
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


def permuted(keys: np.ndarray) -> np.ndarray:
    """Rows of 64-bit numbers under a fixed permutation; the first number of a result depends on all of its row."""
    out = keys.copy()
    for k in range(1, keys.shape[1]):
        out[:, k] = mixed(out[:, k] + out[:, k - 1])
    out[:, 0] = mixed(out[:, 0] + out[:, -1]) if keys.shape[1] > 1 else mixed(out[:, 0])
    return out


def restored(rows: np.ndarray) -> np.ndarray:
    """The keys that ``permuted`` made these rows of."""
    out = rows.copy()
    out[:, 0] = _unmixed(out[:, 0]) - (out[:, -1] if rows.shape[1] > 1 else np.uint64(0))
    for k in range(rows.shape[1] - 1, 0, -1):
        out[:, k] = _unmixed(out[:, k]) - out[:, k - 1]
    return out


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted keys in order, with the sums of their counts; runs that are sorted already are merged in linear time."""
    if not len(rows):
        return rows, counts
    order = np.argsort(rows[:, 0], kind="stable")
    first = rows[order, 0]
    alike = np.flatnonzero(first[1:] == first[:-1])
    if rows.shape[1] > 1 and (rows[order[alike], 1:] != rows[order[alike + 1], 1:]).any():
        order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
    starts = np.flatnonzero(new)
    return rows[starts], np.add.reduceat(counts, starts)


def packed(rows: np.ndarray, counts: np.ndarray, range_bits: int) -> Iterator[tuple[int, bytes]]:
    """One filter for each range of quotients that has keys: the range's number and the filter's bytes.

    ``rows`` and ``counts`` come from ``summed``; a range is named by the first ``range_bits`` bits.
    """
    quotients = (rows[:, 0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    per_range = 1 << (QUOTIENT_BITS - range_bits)
    for number in np.unique(quotients // per_range):
        low, high = np.searchsorted(quotients, [number * per_range, (number + 1) * per_range])
        runs = np.bincount(quotients[low:high] - number * per_range, minlength=per_range).astype("<u4")
        remainders = rows[low:high].astype("<u8").view(np.uint8).reshape(high - low, -1)
        own = counts[low:high]
        large = own[own >= 255].astype("<u8")
        parts = [runs, np.delete(remainders, range(_REMAINDER_BYTES, 8), axis=1), np.minimum(own, 255).astype(np.uint8), large]
        yield int(number), b"".join(p.tobytes() for p in parts)


def unpacked(data: bytes, number: int, width: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys of ``width`` numbers and their counts, from one range's filter."""
    per_range = 1 << (QUOTIENT_BITS - range_bits)
    runs = np.frombuffer(data, "<u4", per_range)
    size, at, row_bytes = int(runs.sum()), 4 * per_range, 8 * width - 8 + _REMAINDER_BYTES
    remainders = np.frombuffer(data, np.uint8, size * row_bytes, at).reshape(size, row_bytes)
    rows = np.zeros((size, 8 * width), dtype=np.uint8)
    rows[:, :_REMAINDER_BYTES], rows[:, 8:] = remainders[:, :_REMAINDER_BYTES], remainders[:, _REMAINDER_BYTES:]
    rows = rows.view("<u8").astype(np.uint64)
    quotients = np.repeat(np.arange(per_range, dtype=np.uint64) + np.uint64(number * per_range), runs)
    rows[:, 0] |= quotients << np.uint64(64 - QUOTIENT_BITS)
    at += size * row_bytes
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<u8", -1, at + size).astype(np.int64)
    return rows, counts
