"""Vectorised words, hashes and batches of texts for the text operators.

Spark hands a text column to Python as one buffer of UTF-8 bytes with offsets.
The helpers here cut that buffer into slices of bounded size and find and hash
words on the whole slice at once, so no text or word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case ASCII letters and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Texts:
    """Some rows of a record batch with the bytes of their text column (null: empty)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of whole rows with about ``slice_bytes`` of text each; a longer text has a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "")
        wide = pa.types.is_large_string(text.type)
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        buffer = text.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, dtype=np.uint8)
        start = 0
        while start < len(text):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1)
            own = offsets[start : end + 1]
            yield Texts(batch.slice(start, end - start), data[own[0] : own[-1]], own - own[0])
            start = end


@dataclass
class Words:
    """Words of several texts: byte positions, and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of word bytes within each text, with A-Z lower-cased if asked."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = word_bytes[data]
    bounds = texts.offsets[1:-1]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cut] = inside[cut]
    stops[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[str, np.ndarray] = {}


def _power(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < count:
        size = max(count, SLICE_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to 64-bit hashes of those byte spans; equal spans hash alike wherever they stand."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * up[: len(data)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans with ascending starts; long data is hashed slice by slice, so memory stays bounded."""
    if len(data) <= 2 * SLICE_BYTES:
        return span_hasher(data)(starts, ends)
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        low, high = int(starts[at]), int(ends[at:stop].max())
        out[at:stop] = span_hasher(data[low:high])(starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return out


def word_hash(word: str) -> int:
    """The hash that ``Words.hashes`` gives this word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the index of each text's first run.

    A text with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(begin[-1]) - begin[owner] + first[owner]
    end = first[owner + 1]
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for step in range(size):
        term = padded[at + step]
        out = mixed(out + np.where(at + step < end, term, np.uint64(0)) + np.uint64(step + 1))
    return out, begin
