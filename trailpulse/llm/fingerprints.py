"""Document fingerprints from prefix polynomial hashes.

For every prefix of a text an array holds a polynomial of its bytes modulo a prime.  Two entries give the hash of
any span at once, so spans are compared without reading them, and a binary search over lengths finds how far two
texts agree.  A fingerprint joins the hash of the whole text with its smallest span hashes, which show how much two texts have in
common anywhere, and with the hashes of ever longer prefixes, on which the same search finds how far two texts agree from their start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.words import text_slices

SPAN_BYTES = 24
SPANS_KEPT = 32
#: Bytes of the prefixes in a fingerprint: 1 to 8, and then 4 sizes until each doubling.
PREFIX_SIZES = [*range(1, 9), *(int(2 ** (3 + k / 4)) for k in range(1, 113))]
_PRIMES = (2147483647, 2147483629)
_BASES = (911382323, 972663749)


class PrefixHashes:
    """Hashes of all prefixes of ``data`` modulo one prime, and of any span between them."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        self.prime = np.uint64(_PRIMES[which])
        self.up, self.down = self._grown(which, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)] % self.prime, out=self.sums[1:])
        self.sums %= self.prime

    @classmethod
    def _grown(cls, which: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse, doubled in number until there are enough."""
        prime, base = _PRIMES[which], _BASES[which]
        arrays = cls._powers.get(which) or (np.ones(1, np.uint64), np.ones(1, np.uint64))
        while len(arrays[0]) < count:
            size = len(arrays[0])
            arrays = tuple(np.concatenate([a, a * np.uint64(pow(b, size, prime)) % np.uint64(prime)]) for a, b in zip(arrays, (base, pow(base, -1, prime))))
        cls._powers[which] = arrays
        return arrays

    def span(self, start, end):
        """Hash of the bytes from ``start`` up to ``end`` (positions or arrays of them)."""
        return (self.sums[end] + self.prime - self.sums[start]) % self.prime * self.down[start] % self.prime


def common_extension(left: list[PrefixHashes], right: list[PrefixHashes], start: int = 0, other: int = 0) -> int:
    """How many bytes agree from ``start`` in one text and ``other`` in the other, by binary search."""
    low, high = 0, min(len(left[0].sums) - 1 - start, len(right[0].sums) - 1 - other)
    while low < high:
        middle = (low + high + 1) // 2
        same = all(a.span(start, start + middle) == b.span(other, other + middle) for a, b in zip(left, right))
        low, high = (middle, high) if same else (low, middle - 1)
    return low


def _smallest(hashes: np.ndarray, prime: int) -> np.ndarray:
    """The smallest distinct hashes; only those below a bound that likely leaves enough are sorted."""
    bound = prime * min(1.0, 6 * SPANS_KEPT / max(len(hashes), 1))
    kept = np.unique(hashes[hashes <= bound])
    return (kept if len(kept) >= SPANS_KEPT else np.unique(hashes))[:SPANS_KEPT]


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _printed(columns: list[str], keep: list[str]):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [batch.column(c) for c in keep]
            for column in columns:
                found = []
                for texts in text_slices([batch], column):
                    first, second = (PrefixHashes(texts.data, k) for k in (0, 1))
                    a, b = texts.offsets[:-1], texts.offsets[1:]
                    whole = first.span(a, b) << np.uint64(32) | second.span(a, b)
                    at = np.arange(max(len(texts.data) - SPAN_BYTES + 1, 0))
                    spans = first.span(at, at + SPAN_BYTES)
                    ends = np.searchsorted(PREFIX_SIZES, b - a, side="right")
                    for k, (start, end) in enumerate(zip(a.tolist(), b.tolist())):
                        own = spans[start : end - SPAN_BYTES + 1] if end - start >= SPAN_BYTES else whole[k : k + 1] >> np.uint64(32)
                        prefixes = first.span(start, start + np.array(PREFIX_SIZES[: ends[k]], dtype=np.int64))
                        found.append(f"{int(whole[k]):016x}.{end - start:x}.{_hex(_smallest(own, _PRIMES[0]))}.{_hex(prefixes)}")
                out.append(pa.array(found, pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=[*keep, *(f"{c}_fingerprint" for c in columns)])

    return prints


def fingerprints(docs: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """The columns to keep and ``<column>_fingerprint`` for each text column, for every row of ``docs``.

    A fingerprint has four hexadecimal parts, separated by dots: 16 digits for the whole text, its size in bytes, 8 digits for
    each of up to 32 spans of 24 bytes, and 8 for each prefix of ``PREFIX_SIZES`` bytes.
    Equal texts have equal fingerprints; a null text counts as empty, and a shorter text is one span.
    """
    schema = docs.select(*keep).schema
    for column in columns:
        schema = schema.add(f"{column}_fingerprint", "string")
    return docs.select(*keep, *columns).mapInArrow(_printed(columns, keep), schema)


def _part(fingerprint: Column, number: int) -> Column:
    return F.split_part(fingerprint, F.lit("."), F.lit(number))


def common_prefix(left: Column, right: Column) -> Column:
    """From two fingerprints, how many bytes their texts share at the start, rounded down to one of ``PREFIX_SIZES``; by binary search."""
    left, right = _part(left, 4), _part(right, 4)

    def farther(found: Column, step: Column) -> Column:
        at = (found + step - 1) * 8 + 1
        hashes = left.substr(at, F.lit(8)), right.substr(at, F.lit(8))
        return F.when((hashes[0] != "") & (hashes[0] == hashes[1]), found + step).otherwise(found)

    count = F.aggregate(F.lit([64, 32, 16, 8, 4, 2, 1]), F.lit(0), farther)
    return F.get(F.lit([0, *PREFIX_SIZES]), count)


def likeness(left: Column, right: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, judged by their fingerprints.

    This is the estimated share of spans that they have in common, or the share of the longer text that their
    common prefix makes up, if that is more.
    """
    spans = lambda c: F.regexp_extract_all(_part(c, 3), F.lit("[0-9a-f]{8}"), F.lit(0))
    size = lambda c: F.conv(_part(c, 2), 16, 10).cast("long")
    smallest = F.slice(F.array_sort(F.array_union(spans(left), spans(right))), 1, SPANS_KEPT)
    common = F.size(F.array_intersect(F.array_intersect(smallest, spans(left)), spans(right)))
    start = common_prefix(left, right) / F.greatest(size(left), size(right), F.lit(1))
    return F.when(left == right, 1.0).otherwise(F.greatest(common / F.size(smallest), start))
