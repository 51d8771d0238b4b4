"""Collocations: phrases whose words stand together more often than their parts suggest, counted exactly over a whole corpus.

Words are numbered by a 64-bit hash of language and word, and phrases are counted as packed word numbers in counting quotient filters (see ``quotient``).
Every task counts its own texts; the filters of all tasks are then merged by ranges of quotients, so a frequent phrase costs no task more than a rare one.
A phrase can't be more frequent than its parts.  So words are counted first, then pairs of frequent words, then longer phrases made of frequent pairs.
Which are frequent is looked up in a bit array of fixed size: on a larger corpus it lets more rare phrases through to be counted, but loses none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.llm.components import saved
from trailpulse.llm.quotient import QUOTIENT_BITS, packed, permuted, restored, summed, unpacked
from trailpulse.llm.words import Texts, byte_class, find_words, span_hashes, text_slices, word_hash

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
SUBSUMED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

_BREAKS = byte_class((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
_WORDS = ~(_BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))
_SLICE_BYTES = 4 << 20
_FILTER_KEYS = 1 << 20
_MEMBER_BITS = 27
_RANGE_WORDS = 1 << 17


class _Text:
    """Word numbers of several texts, and which words follow the one before within a piece."""

    def __init__(self, texts: Texts, seed: int):
        self.words = find_words(texts, _WORDS)
        starts, ends = self.words.starts, self.words.ends
        self.languages = [x or UNKNOWN_LANGUAGE for x in texts.rows.column("lang").to_pylist()]
        known = {x: word_hash(x) for x in set(self.languages)}
        language = np.array([known[x] for x in self.languages], dtype=np.uint64)[self.words.owner()]
        self.ids = permuted(np.stack([span_hashes(self.words.data ^ np.uint8(seed), starts, ends), language], axis=1))[:, 0]
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.words.data], dtype=np.int32)])
        self.follows = np.zeros(len(starts), dtype=bool)
        self.follows[1:] = breaks[starts[1:]] == breaks[starts[:-1]]
        self.follows[self.words.first[:-1][self.words.counts > 0]] = False


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _word_counts(seed: int):
    """Counts of words, and for each language one of all its words, whose ``word`` is null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, slice_bytes=_SLICE_BYTES):
            text = _Text(texts, seed)
            ids, at, counts = np.unique(text.ids, return_index=True, return_counts=True)
            edges = np.stack([text.words.starts, text.words.ends], axis=1).ravel()
            spans = pa.Array.from_buffers(pa.string(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(text.words.data.tobytes())])
            languages = pa.array(text.languages).take(pa.array(text.words.owner()[at]))
            yield pa.RecordBatch.from_arrays([_signed(ids), languages, spans.take(pa.array(2 * at)), pa.array(counts)], names=["id", "lang", "word", "n"])
            totals = {}
            for language, n in zip(text.languages, text.words.counts.tolist()):
                totals[language] = totals.get(language, 0) + n
            names, sums = list(totals), list(totals.values())
            yield pa.RecordBatch.from_arrays([_signed(np.array([word_hash(x) for x in names], dtype=np.uint64)), pa.array(names, pa.string()), pa.nulls(len(names), pa.string()), pa.array(sums, pa.int64())],
                                             names=["id", "lang", "word", "n"])

    return count


def count_words(docs: DataFrame, min_count: int, seed: int = 0) -> tuple[DataFrame, int]:
    """``id, lang, word, n`` of all words with at least ``min_count`` places, one row without a word for all words of a language, and the seed of the numbers.

    Should a frequent word share its number with another one, all are numbered anew with the next seed.
    """
    counts = docs.mapInArrow(_word_counts(seed), "id long, lang string, word string, n long")
    name = F.struct("lang", "word")
    numbered = counts.groupBy("id", F.col("word").isNull().alias("total")).agg(F.min(name).alias("low"), F.max(name).alias("high"), F.sum("n").alias("n"))
    words = saved(numbered.filter(F.col("total") | (F.col("n") >= min_count)).select("id", "low.lang", "low.word", "n", (F.col("low") != F.col("high")).alias("shared")))
    if not words.filter("shared").isEmpty():
        return count_words(docs, min_count, seed + 1)
    return words.drop("shared"), seed


def _members(hashes: DataFrame) -> np.ndarray:
    """A bit array of fixed size (16 MB) with two bits set for each ``hash``."""
    mask = (1 << _MEMBER_BITS) - 1
    bits = hashes.select(F.expr(f"explode(array(hash & {mask}L, shiftrightunsigned(hash, 32) & {mask}L)) as bit"))
    found = bits.groupBy(F.expr("shiftright(bit, 6)").alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    array = np.zeros(1 << (_MEMBER_BITS - 6), dtype=np.uint64)
    array[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return array


def _among(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that are not members."""
    found = np.ones(len(hashes), dtype=bool)
    for shift in (0, 32):
        bit = (hashes >> np.uint64(shift)) & np.uint64((1 << _MEMBER_BITS) - 1)
        found &= (members[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _phrase_keys(text: _Text, size: int, linked: np.ndarray) -> np.ndarray:
    """Permuted numbers of all phrases of ``size`` words in which each word is ``linked`` to the one before."""
    count = len(text.ids) - size + 1
    if count <= 0:
        return np.zeros((0, size), dtype=np.uint64)
    whole = np.logical_and.reduce([linked[k : k + count] for k in range(1, size)])
    at = np.flatnonzero(whole)
    return permuted(np.stack([text.ids[at + k] for k in range(size)], axis=1))


def _phrase_filters(seed: int, range_bits: int, sizes: range, linked: Callable[[_Text], np.ndarray]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {size: [] for size in sizes}

        def emptied(size: int) -> Iterator[pa.RecordBatch]:
            parts = waiting[size]
            waiting[size] = []
            if parts:
                rows, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                found = list(packed(rows, counts, range_bits))
                yield pa.RecordBatch.from_arrays([pa.array([size] * len(found), pa.int32()), pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.binary())],
                                                 names=["size", "range", "filter"])

        for texts in text_slices(batches, slice_bytes=_SLICE_BYTES):
            text = _Text(texts, seed)
            links = linked(text)
            for size in sizes:
                keys = _phrase_keys(text, size, links)
                waiting[size].append(summed(keys, np.ones(len(keys), dtype=np.int64)))
                if sum(len(p[0]) for p in waiting[size]) > _FILTER_KEYS:
                    yield from emptied(size)
        for size in sizes:
            yield from emptied(size)

    return count


def _merged_filters(range_bits: int, min_count: int):
    """Phrases with at least ``min_count`` places, from filters that come sorted by size and range."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = None, []

        def finished() -> Iterator[pa.RecordBatch]:
            size, number = own
            found = [unpacked(data, number, size, range_bits) for data in parts]
            rows, counts = summed(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
            kept = counts >= min_count
            rows, counts = rows[kept], counts[kept]
            if len(rows):
                ids = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), _signed(restored(rows).ravel()))
                yield pa.RecordBatch.from_arrays([ids, _signed(rows[:, 0]), pa.array(counts)], names=["ids", "hash", "n"])

        for batch in batches:
            for key, data in zip(zip(batch.column("size").to_pylist(), batch.column("range").to_pylist()), batch.column("filter")):
                if own is not None and key != own:
                    yield from finished()
                    parts = []
                own = key
                parts.append(data.as_py())
        if parts:
            yield from finished()

    return merge


def count_phrases(docs: DataFrame, words: DataFrame, seed: int, min_count: int, max_words: int) -> DataFrame:
    """``ids, hash, n`` of all phrases of 2 to ``max_words`` words with at least ``min_count`` places."""
    total = words.filter("word is null").agg(F.sum("n")).first()[0] or 0
    range_bits = min(QUOTIENT_BITS, math.ceil(math.log2(max(1, total / _RANGE_WORDS))))
    context = docs.sparkSession.sparkContext

    def counted(sizes: range, linked: Callable[[_Text], np.ndarray]) -> DataFrame:
        filters = docs.mapInArrow(_phrase_filters(seed, range_bits, sizes, linked), "size int, range int, filter binary")
        dealt = filters.repartition("size", "range").sortWithinPartitions("size", "range")
        return saved(dealt.mapInArrow(_merged_filters(range_bits, min_count), "ids array<long>, hash long, n long"))

    frequent = context.broadcast(_members(words.filter("word is not null").select(F.col("id").alias("hash"))))

    def words_linked(text: _Text) -> np.ndarray:
        known = _among(frequent.value, text.ids)
        known[1:] &= known[:-1]
        return text.follows & known

    pairs = counted(range(2, 3), words_linked)
    if max_words == 2:
        return pairs
    together = context.broadcast(_members(pairs.select("hash")))

    def pairs_linked(text: _Text) -> np.ndarray:
        links = words_linked(text)
        at = np.flatnonzero(links)
        links[at] = _among(together.value, permuted(np.stack([text.ids[at - 1], text.ids[at]], axis=1))[:, 0])
        return links

    return pairs.unionByName(counted(range(3, max_words + 1), pairs_linked))


def _exact(column: Column | str) -> Column:
    """A count as a decimal number, so that products don't overflow."""
    return F.col(column).cast("decimal(38,0)") if isinstance(column, str) else column.cast("decimal(38,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text is empty, a null language is ``und``.  Texts are cut at line ends and ``.,;:!?``, and words
    (A-Z in lower case) are parted by blanks and tabs.  ``a`` counts all places of a phrase within such pieces, and ``n`` all words of its language.
    Of all ways to cut a phrase in two, the one with the lowest score, floor(2000000 a / (l + r)), counts, where ``l`` and ``r`` count the places of its parts.
    A phrase that lies within a longer one of at least 80 % of its count is left out.  Equal scores are ordered by ``a``, then by the phrase.
    """
    docs = docs.select("text", "lang")
    words, seed = count_words(docs, min_count)
    phrases = count_phrases(docs, words, seed, min_count, max_words).select("ids", F.col("n").alias("a"))
    single = words.filter("word is not null").select(F.array("id").alias("ids"), F.col("n").alias("a"))
    parts = phrases.unionByName(single).select(F.col("ids").alias("part"), F.col("a").alias("places"))

    size = F.size("ids")
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("ids", "a", "cut", F.slice("ids", F.lit(1), F.col("cut")).alias("left"), F.slice("ids", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    cuts = cuts.join(parts.select(F.col("part").alias("left"), F.col("places").alias("l")), "left").join(parts.select(F.col("part").alias("right"), F.col("places").alias("r")), "right")
    score = F.expr("cast(2000000 * cast(a as decimal(31,0)) as decimal(38,0)) div (cast(l as decimal(38,0)) + r)").cast("long")
    scored = cuts.withColumn("score", score).groupBy("ids").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n))))
    longer = phrases.filter(size > 2).select(F.explode(places).alias("ids"), F.col("a").alias("within")).groupBy("ids").agg(F.max("within").alias("within"))
    kept = scored.join(longer, "ids", "left").filter(F.col("within").isNull() | (100 * _exact("within") < SUBSUMED_PERCENT * _exact("a")))

    spelled = kept.select("ids", "a", "cut", F.posexplode("ids").alias("place", "id")).join(words.filter("word is not null").select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.first("a").alias("a"), F.first("cut").alias("cut"), F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    found = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).filter(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    totals = words.filter("word is null").select("lang", "n")
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
