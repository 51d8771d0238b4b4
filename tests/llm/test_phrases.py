"""Counting quotient filters and collocations against plain counters.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from trailpulse.llm.phrases import collocations, count_words
from trailpulse.llm.quotient import packed, permuted, restored, summed, unpacked


@pytest.mark.parametrize("width", [1, 2, 4])
def test_filters_keep_and_merge_exact_counts(width):
    draw = np.random.default_rng(width)
    shards = [draw.integers(0, 9, (500, width)).astype(np.uint64) for _ in range(4)]
    shards.append(np.full((70_000, width), 2**64 - 1, dtype=np.uint64))
    want = Counter(tuple(map(int, row)) for shard in shards for row in shard)
    for range_bits in (0, 3, 16):
        ranges = {}
        for shard in shards:
            assert (restored(permuted(shard)) == shard).all()
            for number, data in packed(*summed(permuted(shard), np.ones(len(shard), dtype=np.int64)), range_bits):
                ranges.setdefault(number, []).append(unpacked(data, number, width, range_bits))
        found = {}
        for parts in ranges.values():
            rows, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            found |= {tuple(map(int, key)): int(n) for key, n in zip(restored(rows), counts)}
        assert found == want


def test_keys_that_share_their_first_number_stay_apart():
    rows = np.array([[5, 2], [5, 1], [5, 2], [4, 9]], dtype=np.uint64)
    found, counts = summed(rows, np.ones(4, dtype=np.int64))
    assert found.tolist() == [[4, 9], [5, 1], [5, 2]] and counts.tolist() == [1, 1, 2]


def plain(docs, min_count, top):
    """All collocations by counting every phrase in a dictionary."""
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[at : at + n]) for n in range(1, 5) for at in range(len(words) - n + 1))
    found = {}
    for key, a in counts.items():
        lang, words = key[0], key[1:]
        if len(words) > 1 and a >= min_count:
            cuts = [(2000000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[key] = (a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], totals[lang], score)
    inside = set()
    for key in found:
        for n in range(2, len(key) - 1):
            inside |= {part for at in range(1, len(key) - n + 1) if 100 * found[key][0] >= 80 * found[part := (key[0], *key[at : at + n])][0]}
    rows = []
    for lang in totals:
        own = sorted((-v[4], -v[0], " ".join(k[1:]).encode(), v) for k, v in found.items() if k[0] == lang and k not in inside)
        rows += [(lang, rank, phrase.decode(), *v) for rank, (_, _, phrase, v) in enumerate(own[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_plain_counting(spark, top):
    draw = random.Random(1)
    words = ["The", "the", "of", "été", "New", "york", "city", "hall", "x" * 300, "a\x85b", "漢字", "\x00"]
    docs = [(None, "en"), ("", None), (" \t\n..", "en"), ("word " * 20_000, "de")]
    for k in range(300):
        text = " ".join(draw.choice([*words, "New York", "new york city hall"]) + draw.choice(["", "", "", ".", ",\n", "\t"]) for _ in range(draw.randrange(40)))
        docs.append((text, draw.choice(["en", "en", None, "und", "de"])))
    table = spark.createDataFrame([(*d, 1, "i", 2) for d in docs], "text string, lang string, id int, ids string, n int").repartition(5)
    found = collocations(table, min_count=12, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for _, t in found.dtypes} == {"string", "bigint"}
    assert sorted(map(tuple, found.collect())) == plain(docs, 12, top)


def test_word_counts_do_not_depend_on_the_seed(spark):
    docs = spark.createDataFrame([("a b " * 40, "en")], "text string, lang string")
    for first in (0, 7):
        words, seed = count_words(docs, 30, first)
        assert seed == first and {(r.word, r.n) for r in words.collect()} == {("a", 40), ("b", 40), (None, 80)}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
