"""Licence notices in texts, found with a suffix automaton of the words of known notices.

The automaton holds all notices at once.  Reading a text word by word, it knows at every word the longest
run of words up to there that stands in any notice (the matching statistics).  Runs of some length are chained, in the
order in which they stand in a notice, into spans that cover it although words were changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.words import ALPHANUMERIC, find_words, text_slices, word_hash

#: Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or characteristic sentences of public licences, with their labels.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
]

SHORTEST_MATCH = 3
WIDEST_GAP = 8
COVERED = 0.75


class Automaton:
    """Generalised suffix automaton over lists of words.

    ``places`` holds where the words of a state end, as (notice, place), and ``whole`` the notices that end in
    them, if as many words were matched.
    """

    def __init__(self, notices: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [set()]
        for number, words in enumerate(notices):
            last = 0
            for place, word in enumerate(words):
                last = self._extended(last, word)
                self.places[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.places[self.link[state]] |= self.places[state]
        self.places[0] = set()
        ends = {(number, len(words) - 1) for number, words in enumerate(notices)}
        self.whole: list[tuple[int, ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            own = {n for n, _ in self.places[state] & ends if self.length[state] >= len(notices[n])}
            self.whole[state] = tuple(sorted(own.union(self.whole[self.link[state]])))

    def _state(self, length: int, link: int, steps: dict[str, int]) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for the words of ``state`` and then ``word``, set apart from longer runs if need be."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        short = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = short
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extended(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run of words up to it that stands in a notice."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def _covered_spans(matches: list[tuple[int, int, int]], automaton: Automaton, sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Chains of (end, length, state) matches as (notice, first word, last word, share of the notice covered)."""
    chains: dict[int, list[int]] = {}
    done = []
    for end, length, state in matches:
        for notice, place in sorted(automaton.places[state]):
            chain = chains.get(notice)
            if chain and place > chain[3] and end - length - chain[1] <= WIDEST_GAP:
                new = min(length, place - chain[3], end - chain[1])
                chains[notice] = [chain[0], end, chain[2] + new, place]
            else:
                if chain:
                    done.append((notice, chain))
                chains[notice] = [end - length + 1, end, length, place]
    return [(notice, c[0], c[1], c[2] / sizes[notice]) for notice, c in [*done, *chains.items()]]


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64()), ("phrase", pa.bool_())]))


def _scanned(phrases: dict[str, str], notices: list[tuple[str, str]]):
    known = [p.split() for p in phrases] + [text.split() for _, text in notices]
    labels, sizes = [*phrases.values(), *(label for label, _ in notices)], [len(k) for k in known]
    vocabulary = sorted({w for k in known for w in k}, key=word_hash)
    shortest = min([SHORTEST_MATCH, *sizes])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, hashes = Automaton(known), np.array([word_hash(w) for w in vocabulary], dtype=np.uint64)
        for texts in text_slices(batches):
            words = find_words(texts, ALPHANUMERIC)
            own = words.hashes()
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            usual = np.flatnonzero(hashes[place] == own)
            # a match needs so many known words in a row: other words need not be read
            owner = np.searchsorted(words.first, usual, side="right") - 1
            cuts = np.flatnonzero((np.diff(usual) != 1) | (np.diff(owner) != 0)) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(usual))
            found: dict[int, list[tuple[int, int, int]]] = {}
            phrase_at: dict[int, list[dict]] = {}
            for a, b in zip(starts[stops - starts >= shortest].tolist(), stops[stops - starts >= shortest].tolist()):
                text, first = int(owner[a]), int(usual[a] - words.first[owner[a]])
                run, held = [vocabulary[k] for k in place[usual[a:b]]], None
                for at, (state, length) in enumerate(automaton.statistics(run), first):
                    if held and length <= held[1] and held[1] >= SHORTEST_MATCH:
                        found.setdefault(text, []).append(held)
                    held = (at, length, state)
                    for notice in automaton.whole[state]:
                        if notice < len(phrases) and length >= sizes[notice]:
                            phrase_at.setdefault(text, []).append({"label": labels[notice], "first_word": at - sizes[notice] + 1, "last_word": at, "covered": 1.0, "phrase": True})
                if held[1] >= SHORTEST_MATCH:
                    found.setdefault(text, []).append(held)
            for text, matches in found.items():
                spans = [s for s in _covered_spans(matches, automaton, sizes) if s[0] >= len(phrases) and s[3] >= COVERED]
                phrase_at.setdefault(text, []).extend({"label": labels[n], "first_word": a, "last_word": b, "covered": min(c, 1.0), "phrase": False} for n, a, b, c in spans)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(words.counts), pa.array([phrase_at.get(k, []) for k in range(len(texts))], _FOUND)], names=["doc_id", "n_words", "found"])

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, n_words, found`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words are runs of digits, letters and other characters beyond ASCII, with A-Z lower-cased.  ``found`` lists every
    place of a phrase and every span that covers at least three quarters of a notice, each with its label, first and last word
    (counted from 0) and the share covered.  Phrases and notices are given as lower-case words.  A null text has no words.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(phrases, notices), "doc_id long, n_words long, found array<struct<label:string,first_word:long,last_word:long,covered:double,phrase:boolean>>")


def license_summary(scanned: DataFrame) -> DataFrame:
    """One row of counts, places and labels per scanned document."""
    base = F.filter("found", lambda f: f["phrase"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(F.transform(base, lambda f: f["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["first_word"])).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["covered"])), F.lit(0.0)).alias("score"))
