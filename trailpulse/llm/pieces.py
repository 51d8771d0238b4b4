"""Encoding of texts into the pieces of a trained SentencePiece model, and back.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives every position the
best score of the text before it.  Backward A* search then lists the best segmentations in order: those
scores are exact heuristics, so it never follows a path that is not among the best.  No piece spans the start of a word, so the lattice falls apart into words.
The Viterbi pass runs over all distinct words of a slice of texts at once, and since the n best segmentations of a text
differ from the best one in at most the n - 1 words with the closest runners-up, A* only visits those.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.words import Texts, span_hasher, span_hashes, text_slices

SPACE = "▁"
SLICE_BYTES = 1 << 20
_PRIOR_SHARE = 0.01
_SIEVE_BITS = 20


@dataclass
class Pieces:
    """The pieces of a model: bytes by id, and ids and scores by ascending hash.  Bytes without a piece have one of their own."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    longest: int
    sieve: np.ndarray
    #: The first piece from each prefix of hashes on, and the largest number of pieces that share a prefix.
    from_prefix: np.ndarray
    sharing: int

    def places(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Where each of these hashes stands among those of the pieces, if it does; a search in few steps, since few pieces share a prefix."""
        place = self.from_prefix[prefixes]
        for _ in range(self.sharing - 1):
            place = np.minimum(place + (self.hashes[place] < hashes), len(self.hashes) - 1)
        return place


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids, plain, spelled = np.full(256, model.unk_id(), dtype=np.int32), [], []
    for piece in range(model.get_piece_size()):
        text = model.id_to_piece(piece)
        if model.is_byte(piece):
            byte_ids[int(text[3:5], 16)] = piece
            spelled.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece):
            spelled.append(b"")
        else:
            if SPACE in text.lstrip(SPACE):
                raise ValueError("a piece goes on over the start of a word")
            plain.append(piece)
            spelled.append(text.encode())
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
    data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
    ids, scores = np.array(plain, dtype=np.int32), np.array([model.get_score(p) for p in plain])
    hashes = span_hashes(data, offsets[ids], offsets[ids + 1])
    order = np.argsort(hashes)
    sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
    prefixes = hashes[order] >> np.uint64(64 - _SIEVE_BITS)
    sieve[prefixes] = True
    from_prefix = np.minimum(np.searchsorted(prefixes, np.arange(1 << _SIEVE_BITS, dtype=np.uint64)), len(hashes) - 1).astype(np.int32)
    return Pieces(data, offsets, hashes[order], ids[order], scores[order], byte_ids, float(scores.min()) - 10, int(np.diff(offsets)[ids].max()), sieve,
                  from_prefix, int(np.unique(prefixes, return_counts=True)[1].max()))


def _words(text: str) -> list[str]:
    """Parts of a text that the model encodes on their own: its words, or the whole text where spaces follow one another or stand at an end."""
    return [text] if "  " in text or text.strip(" ") != text else text.split(" ")


def _piece_counts(model_proto: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        found = np.zeros(model.get_piece_size(), dtype=np.int64)
        for batch in batches:
            words = Counter(word for text in batch.column("text").to_pylist() for word in _words(text))
            encoded = model.encode(list(words), num_threads=1)
            ids = np.fromiter((piece for pieces in encoded for piece in pieces), dtype=np.int64)
            np.add.at(found, ids, np.repeat(np.fromiter(words.values(), dtype=np.int64), [len(pieces) for pieces in encoded]))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["piece", "n"])

    return count


def fit_pieces(docs: DataFrame, model_file: str) -> Pieces:
    """The pieces of a model, scored by the logarithm of how likely each one is in ``docs``.

    A model of merges ranks its pieces by when they were merged; sums of ranks don't tell a good segmentation from a bad one.  So the model's own
    encoding of every whole text is counted.  Pieces that are rare there share a hundredth of all
    places, earlier merges getting more.  The driver receives one count for each piece.  Vocabulary and ids stay those of the model.
    """
    import sentencepiece

    pieces = load_pieces(model_file)
    proto = sentencepiece.SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    texts = docs.select("text").filter("text is not null")
    counts = np.zeros(len(pieces.offsets) - 1)
    for piece, n in texts.mapInArrow(_piece_counts(proto), "piece long, n long").groupBy("piece").sum("n").collect():
        counts[piece] = n
    prior = 1 / (2 + pieces.scores.max() - pieces.scores)
    share = (1 - _PRIOR_SHARE) * counts[pieces.ids] / max(counts[pieces.ids].sum(), 1) + _PRIOR_SHARE * prior / prior.sum()
    scores = np.log(share)
    return replace(pieces, scores=scores, byte_score=float(scores.min()) - 10)


def _joined(values: np.ndarray, first: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked groups of ``values`` one after the other, and the offsets of the groups."""
    sizes = np.diff(first)[picked]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(first[picked] - out[:-1], sizes)], out


@dataclass
class Lattice:
    """Edges of the lattices of several words, sorted by end, and the best score and edge of each position.

    Word ``w`` has the positions ``first[w]`` to ``first[w + 1] - 1``; its text starts at the first and ends at the last.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    best: np.ndarray
    chosen: np.ndarray


def _lattice(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Lattice:
    """``data`` holds words one after the other at ``offsets``."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at, room = np.arange(len(data)), offsets[owner + 1] - np.arange(len(data))
    head = (data & 0xC0) != 0x80
    width = np.where(data >= 0xF0, 4, np.where(data >= 0xE0, 3, np.where(data >= 0xC0, 2, 1)))
    spelled = np.zeros(len(data) + 1, dtype=bool)
    edges, hash_of = [], span_hasher(data)
    at = at[head]
    for length in range(1, pieces.longest + 1):
        at = at[room[at] >= length]
        if not len(at):
            break
        hashes = hash_of(at, at + length)
        prefixes = hashes >> np.uint64(64 - _SIEVE_BITS)
        hit = np.flatnonzero(pieces.sieve[prefixes])
        hashes = hashes[hit]
        place = pieces.places(hashes, prefixes[hit])
        sure = pieces.hashes[place] == hashes
        start, place = at[hit[sure]], place[sure]
        spelled[start[width[start] == length]] = True
        edges.append((start, np.full(len(start), length), pieces.ids[place], pieces.scores[place]))
    known = spelled[np.maximum.accumulate(np.where(head, np.arange(len(data)), 0))] if len(data) else spelled[:0]
    lone = np.flatnonzero(~known)
    edges.append((lone, np.ones(len(lone), dtype=np.int64), pieces.byte_ids[data[lone]], np.full(len(lone), pieces.byte_score)))
    start, length, piece, score = (np.concatenate(x) for x in zip(*edges))
    depth = start - offsets[owner[start]] + length
    start = start + owner[start]  # a word has one position more than bytes
    end = start + length
    order = np.argsort(depth * (len(data) + len(offsets) + 1) + end)
    start, end, piece, score, depth = start[order], end[order], piece[order], score[order], depth[order]
    first = offsets + np.arange(len(offsets))
    best, chosen = np.zeros(first[-1] + 1), np.full(first[-1] + 1, -1)
    steps = np.flatnonzero(np.diff(depth, prepend=0))
    for a, b in zip(steps, np.append(steps[1:], len(depth))):
        total = best[start[a:b]] + score[a:b]
        group = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        top = np.maximum.reduceat(total, group)
        best[end[a:b][group]] = top
        win = np.flatnonzero(total == np.repeat(top, np.diff(np.append(group, b - a))))[::-1]
        chosen[end[a:b][win]] = a + win
    return Lattice(first, start, end, piece, score, best, chosen)


def _best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of every word's best segmentation, their offsets, and how much worse its runner-up is."""
    words = np.arange(len(lattice.first) - 1)
    now, steps, on_path = lattice.first[1:] - 1, [], np.zeros(len(lattice.best), dtype=bool)
    while len(words):
        on = now > lattice.first[words]
        words, now = words[on], now[on]
        on_path[now] = True
        edge = lattice.chosen[now]
        steps.append((words, edge))
        now = lattice.start[edge]
    owner, edge = (np.concatenate([s[k] for s in steps[::-1]]) if steps else np.zeros(0, dtype=np.int64) for k in (0, 1))
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(lattice.first) - 1)
    other = np.flatnonzero(on_path[lattice.end] & (lattice.chosen[lattice.end] != np.arange(len(lattice.end))))
    behind = np.full(len(counts), np.inf)
    loss = lattice.best[lattice.end[other]] - lattice.best[lattice.start[other]] - lattice.score[other]
    np.minimum.at(behind, np.searchsorted(lattice.first, lattice.end[other], side="right") - 1, loss)
    return lattice.piece[edge[order]], np.concatenate([[0], np.cumsum(counts)]), behind


def n_best(lattice: Lattice, incoming: tuple[np.ndarray, np.ndarray], word: int, count: int) -> list[tuple[float, list[int]]]:
    """The best segmentations of a word, best first, as (score, pieces): backward A* from its end.

    Open paths are ordered by how much they lose against the best score.  Among equals the newest goes first, and it follows the
    Viterbi choice, which loses nothing.  So each segmentation takes as many steps as it has pieces, however many others score the same.
    """
    order, ends = incoming
    start, end = int(lattice.first[word]), int(lattice.first[word + 1]) - 1
    open_, found, ticket = [(0.0, 0, end, ())], [], 0
    while open_ and len(found) < count:
        loss, _, at, tail = heapq.heappop(open_)
        if at == start:
            pieces = []
            while tail:
                pieces.append(tail[0])
                tail = tail[1]
            found.append((float(lattice.best[end]) - loss, pieces))
            continue
        edges, chosen = order[np.searchsorted(ends, at) : np.searchsorted(ends, at, side="right")], int(lattice.chosen[at])
        for edge in [*edges[edges != chosen].tolist(), chosen]:
            back = int(lattice.start[edge])
            behind = float(lattice.best[at] - (lattice.best[back] + lattice.score[edge]))
            ticket -= 1
            heapq.heappush(open_, (loss + behind, ticket, back, (int(lattice.piece[edge]), tail)))
    return found


def _units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts with every space written as its mark, another one in front, the start of each word, and the index of each text's first word."""
    mark = np.frombuffer(SPACE.encode(), dtype=np.uint8)
    full = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][full], 32)
    bounds = texts.offsets + np.concatenate([[0], np.cumsum(full)])
    space = data == 32
    to = np.concatenate([[0], np.cumsum(np.where(space, 3, 1))])
    out = np.zeros(to[-1], dtype=np.uint8)
    out[to[:-1][~space]] = data[~space]
    for k in range(3):
        out[to[:-1][space] + k] = mark[k]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[bounds[:-1][full]] = True
    starts = np.flatnonzero(begins)
    return out, np.append(to[starts], to[-1]), np.searchsorted(starts, bounds)


def _encoded(pieces: Pieces, best: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            data, bounds, first = _units(texts)
            _, kinds, word = np.unique(span_hashes(data, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
            lattice = _lattice(*_joined(data, bounds, kinds), pieces)
            path, path_first, behind = _best_paths(lattice)
            ids, ends = _joined(path, path_first, word)
            totals = np.concatenate([[0.0], np.cumsum(lattice.best[lattice.first[1:] - 1][word])])
            order = np.argsort(lattice.end, kind="stable")
            incoming, memo, others = (order, lattice.end[order]), {}, []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                loss = behind[word[a:b]]
                near = np.argpartition(loss, best - 2)[: best - 1] if len(loss) >= best else np.arange(len(loss))
                found = [(0.0, [])]
                for unit in np.sort(near[np.isfinite(loss[near])]).tolist() if best > 1 else ():
                    kind = int(word[a + unit])
                    if kind not in memo:
                        memo[kind] = n_best(lattice, incoming, kind, best)
                    top = memo[kind][0][0]
                    place = int(ends[a + unit] - ends[a])
                    change = [{"place": place, "n_replaced": int(ends[a + unit + 1] - ends[a + unit]), "ids": p} for _, p in memo[kind]]
                    found = sorted(((s + t - top, c + [x] if k else c) for s, c in found for k, ((t, _), x) in enumerate(zip(memo[kind], change))), key=lambda f: -f[0])[:best]
                others.append([{"loss": -s, "changes": c} for s, c in found[1:]])
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32())), pa.array(totals[first[1:]] - totals[first[:-1]]), pa.array(others, _OTHERS)],
                names=["doc_id", "piece_ids", "score", "runners_up"])

    return encode


_OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([("place", pa.int32()), ("n_replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_pieces(docs: DataFrame, pieces: Pieces, best: int = 3) -> DataFrame:
    """``doc_id, piece_ids, score, runners_up`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``piece_ids`` is the segmentation with the largest sum of piece scores.  ``runners_up`` lists the next ``best - 1``
    (fewer, if the text has no more) by how much less they score, each as the changes that turn the best one into it: from ``place`` on,
    ``n_replaced`` ids give way to ``ids``.  Characters without a piece are spelled in bytes.  Null and empty texts have no pieces.
    """
    changes = "array<struct<place:int,n_replaced:int,ids:array<int>>>"
    return docs.select("doc_id", "text").mapInArrow(_encoded(pieces, best), f"doc_id long, piece_ids array<int>, score double, runners_up array<struct<loss:double,changes:{changes}>>")


def _decoded(pieces: Pieces):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("piece_ids")
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            data, offsets = _joined(pieces.data, pieces.offsets, ids)
            raw, texts = data.tobytes(), []
            for a, b in zip(offsets[ends[:-1]].tolist(), offsets[ends[1:]].tolist()):
                texts.append(raw[a:b].decode("utf-8", "replace").replace(SPACE, " ")[1:])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return decode


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text`` from ``doc_id, piece_ids``; a null or empty list of pieces is an empty text.

    The text equals the encoded one, except that the mark which stands for a space in pieces comes back as a space.
    """
    return encoded.select("doc_id", "piece_ids").mapInArrow(_decoded(pieces), "doc_id long, text string")


def _checked(pieces: Pieces, best: int):
    encode, decode = _encoded(pieces, best), _decoded(pieces)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for encoded in encode([batch]):
                own = pc.fill_null(batch.column("text").slice(done, encoded.num_rows), "")
                done += encoded.num_rows
                for decoded in decode([encoded]):
                    same = pc.equal(decoded.column("text"), own.cast(pa.string()))
                    yield pa.RecordBatch.from_arrays([*encoded.columns, same], names=[*encoded.schema.names, "restored"])

    return check


def checked_pieces(docs: DataFrame, pieces: Pieces, best: int = 3) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, score, runner_up_loss, runners_up, restored``: the training form of every document.

    ``runners_up`` lists the next ``best - 1`` segmentations as ``encode_pieces`` does.  ``runner_up_loss`` is how much less the second-best segmentation scores (null if there is none), and ``restored`` tells whether
    the pieces decode to the document's text.
    """
    changes = "array<struct<place:int,n_replaced:int,ids:array<int>>>"
    found = docs.select("doc_id", "text").mapInArrow(
        _checked(pieces, best), f"doc_id long, piece_ids array<int>, score double, runners_up array<struct<loss:double,changes:{changes}>>, restored boolean")
    return found.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "score", F.get("runners_up.loss", F.lit(0)).alias("runner_up_loss"), "runners_up", "restored")
