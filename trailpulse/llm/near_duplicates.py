"""Near-duplicate documents: MinHash signatures joined by a multi-index on Hamming distance.

A document is the set of its five-word runs.  Its signature holds 64 minimum hashes of
16 bits, and two documents differ in about ``64 * (1 - similarity)`` of them.  The signature
is cut into 16 chunks of four.  Two signatures that differ in at most 31 places have,
by the pigeonhole principle, a chunk with at most one difference; each chunk is therefore
indexed once for every place that may differ.  Pairs at similarity 0.75 differ in 16
places on average and beyond 31 about once in 50,000, so the multi-index finds them all.

Links are confirmed on the full sets.  Pairs inside a group are never listed: documents are
first joined to the nearest of the smallest documents of their index entries.  Only entries whose
documents the resulting components leave apart are then compared, entry by entry, and what comes
out are links between components.  The rows of a large entry are dealt into blocks, and each pair of blocks
is compared on its own, so no task has to hold an entry whose documents are alike but not alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailpulse.llm.components import connected_components, saved
from trailpulse.llm.words import Texts, find_words, mixed, text_slices, windows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PLACES = 64
CHUNK = 4
MAX_DISTANCE = 2 * (PLACES // CHUNK) - 1
#: Above so many documents to confirm, their ids are no longer sent to every executor.
BROADCAST_IDS = 1_000_000
#: About so many rows of an index entry form a block.
BLOCK_ROWS = 1000
#: Pairs are confirmed, and their links given out, whenever so many are found.
_PAIRS_TOGETHER = 1_000_000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the index of each text's first one."""
    words = find_words(texts)
    hashes, first = windows(words.hashes(), words.first, SHINGLE_WORDS)
    parts = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        sets, first = shingle_sets(texts)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        signature = np.zeros((len(texts), PLACES), dtype=np.uint16)
        sums, folds = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
        if len(full):
            at = first[:-1][full]
            for place, factor in enumerate(_FACTORS):
                signature[full, place] = np.minimum.reduceat(sets * factor, at) >> np.uint64(48)
            sums[full] = np.add.reduceat(sets, at)
            folds[full] = np.bitwise_xor.reduceat(mixed(sets), at)
        yield pa.RecordBatch.from_arrays(
            [texts.rows.column("doc_id"), pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(folds.view(np.int64)), _binary(signature)],
            names=["doc_id", "n_shingles", "set_sum", "set_fold", "signature"])


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    start = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], dtype=np.uint16, offset=int(start), count=len(column) * PLACES).reshape(-1, PLACES)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_sum, set_fold, signature`` for every row; texts without words have no shingles."""
    return docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_sum long, set_fold long, signature binary")


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each chunk and place of it that may differ: the chunk's number, that place, and the other places."""
    for batch in batches:
        ids = batch.column("doc_id")
        chunks = _matrix(batch.column("signature")).reshape(len(ids), -1, CHUNK).astype(np.int64)
        for free in range(CHUNK):
            a, b, c = (chunks[:, :, k] for k in range(CHUNK) if k != free)
            entry = (np.arange(chunks.shape[1]) * CHUNK + free) << 48 | a << 32 | b << 16 | c
            yield pa.RecordBatch.from_arrays([pa.array(entry.ravel()), ids.take(pa.array(np.repeat(np.arange(len(ids)), chunks.shape[1])))], names=["entry", "doc_id"])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = (_matrix(batch.column("sign_a")) != _matrix(batch.column("sign_b"))).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(far.astype(np.int32))], names=["a", "b", "distance"])


def _cells(grouped: DataFrame, block_rows: int) -> DataFrame:
    """Rows ``entry, doc_id, component`` of entries with several components, once for each cell they are compared in.

    A cell holds one block (``side`` 0: all its pairs count) or two (``side`` 1 and 2: only pairs across count), so
    two rows of an entry meet exactly once.
    """
    blocks = F.ceil(F.count("*") / block_rows).cast("long").alias("blocks")
    apart = grouped.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks).filter("low < high")
    dealt = grouped.join(apart.select("entry", "blocks"), "entry").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return met.select(F.xxhash64("entry", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), side.alias("side"), "entry", "doc_id", "component")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, which come sorted by cell, in batches that never cut a cell in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(cell, cell[-1]))
        if held and (cut or held[-1].column("cell")[0].as_py() != cell[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def _open_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows that meet in a cell, are within the distance and belong to different components, some at a time.

    A pair may share many entries; it counts only in the first one.
    """
    cell, side, entry, group = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "side", "entry", "component"))
    signs = _matrix(batch.column("signature"))
    found, count = [], 0
    near = np.arange(len(cell))
    for lag in range(1, len(cell)):
        near = near[near + lag < len(cell)]
        near = near[cell[near] == cell[near + lag]]
        if not len(near):
            break
        open_now = near[(group[near] != group[near + lag]) & ((side[near] == 0) | (side[near] != side[near + lag]))]
        for part in np.array_split(open_now, len(open_now) // 50_000 + 1):
            differ = (signs[part] != signs[part + lag]).reshape(len(part), PLACES // CHUNK, CHUNK)
            errors = differ.sum(axis=2)
            chunk = np.argmax(errors <= 1, axis=1)
            own = chunk * CHUNK + np.argmax(differ[np.arange(len(part)), chunk], axis=1) == entry[part] >> 48
            part = part[own & (errors.sum(axis=1) <= MAX_DISTANCE)]
            found.append(np.stack([part, part + lag]))
            count += len(part)
        if count >= _PAIRS_TOGETHER:
            yield tuple(np.concatenate(found, axis=1))
            found, count = [], 0
    if count:
        yield tuple(np.concatenate(found, axis=1))


def _with_open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _whole_cells(batches):
        keep = np.zeros(batch.num_rows, dtype=bool)
        for pairs in _open_pairs(batch):
            for rows in pairs:
                keep[rows] = True
        yield batch.filter(pa.array(keep))


def _linked_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of components between which an open pair is confirmed on the full sets."""
    for batch in _whole_cells(batches):
        group = batch.column("component").to_numpy(zero_copy_only=False)
        parts = [shingle_sets(texts) for texts in text_slices([batch])]
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        kinds, flat = np.unique(np.concatenate([sets for sets, _ in parts]), return_inverse=True)
        marked = np.zeros(len(kinds), dtype=bool)
        for left, right in _open_pairs(batch):
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            links = [np.zeros((0, 2), dtype=np.int64)]
            for row, others in zip(np.unique(left), np.split(right, np.flatnonzero(np.diff(left)) + 1)):
                own, end = flat[first[row] : first[row + 1]], others.max() + 1
                marked[own] = True
                both = np.add.reduceat(marked[flat[first[row] : first[end]]], first[row:end] - first[row], dtype=np.int64)[others - row]
                marked[own] = False
                near = others[100 * both >= SIMILARITY_PERCENT * (len(own) + sizes[others] - both)]
                links.append(np.stack([np.full(len(near), group[row]), group[near]], axis=1))
            links = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        done = 0
        for left in text_slices([batch], "text_a"):
            mine = batch.slice(done, len(left))
            sets, first = shingle_sets(left)
            row = 0
            for right in text_slices([mine], "text_b"):
                others, start = shingle_sets(right)
                for k in range(len(right)):
                    x, y = sets[first[row] : first[row + 1]], others[start[k] : start[k + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[done + row] = both > 0 and 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)
                    row += 1
            done += len(left)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Texts of the documents in ``rows``; other texts leave the scan only if the ids are too many to broadcast."""
    ids = rows.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def confirmed_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    pairs = saved(pairs)
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return saved(pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"))


def near_duplicates(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept``: the component is named by its smallest
    document, the only one kept.  Two documents are linked if their sets of five-word runs, words being
    separated by white space and A-Z lower-cased, share at least 75 % of their union.  A text of
    fewer words is one run; a null text or one without words has none and is linked with nothing.
    Rows with a null ``doc_id`` are left out, and repeated rows of a document count once.
    ``block_rows`` bounds how many rows of an index entry are compared at once; the result does not depend on it.
    """
    docs = docs.filter("doc_id is not null")
    sets = saved(signatures(docs)).dropDuplicates(["doc_id"])
    content = ["n_shingles", "set_sum", "set_fold"]
    distinct = saved(sets.filter("n_shingles > 0").groupBy(*content, "signature").agg(F.min("doc_id").alias("doc_id")))
    signs = distinct.select("doc_id", "signature")

    entries = signs.mapInArrow(_index_entries, "entry long, doc_id long")
    shared = entries.groupBy("entry").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    entries = saved(entries.join(shared.select("entry", "first"), "entry"))

    side = {s: signs.select(F.col("doc_id").alias(s), F.col("signature").alias(f"sign_{s}")) for s in ("a", "b")}
    nearest = (entries.filter("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
               .join(side["a"], "a").join(side["b"], "b").select("a", "b", "sign_a", "sign_b")
               .mapInArrow(_measured, "a long, b long, distance int").filter(F.col("distance") <= MAX_DISTANCE)
               .groupBy("a").agg(F.min(F.struct("distance", "b")).alias("near")).select("a", "near.b"))
    links = confirmed_links(docs, nearest)

    component = connected_components(links)
    grouped = entries.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "entry", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    columns = "cell long, side int, entry long, doc_id long, component long, signature binary"
    apart = saved(_cells(grouped, block_rows).join(signs, "doc_id")
                  .select("cell", "side", "entry", "doc_id", "component", "signature").repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(_with_open_pairs, columns))
    between = (apart.join(_texts_of(docs, apart), "doc_id").repartition("cell").sortWithinPartitions("cell")
               .mapInArrow(_linked_components, "a long, b long"))
    links = links.unionByName(saved(between.distinct()))

    component = connected_components(links).withColumnRenamed("node", "leader")
    leaders = distinct.select(*content, F.col("doc_id").alias("leader")).join(component, "leader", "left").select(
        *content, F.coalesce("component", "leader").alias("component_id"))
    return sets.join(leaders, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
