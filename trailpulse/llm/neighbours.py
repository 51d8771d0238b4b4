"""Nearest neighbours by inner product, from low-dimensional stable projections in a kd-tree.

One more component turns the largest inner product into the smallest distance.  Vectors are projected on a few
Gaussian directions: the squared projected distance divided by the true one then follows a chi-square law.  A kd-tree over the projections hands out
candidates from the nearest on, each is verified on the original vectors, and a query stops when a neighbour
better than its k-th best would, by that law, almost surely have come up already.
The top of the tree spreads the vectors over tasks; its boxes are subject to the same test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailpulse.llm.components import saved

DIRECTIONS = 8
CERTAINTY = 0.97
SAMPLE_VECTORS = 8192
BLOCK_VECTORS = 16384
BLOCK_QUERIES = 8192
LEAF_VECTORS = 256


def chi_square_limit(certainty: float, directions: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom exceeds with chance 1 - certainty."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        beyond = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(directions // 2))
        low, high = ((low + high) / 2, high) if beyond > 1 - certainty else (low, (low + high) / 2)
    return high


@dataclass
class Space:
    """The projection: directions for the vectors and for the added component, and the largest squared norm."""

    directions: np.ndarray
    added: np.ndarray
    norm: float

    def points(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        out = vectors @ self.directions
        if not query:
            rest = np.maximum(self.norm - (vectors * vectors).sum(axis=1), 0)
            out += np.sqrt(rest)[:, None] * self.added
        return out

    def distance(self, score: np.ndarray, own_norm: np.ndarray) -> np.ndarray:
        """Squared distance that belongs to an inner product."""
        return np.maximum(self.norm + own_norm - 2 * score, 0)


@dataclass
class Tree:
    """Leaves of a kd-tree: the box of each, and the splits that lead to them."""

    splits: list[tuple[int, float]]
    low: np.ndarray
    high: np.ndarray

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        axis, value = (np.array([s[k] for s in self.splits] or [0]) for k in (0, 1))
        for _ in range(int(math.log2(len(self.splits) + 1))):
            node = 2 * node + 1 + (points[np.arange(len(points)), axis[node].astype(int)] > value[node])
        return node - len(self.splits)

    def gap(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each box."""
        away = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            p = points[:, axis, None]
            away += np.maximum(np.maximum(self.low[:, axis] - p, p - self.high[:, axis]), 0) ** 2
        return away


def _grown(points: np.ndarray, depth: int) -> Tree:
    """A complete tree with 2 ** depth leaves; boxes reach as far as the splits."""
    splits, boxes, held = [], [(np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))], [points]
    for _ in range(depth):
        next_boxes, next_held = [], []
        for own, (low, high) in zip(held, boxes):
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            value = float(np.median(own[:, axis])) if len(own) else 0.0
            splits.append((axis, value))
            left, right = high.copy(), low.copy()
            left[axis], right[axis] = value, value
            next_boxes += [(low, left), (right, high)]
            next_held += [own[own[:, axis] <= value], own[own[:, axis] > value]]
        boxes, held = next_boxes, next_held
    return Tree(splits, np.stack([b[0] for b in boxes]), np.stack([b[1] for b in boxes]))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _merged(query, score, vec, k: int):
    """The k best of each query, best first, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    new = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(new, np.diff(np.append(new, len(query))))
    return query[rank < k], score[rank < k], vec[rank < k]


def _searched(queries: pa.Table, vectors: pa.Table, space: Space, k: int, limit: float) -> pa.Table:
    """The k best vectors of the block for each query that comes with a bound on its k-th distance."""
    ids, own = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"))
    asked, given = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"))
    bound, norm = queries.column("bound").to_numpy(), (given * given).sum(axis=1)
    points, start = space.points(own), space.points(given, query=True)
    tree = _grown(points, max(0, math.ceil(math.log2(len(ids) / LEAF_VECTORS))))
    leaf = tree.leaf(points)
    order = np.argsort(leaf, kind="stable")
    first = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    gaps = tree.gap(start)
    turn = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, turn, axis=1)
    found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    least = (space.norm + norm - bound) / 2  # the inner product at that distance
    slack = 1e-9 * (1 + space.norm)
    step, width = 0, 1
    active = np.arange(len(asked))
    while len(active) and step < turn.shape[1]:
        active = active[gaps[active, step] <= limit * space.distance(least[active], norm[active]) + slack]
        hits = [found]
        now = turn[active, step : step + width]
        for box in np.unique(now):
            near, rows = active[(now == box).any(axis=1)], order[first[box] : first[box + 1]]
            q, x = np.nonzero(given[near] @ own[rows].T >= least[near, None] - slack)
            q, x = near[q], rows[x]
            other = asked[q] != ids[x]
            q, x = q[other], x[other]
            hits.append((q, np.einsum("ij,ij->i", given[q], own[x]), ids[x]))
        found = _merged(*(np.concatenate(h) for h in zip(*hits)), k)
        full = np.bincount(found[0], minlength=len(asked)) >= k
        last = np.searchsorted(found[0], np.arange(len(asked)), side="right") - 1
        least[full] = np.maximum(least[full], found[1][last[full]])
        step, width = step + width, min(2 * width, 16)
    return pa.table({"query_id": asked[found[0]], "vec_id": found[2], "score": found[1]})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = CERTAINTY, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query, nearest first.

    Both inputs have a unique ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are ignored.  A query's own id
    is no answer, and ties go to the smaller id.  Vectors that are null, zero, of an uncommon length or that hold a null or non-finite
    component take no part.  Each true neighbour is found with a chance of at least about ``certainty``.  The tree's
    top is fitted to a seeded sample of at most about 8,192 vectors; every vector is indexed.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.select("vec_id", vector.alias("vector")).filter(F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull())

    spark, data, asked = vectors.sparkSession, usable(vectors), usable(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    lengths = data.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).orderBy(F.desc("n"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    data, asked = (df.filter(F.size("vector") == lengths.length) for df in (data, asked))
    rng = np.random.default_rng(seed)
    space = Space(rng.normal(size=(lengths.length, DIRECTIONS)), rng.normal(size=DIRECTIONS), lengths.norm)
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_VECTORS / lengths.n))
    sample = sorted((r.vec_id, r.vector) for r in data.filter(chosen).collect())
    sample_ids, known = np.array([s[0] for s in sample], dtype=np.int64), np.array([s[1] for s in sample]).reshape(len(sample), -1)
    top = _grown(space.points(known) if len(known) else np.zeros((0, DIRECTIONS)), max(0, math.ceil(math.log2(lengths.n / BLOCK_VECTORS)) + 2))
    limit = chi_square_limit(certainty)

    def housed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            box = top.leaf(space.points(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(box)], names=["vec_id", "vector", "box"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each query and box that may hold a neighbour, with a bound on the k-th distance from the sample."""
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                given, bound = _matrix(batch.column("vector")), np.full(batch.num_rows, np.inf)
                if len(known) > k:
                    score = given @ known.T
                    score[batch.column("vec_id").to_numpy()[:, None] == sample_ids] = -np.inf
                    least = np.partition(score, len(known) - k, axis=1)[:, len(known) - k]
                    bound = space.distance(least, (given * given).sum(axis=1)) * (1 + 1e-9)
                q, box = np.nonzero(top.gap(space.points(given, query=True)) <= limit * bound[:, None] + 1e-9 * (1 + space.norm))
                rows = batch.take(pa.array(q))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bound[q]), pa.array(box)], names=["vec_id", "vector", "bound", "box"])

    def block(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _searched(left, right, space, k, limit)

    data = saved(data.mapInArrow(housed, "vec_id long, vector array<double>, box long"))
    slices = data.groupBy("box").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("slices"))
    parts = math.ceil(asked.count() / BLOCK_QUERIES)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1)))
    data = data.join(slices, "box").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices"))).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(parts, 1) - 1).cast("long"))))
    asked = asked.mapInArrow(routed, "vec_id long, vector array<double>, bound double, box long").withColumn("part", part)
    asked = asked.join(slices.toDF("box", "pieces"), "box").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    keys = ["box", "slice", "part"]
    data = data.select(*(F.col(c).alias(f"data_{c}") for c in keys), "vec_id", "vector")
    asked = asked.select(*keys, "vec_id", "vector", "bound")
    found = asked.groupBy(*keys).cogroup(data.groupBy(*(f"data_{c}" for c in keys))).applyInArrow(block, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
