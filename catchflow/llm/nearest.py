"""Exact top-k search by inner product with ball trees.

Vectors are packed into shards of limited size as they are read, each with a
ball tree over them.  A query visits the balls of a shard in order of the
largest inner product any vector inside could have (centre product plus query
length times radius) and stops when that falls below its k-th best score.  A
first pass over one shard gives every query a k-th score to start the others
with, so most balls there need not be opened.  Queries travel in blocks that
carry these scores, so nothing about all of them is ever in one place.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchflow.session import shared_folder

SCALE = 1024
SHARD_ROWS = 8192
QUERY_ROWS = 256
LEAF_ROWS = 64
EXACT = 1 << 53


class BallTree:
    """Vectors in the order of the leaves, with centre, radius and halves of every ball."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, balls, waiting = np.arange(len(ids)), [], [(0, len(ids), -1, 0)]
        while waiting:
            low, high, parent, side = waiting.pop()
            own = vectors[order[low:high]].astype(float)
            centre = own.mean(0)
            if parent >= 0:
                balls[parent][4 + side] = len(balls)
            balls.append([low, high, centre, np.sqrt(((own - centre) ** 2).sum(1).max()), -1, -1])
            if high - low > LEAF_ROWS:
                middle = (high - low) // 2
                order[low:high] = order[low:high][np.argpartition(own[:, np.ptp(own, axis=0).argmax()], middle)]
                waiting += [(low, low + middle, len(balls) - 1, 0), (low + middle, high, len(balls) - 1, 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.spans = [(b[0], b[1], b[4], b[5]) for b in balls]
        self.centres, self.radii = np.array([b[2] for b in balls]), np.array([b[3] for b in balls])

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` that reach ``least``; ties go to the smaller id."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            low, high, left, right = self.spans[heapq.heappop(waiting)[1]]
            if left >= 0:
                for ball in (left, right):
                    heapq.heappush(waiting, (-bounds[ball], ball))
                continue
            found = self.vectors[low:high] @ query
            use = (found >= least) & (self.ids[low:high] != own_id)
            if use.any():
                ids = np.concatenate([ids, self.ids[low:high][use]])
                scores = np.concatenate([scores, found[use].astype(np.int64)])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least = max(least, scores[-1]) if len(ids) == k else least
        return ids, scores


def _packed(rows: int, pack):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_ids: list[np.ndarray] = []
        kept: list[list[int]] = []

        def row() -> pa.RecordBatch:
            size = max(1, *map(len, kept))
            vectors = np.array([v + [0] * (size - len(v)) for v in kept], np.int64)
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(pack(np.array(kept_ids), vectors))], pa.binary())], ["pack"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept_ids.append(vec_id)
                kept.append(vector)
                if len(kept) == rows:
                    yield row()
                    kept_ids, kept = [], []
        if kept:
            yield row()
    return run


def _fitted(vectors: np.ndarray, size: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))


def _best(tree: BallTree, block: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block, the ids and scores of the best ``k`` in a shard that reach the query's least score."""
    ids, queries, least = block
    size = max(tree.vectors.shape[1], queries.shape[1])
    tree.vectors, tree.centres, queries = (_fitted(x, size) for x in (tree.vectors, tree.centres, queries))
    # Whole numbers are exact as floats while no sum can pass 2 ** 53, and much faster.
    if float(np.abs(tree.vectors).max()) * float(np.abs(queries).max()) * size < EXACT:
        tree.vectors, queries = tree.vectors.astype(float), queries.astype(float)
    bounds = queries @ tree.centres.T + np.linalg.norm(queries.astype(float), axis=1)[:, None] * tree.radii
    bounds += 1e-9 * np.abs(bounds) + 1
    for own_id, query, own, start in zip(ids.tolist(), queries, bounds, least):
        yield own_id, *tree.search(own_id, query, own, k, start)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[BallTree, tuple]]:
    for batch in batches:
        for shard, block in zip(*batch.columns):
            yield pickle.loads(shard.as_py()), pickle.loads(block.as_py())


def _with_least_scores(k: int):
    """Reads pairs of a shard and a block of queries; gives the blocks with the k-th best scores found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, block in _pairs(batches):
            least = [scores[-1] if len(scores) == k else -np.inf for _, _, scores in _best(tree, block, k)]
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((*block[:2], least))], pa.binary())], ["block"])
    return run


def _search(k: int):
    """Reads pairs of a shard and a block of queries; gives each query's best matches in the shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, block in _pairs(batches):
            for own_id, found, scores in _best(tree, block, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), own_id, np.int64)), pa.array(found), pa.array(scores)],
                    ["query_id", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Takes ``vec_id`` and ``embedding``; ``queries`` is a condition that picks
    the query rows.  Components become whole numbers, floor(1024 x).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query with fewer than ``k`` others gives them all.
    Vectors that are null or hold a null or non-finite component, and rows
    without vec_id, take no part.  Shorter vectors count as filled up with
    zeros, so an empty one has score 0 with all others.  A row that repeats a vec_id is a candidate of its own.
    """
    shared_folder(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), queries.alias("asked"))
    asked = rows.where("asked").dropDuplicates(["vec_id"]).select("vec_id", "vector")
    shards = rows.select("vec_id", "vector").mapInArrow(_packed(SHARD_ROWS, BallTree), "pack binary").checkpoint()
    blocks = asked.mapInArrow(_packed(QUERY_ROWS, lambda ids, v: (ids, v, np.full(len(ids), -np.inf))), "pack binary")
    # One shard has a fixed number of vectors, so it can go to all blocks.
    first = blocks.withColumnRenamed("pack", "block").crossJoin(F.broadcast(shards.limit(1))).select("pack", "block")
    blocks = first.mapInArrow(_with_least_scores(k), "block binary").checkpoint()
    every = shards.repartition(max(1, shards.sparkSession.sparkContext.defaultParallelism)).crossJoin(blocks)
    best = every.select("pack", "block").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
