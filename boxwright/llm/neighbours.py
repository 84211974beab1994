"""Nearest vectors by counting collisions on single projections.

Vectors are dealt into blocks.  In a block, every random direction has an array
of the vectors sorted by their projection.  A query opens a window around its
own projection in each array; a vector collides where it lies in the window.
Vectors that collide often enough are compared exactly.  All windows grow by a
factor (virtual rehashing: no table is built again) until any vector nearer
than the k-th best found so far would almost surely have been compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.worker import provide_package

PROJECTIONS = 48
# Collisions, as a share of the projections, that make a candidate.
THRESHOLD = 0.7
# Least probability that a vector as near as the k-th best becomes a candidate.
SURE = 0.98
GROWTH = 1.3
# Vectors and queries compared in one task.
BLOCK, QUERIES = 16_384, 8_192


def _sure_reach() -> float:
    """Half a window, per unit of distance, in which a vector is a candidate with probability ``SURE``.

    The projections of two vectors differ by a normal variable whose deviation
    is their distance, independently for each direction.
    """
    least, low, high = math.ceil(THRESHOLD * PROJECTIONS), 0.0, 1.0
    for _ in range(40):
        p = (low + high) / 2
        reached = sum(math.comb(PROJECTIONS, i) * p**i * (1 - p)**(PROJECTIONS - i) for i in range(least, PROJECTIONS + 1))
        low, high = (p, high) if reached < SURE else (low, p)
    return NormalDist().inv_cdf((1 + high) / 2)


SURE_REACH = _sure_reach()


class Projections:
    """Sorted projections of unit vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors, self._norms = vectors, np.sqrt((vectors * vectors).sum(1))
        size = vectors.shape[1]
        self._directions = np.random.Generator(np.random.PCG64(size)).standard_normal((size, PROJECTIONS))
        values = (vectors / self._norms[:, None]) @ self._directions
        self._order = np.argsort(values, axis=0, kind="stable")
        self._sorted = np.take_along_axis(values, self._order, 0).T.copy()
        self._order = self._order.T.copy()

    def nearest(self, query: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the compared vectors, the ``k`` nearest of ``others`` (a mask) among them."""
        n = len(self._vectors)
        centre = query / np.sqrt((query * query).sum()) @ self._directions
        hits, waiting = np.zeros(n, np.int64), others.copy()
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        left = right = None
        reach = 0.25
        while True:
            low = [int(np.searchsorted(row, c - reach, "left")) for row, c in zip(self._sorted, centre)]
            high = [int(np.searchsorted(row, c + reach, "right")) for row, c in zip(self._sorted, centre)]
            # Only what the windows gained is counted.
            if left is None:
                gained = [row[a:b] for row, a, b in zip(self._order, low, high)]
            else:
                gained = [row[a:b] for row, a, b in zip(self._order, low, left)]
                gained += [row[a:b] for row, a, b in zip(self._order, right, high)]
            hits += np.bincount(np.concatenate(gained), minlength=n)
            left, right = low, high
            new = np.flatnonzero(waiting & (hits >= THRESHOLD * PROJECTIONS))
            waiting[new] = False
            rows, scores = np.append(rows, new), np.append(scores, self.scores(query, new))
            enough = math.inf
            if len(rows) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                enough = SURE_REACH * math.sqrt(max(0.0, 2 - 2 * worst))
            if reach >= enough or not waiting.any():
                return rows, scores
            reach = min(reach * GROWTH, enough)

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Cosines; equal vectors get exactly equal ones."""
        return np.einsum("ij,j->i", self._vectors[rows], query) / (self._norms[rows] * np.sqrt((query * query).sum()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine: ``query_id, rank, vec_id, score``.

    Null and zero vectors, and those with a null or non-finite component, take
    no part; neither do rows without an id.  Only vectors of equal length are
    compared.  Equal scores rank by smaller id.  Repeated rows are candidates
    each, but never for their own id.  An empty table gives an empty result.
    """
    provide_package(vectors.sparkSession)
    whole = F.col(vector).cast("array<double>")
    usable = (F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(whole, lambda x: x != 0))
    rows = vectors.where(F.col(vec_id).isNotNull() & usable).select(
        F.col(vec_id).alias("id"), whole.alias("v"), F.size(whole).alias("size"), is_query.alias("asks"))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = -(-n // BLOCK) or 1, -(-asking // QUERIES) or 1

    def dealt(of: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(of))

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    # Every block of vectors meets every part of the stated query set once.
    base = rows.select("size", dealt(blocks, "vector").alias("block"), each(parts).alias("part"), "id", "v")
    queries = rows.where("asks").select("size", each(blocks).alias("block"), dealt(parts, "query").alias("part"), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[Iterator] = []
        if len(left) and len(right):
            names, index = left.column("id").to_numpy(), Projections(_matrix(left.column("v")))
            for query, own in zip(_matrix(right.column("v")), right.column("id").to_pylist()):
                near, scores = index.nearest(query, names != own, k)
                best = np.lexsort((names[near], -scores))[:k]
                found.extend(zip([own] * len(best), names[near][best].tolist(), scores[best].tolist()))
        own, near, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(own, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    keys = ("size", "block", "part")
    found = base.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
