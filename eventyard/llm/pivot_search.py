"""Exact top-k search by inner product over an index of distances to pivots.

One more coordinate brings all vectors to the length of the longest; then the largest inner
product is the smallest distance. Every vector is keyed by its nearest pivot and its distance
from it, the vectors are sorted by that key, and each run of them becomes a ring: vectors of
one pivot between two distances. By the triangle inequality a query that is ``d`` away from
the pivot is at least ``d - high`` and ``low - d`` away from all vectors of the ring.

A query opens rings in ascending order of that bound and stops when no vector of the next one
can score as well as its k-th best. The threshold starts from a small part of the rings, which
only saves work. Queries meet the rings in blocks of bounded size.

Vectors that are null or hold a null or a component that is not finite take no part, nor do
vectors shorter than the longest ones. Identical rows count once. Equal vectors lie side by
side in the key's order, so a ring holds each once, with its ``k + 1`` smallest ids; a very
common vector costs one place in each task. Ties go to the smaller id. Inner products are
summed in double precision, so those of integers are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.stages import stored

#: Pivots, and the rows they are chosen from.
PIVOTS, PIVOT_ROWS = 64, 4096
#: Bytes of vectors in a ring, at most.
RING_BYTES = 1 << 17
QUERIES_AT_ONCE = 16_384
#: One in so many rings is searched first, to start with a threshold.
FIRST_LOOK = 16
#: Queries scored against a ring in one matrix product.
STEP = 512
_NO_ID = np.iinfo(np.int64).max


@dataclass
class PivotIndex:
    """``rings`` (``pivot, low, high, vectors, ids``) with the pivots and the square of the longest vector's length."""

    rings: DataFrame
    pivots: np.ndarray
    longest: float


def finite(vector: str) -> Column:
    """True for vectors without null, infinite or undefined components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def build_index(vectors: DataFrame, k: int) -> PivotIndex:
    """Rings over all of ``vectors`` (``vec_id`` long, ``vector`` array of double), for ``k`` results a query."""
    vectors = vectors.select("vec_id", "vector").where(finite("vector") & F.col("vec_id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = vectors.groupBy(F.size("vector").alias("size")).agg(F.max(square).alias("longest")).orderBy(F.desc("size")).first() or (0, 0.0)
    vectors = vectors.where(F.size("vector") == size)
    some = vectors.orderBy(F.xxhash64("vector", "vec_id")).limit(PIVOT_ROWS).select("vector").collect()
    pivots = np.array(sorted({tuple(r["vector"]) for r in some}), float).reshape(-1, max(size, 1))
    pivots = _lengthened(pivots[np.random.default_rng(1).permutation(len(pivots))[:PIVOTS]], longest)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            away = _distances(_lengthened(own, longest), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([v.tobytes() for v in own], pa.binary()), pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))],
                ["vec_id", "vector", "pivot", "distance"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(1, RING_BYTES // (8 * max(size, 1)))
        ring: list[tuple[float, bytes, list[int]]] = []  # distance, vector, its ids

        def closed(pivot: int) -> pa.RecordBatch:
            away = [r[0] for r in ring]
            ids = np.full((len(ring), k + 1), _NO_ID)
            for row, (_, _, found) in zip(ids, ring):
                row[:len(found)] = found
            return pa.RecordBatch.from_arrays(
                [pa.array([pivot], pa.int32()), pa.array([min(away)]), pa.array([max(away)]),
                 pa.array([b"".join(r[1] for r in ring)], pa.binary()), pa.array([ids.tobytes()], pa.binary())],
                ["pivot", "low", "high", "vectors", "ids"])

        last = None
        for batch in batches:
            for pivot, away, vector, vec_id in zip(*(batch.column(c).to_pylist() for c in ("pivot", "distance", "vector", "vec_id"))):
                if ring and pivot == last and vector == ring[-1][1]:
                    if len(ring[-1][2]) <= k and vec_id != ring[-1][2][-1]:
                        ring[-1][2].append(vec_id)
                    continue
                if ring and (pivot != last or len(ring) == most):
                    yield closed(last)
                    ring = []
                ring.append((away, vector, [vec_id]))
                last = pivot
        if ring:
            yield closed(last)

    keyed = stored(vectors.mapInArrow(key, "vec_id long, vector binary, pivot int, distance double"), "keyed-vectors")
    order = ["pivot", "distance", "vector", "vec_id"]
    by_hash = [F.xxhash64("vector") if c == "vector" else c for c in order]  # ranges are told apart by a short key
    rings = keyed.repartitionByRange(*by_hash).sortWithinPartitions(*order).mapInArrow(
        cut, "pivot int, low double, high double, vectors binary, ids binary")
    return PivotIndex(stored(rings, "rings"), pivots, longest)


def _find(index: PivotIndex, own: np.ndarray, wanted: np.ndarray, k: int, least: np.ndarray) -> DataFrame:
    """``query`` (its row in ``wanted``), ``rank``, ``vec_id`` and ``score``: the k best of
    the index among those that score at least ``least``."""
    pivots, longest = index.pivots, index.longest

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, size = wanted.shape
        away = _distances(np.column_stack([wanted, np.zeros(n)]), pivots)
        reach = ((wanted ** 2).sum(1) + longest)[:, None]
        threshold, best = least.copy(), [[] for _ in range(n)]

        def take(query: int, scores: np.ndarray, ids: np.ndarray) -> None:
            good = np.flatnonzero(scores >= threshold[query])
            if len(good) > k + 1:
                good = good[scores[good] >= np.partition(scores[good], -k - 1)[-k - 1]]
            found = [(-float(scores[g]), i) for g in good for i in ids[g].tolist() if i != own[query] and i != _NO_ID]
            best[query] = sorted(best[query] + found)[:k]
            if len(best[query]) == k:
                threshold[query] = max(threshold[query], -best[query][-1][0])

        for batch in batches:
            rings = [(np.frombuffer(v, np.float64).reshape(-1, size), np.frombuffer(i, np.int64).reshape(-1, k + 1))
                     for v, i in zip(batch.column("vectors").to_pylist(), batch.column("ids").to_pylist())]
            pivot, low, high = (batch.column(c).to_numpy() for c in ("pivot", "low", "high"))
            gap = np.maximum(np.maximum(away[:, pivot] - high, low - away[:, pivot]), 0)
            bound = (reach - gap ** 2) / 2 + 1e-9 * reach  # rounding of the distances is far below that
            order = np.argsort(-bound, axis=1, kind="stable")
            for nth in order.T:  # every query's next ring
                is_open = bound[np.arange(n), nth] >= threshold
                if not is_open.any():
                    break
                for ring in np.unique(nth[is_open]):
                    vectors, ids = rings[ring]
                    asking = np.flatnonzero(is_open & (nth == ring))
                    for begin in range(0, len(asking), STEP):
                        some = asking[begin:begin + STEP]
                        scores = wanted[some] @ vectors.T
                        for row in np.flatnonzero((scores >= threshold[some, None]).any(1)):
                            take(some[row], scores[row], ids)
        rows = [(query, vec_id, -score) for query, found in enumerate(best) for score, vec_id in found]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = index.rings.mapInArrow(search, "query long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each of
    ``queries`` (``vec_id``, ``vector``), its own id left out. The index must be built for ``k``."""
    spark = queries.sparkSession
    size = index.pivots.shape[1] - 1
    rows = queries.select("vec_id", "vector").where(finite("vector") & (F.size("vector") == size)).distinct().toLocalIterator()
    results = []
    while len(index.pivots) and (block := list(islice(rows, QUERIES_AT_ONCE))):
        own, wanted = np.array([r["vec_id"] for r in block]), np.array([r["vector"] for r in block]).reshape(-1, size)
        least = np.full(len(block), -np.inf)
        few = PivotIndex(index.rings.where(F.pmod(F.xxhash64("pivot", "low"), F.lit(FIRST_LOOK)) == 0), index.pivots, index.longest)
        for row in _find(few, own, wanted, k, least).where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
        names = spark.createDataFrame(list(enumerate(own.tolist())), "query long, query_id long")
        results.append(_find(index, own, wanted, k, least).join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
