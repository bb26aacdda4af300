"""Approximate nearest neighbours by inner product, over pruned directed graphs.

Distinct vectors are dealt to shards by hash, and every shard becomes a graph. To
place a vector, a greedy beam search from the shard's centre proposes neighbours; the
relaxed pruning rule then keeps the nearest one and drops all that are closer to it,
by the factor ``ALPHA``, than to the vector, and so on, which leaves short and long
edges in diverse directions. Queries are searched in every shard with the same beam
search and the results are merged.

Equal vectors share one node that lists their smallest ids, so a vector that makes up
much of the table costs one node and ties still go to the smallest ids. Inner products
of vectors of any length are ranked as distances after one more coordinate brings all
vectors to the length of the longest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.stages import stored

DEGREE, BEAM, AT_ONCE, ALPHA = 28, 64, 256, 1.2
QUERY_BEAM = 96  # queries look more widely than the building searches
#: Vectors of a shard and queries searched in one task, at most (about, as hashes deal them).
SHARD_ROWS, QUERY_ROWS, MIN_SHARDS = 20_000, 20_000, 8


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query and their squared distances less
    the query's own square, nearest first; -1 fills up where fewer were reached."""
    n, every = len(queries), np.arange(len(queries))[:, None]
    square = (points ** 2).sum(1)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = start, square[start] - 2 * queries @ points[start]
    open_ = ids >= 0
    seen = np.zeros((n, len(points)), bool)
    seen[:, start] = True
    while open_.any():
        # The best four unexpanded nodes of every query are followed at once.
        pick = np.argsort(np.where(open_, far, np.inf), 1, kind="stable")[:, :4]
        follow = np.where(np.take_along_axis(open_, pick, 1), np.take_along_axis(ids, pick, 1), -1)
        np.put_along_axis(open_, pick, False, 1)
        near = np.where(follow[:, :, None] >= 0, graph[follow], -1).reshape(n, -1)
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[every, near]] = -1
        row, column = np.nonzero(near >= 0)
        node = near[row, column]
        seen[row, node] = True
        reached = np.full(near.shape, np.inf, np.float32)
        reached[row, column] = square[node] - 2 * np.einsum("ij,ij->i", queries[row], points[node])
        both = np.concatenate([far, reached], 1)
        best = np.argsort(both, 1, kind="stable")[:, :beam]
        far = np.take_along_axis(both, best, 1)
        ids = np.take_along_axis(np.concatenate([ids, near], 1), best, 1)
        open_ = np.take_along_axis(np.concatenate([open_, near >= 0], 1), best, 1) & (ids >= 0) & np.isfinite(far)
    return ids, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, alpha: float, degree: int = DEGREE) -> np.ndarray:
    """Diverse neighbours for each of ``nodes`` out of its row of ``candidates`` (-1: none)."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == nodes[:, None]] = -1
    place = points[candidates]
    far = ((place - points[nodes][:, None]) ** 2).sum(2)
    left = np.where(candidates >= 0, far, np.inf)
    out = np.full((len(nodes), degree), -1)
    every = np.arange(len(nodes))
    for k in range(degree):
        pick = left.argmin(1)
        live = np.isfinite(left[every, pick])
        if not live.any():
            break
        out[live, k] = candidates[every, pick][live]
        between = ((place - place[every, pick][:, None]) ** 2).sum(2)
        left[alpha ** 2 * between <= far] = np.inf
        left[every, pick] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """Neighbours of every point (rows of ``DEGREE`` ids, -1: none) and the start node."""
    n, rng = len(points), np.random.default_rng(seed)
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    graph = np.full((n, DEGREE), -1)
    if n > 1:
        graph[:, :DEGREE // 2] = (np.arange(n)[:, None] + rng.integers(1, n, (n, DEGREE // 2))) % n
    order = rng.permutation(n)
    for begin in range(0, n, AT_ONCE):
        nodes = order[begin:begin + AT_ONCE]
        found, _ = beam_search(points, graph, start, points[nodes])
        graph[nodes] = robust_prune(points, nodes, np.concatenate([found, graph[nodes]], 1), ALPHA)
        # Every new edge is also wanted the other way.
        to, source = graph[nodes].ravel(), np.repeat(nodes, DEGREE)
        order_to = np.argsort(to, kind="stable")
        order_to = order_to[to[order_to] >= 0]
        ends, first, times = np.unique(to[order_to], return_index=True, return_counts=True)
        back = np.full((len(ends), int(times.max(initial=0))), -1)
        back[np.repeat(np.arange(len(ends)), times), np.arange(len(order_to)) - np.repeat(first, times)] = source[order_to]
        for part in range(0, len(ends), AT_ONCE):
            cut = slice(part, part + AT_ONCE)
            graph[ends[cut]] = robust_prune(points, ends[cut], np.concatenate([graph[ends[cut]], back[cut]], 1), ALPHA)
    return graph, start


def usable(embedding: str = "embedding"):
    """True for vectors that take part: not null, all components finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """``embedding, ids``: every distinct vector with its ``most`` smallest ids.

    The ids are ranked by two hashes of the vector (96 bits), first in parts, so that
    the ids of a very common vector don't all go to one task.
    """
    named = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))
    ids = named.groupBy("a", "b", "vec_id").count().withColumn("part", F.pmod("vec_id", F.lit(12)))
    for key in (["a", "b", "part"], ["a", "b"]):
        ids = ids.withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy("vec_id"))).where(F.col("n") <= most)
    ids = ids.groupBy("a", "b").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("vec_id", F.get("ids", F.lit(0)))
    return named.join(ids, ["a", "b", "vec_id"]).dropDuplicates(["a", "b"]).select("embedding", "ids")


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Graphs over all vectors of ``vectors`` (``vec_id``, ``embedding``), for ``k`` neighbours.

    One row per distinct vector: ``shard``, ``node``, ``embedding``, its ``k + 1``
    smallest ``ids``, its ``neighbours`` and whether it is the ``start`` of its shard.
    """
    distinct = stored(_distinct_vectors(vectors, k + 1), "vectors")
    size, longest = distinct.agg(
        F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
    shards = max(MIN_SHARDS, math.ceil(size / SHARD_ROWS))

    def graph_of(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        points = np.stack(frame["embedding"]).astype(np.float64)
        points = np.column_stack([points, np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0))]).astype(np.float32)
        graph, start = build_graph(points)
        return frame.assign(node=np.arange(len(frame)), neighbours=list(graph.astype(np.int32)), start=np.arange(len(frame)) == start)

    sharded = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    kinds = f"embedding {distinct.schema['embedding'].dataType.simpleString()}, ids array<long>, shard int, node int, neighbours array<int>, start boolean"
    return stored(sharded.groupBy("shard").applyInPandas(graph_of, kinds), "vector-graphs")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each of ``queries``
    (``vec_id``, ``embedding``), its own id left out, ties to the smaller id.

    Queries meet each shard in blocks of bounded size, however many there are.
    """
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    n_shards = index.agg(F.max("shard")).first()[0]
    if n_shards is None:
        return queries.where("false").selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score")

    def find(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("node")
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(nodes) or not len(asked):
            return empty
        exact = np.stack(nodes["embedding"]).astype(np.float64)
        square = (exact ** 2).sum(1)
        points = np.column_stack([exact, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
        graph, ids = np.stack(nodes["neighbours"]), nodes["ids"].to_numpy()
        start = int(np.flatnonzero(nodes["start"])[0])
        own, wanted = asked["vec_id"].to_numpy(), np.stack(asked["embedding"]).astype(np.float64)
        out = []
        for begin in range(0, len(own), AT_ONCE):
            ask = wanted[begin:begin + AT_ONCE]
            found, _ = beam_search(points, graph, start, np.column_stack([ask, np.zeros(len(ask))]).astype(np.float32), max(QUERY_BEAM, 2 * k))
            for row in range(len(ask)):
                near = found[row][found[row] >= 0]
                score = (exact[near] * ask[row]).sum(1)
                best = np.argsort(-score, kind="stable")[:k + 1]
                members = [ids[near[b]] for b in best]
                out.append(pd.DataFrame({"query_id": own[begin + row], "vec_id": np.concatenate(members),
                                         "score": np.repeat(score[best], [len(m) for m in members])}))
        found = pd.concat(out)
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = queries.select("vec_id", "embedding", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_shards))).alias("shard"))
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = nodes.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
