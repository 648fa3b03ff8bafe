"""Approximate nearest neighbours by a pruned graph in each shard.

Vectors are dealt to shards of bounded size.  In each shard every vector gets a
few outgoing edges: a greedy search through the graph so far proposes
neighbours, and pruning keeps a near one only if no neighbour already kept is
much nearer to it, which leaves edges in all directions.  A query walks the
graph of every shard with a beam of the best vectors so far; the shards' finds are
merged by exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.session import load, written

SHARD_ROWS = 8192
QUERY_ROWS = 20_000  # queries that meet a shard at a time
DEGREE = 32
BEAM = 64
RELAX = 1.2  # a neighbour is dropped if one already kept is this many times nearer to it
_BATCH = 512
_PAIRS = 4_000_000  # distances between candidates held at a time


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``a`` and its own rows of ``b``."""
    gap = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between each row of ``a`` and its own rows of ``b``, where squares could overflow or vanish as well."""
    gap = b - a[:, None, :]
    largest = np.abs(gap).max(axis=2, initial=0)
    plain = (largest == 0) | ((largest > 1e-140) & (largest < 1e140))
    scale = np.where(plain, 1.0, largest)
    gap /= scale[:, :, None]
    return scale * np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))


def as_searched(*vectors: np.ndarray) -> list[np.ndarray]:
    """Arrays of vectors in the precision in which graphs are searched.

    32 bits hold the squares of ordinary numbers.  If any vector is very large or
    very small, all keep 64 bits, and are scaled where even those don't do.
    """
    sizes = np.concatenate([np.abs(v).max(axis=1) for v in vectors])
    if sizes.min() > 1e-12 and sizes.max() < 1e15:
        return [v.astype(np.float32) for v in vectors]
    scale = 1.0 if sizes.min() > 1e-140 and sizes.max() < 1e140 else sizes.max()
    return [v / scale for v in vectors]


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points each query meets, nearest first, and their squared distances.

    All queries step together.  ``edges`` has a row of neighbours for each point
    and -1 for none; so has the result where fewer points were met.
    """
    found = np.full((len(queries), beam), -1)
    found[:, 0] = start
    distance = np.full(found.shape, np.inf)
    distance[:, 0] = _squared(queries, points[found[:, :1]])[:, 0]
    visited = np.zeros(found.shape, dtype=bool)
    active = np.arange(len(queries))
    while len(active):
        open_ = ~visited[active] & (found[active] >= 0)
        active = active[open_.any(axis=1)]
        if not len(active):
            break
        best = open_[open_.any(axis=1)].argmax(axis=1)
        visited[active, best] = True
        near = edges[found[active, best]]
        fresh = (near >= 0) & ~(near[:, :, None] == found[active][:, None, :]).any(axis=2)
        reach = np.where(fresh, _squared(queries[active], points[near]), np.inf)
        ids = np.concatenate([found[active], np.where(fresh, near, -1)], axis=1)
        all_distances = np.concatenate([distance[active], reach], axis=1)
        order = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(ids, order, 1)
        distance[active] = np.take_along_axis(all_distances, order, 1)
        visited[active] = np.take_along_axis(np.concatenate([visited[active], np.zeros_like(fresh)], axis=1), order, 1)
    return found, distance


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each node out of its candidates (-1 for none)."""
    kept = np.full((len(nodes), DEGREE), -1)
    rows = max(1, _PAIRS // candidates.shape[1] ** 2)
    for low in range(0, len(nodes), rows):
        node, near = nodes[low : low + rows], candidates[low : low + rows]
        at = np.arange(len(node))
        distance = np.where((near >= 0) & (near != node[:, None]), _squared(points[node], points[near]), np.inf)
        shifted = points[near] - points[node][:, None, :]  # small numbers near the node, for exact products
        norms = np.einsum("ijk,ijk->ij", shifted, shifted)
        between = norms[:, :, None] + norms[:, None, :] - 2 * shifted @ shifted.transpose(0, 2, 1)
        for k in range(DEGREE):
            best = distance.argmin(axis=1)
            some = np.isfinite(distance[at, best])
            if not some.any():
                break
            kept[low + at[some], k] = near[at, best][some]
            distance[RELAX**2 * between[at, best] <= distance] = np.inf
            distance[at, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of the pruned graph over ``points``, and the point where searches start."""
    edges = np.full((len(points), DEGREE), -1)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(5).permutation(len(points))
    order = np.concatenate([[start], order[order != start]])
    for turn in range(2):  # the second turn starts from a whole graph and mends early choices
        low = 0
        while low < len(order):
            # while the graph is small, few join at a time, so that they can find each other
            nodes = order[low : low + (_BATCH if turn else min(_BATCH, max(8, low // 4)))]
            low += len(nodes)
            met = beam_search(points, edges, start, points[nodes])[0]
            edges[nodes] = prune(points, nodes, np.concatenate([met, edges[nodes]], axis=1))
            # each neighbour gets an edge back, and is pruned again
            back = edges[nodes]
            source, target = np.repeat(nodes, DEGREE)[back.ravel() >= 0], back[back >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            hubs, first, count = np.unique(target, return_index=True, return_counts=True)
            by_count = np.argsort(count, kind="stable")
            for part in np.array_split(by_count, -(-len(hubs) // _BATCH)):
                h, f, c = hubs[part], first[part], count[part]
                incoming = np.full((len(h), c.max()), -1)
                row, slot = np.repeat(np.arange(len(h)), c), np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                incoming[row, slot] = source[f[row] + slot]
                incoming[(incoming[:, :, None] == edges[h][:, None, :]).any(axis=2)] = -1
                edges[h] = prune(points, h, np.concatenate([edges[h], incoming], axis=1))
    return edges, start


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    edges, start = build_graph(*as_searched(np.stack(shard["vector"].to_numpy()).astype(np.float64)))
    return shard.assign(node=np.arange(len(shard)), edges=list(edges), start=start)


def _searcher(k: int):
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        shard = shard.sort_values("node")
        exact = np.stack(shard["vector"].to_numpy()).astype(np.float64)
        edges, ids = np.stack(shard["edges"].to_numpy()), shard["ids"].to_numpy()
        out = []
        for low in range(0, len(queries), _BATCH):
            part = queries.iloc[low : low + _BATCH]
            wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
            points, asked = as_searched(exact, wanted)
            found = beam_search(points, edges, int(shard["start"].iat[0]), asked, max(BEAM, 2 * k))[0]
            distance = np.where(found >= 0, _distances(wanted, exact[found]), np.inf)
            for query, near, far in zip(part["query_id"], found, distance):
                members = [(d, i, query) for n, d in zip(near, far) if n >= 0 for i in ids[n] if i != query]
                out += sorted(members)[:k]
        return pd.DataFrame([(q, i, d) for d, i, q in out], columns=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id.  Vectors that are null, all
    zeros, or hold a null or non-finite component take no part, and vectors of
    different length never meet.  Equal vectors are one point of the graph, which
    carries their ``k + 1`` smallest ids: no query can return more of them.
    Components may be of any finite size.
    """
    usable = lambda d: d.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct()
    copies = Window.partitionBy("vector").orderBy("id")
    ranked = usable(vectors).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    points = written(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vector-points")
    asked = written(usable(queries).select(F.col("id").alias("query_id"), "vector"), "vector-queries")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    length = F.size("vector").alias("length")
    dealt = points.select("ids", "vector", length, F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
    graph = written(dealt.groupBy("length", "shard").applyInPandas(_index, f"ids array<long>, vector {points.schema['vector'].dataType.simpleString()}, length int, shard long, node long, edges array<long>, start long"), "vector-graph")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    served = graph.withColumn("block", every(blocks))
    sent = asked.select("query_id", "vector", length, F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), every(shards).alias("shard"))
    meet = ("length", "shard", "block")
    found = served.groupBy(*meet).cogroup(sent.groupBy(*meet)).applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, to judge how the corpus clusters."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
