"""Exact nearest vectors by inner product, from trees of metric nodes.

Vectors are dealt to shards.  Each shard becomes an M-tree: a node has a pivot, the radius
that covers all below it and its distance to the parent's pivot; the lowest nodes are
pages of vectors with their distances to the pivot.  A search opens the most promising
node first.  By the triangle inequality the stored distances rule out nodes and vectors
before any new distance is computed, and the search ends when no open node can hold a
better vector than those found.

An inner product is no distance, but one more coordinate that brings all vectors of a
shard to the same length makes the largest product the smallest distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.tables import stored

#: Vectors of a shard, about; of a page at most; nodes below a node; queries in one search task.
SHARD_ROWS, PAGE, FAN, QUERY_BLOCK = 50_000, 512, 16, 4096

NODE = ("shard long, node long, parent long, parent_distance double, radius double, pivot binary, ids binary, "
        "vectors binary, distances binary, reach double")


def _lengthen(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with the coordinate that makes their squared length ``reach``."""
    own = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(0, reach - own))[:, None]])


def build_nodes(ids: np.ndarray, vectors: np.ndarray):
    """Nodes of one tree, as tuples in the order of ``NODE`` from ``node`` on; the root is 0."""
    reach = float((vectors.astype(np.float64) ** 2).sum(axis=1).max())
    points = _lengthen(vectors, reach)
    rows, todo = np.arange(len(ids)), []
    todo.append((rows, -1, points[0], 0.0))
    number = 0
    while todo:
        rows, parent, pivot, parent_distance = todo.pop()
        distances = np.sqrt(((points[rows] - pivot) ** 2).sum(axis=1))
        full = len(rows) > PAGE
        page = rows[:0] if full else rows
        yield (number, parent, parent_distance, float(distances.max()), pivot.tobytes(), ids[page].tobytes(),
               vectors[page].tobytes(), (distances[:0] if full else distances).tobytes(), reach)
        if full:
            # Pivots evenly spaced by distance; vectors that are all alike are cut by number.
            order = rows[np.argsort(distances, kind="stable")]
            pivots = points[order[np.linspace(0, len(order) - 1, FAN).astype(int)]]
            nearest = np.argmin((pivots ** 2).sum(axis=1) - 2 * points[rows] @ pivots.T, axis=1)
            if np.bincount(nearest).max() > 0.9 * len(rows):
                nearest = np.empty(len(rows), dtype=int)
                nearest[np.argsort(distances, kind="stable")] = np.arange(len(rows)) * FAN // len(rows)
            for i in np.unique(nearest):
                todo.append((rows[nearest == i], number, pivots[i], float(np.sqrt(((pivots[i] - pivot) ** 2).sum()))))
        number += 1


class Tree:
    """The nodes of one shard, grouped by parent for searching."""

    def __init__(self, nodes: pd.DataFrame, width: int):
        nodes = nodes.sort_values("node")
        self.reach, self.width = float(nodes["reach"].iloc[0]), width
        self.pivots = np.stack([np.frombuffer(p) for p in nodes["pivot"]])
        self.radius, self.parent_distance = nodes["radius"].to_numpy(), nodes["parent_distance"].to_numpy()
        parents = nodes["parent"].to_numpy()
        self.children = {int(p): np.flatnonzero(parents == p) for p in np.unique(parents)}
        self.pages = [(np.frombuffer(i, dtype=np.int64), np.frombuffer(v, dtype=np.int64).reshape(-1, width), np.frombuffer(d))
                      for i, v, d in zip(nodes["ids"], nodes["vectors"], nodes["distances"])]

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id), ties to the smaller id, without the query itself."""
        point = np.append(query.astype(np.float64), 0.0)
        squared = float(point @ point) + self.reach
        slack = 1e-6 * (1 + squared ** 0.5)
        best: list[tuple[int, int]] = []
        limit = np.inf
        first = float(np.sqrt(((self.pivots[0] - point) ** 2).sum()))
        heap = [(max(0.0, first - self.radius[0]), 0, first)]
        while heap:
            least, node, distance = heapq.heappop(heap)
            if least > limit:
                break
            ids, vectors, distances = self.pages[node]
            if len(ids):
                open_ = (np.abs(distances - distance) <= limit) & (ids != own_id)
                scores = vectors[open_] @ query
                best += zip((-scores).tolist(), ids[open_].tolist())
                best = heapq.nsmallest(k, best)
                if len(best) == k:
                    limit = max(0.0, squared + 2 * best[-1][0]) ** 0.5 + slack
                continue
            below = self.children[node]
            below = below[np.abs(self.parent_distance[below] - distance) - self.radius[below] <= limit]
            reached = np.sqrt(((self.pivots[below] - point) ** 2).sum(axis=1))
            for n, d in zip(below.tolist(), reached.tolist()):
                if d - self.radius[n] <= limit:
                    heapq.heappush(heap, (max(0.0, d - self.radius[n]), n, d))
        return [(-score, i) for score, i in best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "id",
                 vector_col: str = "vector") -> DataFrame:
    """The k vectors with the largest inner product for each query, exactly.

    Both tables have a long id and an array<bigint>; a query's own id is no candidate.
    Equal scores go to the smaller id.  Rows with a null id or vector, or a null in the
    vector, take no part; vectors of unequal length are filled with zeros.  Columns:
    ``query_id``, ``rank`` (from 1), ``id``, ``score``; fewer than k rows if there are
    fewer candidates, none without queries.
    """
    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        return rows.filter("id is not null and vector is not null and not exists(vector, x -> x is null)")

    size = valid(vectors).agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = valid(queries)
    most = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, shards, blocks = max(1, size["width"] or 0, most["width"] or 0), size["n"] // SHARD_ROWS + 1, most["n"] // QUERY_BLOCK + 1

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width), dtype=np.int64)
        for i, v in enumerate(column):
            out[i, : len(v)] = v
        return out

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        rows = build_nodes(group["id"].to_numpy(), matrix(group["vector"]))
        return pd.DataFrame([(int(group["shard"].iloc[0]), *r) for r in rows],
                            columns=[c.split()[0] for c in NODE.split(", ")])

    def search(asked: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(nodes):
            tree = Tree(nodes, width)
            found = [(own, i, score) for own, query in zip(asked["id"].tolist(), matrix(asked["vector"]))
                     for score, i in tree.search(own, query, k)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    trees = stored(valid(vectors).withColumn("shard", deal(shards)).groupBy("shard").applyInPandas(build, NODE), "nodes")
    asked = asked.withColumns({"block": deal(blocks), "shard": every(shards)}).groupBy("shard", "block")
    found = asked.cogroup(trees.withColumn("block", every(blocks)).groupBy("shard", "block")).applyInPandas(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
