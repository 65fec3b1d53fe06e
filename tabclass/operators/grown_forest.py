"""Many random forests read off one that is fully grown.

A depth limit or a smallest node that may still be split only ends a tree earlier, and the
trees of a forest are independent draws.  So one fully grown forest holds every smaller one:
its first trees, with each row's path ended where the setting says.

The nodes stay a table.  Blocks of trees meet blocks of rows in grouped tasks, and what the
trees say about a row is added up by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.forest import Trees

#: Rows that walk down a tree at a time.
WALK_ROWS = 20_000

#: Most rows, trees and nodes (unless one tree has more) that meet in one task.
BLOCK_ROWS, BLOCK_TREES, BLOCK_NODES = 200_000, 25, 1_000_000

#: Shares are added as whole numbers of this unit, so that sums do not depend on their order.
SHARE_UNITS = 1 << 40


class GrownForest:
    """The nodes of some trees as arrays; a leaf is its own child."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "id"])
        self.trees, sizes = np.unique(nodes["tree"], return_counts=True)
        self.roots = np.cumsum(sizes) - sizes
        own, leaf, ids = np.arange(len(nodes)), nodes["left"].to_numpy() < 0, nodes["id"].to_numpy()
        left, right = (np.where(leaf, own, np.concatenate([
            first + np.searchsorted(ids[first: first + n], nodes[c].to_numpy()[first: first + n])
            for first, n in zip(self.roots, sizes)])) for c in ("left", "right"))
        self.children, self.leaf = np.column_stack([left, right]), leaf
        self.feature = np.where(leaf, 0, nodes["feature"].to_numpy())
        self.threshold = np.where(leaf, 0.0, nodes["threshold"].to_numpy(dtype=np.float64))
        self.rows, self.share = nodes["rows"].to_numpy(), nodes["share"].to_numpy()

    def ended_shares(self, cuts: list[tuple[int | None, int]]) -> np.ndarray:
        """For each depth limit and smallest node that may be split (first axis), the share of class 1 where a path
        to each node (second axis) ends."""
        out = np.tile(self.share, (len(cuts), 1))
        ended = np.stack([self.rows < least for _, least in cuts])
        level, depth = self.roots, 0
        while len(level := level[~self.leaf[level]]):
            for i, (deepest, _) in enumerate(cuts):
                over = level if depth == deepest else level[ended[i, level]]
                below = self.children[over]
                out[i, below], ended[i, below] = out[i, over, None], True
            level, depth = self.children[level].ravel(), depth + 1
        return out

    def leaves(self, x: np.ndarray, root: int) -> np.ndarray:
        """The leaf of one tree that each row reaches."""
        at, going = np.full(len(x), root), np.arange(len(x) * (not self.leaf[root]))
        values, children = x.ravel(), self.children.ravel()
        node = at[going]
        while len(going):
            right = ~(values.take(going * x.shape[1] + self.feature.take(node)) <= self.threshold.take(node))
            node = children.take(2 * node + right)
            at[going] = node
            inner = np.flatnonzero(~self.leaf.take(node))
            going, node = going.take(inner), node.take(inner)
        return at

    def shares(self, x: np.ndarray, max_depth: int | None, min_samples_split: int) -> np.ndarray:
        """Share of class 1 where each row (first axis) stops in each tree (second axis)."""
        ended = self.ended_shares([(max_depth, min_samples_split)])[0]
        return np.column_stack([ended.take(self.leaves(x, root)) for root in self.roots])

    def share_sums(self, x: np.ndarray, candidates: list[dict]) -> np.ndarray:
        """For each row and candidate, the summed shares of those trees that belong to the candidate."""
        cuts = list({(c["max_depth"], c["min_samples_split"]): None for c in candidates})
        ended = np.rint(self.ended_shares(cuts) * SHARE_UNITS).astype(np.int64)
        out = np.zeros((len(candidates), len(x)), dtype=np.int64)
        for first in range(0, len(x), WALK_ROWS):
            part = slice(first, first + WALK_ROWS)
            for tree, root in zip(self.trees, self.roots):
                shares = ended.take(self.leaves(x[part], root), axis=1)
                for i, c in enumerate(candidates):
                    if tree < c["n_estimators"]:
                        out[i, part] += shares[cuts.index((c["max_depth"], c["min_samples_split"]))]
        return out.T


def forest_nodes(model: Trees, spark: SparkSession) -> DataFrame:
    """The nodes of a grown forest, as the table that ``spark`` reads."""
    return model.nodes


def candidate_scores(rows: DataFrame, nodes: DataFrame, features: list[str], candidates: list[dict],
                     keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and ``scores``: the probability of class 1
    by every candidate (n_estimators, max_depth, min_samples_split).  Equal rows are scored once.

    Nodes are sent once for each block of rows, and rows once for each block of trees.
    """
    largest = nodes.groupBy("tree").count().agg(F.max("count"), F.max("tree")).first()
    trees = max(1, min(BLOCK_TREES, BLOCK_NODES // largest[0]))
    values, sums = [f"x_{i}" for i in range(len(features))], [f"sum_{i}" for i in range(len(candidates))]
    # Only a number goes along with a row's values; what is kept of it is joined back.
    different = rows.select(F.struct(*keep).alias("kept"), *[F.col(f).cast("double").alias(v) for f, v in zip(features, values)]).groupBy(
        "kept", *values).agg(F.count("*").alias("copies")).withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    tree_blocks, row_blocks = largest[1] // trees + 1, different.count() // BLOCK_ROWS + 1
    # More partitions than blocks, so that few tasks get two of them; a set number keeps adaptive execution from joining them.
    block, tasks = ["tree_block", "row_block"], min(2 * tree_blocks * row_blocks, 10_000)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = different.select("row", *values, F.pmod(F.xxhash64("row"), F.lit(row_blocks)).cast("int").alias("row_block"),
                             every(tree_blocks).alias("tree_block"))
    shared = nodes.drop("gain").select("*", F.floor(F.col("tree") / trees).cast("int").alias("tree_block"), every(row_blocks).alias("row_block"))

    def walk(part: pd.DataFrame, tree_part: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame(columns=["row", *sums])
        found = GrownForest(tree_part).share_sums(np.ascontiguousarray(part[values].to_numpy()), candidates)
        return pd.DataFrame(found, columns=sums).assign(row=part["row"].to_numpy())[["row", *sums]]

    walked = dealt.repartition(tasks, *block).groupBy(*block).cogroup(shared.repartition(tasks, *block).groupBy(*block)).applyInPandas(
        walk, "row long, " + ", ".join(f"{s} long" for s in sums))
    means = [F.sum(s) / F.lit(float(SHARE_UNITS * c["n_estimators"])) for s, c in zip(sums, candidates)]
    return different.select("row", "kept", "copies").join(walked.groupBy("row").agg(F.array(*means).alias("scores")), "row").select(
        "kept", "scores", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("kept.*", "scores")
