"""Random forests grown by Spark, from binned values to leaves that cannot be split.

Each tree has a bootstrap sample of its own, drawn from a seeded hash of the row's key, so a forest
does not depend on partitioning.  The top of all trees is grown level by level: tasks count
classes by bin for their rows, Spark adds the counts up, and the best splits are kept.  As soon as a
node has few enough rows, these meet in one task, which grows the rest of that branch.  Nodes
stay a table, with a leaf as its own end; only the few nodes of the tops pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.session import scratch_path

#: Rows of a node, drawn ones counted once for each draw, that one task grows on.
BRANCH_ROWS = 1_000_000

#: A row's draws times 2, plus its class, lead to one exact number whose sums hold the rows in the lower bits
#: and the rows of class 1 above them.
ROW_BITS = 26
ROWS = (1 << ROW_BITS) - 1
BOTH_COUNTS = np.array([(i >> 1) * (1.0 + (i & 1) * (1 << ROW_BITS)) for i in range(32)])

#: Rows from which the bins of all features are taken.
BIN_SAMPLE = 20_000

#: Chances of at most 0, 1, 2, ... draws of a row in a bootstrap sample of many rows.
DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

#: Numbers of the nodes of a branch start at a multiple of this.
BRANCH_IDS = 1 << 32

NODES = "tree int, id long, left long, right long, feature int, threshold double, rows long, share double, gain double"


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(mark: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row."""
    own = mixed_bits(mark.astype("int64").view("uint64") + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return np.searchsorted(DRAWS, (own >> np.uint64(11)) / float(1 << 53), side="right").astype("uint8")


def impurity(rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2.0 * ones * (rows - ones) / np.maximum(rows, 1)


def best_cuts(node: np.ndarray, value: np.ndarray, rows: np.ndarray, ones: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` nodes, the smallest summed impurity after one cut of a feature (infinite without any)
    and the last bin on the left.  Counts come by node and value."""
    best, bin_ = np.full(n, np.inf), np.zeros(n, dtype="int64")
    inner = np.flatnonzero(node[1:] == node[:-1])
    if len(inner) == 0:
        return best, bin_
    last = np.flatnonzero(np.append(node[1:] != node[:-1], True))
    cuts = np.diff(last, prepend=-1) - 1
    cut, cuts = cuts > 0, cuts[cuts > 0]
    sides = []
    for sums in (np.cumsum(rows), np.cumsum(ones)):
        total = np.diff(sums[last], prepend=0)[cut]
        left = sums[inner] - np.repeat(sums[last][cut] - total, cuts)
        sides.append((left, np.repeat(total, cuts) - left))
    after = impurity(sides[0][0], sides[1][0]) + impurity(sides[0][1], sides[1][1])
    least = np.minimum.reduceat(after, np.cumsum(cuts) - cuts)
    is_least = inner[after == np.repeat(least, cuts)]
    nodes = node[last[cut]]
    best[nodes], bin_[nodes] = least, value[is_least[np.append(True, np.diff(node[is_least]) > 0)]]
    return best, bin_


def count_cells(node: np.ndarray, value: np.ndarray, drawn: np.ndarray, n: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Node, value, rows and rows of class 1 of each pair of a node and a value below ``width`` that occurs, in order.

    ``drawn`` holds a row's draws times 2, plus its class.  Few nodes are counted in place; many are sorted.
    """
    if 2 * n * width <= len(node):
        sums = np.bincount(node * width + value, BOTH_COUNTS.take(drawn)).astype("int64")
        full = np.flatnonzero(sums)
        return *np.divmod(full, width), sums[full] & ROWS, sums[full] >> ROW_BITS
    bits = width.bit_length()
    kind = "uint32" if n.bit_length() + bits + 5 <= 32 else "uint64"
    packed = np.sort((node.astype(kind) << bits | value.astype(kind)) << 5 | drawn.astype(kind))
    cell = packed >> 5
    last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
    sums = np.diff(np.cumsum(BOTH_COUNTS.take(packed & 31))[last], prepend=0).astype("int64")
    cell = cell[last].astype("int64")
    return cell >> bits, cell & ((1 << bits) - 1), sums & ROWS, sums >> ROW_BITS


def grow_branch(x: np.ndarray, y: np.ndarray, w: np.ndarray, tried: int, depth: int, rng: np.random.Generator) -> pd.DataFrame:
    """All nodes below one, level by level: ``tried`` random features for each node, and more only where none of them differs.

    ``x`` holds bins, ``w`` draws.  A leaf's children are -1; ``feature`` and ``bin`` tell the last bin that goes left.
    """
    x, drawn, d, width = np.ascontiguousarray(x), w.astype("uint8") << 1 | y.astype("uint8"), x.shape[1], int(x.max(initial=0)) + 1
    at, first, levels, n = np.zeros(len(x), dtype="int64"), 0, [], 1
    while True:
        sums = np.bincount(at, BOTH_COUNTS.take(drawn), minlength=n).astype("int64")
        rows, positive = sums & ROWS, sums >> ROW_BITS
        before = impurity(rows, positive)
        order = rng.random((n, d)).argsort(axis=1)
        best, feature, cut = np.full(n, np.inf), np.full(n, -1), np.zeros(n, dtype="int64")
        looking = (positive > 0) & (positive < rows) & (depth > 0)
        mine = np.flatnonzero(looking.take(at))
        own, cell, counted = at.take(mine), mine * d, drawn.take(mine)
        for turn in range(d):
            if turn >= tried:
                mine = np.flatnonzero((feature < 0).take(own))
                own, cell, counted = own.take(mine), cell.take(mine), counted.take(mine)
            if len(own) == 0:
                break
            chosen = np.ascontiguousarray(order[:, turn])
            after, bin_ = best_cuts(*count_cells(own, x.ravel().take(cell + chosen.take(own)), counted, n, width), n)
            better = after < best
            best[better], feature[better], cut[better] = after[better], chosen[better], bin_[better]
        split = feature >= 0
        left = np.where(split, first + n + 2 * (np.cumsum(split) - 1), -1)
        levels.append({
            "id": first + np.arange(n), "left": left, "right": np.where(split, left + 1, -1), "feature": feature, "bin": cut,
            "rows": rows, "share": positive / np.maximum(rows, 1), "gain": np.where(split, before - np.where(split, best, 0), 0.0)})
        if not split.any():
            return pd.DataFrame({c: np.concatenate([level[c] for level in levels]) for c in levels[0]})
        kept = np.flatnonzero(split.take(at))
        own = at.take(kept)
        below = left.take(own) - first - n + (x.ravel().take(kept * d + feature.take(own)) > cut.take(own))
        # Rows of a node stand together, so that its values are read in one go.
        placed = np.sort(below << 32 | kept)
        at, kept = placed >> 32, placed & ((1 << 32) - 1)
        x, drawn = x.take(kept, axis=0), drawn.take(kept)
        first, n, depth = first + n, 2 * int(split.sum()), depth - 1


@dataclass
class Trees:
    """A grown forest: its nodes by tree."""

    nodes: DataFrame
    n_trees: int

    def importance(self) -> dict[int, float]:
        """Each feature's share of a tree's decrease in impurity, averaged over the trees that have any."""
        gains = self.nodes.filter("feature >= 0").groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).toPandas()
        gains = gains[gains.groupby("tree")["gain"].transform("sum") > 0].sort_values(["tree", "feature"])
        shares = gains["gain"] / gains.groupby("tree")["gain"].transform("sum") / max(1, gains["tree"].nunique())
        return shares.groupby(gains["feature"]).sum().to_dict()


@dataclass
class Top:
    """The upper nodes of one tree; those in ``open`` are still to be split or grown on."""

    nodes: list[dict] = field(default_factory=lambda: [{"left": -1, "feature": 0, "bin": 0, "depth": 0, "turn": 0}])
    open: list[int] = field(default_factory=lambda: [0])

    def place(self, x: np.ndarray) -> np.ndarray:
        """The upper node where each row ends."""
        left, feature, cut = (np.array([n[c] for n in self.nodes]) for c in ("left", "feature", "bin"))
        at = np.zeros(len(x), dtype="int64")
        while (going := left[at] >= 0).any():
            below = left[at] + (x[np.arange(len(x)), feature[at]] > cut[at])
            at = np.where(going, below, at)
        return at


def bins(train: DataFrame, features: list[str], key: str, most: int) -> list[np.ndarray]:
    """Thresholds of each feature, halfway between neighbouring values of a seeded sample of bounded size."""
    share = min(1.0, 1.2 * BIN_SAMPLE / max(train.count(), 1))
    drawn = train.filter(F.pmod(F.xxhash64(F.lit("bins"), key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)) + 1)).select(*features).toPandas()
    out = []
    for f in features:
        values = np.sort(drawn[f].to_numpy(dtype=float))
        different = np.unique(values)
        if len(different) > most:
            different = np.unique(values[np.linspace(0, len(values) - 1, most + 1).astype(int)])[-most:]
        middle = different[:-1] + np.diff(different) / 2
        out.append(np.where(middle < different[1:], middle, different[:-1]))
    return out


def grow_forest(train: DataFrame, features: list[str], label: str, key: str, n_trees: int, tried: int,
                max_depth: int, max_bins: int, seed: int) -> Trees:
    """The nodes of all trees, as a table below the checkpoint folder."""
    spark, d = train.sparkSession, len(features)
    thresholds = bins(train, features, key, max_bins)
    starts, every = np.cumsum([0, *map(len, thresholds)]), np.concatenate([*thresholds, [np.nan]])
    folder = scratch_path(spark, "forest")

    @F.pandas_udf("binary")
    def binned(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([np.searchsorted(t, c.to_numpy(dtype=float)) for t, c in zip(thresholds, columns)]).astype("uint8")
        return pd.Series([row.tobytes() for row in x], dtype="object")

    train.select(F.xxhash64(F.lit(seed), key).alias("mark"), F.col(label).cast("int").alias("y"),
                 binned(*[F.col(f).cast("double") for f in features]).alias("x")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    tops = [Top() for _ in range(n_trees)]

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each tree, the drawn rows of some batches with their upper nodes."""
        for part in batches:
            if part.empty:
                continue
            x = np.frombuffer(b"".join(part["x"]), dtype="uint8").reshape(-1, d)
            y, mark = part["y"].to_numpy(dtype="uint8"), part["mark"].to_numpy()
            for tree, top in enumerate(tops):
                if top.open:
                    w = draws(mark, tree)
                    own = np.flatnonzero(w)
                    yield tree, top.place(x[own]), x[own], y[own], w[own]

    def candidates(tree: int, node: int) -> np.ndarray:
        """Features that an upper node tries; the next ones, if those before did not differ."""
        turn = tops[tree].nodes[node]["turn"]
        return np.random.default_rng([seed, tree, node]).permutation(d)[turn * tried: (turn + 1) * tried]

    def count_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for tree, at, x, y, w in drawn(batches):
            for node in tops[tree].open:
                mine, some = np.flatnonzero(at == node), candidates(tree, node)
                slot = (x[mine[:, None], some].astype("int64") + max_bins * np.arange(len(some))).ravel()
                both = [np.bincount(slot, np.repeat(v[mine].astype(float), len(some)), minlength=max_bins * len(some)) for v in (w, w * y)]
                sums[tree, node] = sums.get((tree, node), 0) + np.stack(both)
        for (tree, node), both in sums.items():
            yield pd.DataFrame([(tree, node, both.astype("int32").tobytes())], columns=["tree", "node", "counts"])

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
        some = candidates(tree, node)
        counts = sum(np.frombuffer(p, dtype="int32").astype("int64") for p in parts["counts"]).reshape(2, len(some), max_bins)
        n, ones = counts[:, 0].sum(axis=1)
        best = (np.inf, -1, 0, 0)
        for i, f in enumerate(some):
            full = np.flatnonzero(counts[0, i])
            after, cut = best_cuts(np.zeros(len(full), dtype="int64"), full, counts[0, i, full], counts[1, i, full], 1)
            if after[0] < best[0]:
                best = (after[0], int(f), int(cut[0]), int(counts[0, i, : cut[0] + 1].sum()))
        _, f, cut, left = best
        split = f >= 0 and 0 < ones < n
        gain = impurity(n, ones) - best[0] if split else 0.0
        return pd.DataFrame([(tree, node, n, ones, f if split else -1, cut, left, gain)], columns=choice.replace(",", "").split()[::2])

    choice = "tree int, node int, n long, ones long, feature int, bin int, n_left long, gain double"
    ended = []
    size = rows.count()
    todo = size > BRANCH_ROWS
    waiting = [[] for _ in tops]  # nodes small enough for one task
    while todo:
        found = rows.mapInPandas(count_bins, "tree int, node int, counts binary").groupBy("tree", "node").applyInPandas(choose, choice).collect()
        for top in tops:
            top.open = []
        for r in sorted(found):
            top, node = tops[r.tree], tops[r.tree].nodes[r.node]
            left = -1
            if r.feature < 0 and 0 < r.ones < r.n and (node["turn"] + 1) * tried < d and node["depth"] < max_depth:
                node["turn"] += 1
                top.open.append(r.node)
                continue
            if r.feature >= 0 and node["depth"] < max_depth:
                left = len(top.nodes)
                node |= {"left": left, "feature": r.feature, "bin": r.bin}
                for i, n in enumerate((r.n_left, r.n - r.n_left)):
                    top.nodes.append({"left": -1, "feature": 0, "bin": 0, "depth": node["depth"] + 1, "turn": 0})
                    (top.open if n > BRANCH_ROWS else waiting[r.tree]).append(left + i)
            ended.append((r.tree, r.node, left, r.feature, r.bin, r.n, r.ones / r.n, r.gain if left >= 0 else 0.0))
        todo = any(top.open for top in tops)
    for top, small in zip(tops, waiting):
        top.open = small if size > BRANCH_ROWS else [0]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, at, x, y, w in drawn(batches):
            packed = np.column_stack([x, y, w])
            parts = [(tree, node, packed[at == node].tobytes()) for node in tops[tree].open]
            yield pd.DataFrame([p for p in parts if p[2]], columns=["tree", "node", "packed"])

    def numbered(tree: int, node: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A branch's first node keeps its number in the top; the others get numbers of their own."""
        return np.where(ids > 0, (node + 1) * BRANCH_IDS + ids, np.where(ids == 0, node, -1))

    def grow(parts: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
        packed = np.frombuffer(b"".join(parts["packed"]), dtype="uint8").reshape(-1, d + 2)
        out = grow_branch(packed[:, :d], packed[:, d], packed[:, d + 1], tried, max_depth - tops[tree].nodes[node]["depth"],
                          np.random.default_rng([seed, tree, node, 1]))
        return named(out.assign(tree=tree, **{c: numbered(tree, node, out[c].to_numpy()) for c in ("id", "left", "right")}))

    def named(nodes: pd.DataFrame) -> pd.DataFrame:
        feature = nodes["feature"].to_numpy()
        cuts = every[np.where(feature >= 0, starts[feature] + nodes["bin"].to_numpy(), -1)]
        return nodes.assign(threshold=cuts)[[c.split()[0] for c in NODES.split(", ")]]

    branches = sum(len(top.open) for top in tops)
    # A set number of partitions keeps adaptive execution from joining these costly tasks.
    grown = rows.mapInPandas(deal, "tree int, node int, packed binary").repartition(
        max(1, min(branches, 2000)), "tree", "node").groupBy("tree", "node").applyInPandas(grow, NODES)
    if ended:
        upper = pd.DataFrame(ended, columns=["tree", "id", "left", "feature", "bin", "rows", "share", "gain"])
        upper["right"] = np.where(upper["left"] >= 0, upper["left"] + 1, -1)
        upper.loc[upper["left"] < 0, "feature"] = -1
        grown = grown.unionByName(spark.createDataFrame(named(upper), NODES))
    grown.write.parquet(f"{folder}/nodes")
    return Trees(spark.read.schema(NODES).parquet(f"{folder}/nodes"), n_trees)
