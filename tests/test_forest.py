"""The forest that Spark grows, on rows made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclass.operators import forest
from tabclass.operators import models as ML
from tabclass.operators.grown_forest import SHARE_UNITS, GrownForest


@pytest.fixture(scope="module")
def ruled(spark):
    rng = np.random.default_rng(4)
    x = rng.random((600, 4))
    rows = [(i, *map(float, v), int((v[0] > 0.5) != (v[1] > 0.3))) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "module_id long, a double, b double, c double, d double, label int").checkpoint()


@pytest.mark.parametrize("branch_rows", [60, 10_000])
def test_forest_learns_a_rule_in_branches_of_any_size(ruled, monkeypatch, branch_rows):
    monkeypatch.setattr(forest, "BRANCH_ROWS", branch_rows)
    fitted = ML.fit_random_forest(ruled, ["a", "b", "c", "d"], n_trees=12)
    nodes = fitted.model.nodes.toPandas().set_index(["tree", "id"])
    inner = nodes[nodes["left"] >= 0]
    for side in ("left", "right"):
        inner = inner.assign(**{side: nodes["rows"].loc[list(zip(inner.index.get_level_values(0), inner[side]))].to_numpy()})
    assert (inner["left"] + inner["right"] == inner["rows"]).all() and (inner[["left", "right"]] > 0).all(axis=None)
    # Fully grown: leaves hold one class only; each tree has about as many draws as there are rows.
    assert set(nodes[nodes["left"] < 0]["share"]) == {0.0, 1.0} and nodes.index.is_unique
    roots = nodes.xs(0, level="id")["rows"]
    assert len(roots) == 12 and roots.nunique() > 1 and abs(roots.mean() - 600) < 40
    scores = fitted.transform(ruled.unionByName(ruled)).groupBy("module_id", "label").agg(
        F.count("*").alias("n"), F.countDistinct("score").alias("different"), F.first("prediction").alias("prediction")).toPandas()
    assert (scores["n"] == 2).all() and (scores["different"] == 1).all()
    assert (scores["prediction"] == scores["label"]).mean() > 0.97


def test_decision_tree_leaves_the_lower_levels_to_single_tasks(ruled):
    tree = ML.fit_decision_tree(ruled, ["c", "d"])
    assert tree.top.depth <= 3
    assert tree.transform(ruled).filter("score != label").count() == 0


@pytest.mark.parametrize("nodes", [3, 5_000, 2_000_000])
def test_few_and_many_nodes_are_counted_alike(nodes):
    rng = np.random.default_rng(6)
    node, value, draws, one = (np.sort(rng.integers(0, nodes, 9000)), *(rng.integers(low, high, 9000) for low, high in ((0, 64), (1, 12), (0, 2))))
    expected = pd.DataFrame({"node": node, "value": value, "rows": draws, "ones": draws * one}).groupby(["node", "value"], as_index=False).sum()
    found = forest.count_cells(node, value, (draws << 1 | one).astype("uint8"), nodes, 64)
    assert [v.tolist() for v in found] == [expected[c].tolist() for c in expected]


def test_rows_walk_down_each_tree_once_for_all_settings(monkeypatch):
    rng = np.random.default_rng(7)
    x, y = rng.integers(0, 9, (300, 3)).astype("uint8"), rng.integers(0, 2, 300)
    trees = [forest.grow_branch(x, y, np.ones(300, "uint8"), 2, 30, np.random.default_rng(i)).assign(tree=i) for i in range(2)]
    grown, walks = GrownForest(pd.concat(trees).assign(threshold=lambda n: n["bin"] + 0.5)), []
    candidates = [{"n_estimators": n, "max_depth": d, "min_samples_split": s} for n in (1, 2) for d in (None, 0, 3) for s in (2, 5, 10)]
    expected = [np.rint(grown.shares(x * 1.0, c["max_depth"], c["min_samples_split"])[:, : c["n_estimators"]] * SHARE_UNITS).sum(axis=1)
                for c in candidates]
    leaves = GrownForest.leaves
    monkeypatch.setattr(GrownForest, "leaves", lambda self, rows, root: walks.append(root) or leaves(self, rows, root))
    assert (grown.share_sums(x * 1.0, candidates) == np.column_stack(expected)).all()
    assert walks == grown.roots.tolist()
