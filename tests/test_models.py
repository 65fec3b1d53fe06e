"""Model jobs on the smallest data folder: laws that hold whatever the fitted values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclass.operators import models as ML
from tabclass.operators import grown_forest
from tabclass.operators.grown_forest import GrownForest, candidate_scores, forest_nodes
from tabclass.plans import modelling as MD
from tabclass.plans.feed import labelled_table


@pytest.fixture(scope="module")
def prep(spark, data_root):
    return MD.prepare(labelled_table(spark, f"{data_root}/sf0.001"))


def test_scaled_train_columns_are_standard(prep):
    stats = prep.train.agg(*[F.avg(f).alias(f"m_{f}") for f in prep.features],
                           *[F.stddev_pop(f).alias(f"s_{f}") for f in prep.features]).first()
    for f in prep.features:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert stats[f"s_{f}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{f}"] == 0


def test_changing_test_rows_changes_no_fitted_value(prep):
    shifted = prep.table.withColumn(
        "loc", F.when(F.col("split") == "test", F.col("loc") * 1000).otherwise(F.col("loc")))
    again = MD.fit_standardizer(shifted.filter("split = 'train'"), MD.FEATURES)
    assert again.fill == prep.standardizer.fill and again.scale == prep.standardizer.scale


def test_forest_scores_are_repeatable_probabilities(prep):
    a = ML.fit_random_forest(prep.train, prep.features, n_trees=10).transform(prep.test)
    b = ML.fit_random_forest(prep.train, prep.features, n_trees=10).transform(prep.test)
    ra = {r.module_id: (r.score, r.prediction) for r in a.collect()}
    rb = {r.module_id: (r.score, r.prediction) for r in b.collect()}
    assert ra == rb and len(ra) == prep.test.count()
    assert all(0 <= s <= 1 and p == int(s > 0.5) for s, p in ra.values())


def test_feature_importance_is_normalised(spark, prep):
    rows = ML.feature_importance(ML.fit_random_forest(prep.train, prep.features, n_trees=10),
                                 spark).collect()
    imp = [r.importance for r in rows]
    assert len(rows) == 15 and all(x >= 0 for x in imp) and imp == sorted(imp, reverse=True)


def test_tree_recovers_a_planted_rule(spark):
    rows = [(i, float(i % 17), float(i % 5), int(i % 17 > 8)) for i in range(200)]
    df = spark.createDataFrame(rows, "module_id long, a double, b double, label int")
    scored = ML.fit_decision_tree(df, ["a", "b"]).transform(df)
    assert scored.filter("prediction != label").count() == 0


def test_cross_validation_counts_every_row_once(prep, spark, data_root):
    table = labelled_table(spark, f"{data_root}/sf0.001")
    scores = MD.cross_validated_scores(table, ["gnb"])
    per_fold = MD.fold_f1(scores).collect()
    assert len(per_fold) == 10
    assert sum(r.tn + r.fp + r.fn + r.tp for r in per_fold) == table.count()


def test_small_grid_ranks_candidates(prep):
    grid = {"n_estimators": [5, 10], "max_depth": [None, 30], "min_samples_split": [2]}
    table, best = MD.grid_search_table(prep, grid)
    rows = table.orderBy("rank").collect()
    assert len(rows) == 2  # depth 30 merges with no limit
    assert best["n_estimators"] == rows[0].n_estimators
    assert rows[0].mean_f1 >= rows[1].mean_f1


def test_grown_forest_scores_like_the_model_and_like_shallower_ones(spark, prep, monkeypatch):
    monkeypatch.setattr(grown_forest, "BLOCK_TREES", 3)
    monkeypatch.setattr(grown_forest, "BLOCK_ROWS", 70)
    grown = ML.fit_random_forest(prep.train, prep.features, n_trees=8)
    cuts = [{"n_estimators": 8, "max_depth": None, "min_samples_split": 2},
            {"n_estimators": 8, "max_depth": 0, "min_samples_split": 2},
            {"n_estimators": 8, "max_depth": None, "min_samples_split": 10 ** 9}]
    scores = candidate_scores(prep.test, forest_nodes(grown.model, spark), prep.features, cuts, ["module_id"])
    read = {r.module_id: r.scores for r in scores.collect()}
    own = {r.module_id: r.score for r in grown.transform(prep.test).collect()}
    assert all(read[i][0] == pytest.approx(own[i]) for i in own) and len(read) == len(own)
    # Cut at the root, every row gets the share of defects in the bootstrap samples.
    assert len({s[1] for s in read.values()}) == 1 and all(s[1] == s[2] for s in read.values())


def test_paths_end_at_the_depth_limit_and_at_small_nodes():
    # One tree: root (10 rows) splits a <= 0; its right child (4 rows) splits b <= 1.
    forest = GrownForest(pd.DataFrame(
        [(0, 0, 1, 2, 0, 0.0, 10, 0.5), (0, 1, -1, -1, -1, np.nan, 6, 0.1), (0, 2, 3, 4, 1, 1.0, 4, 0.75),
         (0, 3, -1, -1, -1, np.nan, 1, 0.0), (0, 4, -1, -1, -1, np.nan, 3, 1.0)],
        columns=["tree", "id", "left", "right", "feature", "threshold", "rows", "share"]))
    x = np.array([[0.0, 9.0], [1.0, 1.0], [1.0, 2.0]])
    assert forest.shares(x, None, 2)[:, 0].tolist() == [0.1, 0.0, 1.0]
    assert forest.shares(x, 1, 2)[:, 0].tolist() == [0.1, 0.75, 0.75]
    assert forest.shares(x, None, 5)[:, 0].tolist() == [0.1, 0.75, 0.75]
    assert forest.shares(x, 0, 2)[:, 0].tolist() == [0.5, 0.5, 0.5]


def test_tuned_forest_is_compared_with_the_default_one(prep):
    grid = {"n_estimators": [5], "max_depth": [None], "min_samples_split": [2, 10]}
    rows = {r.variant: r for r in MD.tuned_forest_comparison(prep, grid).collect()}
    assert set(rows) == {"default", "tuned"} and rows["tuned"].n_estimators == 5
    assert rows["tuned"].f1_delta == pytest.approx(rows["tuned"].f1 - rows["default"].f1)
