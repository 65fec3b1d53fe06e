"""Exact neighbours and fully grown trees against brute force, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.functions.matrix import nearest_in_block, rank_neighbours
from tabclass.operators import models as ML
from tabclass.plans import modelling as MD
from tabclass.plans.feed import labelled_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_training_rows_are_classified_correctly(spark, data_root, folder):
    prep = MD.prepare(labelled_table(spark, f"{data_root}/{folder}"))
    scored = ML.fit_decision_tree(prep.train, prep.features).transform(prep.train)
    unique = prep.train.groupBy(*prep.features).agg(F.count("*").alias("copies"), F.first("module_id").alias("module_id")).filter("copies = 1")
    assert scored.count() == prep.train.count()
    assert scored.join(unique.select("module_id"), "module_id").filter("prediction != label").count() == 0


def test_ties_in_distance():
    assert rank_neighbours(np.array([1.000000004, 1.0, 1.0000000005]), np.array([1, 9, 3])).tolist() == [2, 1, 0]
    assert rank_neighbours(np.array([0.0, 0.0]), np.array([5, 2])).tolist() == [1, 0]


def test_neighbours_beyond_the_reach_are_left_out():
    rng = np.random.default_rng(8)
    x, ids = rng.normal(size=(3000, 3)), np.arange(3000)
    apart = np.linalg.norm(x[:200, None] - x, axis=2)
    query, rank, near, distance = nearest_in_block(ids[:200], x[:200], ids, x, 5, reach=np.full(200, 0.2))
    want = [(i, r + 1, j) for i in range(200) for r, j in enumerate(rank_neighbours(apart[i], ids)[:5]) if apart[i, j] <= 0.2]
    assert sorted(zip(query.tolist(), rank.tolist(), near.tolist())) == want and distance.max() <= 0.2
