"""Twins and forward selection against brute force, on rows made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tabclass.functions.stats import fair_split_p
from tabclass.operators.selection import forward_selection, judge_twins
from tests.test_backtest import naive_bayes


def test_twins_agree_in_every_value_known_or_not(spark):
    rows = spark.createDataFrame([
        (1, 1.0, None, 0), (2, 1.0, None, 0), (3, 1.0, 0.0, 1), (4, 1.0, -0.0, 0), (5, None, None, 1), (6, 2.0, None, 1),
        (9, None, None, 1), (8, None, None, 1)], "module_id long, a double, b double, label int")
    judged = judge_twins(rows, ["a", "b"])
    assert sorted(tuple(r) for r in judged.select("module_id", "twin_id", "n_twins", "n_pos", "verdict").collect()) == [
        (1, 1, 2, 0, "kept"), (2, 1, 2, 0, "repeat"), (3, 3, 2, 1, "contradiction"), (4, 3, 2, 1, "contradiction"),
        (5, 5, 3, 3, "kept"), (6, 6, 1, 1, "kept"), (8, 5, 3, 3, "repeat"), (9, 5, 3, 3, "repeat")]
    again = judge_twins(judged.filter("verdict = 'kept'").select(rows.columns), ["a", "b"])
    assert again.filter("verdict != 'kept'").count() == 0


def brute_force_selection(rows: pd.DataFrame, features: list[str]) -> list[tuple]:
    chosen, steps = [], []
    while len(chosen) < len(features):
        options = []
        for i, feature in enumerate(features):
            if feature in chosen:
                continue
            tn = fp = fn = tp = 0
            for system, own in rows.groupby("system_id"):
                others = rows[rows["system_id"] != system]
                guess, actual = naive_bayes(others, own, [*chosen, feature]), own["label"].to_numpy() == 1
                tn, fp = tn + int((~actual & ~guess).sum()), fp + int((~actual & guess).sum())
                fn, tp = fn + int((actual & ~guess).sum()), tp + int((actual & guess).sum())
            options.append((2 * tp / max(2 * tp + fp + fn, 1), -i, feature, tn, fp, fn, tp))
        f1, _, feature, *counts = max(options)
        chosen.append(feature)
        steps.append((len(chosen), feature, *counts, f1))
    return steps


def test_forward_selection_equals_models_fitted_for_every_set(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(rng.normal(size=(300, 4)) * [1, 40, 1, 1e3], columns=["a", "b", "c", "d"])
    rows["system_id"] = np.arange(300) % 3
    rows["label"] = (rows["c"] + rows["b"] / 60 + rng.normal(size=300) > 0.7).astype(int)
    rows.loc[rng.random(300) < 0.1, "c"] = np.nan
    rows.loc[rows["system_id"] != 0, "d"] = 5.0  # constant for the model that judges system 0
    cells = rows.astype(object).where(rows.notna(), None).values.tolist()
    table = spark.createDataFrame(cells, "a double, b double, c double, d double, system_id long, label int")
    got = forward_selection(table, ["a", "b", "c", "d"]).collect()
    assert [tuple(r)[:-1] for r in got] == brute_force_selection(rows, ["a", "b", "c", "d"])
    best = [r.step for r in got if r.is_best]
    assert best == [min(r.step for r in got if r.f1 == max(s.f1 for s in got))]


def test_forward_selection_of_one_system_finds_nothing_to_judge(spark):
    table = spark.createDataFrame([(1.0, 1, 0), (2.0, 1, 1)], "a double, system_id long, label int")
    assert [tuple(r) for r in forward_selection(table, ["a"]).collect()] == [(1, "a", 0, 0, 0, 0, 0.0, True)]


@pytest.mark.parametrize("a, b", [(0, 0), (1, 0), (3, 4), (0, 60), (900, 1000), (5000, 5400), (7, 7)])
def test_uneven_splits_of_coin_tosses(a, b):
    n, k = a + b, min(a, b)
    exact = min(1, 2 * Fraction(sum(math.comb(n, i) for i in range(k + 1)), 2 ** n))
    assert fair_split_p(a, b) == fair_split_p(b, a) == pytest.approx(float(exact), rel=1e-9)
