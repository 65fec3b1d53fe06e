"""The summary of all features from a few scans, against the operators that treat one statistic each."""

import numpy as np
import pytest

from tabclass.operators import profile
from tabclass.operators.wide_profile import feature_summary, values_at


@pytest.fixture(scope="module")
def table(spark):
    # Numbers made up for the test: heavy tails, ties, both zeros, a constant, missing values only.
    rng = np.random.default_rng(7)
    rows = [(i, float(rng.standard_cauchy() * 1e6), float(rng.integers(-2, 3)), [0.0, -0.0, 1e-9, -1e9][i % 4], 5.0, None,
             None if i % 7 == 0 else float(rng.normal()) + i % 2, i % 2) for i in range(1001)]
    return spark.createDataFrame(rows, "module_id long, tails double, ties double, zeros double, same double, none double, "
                                       "gaps double, label int").repartition(5).checkpoint()


def near(value, want):
    return value is want if want is None else value == pytest.approx(want, rel=1e-6, abs=1e-9)


FEATURES = ["tails", "ties", "zeros", "same", "none", "gaps"]


def test_values_at_places(table):
    places = {"tails": [0, 1, 500, 1000], "zeros": [0, 251, 600, 1000], "gaps": [0, 400, 857]}
    want = {c: np.sort(table.select(c).toPandas()[c].dropna()) for c in places}
    assert values_at(table, places) == {(c, p): want[c][p] for c, all_places in places.items() for p in all_places}


def test_summary_equals_single_statistics(table):
    got = {r.feature: r for r in feature_summary(table, FEATURES).collect()}
    described = {r.feature: r for r in profile.describe(table, FEATURES).collect()}
    outliers = {r.feature: r for r in profile.iqr_outliers(table, FEATURES).collect()}
    related = {r.feature: r for r in profile.label_correlation(table, FEATURES).collect()}
    assert list(got) == FEATURES
    for name, r in got.items():
        for c in ("n", "mean", "std", "min", "q1", "median", "q3", "max"):
            assert near(r[c], described[name][c]), (name, c)
        assert r.n_missing == table.count() - r.n
        assert r.n_outliers == outliers[name].n_outliers and near(r.pct_outliers, outliers[name].pct)
        assert near(r.r, related[name].r) and near(r.p_value, related[name].p_value)
        assert r.significance == related[name].significance


def test_summary_of_an_empty_table(table):
    assert feature_summary(table.limit(0), FEATURES).count() == 0
