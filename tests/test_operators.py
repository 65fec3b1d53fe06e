"""Operators on small hand-built tables with known answers, nulls, ties and constants."""

import bisect
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.functions.stats import t_test_p
from tabclass.operators import metrics as M
from tabclass.operators import profile as P
from tabclass.operators.models import fit_gaussian_nb, fit_logistic_regression, logistic_coefficients
from tabclass.operators.preprocess import fit_standardizer
from tabclass.operators.sampling import split_quotas, stratified_folds, stratified_split

EDGE_FEATURES = ["loc", "vg", "sparse", "const"]


@pytest.fixture(scope="module")
def edge(spark):
    nan = float("nan")
    rows = [(1, 1.0, 1.0, 2.0, 5.0, "a", 0), (2, 2.0, 1.0, None, 5.0, "b", 0),
            (3, 3.0, 2.0, 4.0, 5.0, "c", 0), (4, 4.0, 2.0, 6.0, 5.0, "d", 0),
            (5, 7.0, 3.0, nan, 5.0, "e", 1), (6, 100.0, 9.0, 12.0, 5.0, "f", 1)]
    df = spark.createDataFrame(rows, "module_id long, loc double, vg double, sparse double, "
                                     "const double, note string, label int")
    return df.withColumn("sparse", F.when(~F.isnan("sparse"), F.col("sparse")))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_describe_interpolates_and_skips_missing(edge):
    d = by(P.describe(edge, EDGE_FEATURES), "feature")
    assert d["loc"]["mean"] == pytest.approx(19.5)
    assert d["loc"]["std"] == pytest.approx(39.490505, abs=1e-6)
    assert (d["loc"]["q1"], d["loc"]["median"], d["loc"]["q3"]) == pytest.approx((2.25, 3.5, 6.25))
    assert d["sparse"]["n"] == 4
    assert (d["sparse"]["q1"], d["sparse"]["median"], d["sparse"]["q3"]) == pytest.approx((3.5, 5, 7.5))
    assert d["const"]["std"] == 0


def test_bucketed_quantiles_equal_in_memory_path(edge, spark):
    long = P.melt(edge, EDGE_FEATURES, ["module_id"])
    a = by(P.exact_quantiles(long, ["feature"]), "feature")
    b = by(P.exact_quantiles(long, ["feature"], max_distinct=0), "feature")
    for f in EDGE_FEATURES:
        for q in ("q0", "q1", "q2"):
            assert a[f][q] == pytest.approx(b[f][q])
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(2, 2, 3000), 2)
    big = spark.createDataFrame([("x", float(v)) for v in vals], "feature string, value double")
    got = P.bucketed_quantiles(big, ["feature"], buckets=16).first()
    assert [got["q0"], got["q1"], got["q2"]] == pytest.approx(
        list(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_iqr_fences_and_outliers(edge):
    d = by(P.iqr_outliers(edge, EDGE_FEATURES), "feature")
    assert (d["loc"]["lo_fence"], d["loc"]["hi_fence"]) == pytest.approx((-3.75, 12.25))
    assert d["loc"]["n_outliers"] == 1 and d["vg"]["n_outliers"] == 1
    assert d["sparse"]["n_outliers"] == 0 and d["const"]["n_outliers"] == 0
    assert d["loc"]["pct"] == pytest.approx(100 / 6)


def test_label_correlation_fills_with_mean(edge):
    d = by(P.label_correlation(edge, EDGE_FEATURES), "feature")
    assert d["loc"]["r"] == pytest.approx(0.666902, abs=1e-6)
    assert d["vg"]["r"] == pytest.approx(0.766131, abs=1e-6)
    assert d["sparse"]["r"] == pytest.approx(0.694365, abs=1e-6)
    assert d["const"]["r"] is None and d["const"]["significance"] == "ns"
    assert d["loc"]["p_value"] == pytest.approx(0.147952, abs=1e-6)
    assert d["vg"]["p_value"] == pytest.approx(0.075646, abs=1e-6)
    assert d["sparse"]["p_value"] == pytest.approx(0.125844, abs=1e-6)
    assert d["vg"]["rank"] == 1


def test_pairwise_correlation(edge):
    d = {(r["feature_a"], r["feature_b"]): r for r in P.correlation_matrix(edge, EDGE_FEATURES).collect()}
    assert len(d) == 6
    assert d[("loc", "vg")]["r"] == pytest.approx(0.980125, abs=1e-6)
    assert d[("loc", "sparse")]["r"] == pytest.approx(0.935025, abs=1e-6)
    assert d[("vg", "sparse")]["r"] == pytest.approx(0.960001, abs=1e-6)
    assert d[("loc", "const")]["r"] is None and d[("loc", "sparse")]["n_pairs"] == 4


def test_class_distribution_ratio(edge):
    d = by(P.class_distribution(edge), "label")
    assert d[0]["n"] == 4 and d[1]["n"] == 2 and d[0]["imbalance_ratio"] == 2


def test_histogram_densities_integrate_to_one(edge):
    h = P.class_histograms(edge, EDGE_FEATURES).toPandas()
    assert len(h) == 30 * 8  # every (feature, class) pair has values, so all 30 bins each
    area = (h["density"] * (h["hi"] - h["lo"])).groupby([h["feature"], h["label"]]).sum()
    assert np.allclose(area.values, 1.0)
    const = h[(h.feature == "const") & (h.label == 0)]
    assert const["lo"].min() == pytest.approx(4.5) and const["hi"].max() == pytest.approx(5.5)


def test_standardizer_divisor_after_imputing(edge):
    std = fit_standardizer(edge, EDGE_FEATURES)
    assert std.scale["loc"] == pytest.approx(36.049734, abs=1e-6)
    assert std.scale["vg"] == pytest.approx(2.768875, abs=1e-6)
    assert std.scale["sparse"] == pytest.approx(3.055050, abs=1e-6)
    assert std.scale["const"] == 1.0


# ---------------------------------------------------------------- metrics with ties

@pytest.fixture(scope="module")
def tied(spark):
    pairs = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.4), (0, 0.4), (1, 0.2), (0, 0.1)]
    rows = [(i, "m", y, s, int(s > 0.5)) for i, (y, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "row_id long, model string, label int, score double, prediction int")


def test_metrics_with_ties(tied):
    r = M.evaluate(tied, ["model"]).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (3, 1, 1, 3)
    assert r["accuracy"] == r["precision"] == r["recall"] == r["f1"] == 0.75
    assert r["rmse"] == pytest.approx(0.5) and r["auc"] == pytest.approx(0.71875)


def test_roc_curve_points(tied):
    pts = M.roc_curve(tied, ["model"]).orderBy("seq").collect()
    assert [(p["fpr"], p["tpr"]) for p in pts] == [
        (0, 0), (0, 0.25), (0.25, 0.5), (0.25, 0.75), (0.75, 0.75), (0.75, 1), (1, 1)]
    assert pts[0]["threshold"] is None


def test_auc_laws(tied):
    const = tied.withColumn("score", F.lit(0.3))
    assert M.roc_auc(const, ["model"]).first()["auc"] == pytest.approx(0.5)
    flipped = tied.withColumn("score", 1 - F.col("score"))
    assert M.roc_auc(flipped, ["model"]).first()["auc"] == pytest.approx(1 - 0.71875)
    one = tied.filter("label = 1")
    assert M.roc_auc(one, ["model"]).first()["auc"] is None


def test_no_positive_predictions_gives_zero_precision(tied):
    r = M.binary_metrics(tied.withColumn("prediction", F.lit(0)), ["model"]).first()
    assert r["precision"] == 0 and r["f1"] == 0


def test_approx_auc_within_bound(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 5000)
    s = np.clip(rng.normal(0.4 + 0.2 * y, 0.2), 0, 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    df = df.withColumn("g", F.lit(1))
    exact = M.roc_auc(df, ["g"]).first()["auc"]
    approx = M.approx_roc_auc(df, ["g"], bins=50).first()["auc"]
    assert abs(exact - approx) <= 0.01
    packed = df.withColumn("score", 0.5 + F.col("score") * 1e-6)
    assert M.approx_roc_auc(packed, ["g"], bins=50).first()["auc"] == pytest.approx(
        M.roc_auc(packed, ["g"]).first()["auc"])


def test_classification_report_rows(tied):
    counts = M.confusion_counts(tied, ["model"])
    rows = by(M.classification_report(counts, ["model"]), "row_name")
    assert rows["accuracy"]["f1"] == 0.75 and rows["accuracy"]["precision"] is None
    assert rows["0"]["support"] == 4 and rows["weighted avg"]["support"] == 8


def test_published_confusion_matrices_reproduce_metrics(spark):
    # Ten hold-out confusion matrices (2,177 test rows each) with their F1 rounded to 4 places.
    cm = [("baseline", "Decision Tree", 1470, 286, 274, 147, 0.3443),
          ("baseline", "K-Nearest Neighbors", 1606, 150, 307, 114, 0.3328),
          ("baseline", "Random Forest", 1660, 96, 323, 98, 0.3187),
          ("baseline", "Gaussian Naive Bayes", 1647, 109, 322, 99, 0.3148),
          ("baseline", "Logistic Regression", 1710, 46, 368, 53, 0.2038),
          ("smote", "Logistic Regression", 1274, 482, 183, 238, 0.4172),
          ("smote", "Random Forest", 1519, 237, 257, 164, 0.3990),
          ("smote", "K-Nearest Neighbors", 1201, 555, 182, 239, 0.3934),
          ("smote", "Decision Tree", 1449, 307, 247, 174, 0.3858),
          ("smote", "Gaussian Naive Bayes", 1634, 122, 319, 102, 0.3163)]
    df = spark.createDataFrame([r[:6] for r in cm], "stage string, model string, tn long, fp long, fn long, tp long")
    ev = M.with_binary_metrics(df)
    ranked = M.rank_models(ev, ["stage"]).collect()
    for r in ranked:
        want = [c for c in cm if c[0] == r["stage"] and c[1] == r["model"]][0]
        assert round(r["f1"], 4) == want[6]
    order = [r["model"] for r in sorted(ranked, key=lambda r: (r["stage"], r["rank"]))]
    assert order == [c[1] for c in cm]
    f1 = {(r["stage"], r["model"]): r for r in ranked}
    lr = f1[("smote", "Logistic Regression")]["f1"] - f1[("baseline", "Logistic Regression")]["f1"]
    assert round(lr, 4) == 0.2133


# ---------------------------------------------------------------- points on a line

@pytest.fixture(scope="module")
def line(spark):
    rows = [(i, float(i) if i < 6 else 100.0 + i, 0.0, 1 if i < 6 else 0) for i in range(20)]
    df = spark.createDataFrame(rows, "module_id long, x double, y double, label int")
    return df.withColumn("y", 2 * F.col("x"))


def test_split_quotas_and_determinism(line):
    assert split_quotas({1: 6, 0: 14}, 0.2) == {1: 1, 0: 3}
    a = stratified_split(line).filter("split = 'test'")
    assert a.count() == 4 and a.filter("label = 1").count() == 1
    b = stratified_split(line.repartition(7).orderBy(F.rand(1))).filter("split = 'test'")
    assert sorted(r.module_id for r in a.collect()) == sorted(r.module_id for r in b.collect())


def test_folds_are_stratified(line):
    f = stratified_folds(line, k=5).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()
    assert sorted(r.n for r in f) == [4] * 5 and {r.pos for r in f} <= {1, 2}
    with pytest.raises(ValueError):
        stratified_folds(line, k=10)


def brute_knn(q, c, k, exclude_self=False):
    out = {}
    for qi, qx in q:
        # Distances equal to 9 significant digits tie and go to the smaller id.
        d = sorted((float(f"{math.dist(qx, cx):.9g}"), ci) for ci, cx in c
                   if not (exclude_self and ci == qi))
        out[qi] = [ci for _, ci in d[:k]]
    return out


def test_logistic_regression_matches_newton(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + 0.3 + rng.normal(size=300) > 0).astype(int)
    rows = [(i, *map(float, xi), int(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "module_id long, a double, b double, c double, label int")
    coef = by(logistic_coefficients(fit_logistic_regression(df, ["a", "b", "c"]), spark), "term")
    # Newton's method on 0.5|w|^2 + sum log(1 + exp(-s(w.x + b))), intercept unpenalised.
    xa = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + np.r_[w[:3], 0]
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag([1, 1, 1, 0])
        w -= np.linalg.solve(h, g)
    got = [coef["a"]["coefficient"], coef["b"]["coefficient"], coef["c"]["coefficient"],
           coef["(intercept)"]["coefficient"]]
    assert got == pytest.approx(list(w), abs=1e-4)


def test_logistic_regression_takes_few_passes_for_metrics_that_almost_agree(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=400)
    x = np.column_stack([a, a + 0.01 * rng.normal(size=400), 50 * rng.normal(size=400)])
    y = (a + rng.normal(size=400) > 0.5).astype(int)
    df = spark.createDataFrame([(*map(float, xi), int(yi)) for xi, yi in zip(x, y)], "a double, b double, c double, label int")
    spark.sparkContext.setJobGroup("logistic", "passes of the fit")
    try:
        model = fit_logistic_regression(df, ["a", "b", "c"])
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs <= 20
    w = np.array([r["coefficient"] for r in logistic_coefficients(model, spark).collect()])
    p = 1 / (1 + np.exp(-(x @ w[:3] + w[3])))
    assert np.abs(np.append(x.T @ (p - y) + w[:3], (p - y).sum())).max() < 1e-6


def test_logistic_regression_of_one_class_is_certain(spark):
    df = spark.createDataFrame([(1, 0.5, 0), (2, -1.5, 0)], "module_id long, a double, label int")
    assert [(r.score, r.prediction) for r in fit_logistic_regression(df, ["a"]).transform(df).collect()] == [(0.0, 0)] * 2


def test_t_test_p_edges():
    assert t_test_p(1.0, 10) == 0.0 and t_test_p(None, 10) is None and t_test_p(0.5, 2) is None
    assert t_test_p(0.0, 10) == pytest.approx(1.0)


def test_standardizer_as_pipeline_stage(edge):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from tabclass.operators.preprocess import MeanStandardizer

    feats = ["loc", "vg", "sparse"]
    pipe = Pipeline(stages=[MeanStandardizer(inputCols=feats),
                            VectorAssembler(inputCols=feats, outputCol="features")])
    out = pipe.fit(edge).transform(edge)
    direct = fit_standardizer(edge, feats).transform(edge, keep=["module_id"])
    got = {r.module_id: list(r.features) for r in out.collect()}
    want = {r.module_id: [r.loc, r.vg, r.sparse] for r in direct.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_scores_in_a_narrow_range_spread_over_many_buckets(spark):
    # One run has all its scores below 0.001; the other lacks scores or has a single one.
    rows = [(1, i % 2, i * 1e-7 + (i % 2) * 1e-5) for i in range(5000)] + [(2, 1, None), (2, 0, 0.9)]
    df = spark.createDataFrame(rows, "run int, label int, score double")
    counts = df.groupBy("run", F.col("score").alias("_s")).count()
    sizes = [r["count"] for r in M.with_score_buckets(counts).groupBy("_b").count().collect()]
    assert len(sizes) > M.SCORE_BUCKETS / 2 and max(sizes) < 25
    got = {r.run: r.auc for r in M.roc_auc(df, ["run"]).collect()}
    pos, neg = ([s for r, y, s in rows if r == 1 and y == k] for k in (1, 0))
    neg.sort()
    wins = sum((bisect.bisect_left(neg, s) + bisect.bisect_right(neg, s)) / 2 for s in pos)
    assert got[1] == pytest.approx(wins / len(pos) / len(neg), abs=1e-12) and got[2] is None
