"""Binary classifiers over standardised feature columns.

Gaussian naive Bayes is fitted with one aggregation and scores with literal column
expressions.  Logistic regression is fitted by Newton's method, the top of the decision tree is an MLlib
estimator, and the forest is grown in Spark tasks.  Every model scores to
``(key, label, score, prediction)`` with ``score`` the probability of class 1 and
``prediction = score > 0.5``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.exact_tree import ExactTree
from tabclass.operators.forest import Trees, grow_forest
from tabclass.operators.grown_forest import candidate_scores
from tabclass.operators.logistic import Logistic, fit_logistic

MODEL_NAMES = {
    "rf": "Random Forest", "gnb": "Gaussian Naive Bayes", "lr": "Logistic Regression",
    "dt": "Decision Tree", "knn": "K-Nearest Neighbors",
}

# Deepest tree that is grown; "no depth limit" maps to it.
MAX_TREE_DEPTH = 30

# Tree fits merge one set of node statistics per partition, so a partition should have many rows.
TREE_PARTITION_ROWS, MOST_TREE_PARTITIONS = 20_000, 1000


def scored(df: DataFrame, score: Column, key: str, label: str) -> DataFrame:
    return (df.select(F.col(key), F.col(label).cast("int").alias("label"), score.alias("score"))
            .withColumn("prediction", (F.col("score") > 0.5).cast("int")))


# ---------------------------------------------------------------- Gaussian naive Bayes

@dataclass(frozen=True)
class GaussianNB:
    features: list[str]
    prior: dict[int, float]
    mean: dict[tuple[int, str], float]
    var: dict[tuple[int, str], float]

    def params_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, f, self.prior[c], self.mean[(c, f)], self.var[(c, f)])
                for c in sorted(self.prior) for f in self.features]
        return spark.createDataFrame(
            rows, "label int, feature string, prior double, mean double, var double")

    def log_joint(self, c: int) -> Column:
        total = F.lit(math.log(self.prior[c]))
        for f in self.features:
            m, v = self.mean[(c, f)], self.var[(c, f)]
            total = total + F.lit(-0.5 * math.log(2.0 * math.pi * v)) - (
                (F.col(f) - F.lit(m)) * (F.col(f) - F.lit(m)) / F.lit(2.0 * v))
        return total

    def score_column(self) -> Column:
        """P(class 1 | x), normalised over both classes."""
        return 1.0 / (1.0 + F.exp(self.log_joint(0) - self.log_joint(1)))

    def transform(self, df: DataFrame, key: str = "module_id", label: str = "label") -> DataFrame:
        return scored(df, self.score_column(), key, label)


def fit_gaussian_nb(train: DataFrame, features: list[str], label: str = "label",
                    var_smoothing: float = 1e-9) -> GaussianNB:
    """Priors, class means and population variances plus ``var_smoothing`` times the
    largest population variance of any feature over all training rows."""
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.var_pop(f).alias(f"v_{i}") for i, f in enumerate(features)]).collect()
    overall = train.agg(*[F.var_pop(f).alias(f"v_{i}") for i, f in enumerate(features)]).first()
    classes = {r[label]: r for r in per_class}
    if set(classes) != {0, 1}:
        raise ValueError(f"naive Bayes needs rows of both classes; got {sorted(classes)}")
    eps = var_smoothing * max([overall[f"v_{i}"] or 0.0 for i in range(len(features))] + [0.0])
    total = sum(r["_n"] for r in per_class)
    prior = {c: r["_n"] / total for c, r in classes.items()}
    mean = {(c, f): float(r[f"m_{i}"]) for c, r in classes.items() for i, f in enumerate(features)}
    var = {(c, f): float(r[f"v_{i}"]) + eps for c, r in classes.items()
           for i, f in enumerate(features)}
    return GaussianNB(list(features), prior, mean, var)


# ---------------------------------------------------------------- fitted in several passes

def _vectors(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features",
                           handleInvalid="error").transform(df)


def _stable(train: DataFrame, key: str) -> DataFrame:
    """Partitioning and order set by the rows alone, so seeded tree sampling repeats in any session."""
    n = min(train.count() // TREE_PARTITION_ROWS + 1, MOST_TREE_PARTITIONS)
    return train.repartition(n, key).sortWithinPartitions(key)


@dataclass(frozen=True)
class LogisticRegression:
    model: Logistic

    def transform(self, df: DataFrame, key: str = "module_id", label: str = "label") -> DataFrame:
        return scored(df, self.model.score_column(), key, label)


def fit_logistic_regression(train: DataFrame, features: list[str], label: str = "label",
                            c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """Minimise 0.5*|w|^2 + C * sum of log-losses, intercept unpenalised."""
    return LogisticRegression(fit_logistic(train, features, label, c, max_iter))


def logistic_coefficients(model: LogisticRegression, spark: SparkSession) -> DataFrame:
    m = model.model
    rows = [*zip(m.features, m.coefficients), ("(intercept)", m.intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_decision_tree(train: DataFrame, features: list[str], label: str = "label",
                      key: str = "module_id", max_depth: int | None = None,
                      max_bins: int = 1024, seed: int = 42) -> ExactTree:
    """Gini tree grown until its leaves are pure or hold equal rows only.

    MLlib's work for a level grows with the number of its nodes, so by default it grows only the
    levels that bring leaves down to about ``TREE_PARTITION_ROWS``; single tasks finish these.
    """
    top_depth = max_depth or min(MAX_TREE_DEPTH, 3 + (train.count() // TREE_PARTITION_ROWS).bit_length())
    dt = DecisionTreeClassifier(featuresCol="_features", labelCol=label, impurity="gini",
                                maxDepth=top_depth, maxBins=max_bins, minInstancesPerNode=1,
                                minInfoGain=0.0, seed=seed, leafCol="_leaf")
    top = dt.fit(_vectors(_stable(train, key), features))
    return ExactTree(top, list(features), _vectors, scored).finish(
        train, label, lambda rows: fit_decision_tree(rows, features, label, key, max_depth, max_bins, seed))


@dataclass
class Forest:
    """A forest whose trees end at nodes with fewer than ``min_samples_split`` rows."""

    model: Trees
    features: list[str]
    min_samples_split: int = 2

    def transform(self, df: DataFrame, key: str = "module_id", label: str = "label") -> DataFrame:
        cut = {"n_estimators": self.model.n_trees, "max_depth": None, "min_samples_split": self.min_samples_split}
        return scored(candidate_scores(df, self.model.nodes, self.features, [cut], [key, label]), F.col("scores")[0], key, label)


def fit_random_forest(train: DataFrame, features: list[str], label: str = "label",
                      key: str = "module_id", n_trees: int = 100,
                      max_depth: int | None = None, min_samples_split: int = 2,
                      max_bins: int = 64, seed: int = 42) -> Forest:
    """Bootstrapped Gini trees, floor(sqrt(d)) candidate features per split, probability =
    mean over trees of the leaf's class share.  Trees are cut at ``min_samples_split`` when they score."""
    depth = MAX_TREE_DEPTH if max_depth is None else min(max_depth, MAX_TREE_DEPTH)
    tried = max(1, math.floor(math.sqrt(len(features))))
    trees = grow_forest(train, features, label, key, n_trees, tried, depth, max_bins, seed)
    return Forest(trees, list(features), min_samples_split)


def feature_importance(model: Forest, spark: SparkSession, top: int = 15) -> DataFrame:
    """Mean decrease in Gini impurity per feature, normalised to sum 1; the top ones."""
    imp = model.model.importance()
    rows = sorted(((float(imp.get(i, 0.0)), f) for i, f in enumerate(model.features)), key=lambda t: (-t[0], t[1]))
    out = [(i + 1, f, v) for i, (v, f) in enumerate(rows[:top])]
    return spark.createDataFrame(out, "rank int, feature string, importance double")
