"""The modelling job: split, preprocess, fit five classifiers, oversample, compare.

Every job starts from the checkpointed modelling table, splits it with the seeded
stratified split, learns imputation and scaling on the training rows only and scores the
untouched test rows.  Cross-validation refits the preprocessing inside every fold, so no
fold's validation rows reach its own fit.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import metrics as M
from tabclass.operators import models as ML
from tabclass.operators.backtest import backtest
from tabclass.operators.drift import drift
from tabclass.operators.group_bayes import class_moments, fit_merged, judge_own_models
from tabclass.operators.grown_forest import candidate_scores, forest_nodes
from tabclass.operators.neighbors import knn_join as exact_knn
from tabclass.operators.preprocess import Standardizer, fit_standardizer
from tabclass.operators.ranking import running_totals
from tabclass.operators.sampling import split_summary as summarise_split
from tabclass.operators.sampling import stratified_folds as fold_rows
from tabclass.operators.sampling import stratified_split as split_rows
from tabclass.operators.selection import forward_selection, judge_twins
from tabclass.operators.smote import expected_summary
from tabclass.operators.smote import smote as oversample
from tabclass.operators.transfer import transfer
from tabclass.plans.feed import labelled_table
from tabclass.plans.steps import Steps, steps_for
from tabclass.session import scratch_path
from tabclass.sources.arff import convert
from tabclass.sources.modules import FEATURES, typed_measurements
from tabclass.sources.tables import read_table

SEED = 42
TEST_FRACTION = 0.2
CV_FOLDS = 10
TUNING_FOLDS = 5
NEIGHBOURS = 5
MODEL_KEYS = ["rf", "gnb", "lr", "dt", "knn"]

# Forest grid searched by tuning: tree counts x depth limits (None = no limit) x the
# smallest node that may still be split.
FOREST_GRID = {"n_estimators": [100, 200, 300], "max_depth": [None, 10, 20, 30],
               "min_samples_split": [2, 5, 10]}


@dataclass
class Prepared:
    """The split modelling table and its train-only preprocessing."""

    table: DataFrame          # labelled modules with a ``split`` column
    standardizer: Standardizer
    scaled: DataFrame         # module_id, split, label and the scaled features

    @property
    def features(self) -> list[str]:
        return self.standardizer.kept

    @property
    def train(self) -> DataFrame:
        return self.scaled.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.scaled.filter(F.col("split") == "test")


def prepare(table: DataFrame, seed: int = SEED) -> Prepared:
    split = split_rows(table, test_fraction=TEST_FRACTION, seed=seed).checkpoint(eager=True)
    std = fit_standardizer(split.filter(F.col("split") == "train"), FEATURES)
    # Scaling is a projection with literal parameters over the checkpointed split, so it
    # is cheap to recompute in each branch and is not materialised.
    scaled = std.transform(split, keep=["module_id", "split", "label"])
    return Prepared(split, std, scaled)


def _prepared(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(labelled_table(spark, data_dir))


# ---------------------------------------------------------------- split and preprocessing

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(labelled_table(spark, data_dir), test_fraction=TEST_FRACTION,
                      seed=SEED).select("module_id", "label", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_split(stratified_split(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_rows(labelled_table(spark, data_dir), k=CV_FOLDS, seed=SEED).select(
        "module_id", "label", "fold")


def tuning_fold_rows(prep: Prepared) -> DataFrame:
    return fold_rows(prep.train, k=TUNING_FOLDS, seed=SEED, purpose="tuning-fold")


def tuning_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning_fold_rows(_prepared(spark, data_dir)).select("module_id", "label", "fold")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).standardizer.imputer_table(spark)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).standardizer.scaler_table(spark)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).scaled


# ---------------------------------------------------------------- models

def fit_model(name: str, train: DataFrame, features: list[str], **forest):
    """Fit one of the five models on scaled training rows; returns an object with
    ``transform(df) -> (module_id, label, score, prediction)``."""
    if name == "gnb":
        return ML.fit_gaussian_nb(train, features)
    if name == "lr":
        return ML.fit_logistic_regression(train, features)
    if name == "dt":
        return ML.fit_decision_tree(train, features)
    if name == "rf":
        return ML.fit_random_forest(train, features, **forest)
    if name == "knn":
        return NearestNeighbours(train, features)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class NearestNeighbours:
    """Majority vote of the k nearest training rows (uniform weights)."""

    train: DataFrame
    features: list[str]
    k: int = NEIGHBOURS

    def neighbours(self, df: DataFrame) -> DataFrame:
        return exact_knn(df, self.train, self.features, k=self.k)

    def transform(self, df: DataFrame, key: str = "module_id", label: str = "label") -> DataFrame:
        votes = (self.neighbours(df)
                 .join(self.train.select(F.col(key).alias("neighbour_id"),
                                         F.col(label).alias("_nl")), "neighbour_id")
                 .groupBy("module_id").agg(F.avg(F.col("_nl").cast("double")).alias("score")))
        return ML.scored(df.select(key, label).join(votes, key, "left"), F.col("score"), key, label)


def _scores(spark, data_dir, name):
    prep = _prepared(spark, data_dir)
    return fit_model(name, prep.train, prep.features).transform(prep.test)


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return ML.fit_gaussian_nb(prep.train, prep.features).params_table(spark)


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "gnb")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return ML.logistic_coefficients(ML.fit_logistic_regression(prep.train, prep.features), spark)


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "lr")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "dt")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "rf")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return ML.feature_importance(ML.fit_random_forest(prep.train, prep.features), spark)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return exact_knn(prep.test, prep.train, prep.features, k=NEIGHBOURS)


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "knn")


# ---------------------------------------------------------------- new modules and systems

def score_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """Defect scores of converted export records by a forest fitted on the whole modelling table.

    Filling and scaling are learned from the table too; a record's own label is reported
    and never used.  ``rank`` orders each file, riskiest first.
    """
    std = fit_standardizer(table, FEATURES)
    forest = ML.fit_random_forest(std.transform(table, keep=["module_id", "label"]), std.kept)
    known = records.withColumns({"record": F.struct("file_name", "line_no", "module_name"),
                                 "label": F.col("defects").cast("int")})
    scores = forest.transform(std.transform(known, keep=["record", "label"]), key="record").select(
        "record.*", "label", "score", "prediction")
    ranked = running_totals(scores, ["file_name"], [F.desc("score"), F.asc("line_no")], {"rank": F.lit(1)})
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def score_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_records(labelled_table(spark, data_dir), convert(read_table(spark, data_dir, "arff_lines")))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each delivered export whose values no longer look like the modelling table's."""
    exports = convert(read_table(spark, data_dir, "arff_lines")).checkpoint(eager=True)
    return drift(exports, labelled_table(spark, data_dir), FEATURES)


def cross_system_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which systems' histories predict the defects of a system that has no labels yet."""
    return transfer(labelled_table(spark, data_dir), FEATURES)


def clean_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on modules with identical metrics; those that are kept are written as a table of their own."""
    judged = judge_twins(labelled_table(spark, data_dir), FEATURES).checkpoint(eager=True)
    kept = judged.filter("verdict = 'kept'").select("module_id", "system_id", *FEATURES, "label")
    kept.write.parquet(scratch_path(spark, "clean-modules"))
    return judged.select("module_id", "label", "twin_id", "n_twins", "n_pos", "verdict")


def metric_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which few metrics predict the defects of an unseen system as well as all of them."""
    return forward_selection(labelled_table(spark, data_dir), FEATURES)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's measurements were predictable from what was known before it."""
    measured = typed_measurements(read_table(spark, data_dir, "modules"))
    return backtest(measured, FEATURES, scratch_path(spark, "monthly-models"))


# ---------------------------------------------------------------- oversampling

def smote_rows(prep: Prepared) -> DataFrame:
    return oversample(prep.train, prep.features, k=NEIGHBOURS, seed=SEED)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    rows = smote_rows(prep)
    dropped = [f for f in FEATURES if f not in prep.features]
    return rows.select("module_id", "is_synthetic", "label",
                       *[F.col(f) if f in prep.features else F.lit(None).cast("double").alias(f)
                         for f in FEATURES]) if dropped else rows


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_summary(_prepared(spark, data_dir).train, k=NEIGHBOURS)


def predictions(prep: Prepared, models: list[str] = MODEL_KEYS,
                forest: dict | None = None, steps: Steps | None = None) -> DataFrame:
    """Test-row scores of every model, fitted on the training rows ('baseline') and on
    the oversampled training rows ('smote'); the test rows are never oversampled.
    ``forest`` (n_trees, max_depth, min_samples_split) sets the forest in both stages.
    Models whose scores are among the finished ``steps`` are not fitted again."""
    steps = steps or new_steps(prep.scaled)
    trains = {"baseline": prep.train, "smote": steps.keep("oversampled", lambda: smote_rows(prep))}

    def score(stage: str, name: str) -> DataFrame:
        extra = (forest or {}) if name == "rf" else {}
        scored = fit_model(name, trains[stage], prep.features, **extra).transform(prep.test)
        return scored.select(F.lit(stage).alias("stage"), F.lit(ML.MODEL_NAMES[name]).alias("model"),
                             "module_id", "label", "score", "prediction")

    tasks = [(stage, name) for stage in trains for name in models]
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = pool.map(lambda task: steps.keep("-".join(task), partial(score, *task)), tasks)
        return reduce(DataFrame.unionByName, parts)


def new_steps(table: DataFrame) -> Steps:
    """Steps of a job that starts afresh."""
    return Steps(table.sparkSession, scratch_path(table.sparkSession, "steps"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(_prepared(spark, data_dir))


def write_predictions(preds: DataFrame, path: str) -> None:
    """Write the predictions table partitioned by stage and model."""
    preds.write.mode("overwrite").partitionBy("stage", "model").parquet(path)


def published_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions table by stage and model, and return it as written."""
    preds, path = predict(spark, data_dir), scratch_path(spark, "predictions")
    write_predictions(preds, path)
    return spark.read.schema(preds.schema).parquet(path).select(preds.columns)


def leaderboard_from(preds: DataFrame) -> DataFrame:
    ev = M.evaluate(preds, ["stage", "model"])
    return (M.rank_models(ev, ["stage"])
            .select("stage", "rank", "model", "tn", "fp", "fn", "tp", "accuracy", "precision",
                    "recall", "f1", "auc", "rmse"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_from(predict(spark, data_dir).checkpoint(eager=True))


def stage_comparison(board: DataFrame) -> DataFrame:
    before = board.filter(F.col("stage") == "baseline").select(
        "model", F.col("f1").alias("f1_before"), F.col("recall").alias("recall_before"))
    after = board.filter(F.col("stage") == "smote").select(
        "model", F.col("f1").alias("f1_after"), F.col("recall").alias("recall_after"))
    return (before.join(after, "model")
            .select("model", "f1_before", "f1_after",
                    (F.col("f1_after") - F.col("f1_before")).alias("f1_delta"),
                    "recall_before", "recall_after",
                    (F.col("recall_after") - F.col("recall_before")).alias("recall_delta")))


def smote_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_comparison(model_leaderboard(spark, data_dir))


# ---------------------------------------------------------------- cross-validation

def cross_validated_scores(table: DataFrame, models: list[str], k: int = CV_FOLDS,
                           seed: int = SEED, purpose: str = "fold",
                           parallelism: int = CV_FOLDS, steps: Steps | None = None) -> DataFrame:
    """Out-of-fold scores: for each fold, preprocessing and model are fitted on the other
    folds only, then the fold is scored.  Rows (model, fold, module_id, label, score,
    prediction).  Folds are fitted a few at a time; each is scored at once, so that no
    plan holds many models.  What is among the finished ``steps`` is not fitted again."""
    steps = steps or new_steps(table)
    folded = fold_rows(table, k=k, seed=seed, purpose=purpose).checkpoint(eager=True)

    def one_fold(fold: int) -> list[DataFrame]:
        @cache
        def scaled() -> tuple[DataFrame, DataFrame, list[str]]:
            train = folded.filter(F.col("fold") != fold)
            std = fit_standardizer(train, FEATURES)
            train, valid = (std.transform(rows, keep=["module_id", "label"])
                            for rows in (train, folded.filter(F.col("fold") == fold)))
            return train.checkpoint(eager=True), valid, std.kept

        def score(name: str) -> DataFrame:
            train, valid, features = scaled()
            return fit_model(name, train, features).transform(valid).select(
                F.lit(ML.MODEL_NAMES[name]).alias("model"), F.lit(fold).alias("fold"),
                "module_id", "label", "score", "prediction")

        return [steps.keep(f"{purpose}-{fold}-{name}", partial(score, name)) for name in models]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return reduce(DataFrame.unionByName, (part for parts in pool.map(one_fold, range(k)) for part in parts))


def fold_f1(scores: DataFrame) -> DataFrame:
    counts = M.with_binary_metrics(M.confusion_counts(scores, ["model", "fold"]))
    return counts.select("model", "fold", "tn", "fp", "fn", "tp", "f1")


def cv_report(scores: DataFrame) -> DataFrame:
    per_fold = fold_f1(scores)
    stats = (per_fold.groupBy("model")
             .agg(F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"),
                  F.min("f1").alias("min_f1"), F.max("f1").alias("max_f1")))
    return M.rank_models(stats, [], metric="mean_f1").select(
        "model", "mean_f1", "std_f1", "min_f1", "max_f1", "rank")


def gaussian_nb_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes of every fold from one aggregation: what the other folds' numbers merge to."""
    folded = fold_rows(labelled_table(spark, data_dir), k=CV_FOLDS, seed=SEED).checkpoint(eager=True)
    moments = class_moments(folded, ["fold"], FEATURES)
    models = [fit_merged(fold, moments[moments["fold"] != fold], len(FEATURES)) for fold in range(CV_FOLDS)]
    if None in models:
        raise ValueError("naive Bayes needs rows of both classes outside every fold")
    counts = judge_own_models(folded, FEATURES, "fold", models)
    return M.with_binary_metrics(counts).select(F.col("fold").cast("int"), "tn", "fp", "fn", "tp", "f1")


def knn_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = cross_validated_scores(labelled_table(spark, data_dir), ["knn"])
    return fold_f1(scores).select("fold", "tn", "fp", "fn", "tp", "f1")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = cross_validated_scores(labelled_table(spark, data_dir), MODEL_KEYS)
    return cv_report(scores.checkpoint(eager=True))


# ---------------------------------------------------------------- forest tuning

def forest_candidates(grid: dict = FOREST_GRID) -> list[dict]:
    """Grid candidates in grid order; depth limits at or above the engine's cap merge with
    'no limit'."""
    seen, out = set(), []
    for n in grid["n_estimators"]:
        for depth in grid["max_depth"]:
            for split in grid["min_samples_split"]:
                eff = None if depth is None or depth >= ML.MAX_TREE_DEPTH else depth
                if (n, eff, split) in seen:
                    continue
                seen.add((n, eff, split))
                out.append({"n_estimators": n, "max_depth": eff, "min_samples_split": split})
    return out


def grid_search_table(prep: Prepared, grid: dict = FOREST_GRID, k: int = TUNING_FOLDS,
                      parallelism: int = 5, steps: Steps | None = None) -> tuple[DataFrame, dict]:
    """Mean and population std of fold F1 per forest candidate on the tuning folds of the
    training rows; returns the ranked table (ties to the earlier candidate) and the best.

    Each fold fits one fully grown forest with the grid's largest tree count, and every
    candidate is scored as a part of it.  A few folds are fitted at once; those among the
    finished ``steps`` are not fitted again.
    """
    spark, steps = prep.scaled.sparkSession, steps or new_steps(prep.scaled)
    folded = tuning_fold_rows(prep).checkpoint(eager=True)
    cands = forest_candidates(grid)

    def fold_metrics(fold: int) -> DataFrame:
        grown = ML.fit_random_forest(folded.filter(F.col("fold") != fold), prep.features,
                                     n_trees=max(grid["n_estimators"]), seed=SEED)
        scores = candidate_scores(folded.filter(F.col("fold") == fold), forest_nodes(grown.model, spark),
                                  prep.features, cands, ["fold", "module_id", "label"])
        judged = (scores.select("fold", "label", F.posexplode("scores").alias("candidate", "score"))
                  .withColumn("prediction", (F.col("score") > 0.5).cast("int")))
        return M.binary_metrics(judged, ["candidate", "fold"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_fold = reduce(DataFrame.unionByName, pool.map(
            lambda fold: steps.keep(f"tuning-{fold}", partial(fold_metrics, fold)), range(k)))
    means = per_fold.groupBy("candidate").agg(
        F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1")).collect()
    order = sorted(means, key=lambda r: (-r["mean_f1"], r["candidate"]))
    ranked = [(*cands[r["candidate"]].values(), r["mean_f1"], r["std_f1"], i + 1) for i, r in enumerate(order)]
    table = spark.createDataFrame(ranked, "n_estimators int, max_depth int, "
                                          "min_samples_split int, mean_f1 double, std_f1 double, rank int")
    return table, cands[order[0]["candidate"]]


def tuned_forest(prep: Prepared, best: dict) -> ML.Forest:
    """The best candidate fitted on all training rows, and saved below the checkpoint folder."""
    tuned = ML.fit_random_forest(prep.train, prep.features, n_trees=best["n_estimators"],
                                 max_depth=best["max_depth"], min_samples_split=best["min_samples_split"])
    tuned.model.nodes.write.parquet(scratch_path(prep.scaled.sparkSession, "tuned-forest"))
    return tuned


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of the forest grid by its fold F1; the best one is refitted and saved."""
    prep = _prepared(spark, data_dir)
    table, best = grid_search_table(prep)
    tuned_forest(prep, best)
    return table


def tuned_forest_comparison(prep: Prepared, grid: dict = FOREST_GRID) -> DataFrame:
    _, best = grid_search_table(prep, grid)
    default = {"n_estimators": 100, "max_depth": None, "min_samples_split": 2}
    spark = prep.scaled.sparkSession
    models = {"default": ML.fit_random_forest(prep.train, prep.features), "tuned": tuned_forest(prep, best)}
    parts = [model.transform(prep.test).withColumn("variant", F.lit(variant)) for variant, model in models.items()]
    ev = M.evaluate(parts[0].unionByName(parts[1]).checkpoint(eager=True), ["variant"]).collect()
    res = {r["variant"]: r for r in ev}
    rows = []
    for variant, cand in (("default", default), ("tuned", best)):
        r = res[variant]
        rows.append((variant, cand["n_estimators"], cand["max_depth"], cand["min_samples_split"],
                     float(r["f1"]), None if r["auc"] is None else float(r["auc"]),
                     float(res["tuned"]["f1"] - res["default"]["f1"]),
                     None if res["tuned"]["auc"] is None or res["default"]["auc"] is None
                     else float(res["tuned"]["auc"] - res["default"]["auc"])))
    return spark.createDataFrame(rows, "variant string, n_estimators int, max_depth int, "
                                       "min_samples_split int, f1 double, auc double, "
                                       "f1_delta double, auc_delta double")


def tuned_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_forest_comparison(_prepared(spark, data_dir))


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: confusion counts, metrics and ROC area of Gaussian naive Bayes on the
    hold-out rows, after the train-only imputation and scaling."""
    scores = gaussian_nb_scores(spark, data_dir).withColumn("model", F.lit(ML.MODEL_NAMES["gnb"]))
    return M.evaluate(scores, ["model"]).select("model", "tn", "fp", "fn", "tp", "accuracy",
                                                "precision", "recall", "f1", "auc", "rmse")


def experiment_report(table: DataFrame, grid: dict = FOREST_GRID, steps: Steps | None = None) -> DataFrame:
    """The whole modelling job on one modelling table, as one row per model.

    Cross-validates all five models on the whole table (preprocessing refitted per
    fold), splits, learns train-only preprocessing, tunes the forest on the training
    rows' folds, fits the five models (the forest with the tuned settings) before and
    after oversampling, scores the untouched test rows and compares the stages.  With the
    ``steps`` of a run that was stopped, only the missing folds and models are fitted.
    """
    steps = steps or new_steps(table)
    cv = cv_report(cross_validated_scores(table, MODEL_KEYS, steps=steps))
    prep = prepare(table)
    _, best = grid_search_table(prep, grid, steps=steps)
    forest = {"n_trees": best["n_estimators"], "max_depth": best["max_depth"],
              "min_samples_split": best["min_samples_split"]}
    board = leaderboard_from(predictions(prep, forest=forest, steps=steps))
    base = board.filter(F.col("stage") == "baseline").select(
        "model", F.col("rank").alias("holdout_rank"), F.col("f1").alias("f1_before"),
        F.col("recall").alias("recall_before"), F.col("auc").alias("auc_before"))
    after = board.filter(F.col("stage") == "smote").select(
        "model", F.col("rank").alias("smote_rank"), F.col("f1").alias("f1_after"),
        F.col("recall").alias("recall_after"), F.col("auc").alias("auc_after"))
    return (cv.select("model", F.col("mean_f1").alias("cv_mean_f1"),
                      F.col("std_f1").alias("cv_std_f1"), F.col("rank").alias("cv_rank"))
            .join(base, "model").join(after, "model")
            .select("model", "cv_mean_f1", "cv_std_f1", "cv_rank", "holdout_rank", "f1_before",
                    "recall_before", "auc_before", "smote_rank", "f1_after", "recall_after",
                    "auc_after", (F.col("f1_after") - F.col("f1_before")).alias("f1_delta"),
                    (F.col("recall_after") - F.col("recall_before")).alias("recall_delta"),
                    F.lit(best["n_estimators"]).alias("forest_n_estimators"),
                    F.lit(best["max_depth"]).cast("int").alias("forest_max_depth"),
                    F.lit(best["min_samples_split"]).alias("forest_min_samples_split")))


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job; after a stop, the same job on the same rows goes on where it was."""
    table = labelled_table(spark, data_dir)
    return experiment_report(table, steps=steps_for(table, "experiment", FOREST_GRID, SEED))
