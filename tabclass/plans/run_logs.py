"""Quality reports over the logs of classifier runs.

``model_runs`` has one row per fit (model, stage, parameters) and ``model_scores`` one row
per module scored by a run.  Score rows can be re-logged as exact copies, so every report
first keeps one row per ``score_id``.  All reports are aggregations keyed by run; the
per-distinct-score work of the ROC reports is bucketed so a huge run is spread over
many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.stats import fair_split_p
from tabclass.operators import metrics as M
from tabclass.operators.ranking import running_totals
from tabclass.session import scratch_path
from tabclass.sources.modules import module_snapshot
from tabclass.sources.tables import read_table

HOLDOUT_STAGES = ["baseline", "smote"]
FOLD_STAGES = ["cv", "tune"]


def scored_rows(model_scores: DataFrame) -> DataFrame:
    """One row per scoring event: re-logged copies (same ``score_id``) collapse."""
    return model_scores.dropDuplicates(["score_id"])


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(read_table(spark, data_dir, "model_scores"))


# ---------------------------------------------------------------- per-run metrics

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN, TP of every logged run."""
    return M.confusion_counts(_scores(spark, data_dir), ["run_id"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and RMSE of every logged run."""
    return (M.binary_metrics(_scores(spark, data_dir), ["run_id"])
            .select("run_id", "accuracy", "precision", "recall", "f1", "rmse"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of every logged run."""
    return M.roc_auc(_scores(spark, data_dir), ["run_id"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of every logged run from a score histogram, within 0.01 of exact."""
    return M.approx_roc_auc(_scores(spark, data_dir), ["run_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve of every logged run."""
    return M.roc_curve(_scores(spark, data_dir), ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of every logged run."""
    return M.classification_report(M.confusion_counts(_scores(spark, data_dir), ["run_id"]),
                                   ["run_id"])


def evaluations(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One evaluation record per run with scores, joined to the run's model and stage."""
    ev = M.evaluate(scores, ["run_id"])
    info = runs.select("run_id", "experiment_id", "model", "stage")
    return (ev.join(info, "run_id", "left")
            .select("run_id", "experiment_id", "model", "stage", "tn", "fp", "fn", "tp",
                    "accuracy", "precision", "recall", "f1", "auc", "rmse"))


def stage_metrics(scores: DataFrame, runs: DataFrame, stages: list[str]) -> DataFrame:
    """Counts and metrics of the predictions of every run in these stages, without the ROC area and its sorting."""
    info = runs.filter(F.col("stage").isin(*stages)).select("run_id", "experiment_id", "model", "stage")
    return M.binary_metrics(scores.join(info, "run_id", "left_semi"), ["run_id"]).join(info, "run_id")


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, six metrics, model, stage and experiment of every logged run."""
    return evaluations(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def holdout_leaderboard(evals: DataFrame) -> DataFrame:
    """Models of each experiment's hold-out stages ranked by F1 (ties: model order, run)."""
    ranked = M.rank_models(evals.filter(F.col("stage").isin(*HOLDOUT_STAGES)),
                           ["experiment_id", "stage"], extra_order=[F.col("run_id")])
    return ranked.select("experiment_id", "stage", "rank", "model", "run_id", "accuracy",
                         "precision", "recall", "f1", "auc", "rmse",
                         (F.col("rank") == 1).alias("is_best"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs").filter(F.col("stage").isin(*HOLDOUT_STAGES))
    return holdout_leaderboard(evaluations(_scores(spark, data_dir).join(runs, "run_id", "left_semi"), runs))


def compare_stages(evals: DataFrame, runs: DataFrame) -> DataFrame:
    """F1 and recall before and after oversampling per experiment and model."""
    started = runs.select("run_id", "started_at")
    latest = (evals.filter(F.col("stage").isin(*HOLDOUT_STAGES)).join(started, "run_id")
              .groupBy("experiment_id", "model", "stage")
              .agg(F.max_by(F.struct("f1", "recall"),
                            F.struct("started_at", "run_id")).alias("m")))
    before = latest.filter(F.col("stage") == "baseline").select(
        "experiment_id", "model", F.col("m.f1").alias("f1_before"),
        F.col("m.recall").alias("recall_before"))
    after = latest.filter(F.col("stage") == "smote").select(
        "experiment_id", "model", F.col("m.f1").alias("f1_after"),
        F.col("m.recall").alias("recall_after"))
    return (before.join(after, ["experiment_id", "model"])
            .select("experiment_id", "model", "f1_before", "f1_after",
                    (F.col("f1_after") - F.col("f1_before")).alias("f1_delta"),
                    "recall_before", "recall_after",
                    (F.col("recall_after") - F.col("recall_before")).alias("recall_delta")))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs")
    return compare_stages(stage_metrics(_scores(spark, data_dir), runs, HOLDOUT_STAGES), runs)


def module_systems(modules: DataFrame) -> DataFrame:
    """Owning system of each module, taken from its latest measurement."""
    return (modules.groupBy("module_id")
            .agg(F.max_by("system_id", "measured_at").alias("system_id")))


def metrics_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and metrics per run and owning system of the scored modules."""
    systems = module_systems(read_table(spark, data_dir, "modules"))
    scored = _scores(spark, data_dir).join(systems, "module_id", "left")
    return (M.binary_metrics(scored, ["run_id", "system_id"])
            .select("run_id", "system_id", "tn", "fp", "fn", "tp", "accuracy", "precision",
                    "recall", "f1", "rmse"))


# ---------------------------------------------------------------- folds and tuning

def fold_scores(scores: DataFrame) -> DataFrame:
    """Confusion counts and F1 per run and validation fold (rows with a fold only)."""
    counts = M.confusion_counts(scores.filter(F.col("fold").isNotNull()), ["run_id", "fold"])
    return (M.with_binary_metrics(counts)
            .select("run_id", "fold",
                    (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
                    "tn", "fp", "fn", "tp", "f1"))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_scores(_scores(spark, data_dir))


def _fold_stats(folds: DataFrame) -> DataFrame:
    return (folds.groupBy("run_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                 F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"),
                 F.min("f1").alias("min_f1"), F.max("f1").alias("max_f1")))


def cv_summary(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean, population std, min and max of fold F1 per cross-validation run, ranked."""
    cv = runs.filter(F.col("stage") == "cv").select("run_id", "experiment_id", "model")
    stats = _fold_stats(fold_scores(scores.join(cv.select("run_id"), "run_id", "left_semi")))
    ranked = M.rank_models(stats.join(cv, "run_id"), ["experiment_id"], metric="mean_f1",
                           extra_order=[F.col("run_id")])
    return ranked.select("experiment_id", "run_id", "model", "n_folds", "mean_f1", "std_f1",
                         "min_f1", "max_f1", "rank")


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv_summary(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def grid_results(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Forest candidates of the tuning stage: fold F1 mean and std, ranked, best marked."""
    tune = runs.filter(F.col("stage") == "tune").select(
        "run_id", "experiment_id", F.col("params.n_estimators").alias("n_estimators"),
        F.col("params.max_depth").alias("max_depth"),
        F.col("params.min_samples_split").alias("min_samples_split"))
    stats = _fold_stats(fold_scores(scores.join(tune.select("run_id"), "run_id", "left_semi")))
    w = Window.partitionBy("experiment_id").orderBy(
        F.desc("mean_f1"), F.asc("n_estimators"), F.asc_nulls_first("max_depth"),
        F.asc("min_samples_split"), F.asc("run_id"))
    return (stats.join(tune, "run_id")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("experiment_id", "run_id", "n_estimators", "max_depth",
                    "min_samples_split", "n_folds", "mean_f1", "std_f1", "rank",
                    (F.col("rank") == 1).alias("is_best")))


def grid_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_results(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


# Forest settings taken as the untuned default when judging the gain of tuning.
DEFAULT_FOREST = {"n_estimators": 100, "max_depth": None, "min_samples_split": 2}


def tuning_gain(grid: DataFrame) -> DataFrame:
    """Best tuning candidate against the default candidate, per experiment."""
    is_default = ((F.col("n_estimators") == DEFAULT_FOREST["n_estimators"])
                  & F.col("max_depth").isNull()
                  & (F.col("min_samples_split") == DEFAULT_FOREST["min_samples_split"]))
    default = (grid.filter(is_default).groupBy("experiment_id")
               .agg(F.min_by("mean_f1", "rank").alias("default_f1")))
    best = grid.filter(F.col("rank") == 1).select(
        "experiment_id", F.col("run_id").alias("best_run_id"),
        F.col("n_estimators").alias("best_n_estimators"),
        F.col("max_depth").alias("best_max_depth"),
        F.col("min_samples_split").alias("best_min_samples_split"),
        F.col("mean_f1").alias("best_f1"))
    return (best.join(default, "experiment_id", "left")
            .select("experiment_id", "default_f1", "best_run_id", "best_n_estimators",
                    "best_max_depth", "best_min_samples_split", "best_f1",
                    (F.col("best_f1") - F.col("default_f1")).alias("f1_gain")))


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning_gain(grid_search_results(spark, data_dir))


def fold_balance(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Class counts per logged fold and whether the run's folds are stratified."""
    fold_runs = runs.filter(F.col("stage").isin(*FOLD_STAGES)).select("run_id")
    per_fold = (scores.filter(F.col("fold").isNotNull())
                .join(fold_runs, "run_id", "left_semi")
                .groupBy("run_id", "fold")
                .agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                     F.count_if(F.col("label") == 0).alias("n_neg")))
    w = Window.partitionBy("run_id")
    balanced = (((F.max("n_pos").over(w) - F.min("n_pos").over(w)) <= 1)
                & ((F.max("n_neg").over(w) - F.min("n_neg").over(w)) <= 1))
    return per_fold.select("run_id", "fold", "n_pos", "n_neg", balanced.alias("balanced"))


def cv_fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_balance(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


# ---------------------------------------------------------------- use of the scores

def has_score(score: str = "score") -> F.Column:
    return F.col(score).isNotNull() & ~F.isnan(score)


def tuned_thresholds(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment and model: the threshold that its cross-validation scores favour, and
    what it gains on the hold-out rows, beside the gain of oversampling.

    The latest run with scores stands for a stage.  Only cross-validation rows decide the
    threshold; hold-out rows are judged by it and by the logged predictions.
    """
    keys = ["experiment_id", "model"]
    usable = scores.filter(has_score()).select("run_id", "label", "prediction", "score")
    latest = (runs.filter(F.col("stage").isin("cv", *HOLDOUT_STAGES))
              .join(usable.select("run_id"), "run_id", "left_semi")
              .groupBy(*keys, "stage")
              .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")))
    rows = usable.join(latest, "run_id").checkpoint(eager=True)
    chosen = M.best_thresholds(rows.filter(F.col("stage") == "cv"), keys).withColumnRenamed("f1", "cv_f1")

    def judged(stage: str, predicted: F.Column, name: str) -> list[F.Column]:
        here, positive = F.col("stage") == stage, F.col("label") == 1
        tp, fp = (F.count_if(here & predicted & side) for side in (positive, ~positive))
        actual, rows_here = F.count_if(here & positive), F.count_if(here)
        return [F.when(rows_here > 0, M.safe_ratio(2 * tp, tp + fp + actual)).alias(f"f1_{name}"),
                F.when(rows_here > 0, M.safe_ratio(tp, actual)).alias(f"recall_{name}")]

    logged = F.col("prediction") == 1
    held = (rows.filter(F.col("stage") != "cv").join(chosen, keys)
            .groupBy(*keys, "threshold", "cv_f1")
            .agg(*judged("baseline", logged, "default"),
                 *judged("baseline", F.col("score") >= F.col("threshold"), "tuned"),
                 *judged("smote", logged, "smote")))
    return held.filter("f1_default is not null").select(
        *keys, "threshold", "cv_f1", "f1_default", "f1_tuned", "f1_smote", "recall_default", "recall_tuned",
        "recall_smote", (F.col("f1_tuned") - F.col("f1_default")).alias("f1_gain"))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_thresholds(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def reading_effort(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per run: defects found when modules are read by falling score, for a share of all lines.

    ``sizes`` has the lines of code (``loc``) of each ``module_id``.  Rows without a score or
    a positive size are counted as skipped.  ``recall_20`` is the share of defects within
    the first fifth of the lines; ``effort_80`` is the share of lines that finds 80 % of them.
    """
    usable = F.coalesce(has_score() & ~F.isnan("loc") & (F.col("loc") > 0), F.lit(False))
    rows = (scores.select("run_id", "score_id", "module_id", "label", "score")
            .join(sizes.select("module_id", F.col("loc").cast("double").alias("loc")), "module_id", "left")
            .withColumn("usable", usable)
            .withColumn("loc", F.when(F.col("usable"), F.col("loc")))
            .withColumn("defect", (F.col("usable") & (F.col("label") == 1)).cast("long")))
    order = [F.desc("score"), F.asc("loc"), F.asc("module_id"), F.asc("score_id")]
    read = running_totals(rows, ["run_id"], order, {"lines": F.col("loc"), "found": F.col("defect")})
    whole = read.groupBy("run_id").agg(
        F.count_if("usable").alias("n_modules"), F.count_if(~F.col("usable")).alias("n_skipped"),
        F.sum("defect").alias("n_defects"), F.sum("loc").alias("total_loc"))
    early = 5 * F.col("lines") <= F.col("total_loc")
    enough = 5 * F.col("found") >= 4 * F.col("n_defects")
    some = F.col("n_defects") > 0
    keys = ["run_id", "n_modules", "n_skipped", "n_defects", "total_loc"]
    return (read.filter("usable").select("run_id", "defect", "lines", "found").join(whole, "run_id").groupBy(*keys)
            .agg(F.count_if(early).alias("n_read"),
                 F.coalesce(F.sum(F.when(early, F.col("defect"))), F.lit(0)).alias("n_found"),
                 F.min(F.when(enough, F.col("lines"))).alias("lines_80"))
            .select(*keys, "n_read", "n_found",
                    F.when(some, F.col("n_found") / F.col("n_defects")).alias("recall_20"),
                    F.when(some, F.col("lines_80") / F.col("total_loc")).alias("effort_80")))


def inspection_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    sizes = module_snapshot(read_table(spark, data_dir, "modules").select("module_id", "measured_at", "loc"))
    return reading_effort(_scores(spark, data_dir), sizes)


def duels(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Every two models of an experiment and stage on the modules that both scored, for each class.

    A model's latest run with scores counts, and in it a module's latest score.  ``p_value``
    tells how likely chance alone splits the modules that only one of them got right as
    unevenly.  Modules are first counted by who got them right, so pairs are made of these few
    counts and not of modules.
    """
    logged = runs.join(scores.select("run_id"), "run_id", "left_semi")
    latest = logged.groupBy("experiment_id", "stage", "model").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    verdicts = (scores.join(latest, "run_id").groupBy("experiment_id", "stage", "model", "module_id")
                .agg(F.max_by(F.struct("label", (F.col("label") == F.col("prediction")).alias("hit")), "score_id").alias("last")))
    patterns = (verdicts.groupBy("experiment_id", "stage", "module_id", "last.label")
                .agg(F.array_sort(F.collect_list(F.struct("model", "last.hit"))).alias("models"))
                .groupBy("experiment_id", "stage", "label", "models").agg(F.count(F.lit(1)).alias("n")))
    pairs = (patterns.withColumn("a", F.explode("models")).withColumn("b", F.explode("models")).filter("a.model < b.model")
             .groupBy("experiment_id", "stage", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "label")
             .agg(F.sum("n").alias("n"), *[F.coalesce(F.sum(F.when(won, F.col("n"))), F.lit(0)).alias(name) for name, won in (
                 ("a_only", F.col("a.hit") & ~F.col("b.hit")), ("b_only", F.col("b.hit") & ~F.col("a.hit")))]))

    @F.pandas_udf("double")
    def p_value(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fair_split_p(int(x), int(y)) for x, y in zip(a, b)], dtype=float)

    return pairs.withColumn("p_value", p_value("a_only", "b_only"))


def model_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    return duels(_scores(spark, data_dir), read_table(spark, data_dir, "model_runs"))


# ---------------------------------------------------------------- log validation

def unknown_run_scores(model_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Quarantine: score rows whose run is not in the run log."""
    return model_scores.join(runs.select("run_id"), "run_id", "left_anti")


def validate_logs(model_scores: DataFrame, runs: DataFrame, modules: DataFrame) -> DataFrame:
    """Per run: rows, re-logged rows, unknown modules, missing folds and null scores."""
    events = (model_scores.groupBy("score_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("run_id").alias("run_id"),
                   F.first("module_id").alias("module_id"), F.first("fold").alias("fold"),
                   F.first("score").alias("score")))
    known_modules = modules.select("module_id").distinct().withColumn("_known", F.lit(True))
    stage = runs.select("run_id", "stage")
    per_run = (events.join(known_modules, "module_id", "left").join(stage, "run_id", "left")
               .groupBy("run_id")
               .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("_events"),
                    F.count_if(F.col("_known").isNull()).alias("n_unknown_module"),
                    F.count_if(F.col("fold").isNull()
                               & F.col("stage").isin(*FOLD_STAGES)).alias("n_missing_fold"),
                    F.count_if(F.col("score").isNull()).alias("n_null_score")))
    all_runs = runs.select("run_id", F.lit(True).alias("known_run"))
    zero = F.lit(0).cast("long")
    return (per_run.join(all_runs, "run_id", "full")
            .select("run_id", F.coalesce("known_run", F.lit(False)).alias("known_run"),
                    F.coalesce(F.col("n_rows").cast("long"), zero).alias("n_rows"),
                    F.coalesce((F.col("n_rows") - F.col("_events")).cast("long"),
                               zero).alias("n_relogged"),
                    F.coalesce("n_unknown_module", zero).alias("n_unknown_module"),
                    F.coalesce("n_missing_fold", zero).alias("n_missing_fold"),
                    F.coalesce("n_null_score", zero).alias("n_null_score")))


def run_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_logs(read_table(spark, data_dir, "model_scores"),
                         read_table(spark, data_dir, "model_runs"),
                         read_table(spark, data_dir, "modules"))


def checked_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score rows of unknown runs to a quarantine table, and return the checks by run."""
    unknown = unknown_run_scores(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "model_runs"))
    unknown.write.parquet(scratch_path(spark, "unknown-runs"))
    return run_log_validation(spark, data_dir)


# ---------------------------------------------------------------- experiments

def overview(runs: DataFrame, scores: DataFrame, systems: DataFrame) -> DataFrame:
    """One line per experiment: system, runs, modules scored by cv, balance, best models."""
    exp = (runs.groupBy("experiment_id")
           .agg(F.max("system_id").alias("system_id"), F.count(F.lit(1)).alias("n_runs")))
    cv_runs = runs.filter(F.col("stage") == "cv").select("run_id", "experiment_id")
    cv_modules = (scores.join(cv_runs, "run_id")
                  .groupBy("experiment_id", "module_id").agg(F.max("label").alias("label"))
                  .groupBy("experiment_id")
                  .agg(F.count(F.lit(1)).alias("n_modules"),
                       (F.lit(100.0) * F.avg(F.col("label").cast("double"))).alias("pct_pos")))
    board = M.rank_models(stage_metrics(scores, runs, HOLDOUT_STAGES), ["experiment_id", "stage"],
                          extra_order=[F.col("run_id")]).filter(F.col("rank") == 1)
    best_base = board.filter(F.col("stage") == "baseline").select(
        "experiment_id", F.col("model").alias("best_baseline"), F.col("f1").alias("best_baseline_f1"))
    best_smote = board.filter(F.col("stage") == "smote").select(
        "experiment_id", F.col("model").alias("best_smote"), F.col("f1").alias("best_smote_f1"))
    names = systems.select("system_id", "system_name")
    return (exp.join(names, "system_id", "left")
            .join(cv_modules, "experiment_id", "left")
            .join(best_base, "experiment_id", "left")
            .join(best_smote, "experiment_id", "left")
            .select("experiment_id", "system_id", "system_name", "n_runs",
                    F.coalesce("n_modules", F.lit(0)).cast("long").alias("n_modules"),
                    "pct_pos", "best_baseline", "best_baseline_f1", "best_smote",
                    "best_smote_f1"))


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(read_table(spark, data_dir, "model_runs"), _scores(spark, data_dir),
                    read_table(spark, data_dir, "systems"))
