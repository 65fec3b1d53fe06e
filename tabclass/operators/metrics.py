"""Evaluation of binary classifiers from a table of predictions.

Every operator takes rows of ``(by..., label, prediction, score)`` and scores all groups
(models, runs, stages, folds) in one job: confusion counts, the usual metrics, the exact
ROC area and curve, and per-class reports.  Label and prediction are 0/1, 1 positive.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.ranking import position_in_group

# Fixed model order used to break ties in rankings (the order models are trained in).
MODEL_ORDER = ["Random Forest", "Gaussian Naive Bayes", "Logistic Regression",
               "Decision Tree", "K-Nearest Neighbors"]

# Score buckets for the exact ROC computations, so that running sums never put a whole
# run into one task.
SCORE_BUCKETS = 1024


def model_rank(model: Column | str) -> Column:
    """Position of a model name in :data:`MODEL_ORDER` (unknown names last)."""
    m = F.col(model) if isinstance(model, str) else model
    expr = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(m == name, F.lit(i)).otherwise(expr)
    return expr


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(pred: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """TN, FP, FN, TP per group: rows are actual classes, columns predicted ones."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 of the positive class and hard-prediction RMSE."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    accuracy = F.when(total > 0, (tp + tn).cast("double") / total)
    return (counts
            .withColumn("accuracy", accuracy)
            .withColumn("precision", safe_ratio(tp, tp + fp))
            .withColumn("recall", safe_ratio(tp, tp + fn))
            .withColumn("f1", safe_ratio(2 * tp, 2 * tp + fp + fn))
            .withColumn("rmse", F.sqrt(F.greatest(F.lit(0.0), 1.0 - F.col("accuracy")))))


def binary_metrics(pred: DataFrame, by: list[str]) -> DataFrame:
    return with_binary_metrics(confusion_counts(pred, by))


def _score_counts(pred: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score.

    Rows with a null score form their own entry with zero counts, so a group whose
    scores are all null still appears (with no area).
    """
    has = F.col(score).isNotNull()
    return (pred.groupBy(*by, F.col(score).alias("_s"))
            .agg(F.count_if(has & (F.col(label) == 1)).alias("_pos"),
                 F.count_if(has & (F.col(label) == 0)).alias("_neg")))


def with_score_buckets(counts: DataFrame) -> DataFrame:
    """The counts per score, stored once, with a bucket ``_b`` that rises with the score.

    Buckets are cut at quantiles of the distinct scores of all groups, so each has about
    the same number of them wherever the scores lie.  Null scores are in the lowest.
    """
    counts = counts.checkpoint(eager=True)
    steps = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    cuts = counts.agg(F.percentile_approx("_s", steps, 10 * SCORE_BUCKETS)).first()[0] or []
    # One half is a cut too, as there must be one.
    splits = [-math.inf, *sorted({0.5, *filter(math.isfinite, cuts)}), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_b", handleInvalid="keep")
    return (cut.transform(counts.withColumn("_key", F.coalesce("_s", F.lit(-math.inf)).cast("double")))
            .withColumn("_b", F.col("_b").cast("int")).drop("_key"))


def roc_auc(pred: DataFrame, by: list[str], label: str = "label",
            score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    Rows are first reduced to counts per distinct score; the running count of negatives
    is taken per score bucket, so no group is ranked in a single task.  Null when a
    group lacks either class.
    """
    counts = with_score_buckets(_score_counts(pred, by, label, score))
    per_bucket = (counts.groupBy(*by, "_b")
                  .agg(F.sum("_neg").alias("_bneg")))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "_b",
                                F.coalesce(F.sum("_bneg").over(w_b), F.lit(0)).alias("_off"))
    w_s = (Window.partitionBy(*by, "_b").orderBy("_s")
           .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (counts.join(offsets, [*by, "_b"])
              .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(w_s),
                                                               F.lit(0))))
    return (ranked.groupBy(*by)
            .agg(F.sum("_pos").cast("long").alias("n_pos"),
                 F.sum("_neg").cast("long").alias("n_neg"),
                 F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_u"))
            .select(*by, "n_pos", "n_neg",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                    .alias("auc")))


def approx_roc_auc(pred: DataFrame, by: list[str], label: str = "label",
                   score: str = "score", bins: int = 10000,
                   max_error: float = 0.01) -> DataFrame:
    """ROC area from a fixed-width score histogram, within ``max_error`` of the exact value.

    One aggregation per (group, bin) and a running sum over the small histogram.  Pairs
    that share a bin count one half; the error this causes is at most half the share of
    positive-negative pairs that share a bin.  Groups where that bound exceeds
    ``max_error`` (scores packed into few bins) get the exact value instead, so the
    stated error always holds.
    """
    has = F.col(score).isNotNull()
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    hist = (pred.groupBy(*by, b.cast("int").alias("_b"))
            .agg(F.count_if(has & (F.col(label) == 1)).alias("_pos"),
                 F.count_if(has & (F.col(label) == 0)).alias("_neg")))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summed = (hist.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
              .groupBy(*by)
              .agg(F.sum("_pos").cast("long").alias("n_pos"),
                   F.sum("_neg").cast("long").alias("n_neg"),
                   F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_u"),
                   F.sum(F.col("_pos") * F.col("_neg") / 2.0).alias("_err")))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    approx = summed.select(
        *by, "n_pos", "n_neg",
        F.when(pairs > 0, F.col("_u") / pairs).alias("auc"),
        (F.when(pairs > 0, F.col("_err") / pairs).otherwise(F.lit(0.0)) > max_error)
        .alias("_refine"))
    refine = approx.filter("_refine").select(*by)
    exact = roc_auc(pred.join(refine, by, "left_semi"), by, label, score)
    fine = approx.filter(~F.col("_refine")).select(*by, "n_pos", "n_neg", "auc")
    return fine.unionByName(exact)


def counts_at_thresholds(pred: DataFrame, by: list[str], label: str = "label",
                         score: str = "score") -> DataFrame:
    """For each distinct score ``_s``: positives ``tps`` and negatives ``fps`` that score at least that.

    Adds the group's positives ``_P``, negatives ``_N`` and the place ``_i`` of the score,
    highest first.  Sums run within the score buckets ``_b``, with offsets from a small
    table, so no group is ordered in a single task.  Rows without a score take no part.
    """
    counts = with_score_buckets(_score_counts(pred, by, label, score).filter(F.col("_s").isNotNull()))
    counts = counts.withColumn("_b", -F.col("_b"))
    per_bucket = (counts.groupBy(*by, "_b")
                  .agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"),
                       F.count(F.lit(1)).alias("_bd")))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "_b",
        F.coalesce(F.sum("_bp").over(w_b), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(w_b), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bd").over(w_b), F.lit(0)).alias("_od"),
        F.sum("_bp").over(w_all).alias("_P"), F.sum("_bn").over(w_all).alias("_N"))
    w_s = (Window.partitionBy(*by, "_b").orderBy(F.desc("_s"))
           .rowsBetween(Window.unboundedPreceding, 0))
    return (counts.join(offsets, [*by, "_b"])
            .select(*by, "_b", "_s", "_P", "_N",
                    (F.col("_op") + F.sum("_pos").over(w_s)).alias("tps"),
                    (F.col("_on") + F.sum("_neg").over(w_s)).alias("fps"),
                    (F.col("_od") + F.row_number().over(
                        Window.partitionBy(*by, "_b").orderBy(F.desc("_s")))).alias("_i")))


def best_thresholds(pred: DataFrame, by: list[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """The score from which on predicting 1 gives each group's highest F1, and that F1.

    Of equally good scores the largest wins.  A group without positives has F1 0.
    """
    f1 = safe_ratio(2 * F.col("tps"), F.col("tps") + F.col("fps") + F.col("_P"))
    best = F.max(F.struct(f1.alias("f1"), F.col("_s").alias("threshold")))
    return (counts_at_thresholds(pred, by, label, score).groupBy(*by).agg(best.alias("_best"))
            .select(*by, "_best.threshold", "_best.f1"))


def roc_curve(pred: DataFrame, by: list[str], label: str = "label",
              score: str = "score") -> DataFrame:
    """ROC points per group at each distinct score, thinned, starting at (0, 0).

    For scores in descending order, ``fps``/``tps`` count negatives/positives scoring at
    least the threshold.  Interior points whose fps and tps both have zero second
    difference lie on the line through their neighbours and are dropped.  Neighbours
    come from equi-joins on (group, position).
    """
    pts = counts_at_thresholds(pred, by, label, score).filter((F.col("_P") > 0) & (F.col("_N") > 0))
    prev = pts.select(*by, (F.col("_i") + 1).alias("_i"),
                      F.col("tps").alias("_tp0"), F.col("fps").alias("_fp0"))
    nxt = pts.select(*by, (F.col("_i") - 1).alias("_i"),
                     F.col("tps").alias("_tp2"), F.col("fps").alias("_fp2"))
    joined = pts.join(prev, [*by, "_i"], "left").join(nxt, [*by, "_i"], "left")
    keep = (F.col("_tp0").isNull() | F.col("_tp2").isNull()
            | ((F.col("_fp0") - 2 * F.col("fps") + F.col("_fp2")) != 0)
            | ((F.col("_tp0") - 2 * F.col("tps") + F.col("_tp2")) != 0))
    kept = joined.filter(keep)
    numbered = position_in_group(kept, by, F.col("_b"), [F.desc("_s")], out="_seq")
    body = numbered.select(*by, (F.col("_seq") + 1).cast("int").alias("seq"),
                           F.col("_s").alias("threshold"),
                           (F.col("fps") / F.col("_N")).alias("fpr"),
                           (F.col("tps") / F.col("_P")).alias("tpr"))
    origin = (pts.select(*by).distinct()
              .select(*by, F.lit(0).alias("seq"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(body)


def classification_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1, f1_1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = (tn + fp), (tp + fn)
    acc = F.when(total > 0, (tp + tn).cast("double") / total)

    def wavg(a: Column, b: Column) -> Column:
        return F.when(total > 0, (a * s0 + b * s1) / total)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total),
    )
    return counts.select(*by, F.inline(rows))


def evaluate(pred: DataFrame, by: list[str]) -> DataFrame:
    """Confusion counts, six metrics and the ROC area per group."""
    metrics = binary_metrics(pred, by)
    auc = roc_auc(pred, by).select(*by, "auc")
    return metrics.join(auc, by, "left")


def rank_models(evals: DataFrame, partition: list[str], metric: str = "f1",
                extra_order: list[Column] | None = None) -> DataFrame:
    """Add ``rank`` (1 = best ``metric``), ties by the fixed model order then ``extra_order``."""
    order = [F.desc(metric), model_rank("model")] + (extra_order or [])
    w = Window.partitionBy(*partition).orderBy(*order)
    return evals.withColumn("rank", F.row_number().over(w).cast("int"))
