"""Replay of history: every month's measurements predicted by what was known before it.

A measurement can train a month's model if it was taken and had arrived before the month
began, and no later measurement of its module had.  So each one serves from one month up to
another, and one aggregation over these spans holds the numbers of all months' models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.group_bayes import (GroupModel, class_moments, fit_merged, judge_own_models,
                                            read_models, write_models)
from tabclass.operators.metrics import safe_ratio


def month_number(time: Column) -> Column:
    """Calendar months since the year 0, in UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def serving_spans(measured: DataFrame, features: list[str]) -> DataFrame:
    """Labelled measurements with the months they train for: ``since`` up to, not including, ``until`` (null: open)."""
    since = month_number(F.greatest("measured_at", "ingested_at")) + 1
    # Of a module's measurements that become known in one month, only the latest ever trains.
    latest = measured.groupBy("module_id", since.alias("since")).agg(
        F.max("measured_at").alias("measured_at"), F.max_by(F.struct("label", *features), "measured_at").alias("row"))
    later = Window.partitionBy("module_id").orderBy("measured_at", "since").rowsBetween(1, Window.unboundedFollowing)
    return (latest.withColumn("until", F.min("since").over(later))
            .filter("(until is null or since < until) and row.label is not null").select("since", "until", "row.*"))


def fit_months(spans: DataFrame, features: list[str], months: list[int]) -> list[GroupModel]:
    """Naive Bayes of every month that has training rows of both classes."""
    moments = class_moments(spans, ["since", "until"], features)
    serving = {m: moments[(moments["since"] <= m) & ~(moments["until"] <= m)] for m in months}
    models = [fit_merged(month, part, len(features)) for month, part in serving.items()]
    return [m for m in models if m]


def backtest(measured: DataFrame, features: list[str], path: str) -> DataFrame:
    """One row for each month whose measurements a model could predict.

    ``measured`` has ``module_id``, ``measured_at``, ``ingested_at``, the features and ``label``
    (null: unknown); rows equal in module and time are copies.  The models are saved at
    ``path``, and the saved ones predict.  Data that arrives later changes no earlier model.
    """
    spark = measured.sparkSession
    tests = (measured.filter("label is not null").dropDuplicates(["module_id", "measured_at"])
             .select(month_number(F.col("measured_at")).cast("long").alias("month"), "label", *features))
    months = sorted(r[0] for r in measured.select(month_number(F.col("measured_at"))).distinct().collect())
    write_models(spark, fit_months(serving_spans(measured, features), features, months), features, path)
    models = read_models(spark, features, path)
    counts = judge_own_models(tests, features, "month", models)
    sizes = spark.createDataFrame([(m.group, m.n_train) for m in models], "month long, n_train long")
    tp, fp, fn = (F.col(c) for c in ("tp", "fp", "fn"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return counts.join(sizes, "month").select(
        first_day.alias("month"), "n_train", "n_test", "tn", "fp", "fn", "tp", safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"), safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
