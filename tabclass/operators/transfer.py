"""Naive Bayes fitted on each group of a table and tried on every other group.

The models are a few numbers for each group, class and feature; every task applies all of
them to its own rows and returns only counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.group_bayes import GroupModel, class_moments, confusion, fit_merged
from tabclass.operators.metrics import safe_ratio

TALLY = "source_id long, target_id long, label int, predicted int, n long"


def fit_groups(table: DataFrame, features: list[str], group_col: str, label: str = "label") -> list[GroupModel]:
    """Models of all groups that have rows of both classes."""
    moments = class_moments(table, [group_col], features, label)
    models = [fit_merged(int(group), part, len(features)) for group, part in moments.groupby(group_col)]
    return [m for m in models if m]


def transfer(table: DataFrame, features: list[str], group_col: str = "system_id", label: str = "label") -> DataFrame:
    """How well each group's model predicts every other group, sources ranked by F1 for each target.

    A model uses its own group's rows only, also for filling and scaling; features that
    are constant or unknown there take no part.  Equal F1 goes to the smaller source.
    """
    models = fit_groups(table, features, group_col, label)
    shared = table.sparkSession.sparkContext.broadcast(models)

    def tally(batches):
        for batch in batches:
            x, own = batch[features].to_numpy(dtype=float), batch[group_col].to_numpy()
            for model in shared.value:
                found = pd.DataFrame({"source_id": model.group, "target_id": own, "label": batch[label].to_numpy(),
                                      "predicted": model.predict(x)})
                found = found[own != model.group]
                yield found.groupby(list(found.columns), as_index=False).size().rename(columns={"size": "n"})

    rows = table.select(F.col(group_col).cast("long").alias(group_col), label, *features)
    counts = confusion(rows.mapInPandas(tally, TALLY), ["source_id", "target_id"])
    sizes = table.sparkSession.createDataFrame([(m.group, m.n_train) for m in models], "source_id long, n_train long")
    tp, fp, fn = (F.col(c) for c in ("tp", "fp", "fn"))
    best_first = Window.partitionBy("target_id").orderBy(F.desc("f1"), "source_id")
    return (counts.join(sizes, "source_id")
            .withColumns({"precision": safe_ratio(tp, tp + fp), "recall": safe_ratio(tp, tp + fn),
                          "f1": safe_ratio(2 * tp, 2 * tp + fp + fn)})
            .select("source_id", "target_id", "n_train", "n_test", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
                    F.row_number().over(best_first).alias("rank")))
