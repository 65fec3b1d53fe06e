"""Jobs that put models to use: transfer between systems, scored exports, written reports."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclass.operators.ranking import running_totals
from tabclass.operators.transfer import transfer
from tabclass.plans import modelling, profiling


def brute_force_transfer(rows: pd.DataFrame, features: list[str]) -> dict:
    """(source, target) -> tn, fp, fn, tp, each model fitted on its source's rows alone."""
    out = {}
    for source, own in rows.groupby("system_id"):
        if own["label"].nunique() < 2:
            continue
        kept = [f for f in features if own[f].nunique() > 1]
        fill, filled = own[kept].mean(), own[kept].fillna(own[kept].mean())
        scale = filled.std(ddof=0)
        z = (filled - fill) / scale
        smoothing = 1e-9 * z.var(ddof=0).max()
        for target, other in rows.groupby("system_id"):
            if target == source:
                continue
            x = (other[kept].fillna(fill) - fill) / scale
            joint = {}
            for c in (0, 1):
                part = z[own["label"] == c]
                var = part.var(ddof=0) + smoothing
                joint[c] = np.log(len(part) / len(own)) - 0.5 * (np.log(2 * np.pi * var) + (x - part.mean()) ** 2 / var).sum(axis=1)
            guess = joint[1] > joint[0]
            actual = other["label"] == 1
            out[source, target] = tuple(int(n.sum()) for n in (~actual & ~guess, ~actual & guess, actual & ~guess, actual & guess))
    return out


def test_transfer_equals_models_fitted_one_by_one(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(size=(400, 3)) * [1, 50, 1e4] + [0, 900, -5], columns=["a", "b", "c"])
    rows["system_id"] = np.arange(400) % 5
    rows["label"] = (rows["a"] + rng.normal(size=400) > 0.5).astype(int)
    rows.loc[rng.random(400) < 0.1, "b"] = np.nan
    rows.loc[rows["system_id"] == 1, "c"] = 0.1      # constant in one system
    rows.loc[rows["system_id"] == 2, "b"] = np.nan   # unknown in one system
    rows.loc[rows["system_id"] == 3, "label"] = 0    # one class only: a target, no source
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(),
                                  "a double, b double, c double, system_id long, label int")
    got = transfer(table, ["a", "b", "c"]).toPandas()
    counts = {(r.source_id, r.target_id): (r.tn, r.fp, r.fn, r.tp) for r in got.itertuples()}
    assert counts == brute_force_transfer(rows, ["a", "b", "c"])
    for _, part in got.groupby("target_id"):
        assert part.sort_values(["f1", "source_id"], ascending=[False, True])["rank"].tolist() == list(range(1, len(part) + 1))


def test_transfer_without_both_classes_is_empty(spark):
    table = spark.createDataFrame([(1.0, 1, 0), (2.0, 2, 0)], "a double, system_id long, label int")
    assert transfer(table, ["a"]).count() == 0


def test_running_totals_of_one_large_group(spark):
    rows = spark.range(5000).select(F.lit(1).alias("g"), (F.col("id") % 7).alias("x"), "id")
    got = running_totals(rows, ["g"], [F.desc("x"), F.asc("id")], {"place": F.lit(1), "sum": F.col("x")}).toPandas()
    want = got.sort_values(["x", "id"], ascending=[False, True])
    assert want["place"].tolist() == list(range(1, 5001))
    assert want["sum"].tolist() == want["x"].cumsum().tolist()


@pytest.fixture(scope="module")
def scored_exports(spark, data_root):
    return modelling.score_exports(spark, f"{data_root}/sf0.001").toPandas()


def test_every_export_record_is_scored_and_ranked(spark, data_root, scored_exports):
    from tabclass.plans.ingest import arff_to_csv_rows
    rows = arff_to_csv_rows(spark, f"{data_root}/sf0.001").toPandas()
    assert len(scored_exports) == len(rows) > 0
    assert scored_exports["score"].between(0, 1).all()
    assert (scored_exports["prediction"] == (scored_exports["score"] > 0.5)).all()
    for _, part in scored_exports.groupby("file_name"):
        best_first = part.sort_values(["score", "line_no"], ascending=[False, True])
        assert best_first["rank"].tolist() == list(range(1, len(part) + 1))


def test_report_tables_hold_every_value_once(spark, data_root):
    got = profiling.eda_report_tables(spark, f"{data_root}/sf0.001").toPandas()
    sizes = got.groupby("report").size()
    assert sizes["class_distribution"] == 6 and sizes["correlation_matrix"] == 420
    assert sizes["outlier_boxplot_stats"] == 70
    assert not got.duplicated(["report", "feature", "feature_b", "label", "bin", "measure"]).any()
    assert got.groupby("report")["path"].nunique().eq(1).all() and got["path"].nunique() == 4
    own = profiling.class_distribution(spark, f"{data_root}/sf0.001").toPandas().set_index("label")
    part = got[got["report"] == "class_distribution"].pivot(index="label", columns="measure", values="value")
    assert part["n"].tolist() == own.loc[part.index, "n"].tolist()
