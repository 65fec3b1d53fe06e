"""Models that are kept: saved preprocessing, and the replay of history month by month."""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tabclass.operators.backtest import backtest
from tabclass.operators.preprocess import MeanStandardizer
from tabclass.plans import modelling
from tabclass.plans.feed import labelled_table

TYPES = "module_id long, measured_at timestamp, ingested_at timestamp, a double, b double, c double, label int"


def naive_bayes(train: pd.DataFrame, x: pd.DataFrame, features: list[str]) -> np.ndarray:
    kept = [f for f in features if train[f].nunique() > 1]
    fill = train[kept].mean()
    filled = train[kept].fillna(fill)
    scale = filled.std(ddof=0)
    z, x = (filled - fill) / scale, (x[kept].fillna(fill) - fill) / scale
    joint = []
    for c in (0, 1):
        part = z[train["label"] == c]
        var = part.var(ddof=0) + 1e-9 * z.var(ddof=0).max()
        joint.append(np.log(len(part) / len(train)) - 0.5 * (np.log(2 * np.pi * var) + (x - part.mean()) ** 2 / var).sum(axis=1))
    return (joint[1] > joint[0]).to_numpy()


def replay(rows: pd.DataFrame, features: list[str]) -> dict:
    out = {}
    for start in sorted(rows["measured_at"].dt.to_period("M").dt.start_time.unique()):
        start = pd.Timestamp(start)
        known = rows[(rows["measured_at"] < start) & (rows["ingested_at"] < start)]
        train = known.sort_values("measured_at").drop_duplicates("module_id", keep="last").dropna(subset="label")
        test = rows[(rows["measured_at"] >= start) & (rows["measured_at"] < start + pd.DateOffset(months=1))]
        test = test.dropna(subset="label").drop_duplicates(["module_id", "measured_at"])
        if len(test) and train["label"].nunique() == 2:
            guess, actual = naive_bayes(train, test, features), test["label"].to_numpy() == 1
            out[start.date()] = (len(train), len(test), *[int(n.sum()) for n in (
                ~actual & ~guess, ~actual & guess, actual & ~guess, actual & guess)])
    return out


def made_up_feed(n: int = 900) -> pd.DataFrame:
    """Measurements made up for the tests: repeated, late, unlabelled and with unknown values."""
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(rng.normal(size=(n, 3)) * [1, 50, 1e4], columns=["a", "b", "c"])
    rows.insert(0, "module_id", rng.integers(0, 200, n))
    rows.insert(1, "measured_at", pd.Timestamp("2024-11-01") + pd.to_timedelta(rng.integers(0, 200 * 24, n), unit="h"))
    late = np.where(rng.random(n) < 0.2, rng.integers(0, 120, n), 0)
    rows.insert(2, "ingested_at", rows["measured_at"] + pd.to_timedelta(late, unit="D"))
    rows = rows.drop_duplicates(["module_id", "measured_at"])
    rows["label"] = (rows["a"] + rng.normal(size=len(rows)) > 0.6).astype(float)
    rows.loc[rng.random(len(rows)) < 0.1, "label"] = np.nan
    rows.loc[rng.random(len(rows)) < 0.1, "b"] = np.nan
    rows.loc[rows["measured_at"] < "2025-01-10", "c"] = 7.0  # constant at first
    return pd.concat([rows, rows.iloc[:40]])


def frame(spark, rows: pd.DataFrame):
    rows = rows.assign(measured_at=rows["measured_at"].astype(str), ingested_at=rows["ingested_at"].astype(str))
    cells = rows.astype(object).where(rows.notna(), None).values.tolist()
    as_text = TYPES.replace("timestamp", "string").replace("label int", "label double")
    return spark.createDataFrame(cells, as_text).selectExpr(
        *["cast({} as {})".format(*column.split()) for column in TYPES.split(", ")])


def counts(result) -> dict:
    return {r.month: (r.n_train, r.n_test, r.tn, r.fp, r.fn, r.tp) for r in result.collect()}


def test_replay_equals_one_model_a_month(spark, tmp_path):
    rows = made_up_feed()
    got = counts(backtest(frame(spark, rows), ["a", "b", "c"], str(tmp_path / "models")))
    assert got == replay(rows, ["a", "b", "c"]) and len(got) >= 5
    # What arrives later changes no earlier month.
    early = rows[(rows["measured_at"] < "2025-03-01") & (rows["ingested_at"] < "2025-03-01")]
    again = counts(backtest(frame(spark, early), ["a", "b", "c"], str(tmp_path / "early")))
    assert all(again[month][0] == got[month][0] for month in again)


def test_replay_without_rows_is_empty(spark, tmp_path):
    assert backtest(spark.createDataFrame([], TYPES), ["a", "b", "c"], str(tmp_path / "models")).count() == 0


def test_every_labelled_measurement_of_a_month_is_predicted(spark, data_root):
    rows = modelling.monthly_backtest(spark, f"{data_root}/odd").collect()
    assert rows and all(r.n_test == r.tn + r.fp + r.fn + r.tp and r.month.day == 1 for r in rows)


def test_saved_pipeline_scores_the_same(spark, tmp_path):
    rows = spark.createDataFrame([(float(i), None if i % 7 == 0 else i % 5 / 3, None, i % 3 // 2) for i in range(60)],
                                 "a double, b double, c double, label int")
    fitted = Pipeline(stages=[MeanStandardizer(["a", "b", "c"]), VectorAssembler(inputCols=["a", "b"], outputCol="x"),
                              LogisticRegression(featuresCol="x")]).fit(rows)
    fitted.write().save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    assert loaded.stages[0].standardizer == fitted.stages[0].standardizer
    assert loaded.transform(rows).collect() == fitted.transform(rows).collect()


def test_merged_folds_give_the_models_of_each_fold_fitted_alone(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    alone = modelling.fold_f1(modelling.cross_validated_scores(labelled_table(spark, data_dir), ["gnb"]))
    columns = ["fold", "tn", "fp", "fn", "tp", "f1"]
    assert sorted(modelling.gaussian_nb_cv(spark, data_dir).collect()) == sorted(alone.select(columns).collect())
