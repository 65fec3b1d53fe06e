"""Mean imputation and standardisation learned on training rows only.

Fitting is one aggregation over the training rows; the fitted state is a few numbers per
feature, applied as literal column expressions so scoring stays inside generated code.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Fill values, centres and population scales per feature."""

    features: list[str]
    n_train: dict[str, int]
    fill: dict[str, float | None]
    scale: dict[str, float]

    @property
    def kept(self) -> list[str]:
        """Features with at least one training value; the others are dropped."""
        return [c for c in self.features if self.fill[c] is not None]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Replace each feature by (filled x - mean) / scale; dropped features become null."""
        exprs = []
        for c in self.features:
            if self.fill[c] is None:
                exprs.append(F.lit(None).cast("double").alias(c))
            else:
                filled = F.coalesce(F.col(c).cast("double"), F.lit(self.fill[c]))
                exprs.append(((filled - F.lit(self.fill[c])) / F.lit(self.scale[c])).alias(c))
        passthrough = [c for c in (keep or []) if c not in self.features]
        return df.select(*passthrough, *exprs)

    def imputer_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.n_train[c], self.fill[c], self.fill[c] is not None) for c in self.features]
        return spark.createDataFrame(
            rows, "feature string, n_train long, fill_value double, kept boolean")

    def scaler_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.fill[c], self.scale[c]) for c in self.kept]
        return spark.createDataFrame(rows, "feature string, mean double, scale double")


def fit_standardizer(train: DataFrame, features: list[str]) -> Standardizer:
    """Learn fill values (means of non-null values) and population scales of the filled
    values from ``train`` in one aggregation (one row, a few numbers per feature).

    Filling with the mean leaves the mean unchanged and scales the population variance
    by (non-null count / rows), so no second pass is needed.  A zero scale becomes 1.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    row = train.agg(*aggs).first()
    rows = row["_rows"]
    n_train, fill, scale = {}, {}, {}
    for i, c in enumerate(features):
        n_train[c] = int(row[f"n{i}"])
        fill[c] = None if n_train[c] == 0 else float(row[f"m{i}"])
        if fill[c] is None:
            scale[c] = 1.0
            continue
        var = float(row[f"v{i}"] or 0.0) * n_train[c] / rows
        std = var ** 0.5
        scale[c] = std if std > 0 else 1.0
    return Standardizer(list(features), n_train, fill, scale)


class MeanStandardizer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """``pyspark.ml`` estimator form of :func:`fit_standardizer`.

    Put it first in a ``Pipeline`` (then ``VectorAssembler`` and a classifier) so that
    imputation and scaling are refitted on whatever rows the pipeline is fitted on, for
    example each fold's training rows inside ``CrossValidator``.
    """

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "MeanStandardizerModel":
        return MeanStandardizerModel(fit_standardizer(dataset, self.getInputCols()))


class MeanStandardizerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted :class:`Standardizer`; other columns pass through unchanged.

    The fitted numbers are a parameter, so the model is saved and loaded like any other
    stage, alone or within a ``PipelineModel``.
    """

    fitted = Param(Params._dummy(), "fitted", "features with their training counts, fill values and scales")

    def __init__(self, standardizer: Standardizer | None = None):
        super().__init__()
        if standardizer is not None:
            self._set(fitted=asdict(standardizer))

    @property
    def standardizer(self) -> Standardizer:
        return Standardizer(**self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        std = self.standardizer
        others = [c for c in dataset.columns if c not in std.features]
        return std.transform(dataset, keep=others).select(*dataset.columns)
