"""Features whose values no longer look like those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.ranking import running_totals


def value_counts(table: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """How often each feature has each known value, as ``n``."""
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    return table.select(*by, cells).filter("value is not null").groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def known_cells(table: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Rows of each group (``rows``) and those where a feature is known (``n``), one line for each feature."""
    counts = table.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *[F.count(f).alias(f"n_{i}") for i, f in enumerate(features)])
    return counts.select(*by, "rows", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"n_{i}").alias("n")) for i, f in enumerate(features)])))


def drift(delivered: DataFrame, trained: DataFrame, features: list[str], by: str = "file_name") -> DataFrame:
    """For each delivery and feature, the largest gap between the two distribution functions (``ks``, from 0 to 1).

    The gap is exact: between two delivered values it only widens towards one of them, so it is
    measured at each delivered value and just below it.  ``ks`` is null where one side knows no
    value; ``rank`` puts the features that drifted most first.
    """
    new, old = value_counts(delivered, features, [by]), value_counts(trained, features, [])
    # How many training values lie at or below each value that occurs on either side.
    values = old.unionByName(new.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(
        F.sum("n").alias("old"))
    below_old = running_totals(values, ["feature"], [F.asc("value")], {"old_upto": F.col("old")})
    below_new = running_totals(new, [by, "feature"], [F.asc("value")], {"upto": F.col("n")})

    base = known_cells(trained, features, []).select("feature", F.col("rows").alias("rows_train"), F.col("n").alias("n_train"))
    sizes = known_cells(delivered, features, [by]).join(base, "feature")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    total, total_old = whole("total"), whole("n_train")
    gaps = (below_new.join(below_old, ["feature", "value"])
            .join(sizes.select(by, "feature", F.col("n").alias("total"), "n_train"), [by, "feature"])
            .groupBy(by, "feature").agg(F.max(F.greatest(
                F.abs(whole("upto") * total_old - whole("old_upto") * total),
                F.abs((whole("upto") - whole("n")) * total_old - (whole("old_upto") - whole("old")) * total))).alias("gap")))
    most_first = Window.partitionBy(by).orderBy(F.desc_nulls_last("ks"), "feature")
    missing = lambda n, rows: F.lit(100.0) * (F.col(rows) - F.col(n)) / F.col(rows)
    ks = F.when(F.col("n_train") > 0, F.col("gap").cast("double") / (F.col("n").cast("double") * F.col("n_train")))
    return sizes.join(gaps, [by, "feature"], "left").select(
        by, "feature", "n", "n_train", missing("n", "rows").alias("pct_missing"),
        missing("n_train", "rows_train").alias("pct_missing_train"), ks.alias("ks")).withColumn(
        "rank", F.row_number().over(most_first).cast("int"))
