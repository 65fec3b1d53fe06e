"""One summary row for each feature of a wide table, from a few scans of its rows.

Rows are never spread into one row for each value.  One aggregation by class gives counts,
moments and ranges, and the correlation with the label follows from these.  Quartiles are
found by their digits: numbers become integers of the same order, each scan counts the next
16 bits among the values that agree so far, and after four scans the value is known exactly.
A task holds 65,536 counts for each value sought, whatever the data.  A last scan counts what
lies outside the fences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.stats import significance, t_test_p
from tabclass.operators.group_bayes import class_moments

DIGIT_BITS, NUMBER_BITS = 16, 64
SIGN = np.uint64(1 << 63)

SUMMARY = ("feature string, n_missing long, n long, mean double, std double, min double, q1 double, median double, q3 double, "
           "max double, n_outliers long, pct_outliers double, r double, p_value double")


def to_keys(x: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the numbers; both zeros are one."""
    bits = (x + 0.0).view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def to_number(key: int) -> float:
    bits = np.array([key], dtype=np.uint64)
    return float(np.where(bits & SIGN, bits ^ SIGN, ~bits).view(np.float64)[0])


def values_at(table: DataFrame, places: dict[str, Iterable[int]]) -> dict[tuple[str, int], float]:
    """The values at some places, from 0, among the sorted known values of each column.

    Keys of the result are pairs of column and place.  Missing values (null or NaN) have no place.
    """
    sought = [(column, place, place, 0) for column, all_places in places.items() for place in sorted(set(all_places))]
    if not sought:
        return {}
    spark, numbers = table.sparkSession, table.select(*[F.col(c).cast("double").alias(c) for c in places])
    for shift in range(NUMBER_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        heads = sorted({(column, head) for column, _, _, head in sought})

        def count(batches: Iterator[pd.DataFrame], heads=heads, shift=shift) -> Iterator[pd.DataFrame]:
            counts = {h: np.zeros(1 << DIGIT_BITS, dtype=np.int64) for h in heads}
            for batch in batches:
                keys = {c: to_keys(batch[c].dropna().to_numpy(dtype=np.float64)) >> np.uint64(shift) for c in batch}
                for (column, head), known in counts.items():
                    own = keys[column][keys[column] >> np.uint64(DIGIT_BITS) == np.uint64(head)]
                    digits, n = np.unique(own & np.uint64((1 << DIGIT_BITS) - 1), return_counts=True)
                    known[digits.astype(np.int64)] += n
            for (column, head), known in counts.items():
                digits = np.flatnonzero(known)
                yield pd.DataFrame({"column": column, "head": head, "digit": digits, "n": known[digits]})

        counted = numbers.mapInPandas(count, "column string, head long, digit long, n long").groupBy(
            "column", "head", "digit").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("column", "head").orderBy("digit"))
        steps = counted.select("column", "head", "digit", (upto - F.col("n")).alias("before"), upto.alias("upto"))
        wanted = spark.createDataFrame(sought, "column string, place long, rest long, head long")
        hits = steps.join(F.broadcast(wanted), ["column", "head"]).filter("rest >= before and rest < upto")
        sought = [(r["column"], r["place"], r["rest"] - r["before"], (r["head"] << DIGIT_BITS) + r["digit"]) for r in hits.collect()]
    return {(column, place): to_number(key) for column, place, _, key in sought}


def exact_quartiles(table: DataFrame, counts: dict[str, int]) -> dict[str, list[float | None]]:
    """Linearly interpolated quartiles of columns, whose numbers of known values are given."""
    at = {c: [(n - 1) * p for p in (0.25, 0.5, 0.75)] for c, n in counts.items() if n}
    found = values_at(table, {c: [f(x) for x in all_at for f in (math.floor, math.ceil)] for c, all_at in at.items()})

    def between(column: str, x: float) -> float:
        low, high = math.floor(x), math.ceil(x)
        a, b = found[column, low], found[column, high]
        return a if a == b else (high - x) * a + (x - low) * b

    return {c: [between(c, x) for x in at[c]] if c in at else [None] * 3 for c in counts}


def feature_summary(table: DataFrame, features: list[str], label: str = "label", whisker: float = 1.5) -> DataFrame:
    """Missing values, statistics, outliers and label correlation of each feature.

    Outliers lie strictly outside the fences, ``whisker`` quartile ranges from the quartiles; their
    percentage is of all rows.  The correlation is that after filling missing values with the mean;
    it is null for a constant side or fewer than three rows.  An empty table gives no rows.
    """
    spark, moments = table.sparkSession, class_moments(table, [], features, label)
    classes, total = moments["rows"].to_numpy(dtype=float), int(moments["rows"].sum())
    if not total:
        return spark.createDataFrame([], SUMMARY).withColumn("significance", significance(F.col("p_value")))
    part = lambda name, i: moments[f"{name}_{i}"].astype(float).fillna(0.0).to_numpy()
    known = {c: int(moments[f"n_{i}"].sum()) for i, c in enumerate(features)}
    quartiles = exact_quartiles(table, known)

    def outside(column: str):
        low, _, high = quartiles[column]
        if low is None:
            return F.lit(0).cast("long").alias(column)
        reach = whisker * (high - low)
        return F.count_if((F.col(column) < low - reach) | (F.col(column) > high + reach)).alias(column)

    outliers = table.agg(*map(outside, features)).first()
    share = float((classes * moments["label"]).sum() / total)
    rows = []
    for i, column in enumerate(features):
        n, count, mean, var = known[column], part("n", i), part("mean", i), part("var", i)
        if not n:
            rows.append((column, total, 0, *[None] * 7, 0, 0.0, None, None))
            continue
        centre = float((count * mean).sum() / n)
        spread = float((count * (var + (mean - centre) ** 2)).sum())
        low, high = float(moments[f"min_{i}"].min()), float(moments[f"max_{i}"].max())
        # Filled values stand at the mean, so only known ones of class 1 add to the joint spread.
        joint = float((count * (mean - centre) * moments["label"]).sum())
        r = joint / math.sqrt(spread * total * share * (1 - share)) if total >= 3 and low < high and 0 < share < 1 else None
        rows.append((column, total - n, n, centre, math.sqrt(spread / (n - 1)) if n > 1 else None, low, *quartiles[column], high,
                     outliers[column], 100.0 * outliers[column] / total, r, t_test_p(r, total)))
    return spark.createDataFrame(rows, SUMMARY).withColumn("significance", significance(F.col("p_value")))
