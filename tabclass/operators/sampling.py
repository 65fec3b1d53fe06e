"""Seeded stratified hold-out splits and cross-validation folds.

Draws come from :mod:`tabclass.functions.hashing`, so the same input and seed give the
same split whatever the partitioning or row order.  Ranks within a class use
:func:`tabclass.operators.ranking.position_in_group` with buckets taken from the top bits
of the hash, so a large class is never ranked in a single task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.hashing import HASH_BITS, seeded_hash
from tabclass.operators.ranking import bucket_count, position_in_group


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class; one small aggregate whose size is the number of classes."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(f * n) in total, shared by largest remainder."""
    n = sum(counts.values())
    frac = Fraction(str(test_fraction))
    n_test = math.ceil(frac * n)
    shares = {c: Fraction(n_test * m, n) for c, m in counts.items()} if n else {}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    rest = n_test - sum(quotas.values())
    by_remainder = sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), c))
    for c in by_remainder[:rest]:
        quotas[c] += 1
    return quotas


def _ranked(df: DataFrame, key: str, label: str, seed: int, purpose: str,
            largest_class: int) -> DataFrame:
    bits = max(0, math.ceil(math.log2(bucket_count(largest_class))))
    h = seeded_hash(seed, purpose, key)
    tagged = df.withColumn("_h", h)
    bucket = F.shiftright(F.col("_h"), HASH_BITS - bits) if bits else F.lit(0)
    return position_in_group(tagged, [label], bucket, [F.col("_h"), F.col(key)],
                             out="_pos", small_groups=True)


def stratified_split(df: DataFrame, key: str = "module_id", label: str = "label",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): per class, the rows with the smallest seeded hash
    fill that class's test quota."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_fraction)
    ranked = _ranked(df, key, label, seed, "split", max(counts.values(), default=0))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return (ranked.withColumn("split", F.when(F.col("_pos") < quota, "test").otherwise("train"))
            .drop("_h", "_pos"))


def stratified_folds(df: DataFrame, k: int = 10, key: str = "module_id",
                     label: str = "label", seed: int = 42, purpose: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one.

    Rows of a class take consecutive folds in seeded-hash order, starting where the
    previous class stopped, so the folds are also balanced overall.
    """
    counts = class_counts(df, label)
    small = {c: n for c, n in counts.items() if n < k}
    if small:
        raise ValueError(f"each class needs at least {k} rows for {k} folds; got {small}")
    ranked = _ranked(df, key, label, seed, purpose, max(counts.values(), default=0))
    offset, start = F.lit(0), 0
    for c in sorted(counts):
        offset = F.when(F.col(label) == c, F.lit(start)).otherwise(offset)
        start += counts[c]
    return (ranked.withColumn("fold", F.pmod(offset + F.col("_pos"), F.lit(k)).cast("int"))
            .drop("_h", "_pos"))


def split_summary(split: DataFrame, label: str = "label", classes: tuple[int, ...] = (0, 1)
                  ) -> DataFrame:
    """Rows per split and class (every pair present) and percent of the split."""
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    grid = split.sparkSession.createDataFrame(
        [(s, c) for s in ("train", "test") for c in classes], f"split string, {label} int")
    full = grid.join(counts, ["split", label], "left").fillna(0, ["n"])
    per_split = full.groupBy("split").agg(F.sum("n").alias("_tot"))
    return (full.join(per_split, "split")
            .select("split", label, F.col("n").cast("long").alias("n"),
                    F.when(F.col("_tot") > 0, F.lit(100.0) * F.col("n") / F.col("_tot"))
                    .alias("pct")))
