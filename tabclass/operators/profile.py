"""Profiling of a labelled table: statistics, quartiles, histograms, outliers, correlations.

Inputs are a wide table with numeric feature columns and a 0/1 ``label``.  Statistics that
need every value of a feature (quartiles, outlier counts) work on the long form
``(group..., feature, value)``; moments and correlations are single aggregations with
map-side combining.  Nothing collects a feature's values in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.matrix import PAIR_SCHEMA, pairwise_moments
from tabclass.functions.stats import correlation_p_value, pearson, significance

QUARTILES = (0.25, 0.5, 0.75)


# ---------------------------------------------------------------- reshaping

def melt(df: DataFrame, features: list[str], ids: list[str]) -> DataFrame:
    """Wide to long: one row per input row and feature, nulls kept."""
    return df.unpivot(ids, features, "feature", "value")


# ---------------------------------------------------------------- exact quantiles

# Largest number of distinct values per group for which the quantiles are computed by
# Spark's exact ``percentile`` aggregate (which keeps a group's distinct values in one
# task's memory); wider groups take the bucketed path.
MAX_DISTINCT_IN_MEMORY = 1_000_000


def exact_quantiles(long: DataFrame, group_cols: list[str], value: str = "value",
                    probs: tuple[float, ...] = QUARTILES, names: list[str] | None = None,
                    max_distinct: int = MAX_DISTINCT_IN_MEMORY) -> DataFrame:
    """Linearly interpolated quantiles per group: position (m-1)p of m sorted values.

    A sketch pass measures the widest group.  When every group has at most
    ``max_distinct`` distinct values, Spark's exact ``percentile`` runs as one
    aggregation (value counts combine map-side); otherwise :func:`bucketed_quantiles`
    orders the values in bounded buckets.  Groups without non-null values give no row.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    vals = long.filter(F.col(value).isNotNull())
    widest = (vals.groupBy(*group_cols)
              .agg(F.approx_count_distinct(value, 0.05).alias("_d"))
              .agg(F.max("_d")).first()[0])
    if widest is not None and widest * 1.2 > max_distinct:
        return bucketed_quantiles(long, group_cols, value, probs, names=names)
    agg = vals.groupBy(*group_cols).agg(
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).alias("_q"))
    return agg.select(*group_cols, *[F.col("_q")[k].alias(names[k]) for k in range(len(probs))])


def bucketed_quantiles(long: DataFrame, group_cols: list[str], value: str = "value",
                       probs: tuple[float, ...] = QUARTILES, buckets: int = 64,
                       names: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, exact, without holding a group in memory.

    The p-quantile of m sorted values sits at position (m-1)p.  Values are first reduced
    to counts per distinct value.  An approximate sketch per group gives bucket bounds;
    counts per bucket and their running sum locate the buckets that hold the target
    positions, and only those buckets are ordered exactly.  Groups with no non-null
    value give no row.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    g = list(group_cols)
    vals = long.filter(F.col(value).isNotNull())
    # The distinct-value counts are read several times below; checkpointing them keeps
    # the input from being recomputed for every branch and keeps the plan small.
    distinct = (vals.groupBy(*g, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
                .checkpoint(eager=True))
    qs = [i / buckets for i in range(1, buckets)]
    # Bounds split the distinct values, which are what the exact step orders.
    bounds = distinct.groupBy(*g).agg(F.percentile_approx("_v", qs, 1000).alias("_bounds"))
    tagged = (distinct.join(F.broadcast(bounds), g)
              .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
              .drop("_bounds"))
    per_b = tagged.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = per_b.select(*g, "_b", "_bc", F.coalesce(F.sum("_bc").over(w), F.lit(0)).alias("_off"))
    totals = per_b.groupBy(*g).agg(F.sum("_bc").alias("_m"))
    pos = [(F.col("_m") - 1) * F.lit(p) for p in probs]
    targets = totals.select(*g, "_m", F.inline(F.array(*[
        F.struct(F.lit(k).alias("_k"), F.lit(side).alias("_side"),
                 (F.floor(pos[k]) if side == 0 else F.ceil(pos[k])).cast("long").alias("_t"))
        for k in range(len(probs)) for side in (0, 1)])))
    located = (targets.join(offs, g)
               .filter((F.col("_t") >= F.col("_off")) & (F.col("_t") < F.col("_off") + F.col("_bc")))
               .select(*g, "_k", "_side", "_t", "_b"))
    need = located.select(*g, "_b").distinct()
    w2 = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = (tagged.join(need, [*g, "_b"], "left_semi")
             .join(offs.select(*g, "_b", "_off"), [*g, "_b"])
             .withColumn("_start", F.col("_off") + F.coalesce(F.sum("_c").over(w2), F.lit(0))))
    hits = (local.join(located, [*g, "_b"])
            .filter((F.col("_t") >= F.col("_start")) & (F.col("_t") < F.col("_start") + F.col("_c")))
            .select(*g, "_k", "_side", "_v"))
    picked = hits.groupBy(*g).agg(*[
        F.max(F.when((F.col("_k") == k) & (F.col("_side") == side), F.col("_v"))).alias(f"_v{k}_{side}")
        for k in range(len(probs)) for side in (0, 1)])
    out = picked.join(totals, g)
    cols = []
    for k, p in enumerate(probs):
        frac = (F.col("_m") - 1) * F.lit(p) - F.floor((F.col("_m") - 1) * F.lit(p))
        lo, hi = F.col(f"_v{k}_0"), F.col(f"_v{k}_1")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(names[k]))
    return out.select(*g, *cols)


def approx_quantiles(long: DataFrame, group_cols: list[str], value: str = "value",
                     probs: tuple[float, ...] = QUARTILES, accuracy: int = 10000,
                     names: list[str] | None = None) -> DataFrame:
    """Quantiles from a bounded-memory sketch: each is a present value whose rank is within
    m / ``accuracy`` of the exact position.  One aggregation pass."""
    names = names or [f"q{i}" for i in range(len(probs))]
    agg = (long.groupBy(*group_cols)
           .agg(F.count(value).alias("n"),
                F.percentile_approx(value, list(probs), accuracy).alias("_q")))
    return agg.select(*group_cols, "n",
                      *[F.col("_q")[k].alias(names[k]) for k in range(len(probs))])


# ---------------------------------------------------------------- summaries

def feature_moments(long: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and feature: rows, non-null count, mean, sample and population std, min, max."""
    v = F.col("value")
    return (long.groupBy(*group_cols, "feature")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("std"), F.stddev_pop(v).alias("std_pop"),
                 F.min(v).alias("min"), F.max(v).alias("max")))


def describe(df: DataFrame, features: list[str], group_cols: list[str] | None = None,
             id_col: str = "module_id") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per (group, feature)."""
    g = list(group_cols or [])
    long = melt(df, features, [id_col, *g])
    moments = feature_moments(long, g)
    quart = exact_quantiles(long, [*g, "feature"], names=["q1", "median", "q3"])
    return (moments.join(quart, [*g, "feature"], "left")
            .select(*g, "feature", "n", "mean", "std", "min", "q1", "median", "q3", "max"))


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Count and percent per class (0 and 1 always present) and the negatives/positives ratio."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 F.count_if(F.col(label) == 0).alias("_n0"),
                 F.count_if(F.col(label) == 1).alias("_n1"))
    ratio = F.when((F.col("_n0") > 0) & (F.col("_n1") > 0), F.col("_n0") / F.col("_n1"))
    rows = F.array(F.struct(F.lit(0).alias("label"), F.col("_n0").alias("n")),
                   F.struct(F.lit(1).alias("label"), F.col("_n1").alias("n")))
    return one.select(F.inline(rows), "_rows", ratio.alias("imbalance_ratio")).select(
        "label", "n", F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("n") / F.col("_rows"))
        .alias("pct"), "imbalance_ratio")


def class_balance_by(df: DataFrame, group_cols: list[str], label: str = "label") -> DataFrame:
    """Rows, positives, percent positive and imbalance ratio per group."""
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col(label) == 1).alias("n_pos"))
    return agg.select(*group_cols, "n", "n_pos",
                      (F.lit(100.0) * F.col("n_pos") / F.col("n")).alias("pct_pos"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n")),
                             (F.col("n") - F.col("n_pos")) / F.col("n_pos")).alias("imbalance_ratio"))


def class_histograms(df: DataFrame, features: list[str], bins: int = 30,
                     id_col: str = "module_id", label: str = "label") -> DataFrame:
    """Density histograms per feature and class over that class's own value range.

    Equal-width bins; the last bin is closed; a constant range becomes value +/- 0.5.
    Every bin of a (feature, class) with values is present, empty ones with n = 0.
    """
    long = melt(df, features, [id_col, label]).filter(F.col("value").isNotNull())
    ranges = (long.groupBy("feature", label)
              .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                   F.count(F.lit(1)).alias("_m")))
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        "feature", label, "_m",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    ranges = ranges.withColumn("_step", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_step"))

    x = F.col("value")
    b0 = F.least(F.floor((x - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))),
                 F.lit(bins - 1))
    binned = long.join(F.broadcast(ranges), ["feature", label]).withColumn("_b0", b0)
    b1 = F.when(x < edge(F.col("_b0")), F.col("_b0") - 1).otherwise(F.col("_b0"))
    binned = binned.withColumn("_b1", b1)
    b2 = F.when((x >= edge(F.col("_b1") + 1)) & (F.col("_b1") != bins - 1),
                F.col("_b1") + 1).otherwise(F.col("_b1"))
    counts = (binned.groupBy("feature", label, b2.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["feature", label, "bin"], "left")
            .select("feature", label, "bin", edge(F.col("bin")).alias("lo"),
                    edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    (F.coalesce(F.col("n"), F.lit(0)) / (F.col("_m") * F.col("_step")))
                    .alias("density")))


# ---------------------------------------------------------------- outliers

def iqr_outliers(df: DataFrame, features: list[str], id_col: str = "module_id",
                 whisker: float = 1.5) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per feature, ranked by count."""
    long = melt(df, features, [id_col])
    quart = exact_quantiles(long, ["feature"], probs=(0.25, 0.75), names=["q1", "q3"])
    fences = quart.select("feature", "q1", "q3",
                          (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
                          (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("hi_fence"))
    outside = (F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))
    # The fence table has one row per feature, so broadcasting it is bounded.
    counts = (long.join(F.broadcast(fences.select("feature", "lo_fence", "hi_fence")),
                        "feature", "left")
              .groupBy("feature")
              .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(outside).alias("n_outliers")))
    w = Window.orderBy(F.desc("n_outliers"), F.asc("feature"))
    return (counts.join(fences, "feature", "left")
            .withColumn("pct", F.lit(100.0) * F.col("n_outliers") / F.col("_rows"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "feature", "q1", "q3", "lo_fence", "hi_fence", "n_outliers", "pct"))


def zscored(df: DataFrame, features: list[str], id_col: str = "module_id") -> DataFrame:
    """Long form with z = (x - mean) / population std over each feature's non-null values
    (std 1 when it is 0); nulls are dropped, not filled."""
    long = melt(df, features, [id_col]).filter(F.col("value").isNotNull())
    stats = (long.groupBy("feature")
             .agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_s")))
    scale = F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s"))
    return (long.join(F.broadcast(stats), "feature")
            .select(id_col, "feature", "value", ((F.col("value") - F.col("_mean")) / scale).alias("z")))


def boxplot_stats(z: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (farthest values within the fences) and flier counts of z."""
    quart = exact_quantiles(z, ["feature"], value="z", names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    limits = quart.select("feature", "q1", "median", "q3",
                          (F.col("q1") - whisker * iqr).alias("_lo"),
                          (F.col("q3") + whisker * iqr).alias("_hi"))
    whiskers = (z.join(F.broadcast(limits.select("feature", "_lo", "_hi")), "feature")
                .groupBy("feature")
                .agg(F.min(F.when(F.col("z") >= F.col("_lo"), F.col("z"))).alias("whisker_lo"),
                     F.max(F.when(F.col("z") <= F.col("_hi"), F.col("z"))).alias("whisker_hi")))
    stats = limits.join(whiskers, "feature")
    fliers = (z.join(F.broadcast(stats.select("feature", "whisker_lo", "whisker_hi")), "feature")
              .groupBy("feature")
              .agg(F.count_if((F.col("z") < F.col("whisker_lo"))
                              | (F.col("z") > F.col("whisker_hi"))).alias("n_fliers")))
    return (stats.join(fliers, "feature")
            .select("feature", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers"))


def flier_rows(z: DataFrame, stats: DataFrame, id_col: str = "module_id") -> DataFrame:
    """The individual values outside their feature's whiskers."""
    return (z.join(F.broadcast(stats.select("feature", "whisker_lo", "whisker_hi")), "feature")
            .filter((F.col("z") < F.col("whisker_lo")) | (F.col("z") > F.col("whisker_hi")))
            .select("feature", id_col, "value", "z"))


# ---------------------------------------------------------------- correlations

def label_correlation(df: DataFrame, features: list[str], group_cols: list[str] | None = None,
                      id_col: str = "module_id", label: str = "label") -> DataFrame:
    """Point-biserial r of each feature with the label after filling nulls with the mean.

    Means come from one aggregation and are joined back by (group, feature); r uses
    Spark's stable co-moment aggregates.  r is null for a constant side or n < 3.
    Adds the two-sided p-value and significance stars, and ranks by |r| within the group.
    """
    g = list(group_cols or [])
    long = melt(df, features, [id_col, *g, label])
    means = long.groupBy(*g, "feature").agg(
        F.avg("value").alias("_mean"), (F.min("value") < F.max("value")).alias("_varies"))
    filled = F.coalesce(F.col("value"), F.col("_mean"))
    # One row for each feature and group: small, and no shuffle of rows by a few keys.
    stats = (long.join(F.broadcast(means), [*g, "feature"])
             .groupBy(*g, "feature")
             .agg(F.count(F.lit(1)).alias("n"),
                  pearson(F.col(label).cast("double"), filled).alias("_r"),
                  F.first("_varies").alias("_varies")))
    r = F.when((F.col("n") >= 3) & F.col("_varies"), F.col("_r"))
    # |r| is rounded before ranking so features tied up to float noise order by name.
    w = Window.partitionBy(*g).orderBy(F.desc_nulls_last(F.round(F.abs("r"), 12)),
                                       F.asc("feature"))
    out = (stats.withColumn("r", r)
           .withColumn("p_value", correlation_p_value(F.col("r"), F.col("n")))
           .withColumn("significance", significance(F.col("p_value")))
           .withColumn("rank", F.row_number().over(w).cast("int")))
    return out.select(*g, "rank", "feature", "n", "r", "p_value", "significance")


def correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r for every unordered feature pair over pairwise-complete rows.

    Each task reduces its partition to pairwise sums with NumPy (values shifted by the
    global means); the per-partition partials, one row per pair, are summed by a small
    aggregation.  r is null when fewer than two rows are complete or a side is constant
    over them.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in features]).first()
    centre = [float(means[c]) if means[c] is not None else 0.0 for c in features]
    cols = list(features)

    def partial(batches):
        return pairwise_moments(batches, cols, centre)

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(partial, PAIR_SCHEMA)
    sums = (parts.groupBy("feature_a", "feature_b")
            .agg(F.sum("n").alias("n_pairs"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"),
                 F.sum("saa").alias("saa"), F.sum("sbb").alias("sbb"), F.sum("sab").alias("sab"),
                 F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
                 F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b")))
    n = F.col("n_pairs")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = (n >= 2) & (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    return sums.select("feature_a", "feature_b", n.cast("long").alias("n_pairs"), r.alias("r"))
