"""The profiling job over the modelling table: per-feature statistics and report tables.

All jobs read the validated modelling table (latest measurement per module, typed
features, 0/1 label) and never split it: profiling describes the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.parsing import encode_label
from tabclass.operators import profile as P
from tabclass.operators.wide_profile import feature_summary
from tabclass.plans.feed import labelled, labelled_table, labels
from tabclass.session import scratch_path
from tabclass.sources.modules import FEATURES
from tabclass.sources.tables import read_table

TOP_OUTLIER_FEATURES = 10


def melt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form: one row per module and feature with value and label."""
    return P.melt(labelled(spark, data_dir), FEATURES, ["module_id", "label"]).select(
        "module_id", "feature", "value", "label")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(labelled_table(spark, data_dir), FEATURES)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = labels(spark, data_dir).select(encode_label("defects").alias("label"))
    return P.class_distribution(raw.filter("label is not null"))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_histograms(labelled_table(spark, data_dir), FEATURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.iqr_outliers(labelled_table(spark, data_dir), FEATURES)


def top_outlier_boxplots(table: DataFrame, k: int = TOP_OUTLIER_FEATURES
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Box-plot numbers of the k features with most outliers, their z long form and ranks."""
    ranks = (P.iqr_outliers(table, FEATURES).filter(F.col("rank") <= k)
             .select("rank", "feature").checkpoint(eager=True))
    # At most k feature names: a bounded list taken to the driver to prune the columns.
    top = [r["feature"] for r in ranks.collect()]
    z = P.zscored(table, top).checkpoint(eager=True)
    stats = P.boxplot_stats(z).join(F.broadcast(ranks), "feature")
    return stats, z, ranks


def outlier_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, _, _ = top_outlier_boxplots(labelled_table(spark, data_dir))
    return stats.select("rank", "feature", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                        "n_fliers")


def outlier_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, z, _ = top_outlier_boxplots(labelled_table(spark, data_dir))
    return P.flier_rows(z, stats)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_correlation(labelled_table(spark, data_dir), FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(labelled(spark, data_dir), FEATURES)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles (rank error at most 1e-4 of the count) for very large inputs."""
    long = P.melt(labelled(spark, data_dir), FEATURES, ["module_id"])
    return P.approx_quantiles(long, ["feature"], names=["q1", "median", "q3"]).select(
        "feature", "n", "q1", "median", "q3")


def _systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "systems").select("system_id", "system_name")


def describe_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = P.describe(labelled_table(spark, data_dir), FEATURES, ["system_id"])
    return (stats.join(_systems(spark, data_dir), "system_id", "left")
            .select("system_id", "system_name", "feature", "n", "mean", "std", "min", "q1",
                    "median", "q3", "max"))


def class_distribution_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    bal = P.class_balance_by(labelled(spark, data_dir), ["system_id"])
    return (bal.join(_systems(spark, data_dir), "system_id", "left")
            .select("system_id", "system_name", "n", "n_pos", "pct_pos", "imbalance_ratio"))


def label_correlation_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return (P.label_correlation(labelled_table(spark, data_dir), FEATURES, ["system_id"])
            .select("system_id", "feature", "n", "r", "rank"))


def eda_summary(table: DataFrame) -> DataFrame:
    """One row per feature: missing count, statistics, outliers and label correlation."""
    return feature_summary(table, FEATURES)


def write_eda_reports(table: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the profiling report tables from one consistent, checkpointed read of ``table``.

    The input is checkpointed to the cluster's checkpoint folder first, so every report
    sees the same rows even if the source changes while the job runs.  Returns the path
    of each written table.
    """
    fixed = table.checkpoint(eager=True)
    reports = {
        "feature_summary": eda_summary(fixed),
        "class_distribution": P.class_distribution(fixed),
        "class_histograms": P.class_histograms(fixed, FEATURES),
        "outlier_boxplot_stats": top_outlier_boxplots(fixed)[0],
        "correlation_matrix": P.correlation_matrix(fixed, FEATURES),
    }
    paths = {}
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_summary(labelled_table(spark, data_dir))


def published_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables of the profiling job, and return the summary by feature."""
    paths = write_eda_reports(labelled_table(spark, data_dir), scratch_path(spark, "eda"))
    return spark.read.parquet(paths["feature_summary"])


#: Report tables that plots are drawn from, and the columns that identify their rows.
REPORT_KEYS = {
    "class_distribution": ["label"],
    "class_histograms": ["feature", "label", "bin"],
    "outlier_boxplot_stats": ["feature"],
    "correlation_matrix": ["feature", "feature_b"],
}


def report_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The written report tables in one long table: a row for each of their values, with its path."""
    parts = []
    for report, keys in REPORT_KEYS.items():
        table = spark.read.parquet(paths[report]).withColumnRenamed("feature_a", "feature")
        key = lambda name, kind: (F.col(name) if name in keys else F.lit(None)).cast(kind).alias(name)
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                           for c in table.columns if c not in keys])
        parts.append(table.select(
            F.lit(report).alias("report"), F.lit(paths[report]).alias("path"), key("feature", "string"),
            key("feature_b", "string"), key("label", "int"), key("bin", "int"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def eda_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return the report tables as it wrote them."""
    return report_tables(spark, write_eda_reports(labelled_table(spark, data_dir), scratch_path(spark, "eda")))


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and feature: count, mean, sample std, min, quartiles and max — the
    class-conditional view behind the per-class histograms."""
    return P.describe(labelled_table(spark, data_dir), FEATURES, ["label"]).select(
        "label", "feature", "n", "mean", "std", "min", "q1", "median", "q3", "max")
