"""Jobs over the module measurement feed: snapshot, modelling table and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.session import checkpoint_root, scratch_path
from tabclass.sources import modules as feed
from tabclass.sources.tables import read_table


def _modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modules")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshot: the latest measurement of every module."""
    return feed.module_snapshot(_modules(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated modelling table over the snapshot."""
    return feed.labelled_modules(snapshot(spark, data_dir))


def maintained_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a new snapshot table below the checkpoint folder, and read it."""
    path = scratch_path(spark, "snapshot")
    feed.upsert_snapshot(spark, _modules(spark, data_dir), path)
    return feed.read_snapshot(spark, path)


def published_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated modelling table and its quarantine; return the table as written."""
    path = scratch_path(spark, "labelled")
    feed.write_labelled(maintained_snapshot(spark, data_dir), f"{path}/table", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/table")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw label of every module, from a scan of the three columns that decide it."""
    return feed.module_snapshot(_modules(spark, data_dir).select("module_id", "measured_at", "defects"))


def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, checkpointed to the cluster's checkpoint folder.

    Jobs that read the table several times (profiling, splitting, model fitting) start
    from this fixed copy: every branch sees the same rows and the plan stays small.
    """
    checkpoint_root(spark)
    return labelled(spark, data_dir).checkpoint(eager=True)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.module_quarantine(snapshot(spark, data_dir))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.label_encoding(labels(spark, data_dir))


def metric_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.metric_text_audit(snapshot(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.missing_counts(snapshot(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.select_features(_modules(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.table_profile(_modules(spark, data_dir))


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.duplicate_measurements(_modules(spark, data_dir))
