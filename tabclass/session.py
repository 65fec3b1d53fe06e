"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tabclass", driver_memory: str = "16g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time and splits
    skewed join partitions; timestamps are read and written in UTC.  ``checkpoint_dir`` is
    the shared folder for checkpoints and intermediate tables; a cluster's own setting
    (``spark.checkpoint.dir``) comes first.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the jobs never fall back to a machine-local
    folder, so a session without the setting is an error.
    """
    own = spark.sparkContext.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or own
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    if not own:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tabclass-{purpose}-{uuid.uuid4().hex[:12]}"
