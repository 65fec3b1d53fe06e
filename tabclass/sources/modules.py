"""The module measurement feed: current snapshot, typed modelling table and audits.

The feed delivers one row per measurement of a module.  A module can be measured again
later (new values, later ``measured_at``), a measurement can be delivered twice (exact
copies), and rows can arrive late.  The snapshot keeps the latest measurement of every
module; the modelling table types its features and label and sets aside rows whose label
cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.parsing import (
    DECIMAL_PATTERN, encode_label, nan_to_null, parse_decimal, strip_ws)

KEY = "module_id"
LABEL_SOURCE = "defects"
LABEL = "label"

# Metric columns of the feed, in stored order: 16 numeric metrics, then 5 delivered as text.
NUMERIC_METRICS = [
    "loc", "v_g", "ev_g", "iv_g", "n", "v", "l", "d", "i", "e", "b", "t",
    "lo_code", "lo_comment", "lo_blank", "loc_code_and_comment",
]
TEXT_METRICS = ["uniq_op", "uniq_opnd", "total_op", "total_opnd", "branch_count"]
FEATURES = NUMERIC_METRICS + TEXT_METRICS

# Descriptive columns that are never features.
DESCRIPTIVE = ["module_id", "system_id", "module_path", "measured_at", "ingested_at"]

# So many versions of a snapshot table are merged into one at a time.
MERGED_VERSIONS = 16


def module_snapshot(modules: DataFrame) -> DataFrame:
    """Latest measurement of every module, all columns unchanged.

    Rows are ranked by ``measured_at`` for each ``module_id``.  Spark drops all but the first before
    they are dealt out too, so a module measured very often never sends
    all of its rows to one task; arrival time plays no part, so a late, older
    measurement never replaces a newer one.  Rows equal in key and time are copies, so
    the winner is unique.
    """
    latest = Window.partitionBy(KEY).orderBy(F.desc("measured_at"))
    return modules.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).drop("_rank")


def merge_snapshot(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by module id; idempotent and order-free."""
    rows = updates if current is None else current.unionByName(updates)
    return module_snapshot(rows)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(hconf)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def _first_merged(version: int) -> int:
    """The earliest version whose rows ``version`` holds too: every 16th one holds 16 versions, every 256th one 256, and so on."""
    end, merged = version + 1, 1
    while end % (merged * MERGED_VERSIONS) == 0:
        merged *= MERGED_VERSIONS
    return end - merged


def _read_versions(spark: SparkSession, path: str, versions: list[int]) -> DataFrame | None:
    """The rows of some versions, each read where it was merged last; a module may occur in several of them."""
    parts: list[str] = []
    before = float("inf")
    for v in sorted(versions, reverse=True):
        if v < before:
            parts.append(f"{path.rstrip('/')}/v={v:08d}")
            before = _first_merged(v)
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    return rows if len(parts) == 1 else module_snapshot(rows)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The snapshot as of the newest complete version of its table, or None if there is none."""
    return _read_versions(spark, path, _versions(spark, path))


def upsert_snapshot(spark: SparkSession, updates: DataFrame, path: str,
                    version: int | None = None) -> int:
    """Merge ``updates`` into the snapshot table at ``path`` and write a new version.

    A version is a Parquet folder that holds its own updates, or from time to time those of a run of
    versions, merged.  So a long run of updates does not rewrite the whole table each time, and a
    reader merges few folders.  Only folders with a ``_SUCCESS`` marker count, so a stopped write
    never becomes visible and a restart simply writes it again.  Passing ``version`` (for
    example a micro-batch id) makes a repeated call a no-op.  Returns the version that holds the result.
    """
    versions = _versions(spark, path)
    if version is not None and version in versions:
        return version
    target = (versions[-1] + 1 if versions else 0) if version is None else version
    recent = _read_versions(spark, path, [v for v in versions if _first_merged(target) <= v < target])
    merged = merge_snapshot(recent, updates)
    merged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={target:08d}")
    return target


def typed_features(df: DataFrame) -> list[Column]:
    """The 21 features as doubles: NaN becomes null, text metrics are parsed."""
    return ([nan_to_null(F.col(c).cast("double")).alias(c) for c in NUMERIC_METRICS]
            + [parse_decimal(c).alias(c) for c in TEXT_METRICS])


def labelled_modules(snapshot: DataFrame) -> DataFrame:
    """Modelling table: key, system, 21 typed features and a 0/1 label.

    Rows whose label is missing or not a yes/no value are dropped here and listed by
    :func:`module_quarantine`.
    """
    return (snapshot
            .select(F.col(KEY), F.col("system_id"), *typed_features(snapshot),
                    encode_label(LABEL_SOURCE).alias(LABEL))
            .filter(F.col(LABEL).isNotNull()))


def typed_measurements(modules: DataFrame) -> DataFrame:
    """Every measurement with its times, typed features and label; the label is null where it cannot be read."""
    return modules.select(KEY, "measured_at", "ingested_at", *typed_features(modules), encode_label(LABEL_SOURCE).alias(LABEL))


def module_quarantine(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows without a usable label, with the reason."""
    trimmed = strip_ws(LABEL_SOURCE)
    return (snapshot
            .filter(encode_label(LABEL_SOURCE).isNull())
            .select(F.col(KEY), F.col("system_id"), F.col(LABEL_SOURCE).alias("raw_label"),
                    F.when(F.col(LABEL_SOURCE).isNull() | (trimmed == ""), F.lit("missing"))
                    .otherwise(F.lit("unmapped")).alias("reason")))


def write_labelled(snapshot: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the validated modelling table and its quarantine side by side."""
    labelled_modules(snapshot).write.mode("overwrite").parquet(table_path)
    module_quarantine(snapshot).write.mode("overwrite").parquet(quarantine_path)


def label_encoding(snapshot: DataFrame) -> DataFrame:
    """Each stored label spelling, how often it occurs and the class it maps to."""
    return (snapshot.groupBy(F.col(LABEL_SOURCE).alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("raw_label", "n", encode_label("raw_label").alias("label")))


def metric_text_audit(snapshot: DataFrame) -> DataFrame:
    """For each text metric: numbers, ``?`` markers, empties, junk and padded numbers."""
    aggs = []
    for c in TEXT_METRICS:
        t = strip_ws(c)
        is_number = t.rlike(DECIMAL_PATTERN)
        is_empty = F.col(c).isNull() | (t == "")
        aggs += [
            F.count_if(is_number).alias(f"{c}__number"),
            F.count_if(t == "?").alias(f"{c}__marker"),
            F.count_if(is_empty).alias(f"{c}__empty"),
            F.count_if(~is_empty & ~is_number & (t != "?")).alias(f"{c}__other"),
            F.count_if(is_number & (t != F.col(c))).alias(f"{c}__padded"),
        ]
    one = snapshot.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(f"{c}__{k}").alias(f"n_{k}")
                   for k in ("number", "marker", "empty", "other", "padded")])
        for c in TEXT_METRICS])
    return one.select(F.inline(rows))


def select_features(modules: DataFrame, label: str = LABEL_SOURCE) -> DataFrame:
    """Feature columns of the module table with their stored type and whether they are cast."""
    if label not in modules.columns:
        raise ValueError(f"label column {label!r} is missing")
    types = {f.name: f.dataType.simpleString() for f in modules.schema.fields}
    rows = []
    for c in [c for c in modules.columns if c in FEATURES]:
        rows.append(F.struct(F.lit(len(rows) + 1).alias("position"), F.lit(c).alias("feature"),
                             F.lit(types[c]).alias("source_type"),
                             F.lit(c in TEXT_METRICS).alias("cast")))
    # One row per feature, derived from the table's own schema.
    return modules.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(F.array(*rows)))


def table_profile(modules: DataFrame) -> DataFrame:
    """Shape and column types of the raw table, marking the feature columns."""
    fields = modules.schema.fields
    n_features = sum(1 for f in fields if f.name in FEATURES)
    meta = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.lit(f.name in FEATURES).alias("is_feature"))
        for i, f in enumerate(fields)])
    return (modules.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(meta), "n_rows",
                    F.lit(len(fields)).alias("n_columns"), F.lit(n_features).alias("n_features")))


def duplicate_measurements(modules: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per system: raw rows, repeated rows, distinct measurements and modules, late rows."""
    late = F.col("ingested_at") > F.col("measured_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    per_measurement = (modules
                       .groupBy("system_id", KEY, "measured_at")
                       .agg(F.count(F.lit(1)).alias("rows"),
                            F.max(late.cast("int")).alias("late")))
    per_module = (per_measurement.groupBy("system_id", KEY)
                  .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("measurements"),
                       F.sum(F.coalesce("late", F.lit(0))).alias("late")))
    return (per_module.groupBy("system_id")
            .agg(F.sum("rows").alias("n_rows"),
                 F.sum("measurements").alias("n_measurements"),
                 F.count(F.lit(1)).alias("n_modules"),
                 F.count_if(F.col("measurements") >= 2).alias("n_remeasured"),
                 F.sum("late").alias("n_late"))
            .select("system_id", F.col("n_rows").cast("long"),
                    (F.col("n_rows") - F.col("n_measurements")).cast("long").alias("n_repeats"),
                    F.col("n_measurements").cast("long"), "n_modules", "n_remeasured",
                    F.col("n_late").cast("long")))


def missing_counts(snapshot: DataFrame) -> DataFrame:
    """Missing cells per snapshot column, label included; only columns with any missing."""
    aggs = []
    names = []
    for f in snapshot.schema.fields:
        c = f.name
        if c in NUMERIC_METRICS:
            miss = F.col(c).isNull() | F.isnan(F.col(c))
        elif c in TEXT_METRICS:
            miss = parse_decimal(c).isNull()
        elif c == LABEL_SOURCE:
            miss = encode_label(c).isNull()
        else:
            miss = F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"m{len(names)}"))
        names.append(c)
    one = snapshot.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing"))
                     for i, c in enumerate(names)])
    return (one.select(F.inline(rows), "_rows")
            .filter(F.col("n_missing") > 0)
            .select("column", "n_missing",
                    (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("pct")))
