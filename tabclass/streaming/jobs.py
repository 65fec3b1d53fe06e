"""Streaming jobs over the measurement feed, the score log and ARFF exports."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabclass.functions.parsing import encode_label
from tabclass.operators.models import GaussianNB
from tabclass.operators.preprocess import Standardizer
from tabclass.sources import arff
from tabclass.sources.csv import list_children, path_exists
from tabclass.sources.modules import (FEATURES, read_snapshot, typed_features,
                                      upsert_snapshot)


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output under its own id; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path) or not any(n.startswith("batch_id=") for n in
                                                 list_children(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- module snapshot

def start_snapshot(stream: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the snapshot table by module id.

    The batch id is the snapshot version, so a replayed batch finds its version already
    written and is skipped; the merge keeps the greatest ``measured_at`` per module, so
    late, older measurements never win.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(batch.sparkSession, batch, table_path, version=batch_id)

    return _run(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


def snapshot_result(spark: SparkSession, table_path: str) -> DataFrame | None:
    return read_snapshot(spark, table_path)


# ---------------------------------------------------------------- class counts

COUNT_SCHEMA = "system_id long, label int, n long"


def start_class_counts(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Running measurements and distinct modules per system and label.

    Two queries share the source: one drops repeated measurements (module id, time)
    and counts them, the other drops repeated (system, label, module) triples and
    counts modules.  Both keep their seen keys in the state store, so repeats arriving in
    later micro-batches count once; per-batch counts are written under the batch id.
    """
    labelled = (stream.select("system_id", "module_id", "measured_at",
                              encode_label("defects").alias("label"))
                .filter(F.col("label").isNotNull()))
    measurements = labelled.dropDuplicates(["module_id", "measured_at"])
    modules = labelled.dropDuplicates(["system_id", "label", "module_id"])

    def counter(sub: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            counts = batch.groupBy("system_id", "label").agg(F.count(F.lit(1)).alias("n"))
            _write_batch(counts, f"{out_path}/{sub}", batch_id)
        return write

    return [
        _run(measurements.writeStream.foreachBatch(counter("measurements")),
             f"{checkpoint}/measurements", available_now),
        _run(modules.writeStream.foreachBatch(counter("modules")),
             f"{checkpoint}/modules", available_now),
    ]


def class_counts_result(spark: SparkSession, out_path: str) -> DataFrame:
    n = (_read_batches(spark, f"{out_path}/measurements", COUNT_SCHEMA)
         .groupBy("system_id", "label").agg(F.sum("n").alias("n")))
    m = (_read_batches(spark, f"{out_path}/modules", COUNT_SCHEMA)
         .groupBy("system_id", "label").agg(F.sum("n").alias("n_modules")))
    return n.join(m, ["system_id", "label"], "left").select(
        "system_id", "label", F.col("n").cast("long"), F.col("n_modules").cast("long"))


# ---------------------------------------------------------------- score monitor

MONITOR_SCHEMA = "run_id long, tn long, fp long, fn long, tp long, n_scored long"


def start_score_monitor(stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running confusion counts per run; re-logged score rows count once."""
    events = stream.dropDuplicates(["score_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        y, p = F.col("label"), F.col("prediction")
        counts = batch.groupBy("run_id").agg(
            F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if(F.col("score").isNotNull()).alias("n_scored"))
        _write_batch(counts, out_path, batch_id)

    return _run(events.writeStream.foreachBatch(write), checkpoint, available_now)


def score_monitor_result(spark: SparkSession, out_path: str) -> DataFrame:
    return (_read_batches(spark, out_path, MONITOR_SCHEMA).groupBy("run_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp", "n_scored")]))


# ---------------------------------------------------------------- defect scoring

def start_defect_scoring(stream: DataFrame, standardizer: Standardizer, model: GaussianNB,
                         out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score each distinct measurement once with the fitted naive Bayes model.

    Repeated measurements are dropped with state; features are typed as in the
    modelling table, imputed and scaled with the train-only parameters, and scored with
    literal expressions.  The file sink with a checkpoint appends each batch exactly once.
    """
    distinct = stream.dropDuplicates(["module_id", "measured_at"])
    typed = distinct.select("module_id", "measured_at", *typed_features(distinct))
    scaled = standardizer.transform(typed, keep=["module_id", "measured_at"])
    scored = (scaled.select("module_id", "measured_at", model.score_column().alias("score"))
              .withColumn("prediction", (F.col("score") > 0.5).cast("int")))
    return _run(scored.writeStream.format("parquet").option("path", out_path)
                .outputMode("append"), checkpoint, available_now)


# ---------------------------------------------------------------- ARFF ingest

#: Lines that a task parses at a time; parsing costs far more than their size suggests.
PARSED_LINES = 10_000


def start_arff_ingest(stream: DataFrame, out_path: str, quarantine_path: str, lines_path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Convert exports as their lines arrive, in one piece or in several.

    Each micro-batch's lines are kept by export under ``lines_path``.  An export is
    converted from all its lines so far and written as its own partition; one that is
    complete after one micro-batch is written once.  Bad lines go to the quarantine
    table.  The lines of one export must arrive in order, header first.  A replayed batch
    replaces what it wrote before.
    """
    def write(rows: DataFrame, path: str, *by: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name", *by).parquet(path))

    def convert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = {unquote(n.split("=", 1)[1]) for n in list_children(spark, lines_path)
                if n.startswith("file_name=")}
        batch = batch.persist()
        try:
            write(batch.withColumn("batch_id", F.lit(batch_id)), lines_path, "batch_id")
            # No more names than one micro-batch has exports.
            again = [r.file_name for r in batch.select("file_name").distinct().collect() if r.file_name in seen]
            todo = batch
            if again:
                kept = spark.read.schema(batch.schema).parquet(lines_path).select(batch.columns)
                todo = (batch.filter(~F.col("file_name").isin(again))
                        .unionByName(kept.filter(F.col("file_name").isin(again))
                                     .dropDuplicates(["file_name", "line_no"])))
            schema = arff.schema_lines(todo).checkpoint(eager=True)
            # Neighbouring lines stay together, so a large export is shared by tasks and a small one is still one file.
            dealt = todo.repartitionByRange(todo.count() // PARSED_LINES + 1, "file_name", "line_no")
            parsed = arff.records(dealt, schema).persist()
            write(arff.bad_lines(parsed), quarantine_path)
            write(arff.typed_rows(parsed, arff.file_attributes(schema)), out_path)
            parsed.unpersist()
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(convert), checkpoint, available_now)


def arff_ingest_result(spark: SparkSession, out_path: str) -> DataFrame:
    cols = ["file_name", "line_no", "module_name", *FEATURES, "defects"]
    return spark.read.parquet(out_path).select(*cols)
