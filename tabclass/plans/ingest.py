"""Ingest jobs: ARFF exports to typed rows and CSV, and the CSV round trip of the snapshot."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.session import checkpoint_root, scratch_path
from tabclass.sources import arff
from tabclass.sources.csv import column_types, list_children, path_exists, read_csv, write_csv
from tabclass.sources.modules import module_snapshot
from tabclass.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arff_lines")


def arff_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return arff.schema_lines(_lines(spark, data_dir))


def arff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return arff.records(_lines(spark, data_dir)).select(
        "file_name", "line_no", "tokens", "n_tokens", "n_attributes", "valid")


def arff_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return arff.bad_lines(arff.records(_lines(spark, data_dir)))


def arff_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return arff.file_summary(_lines(spark, data_dir))


def arff_to_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed module rows of every valid ARFF data line."""
    return arff.convert(_lines(spark, data_dir))


def output_place(lines: DataFrame) -> str:
    """A folder below the checkpoint folder that stays the same for the same exports, whoever runs the job and when."""
    mark = F.xxhash64("file_name", "line_no", "line")
    content = lines.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 24))).first()
    return f"{checkpoint_root(lines.sparkSession).rstrip('/')}/tabclass-exports-" + "-".join(format(v or 0, "x") for v in content)


def exports_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every export to header CSV, quarantine bad lines, and return the typed rows.

    The same exports go to the same place, so a rerun or a restart finds its CSVs there and leaves them.
    """
    lines = _lines(spark, data_dir)
    write_new_exports(lines, output_place(lines))
    return arff_to_csv_rows(spark, data_dir)


def write_new_exports(lines: DataFrame, place: str) -> DataFrame:
    """Convert a growing collection of exports: write those that are new, and report on all.

    Every export becomes one header CSV with its own declared attributes, the last named ``defects``; lines
    that fit no record go to a quarantine table.  A ledger beside them has one row for each export that was
    dealt with.  It is written last, so after a stop an export is either finished or made again, in the same place.

    Columns: ``file_name``, ``status`` (``written``, ``kept`` from an earlier run, or ``failed`` for want
    of attributes), ``n_rows``, ``n_columns`` and ``path`` (null for failed ones).
    """
    spark, ledger, columns = lines.sparkSession, f"{place}/ledger", "file_name string, n_rows long, n_columns int, path string"

    def known() -> DataFrame:
        found = spark.read.schema(columns).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], columns)
        return found.checkpoint(eager=True)

    done = known()
    new = lines.join(done.select("file_name"), "file_name", "left_anti")
    if not new.isEmpty():
        schema = arff.schema_lines(new).checkpoint(eager=True)
        records = arff.records(new, schema)
        # Each export has columns of its own, which one CSV writer cannot have, so its lines are made here.
        head = schema.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("names")).select(
            "file_name", F.lit(0).cast("long").alias("line_no"), F.transform("names", lambda n: n["column_name"]).alias("tokens"))
        body = records.filter("valid").select("file_name", F.col("line_no").cast("long"), "tokens")
        export = F.sha2("file_name", 256)
        text = head.unionByName(body).select(export.alias("export"), "line_no", F.array_join(F.transform("tokens", csv_cell), ",").alias("value"))
        replace = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
        text.repartition("export").sortWithinPartitions("export", "line_no").drop("line_no").write.save(
            f"{place}/csv", format="text", partitionBy="export", **replace)
        arff.bad_lines(records).write.save(f"{place}/quarantine", format="parquet", partitionBy="file_name", **replace)
        counts = body.groupBy("file_name").agg(F.count("*").alias("rows"))
        path = F.concat(F.lit(f"{place}/csv/export="), export)
        (new.select("file_name").distinct().join(head, "file_name", "left").join(counts, "file_name", "left").select(
            "file_name", F.when(F.col("tokens").isNotNull(), F.coalesce("rows", F.lit(0))).alias("n_rows"),
            F.when(F.col("tokens").isNotNull(), F.size("tokens")).alias("n_columns"),
            F.when(F.col("tokens").isNotNull(), path).alias("path")).write.mode("append").parquet(ledger))
    before = done.select("file_name", F.lit("kept").alias("before"))
    return lines.select("file_name").distinct().join(known(), "file_name").join(before, "file_name", "left").select(
        "file_name", F.when(F.col("path").isNull(), "failed").otherwise(F.coalesce("before", F.lit("written"))).alias("status"),
        "n_rows", "n_columns", "path")


def csv_cell(token: Column) -> Column:
    """A value as CSV, quoted where it holds a comma, a quote or a line end."""
    quoted = F.concat(F.lit('"'), F.replace(token, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(token.rlike('[,"\r\n]'), quoted).otherwise(token)


def convert_exports(lines: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Write one header CSV folder per export and quarantine its bad lines.

    Exports whose folder already exists are skipped, so a rerun or a restart after a
    stop writes nothing twice (output appears only when a write commits).  Files without
    attributes produce no rows and are reported, without stopping the others.  Returns
    rows and columns written per export in this run.
    """
    spark = lines.sparkSession
    done = [(unquote(n.split("=", 1)[1]),) for n in list_children(spark, out_dir) if n.startswith("file_name=")]
    todo = lines.join(spark.createDataFrame(done, "file_name string"), "file_name", "left_anti")
    rows = arff.convert(todo)
    recs = arff.records(todo)
    # Quarantine first, rows last; both replace only the exports this run carries, so an
    # export without rows (no attributes) is quarantined again, not twice.
    (arff.bad_lines(recs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(quarantine_dir))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").option("header", True).option("encoding", "UTF-8").csv(out_dir))
    n_cols = len(rows.columns) - 1
    return (rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_written"))
            .withColumn("columns_written", F.lit(n_cols)))


def read_module_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot written as header CSV under the checkpoint folder and read back with
    inferred types and ``?`` as missing; one row per column with its inferred type."""
    path = scratch_path(spark, "module-csv")
    snap = module_snapshot(read_table(spark, data_dir, "modules"))
    write_csv(snap, path)
    back = read_csv(spark, path, null_value="?")
    return column_types(back)
