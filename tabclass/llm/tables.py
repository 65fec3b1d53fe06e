"""Small helpers that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.session import scratch_path


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame below the shared checkpoint folder and read it back.

    The written table replaces the lineage, so a lost executor costs no recomputation
    and values such as partition numbers stay as they were.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers fewer rows at a time, for what runs within: long texts and all that is made of them are held at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold_case(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc`` (id) and ``mark`` (hash of the text).

    ``kept`` has one row for each row that stays.  Rows that repeat both id and text
    cannot be told apart, so where there are any, one of them stays.  Columns are those
    of ``docs``.
    """
    names = docs.columns
    marked = docs.withColumns({"_mark": text_mark(F.col(text_col)), "_doc": F.col(id_col)})
    marked = marked.toDF(*[f"c{i}" for i in range(len(names))], "_mark", "_doc")
    hit = (marked["_mark"] == kept["mark"]) & marked["_doc"].eqNullSafe(kept["doc"])
    out = marked.join(kept.hint("shuffle_hash"), hit, "left_semi")
    if not kept.filter("twins > 1").isEmpty():
        out = out.dropDuplicates(["_mark", "_doc"])
    return out.drop("_mark", "_doc").toDF(*names)


def text_mark(text: Column) -> Column:
    """A 64-bit hash that tells apart texts of rows with the same id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
