"""Header CSV export and import of module tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps keep their microseconds and zone offset through the round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_csv(df: DataFrame, path: str) -> bool:
    """Write UTF-8 header CSV; an existing folder is left as it is.  True if written."""
    if path_exists(df.sparkSession, path):
        return False
    (df.write.mode("ignore").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))
    return True


def read_csv(spark: SparkSession, path: str, null_value: str | None = "?",
             schema: str | None = None) -> DataFrame:
    """Header CSV with inferred types (or ``schema``); ``null_value`` marks missing cells.

    A missing path is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    reader = (spark.read.option("header", True).option("encoding", "UTF-8")
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def column_types(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Position, name and Spark type of every column, with the table's row count."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("inferred_type"))
                     for i, f in enumerate(df.schema.fields)])
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(rows), "n_rows")
