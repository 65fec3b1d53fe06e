"""Exact positions within groups without sending a whole group to one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` puts every row of a group in a
single task.  When a group is huge (a class holding most rows, a run holding a third of
a log) that task becomes the bottleneck.  Here the order is cut into ordered buckets:
rows are counted per (group, bucket), a running sum over that small table gives each
bucket's offset, and ``row_number`` only runs inside a (group, bucket) pair.  The result
equals the plain window rank for any bucket function that is monotone in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 18


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of buckets so a bucket holds about ``rows_per_bucket`` rows."""
    return max(1, -(-int(n_rows) // rows_per_bucket))


def position_in_group(df: DataFrame, group_cols: list[str], bucket: Column,
                      order_cols: list[Column], out: str = "pos",
                      small_groups: bool = False) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order_cols`` order.

    ``bucket`` must be an integer column that never decreases along ``order_cols``
    within a group.  With ``small_groups`` the per-bucket offset table (groups x buckets
    rows) is known to be small and is broadcast.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group_cols).orderBy("_bucket")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    if small_groups:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (tagged.join(offsets, [*group_cols, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                   totals: dict[str, Column]) -> DataFrame:
    """Add columns that sum up an expression from the start of each group to the row itself.

    Rows are dealt to partitions by ranges of the whole order, so a group of any size
    spreads over many tasks and ties in the leading columns do not matter.  The dealt rows
    are checkpointed: sampled range bounds may differ when a lost partition is made again.
    """
    dealt = (df.repartitionByRange(*group_cols, *order_cols)
             .withColumn("_range", F.spark_partition_id())
             .withColumns({f"_add_{c}": e for c, e in totals.items()}).checkpoint(eager=True))
    before = (Window.partitionBy(*group_cols).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy(*group_cols, "_range").agg(
        *[F.sum(f"_add_{c}").alias(f"_sum_{c}") for c in totals]).select(
        *group_cols, "_range", *[F.sum(f"_sum_{c}").over(before).alias(f"_before_{c}") for c in totals])
    inner = (Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, 0))
    none = F.lit(0)
    return dealt.join(offsets, [*group_cols, "_range"]).select(*df.columns, *[
        (F.coalesce(f"_before_{c}", none) + F.coalesce(F.sum(f"_add_{c}").over(inner), none)).alias(c)
        for c in totals])
