"""Exact deduplication by merging sorted runs of digests in a tree.

Every input partition makes a run: its texts' digests in order, one entry for each distinct
text, with its preferred document and its number of rows.  Runs are numbered, and in each
round those whose numbers differ in one digit exchange parts: each keeps its own share of
the digests, gets that share from its ``fan_in - 1`` partners, and merges what it has.
After as many rounds as the numbers have digits, all entries of a text have met.  There are
as many runs as partitions, so a run stays as small as what one partition holds, and a text
with millions of copies is one entry for each run from the start.  Entries merge only if
SHA-256, length and a second hash all agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.tables import fold_case, keep_rows, stored, text_mark

#: What must agree for two texts to count as equal.
DIGEST = ["digest", "n_bytes", "check"]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row for each document: which document of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty
    one.  Of each group the row with the ``keep`` ("smallest" or "largest") id stays; a
    null id stays only if the group has no other, and of rows that repeat the id, one
    stays.

    Columns: ``doc`` (the id), ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256,
    hex) and ``mark`` (a hash of the text as it is).
    An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    last = F.col("doc").isNull() if keep == "smallest" else F.col("doc").isNotNull()
    folded = docs.select(F.col(id_col).alias("doc"), text_mark(F.col(text_col)).alias("mark"),
                         fold_case(F.col(text_col)).alias("folded"))
    marks = stored(folded.select(
        "doc", "mark", F.sha2("folded", 256).alias("digest"),
        F.octet_length("folded").alias("n_bytes"), F.xxhash64("folded").alias("check"),
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run")), "digests")

    entry = F.struct(last.alias("last"), F.col("doc"), F.col("row"))
    runs = merge_runs(marks.withColumns({"pick": entry, "rows": F.lit(1)}), best)
    merged, step, last_run = runs, 1, marks.agg(F.max("run")).first()[0] or 0
    while step <= last_run:
        digit = lambda number: F.expr(f"pmod({number} div {step}, {fan_in})")
        merged = merge_runs(merged.withColumn("run", F.col("run") + (digit("check") - digit("run")) * step), best)
        step *= fan_in

    # Back down: each run learns the outcome of its digests, and each row that of its run.
    outcome = runs.select("run", *DIGEST).join(merged.drop("run"), DIGEST)
    return marks.join(outcome, ["run", *DIGEST]).select(
        "doc", F.col("pick.doc").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("row") == F.col("pick.row")).alias("kept"), "digest", "mark")


def merge_runs(entries: DataFrame, best: Callable[[str], Column]) -> DataFrame:
    """Each run in one task, in the order of its digests, with one entry for each."""
    return entries.repartition("run").groupBy("run", *DIGEST).agg(best("pick").alias("pick"), F.sum("rows").alias("rows"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The documents without exact copies: one row of each group stays, all columns with it."""
    marks = mark_copies(docs, id_col, text_col, keep)
    # Rows that repeat id and text would all match the row that stays.
    same = marks.groupBy("doc", "mark").agg(F.count("*").alias("twins"), F.max("kept").alias("kept"))
    return keep_rows(docs, same.filter("kept").drop("kept"), id_col, text_col)
