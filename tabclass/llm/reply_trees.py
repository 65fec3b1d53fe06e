"""Conversations for training from trees of replies.

Every message answers another, so a tree holds one conversation for each of its leaves: the
messages from the root to that leaf.  Self-joins follow the replies upwards and double their
reach each time, so a thread of a thousand messages takes ten joins.  Branches are ranked by
the mean score of their messages, and each chosen one becomes one text, with the places of
the replies that a model should learn.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.tables import stored

#: What opens a turn, before its role, and what closes it.
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which neither mark of a turn can occur; :func:`unescape` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chain_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages for :func:`format_branches` from plain conversations: each turn answers the one before.

    Rows of one turn, repeated ones too, follow each other by role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    named = rows.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text"))
    return named.withColumn("node", F.row_number().over(order).cast("long")).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def follow_replies(messages: DataFrame) -> list[DataFrame]:
    """For every message, the one 1, 2, 4 ... replies above it (``up``), in one table for each distance.

    ``steps`` and ``total`` are the messages passed on the way and the sum of their scores.
    ``up`` is null from the root on; the last table has no other, unless replies go in a circle.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    way = stored(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", "up", F.lit(1).cast("long").alias("steps"), F.col("score").alias("total")), "replies")
    tables, most = [way], way.count()
    while 1 << (len(tables) - 1) <= most and not way.filter("up is not null").isEmpty():
        above = way.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                           F.col("steps").alias("more"), F.col("total").alias("plus"))
        # Messages whose way has reached the root are done and stay out of the join.
        way = stored(way.filter("up is not null").join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("plus", F.lit(0.0))).alias("total")).unionByName(way.filter("up is null")), "replies")
        tables.append(way)
    return tables


def format_branches(messages: DataFrame, best: int | None = None, learned: str = "assistant") -> DataFrame:
    """One conversation for each of the ``best`` branches of every tree, or for all of them.

    ``messages`` has ``tree``, ``node`` (unique in its tree; of repeated ones, one counts), ``parent``
    (null or unknown for a root), ``role``, ``text`` and ``score`` (null: 0).  Ties go to the smaller leaf.
    Messages whose replies go in a circle belong to no branch.  Null texts and roles count as empty.

    Columns: ``tree``, ``leaf`` (the last message), ``score``, ``n_turns``, ``formatted`` and
    ``learned``: start and length, in code points, of each text by the ``learned`` role.
    """
    # Wrapped keys let null ids meet like any other.
    rows = messages.groupBy(F.struct("tree").alias("tree"), F.struct("node").alias("node")).agg(F.min(F.struct(
        F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("node"))).alias("parent"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("row"))
    rows = stored(rows.select("tree", "node", "row.*"), "messages")
    ways = follow_replies(rows.select("tree", "node", "parent", "score"))

    answered = rows.select("tree", F.col("parent").alias("node")).dropna()
    branches = ways[-1].filter("up is null").join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), F.col("steps").alias("n_turns"), (F.col("total") / F.col("steps")).alias("score"))
    if best is not None:
        by_score = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        branches = branches.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best).drop("rank")

    # The widest steps come first, so few messages are known until the last joins, each of which halves the gaps.
    path = branches.select("tree", "leaf", "n_turns", "score", F.col("leaf").alias("node"), F.col("n_turns").alias("turn"))
    for i, way in reversed(list(enumerate(ways[:-1]))):
        both = F.array(F.struct("node", "turn"), F.struct(F.col("up").alias("node"), (F.col("turn") - (1 << i)).alias("turn")))
        path = path.join(way.select("tree", "node", "up"), ["tree", "node"]).select(
            "tree", "leaf", "n_turns", "score", F.inline(both)).filter("node is not null")

    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit(">"))
    turns = path.join(rows.select("tree", "node", "role", "text"), ["tree", "node"]).withColumns({"head": head, "body": escape(F.col("text"))})
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
    so_far = Window.partitionBy("tree", "leaf").orderBy("turn")
    placed = turns.select("tree", "leaf", "n_turns", "score", F.struct(
        "turn", "piece", (F.col("role") == learned).alias("learned"),
        (F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length")).alias("part"))
    whole = placed.groupBy("tree", "leaf", "n_turns", "score").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(
        "tree.tree", F.col("leaf.node").alias("leaf"), "score", "n_turns",
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learned"]),
                    lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(piece: Column) -> Column:
        return F.struct(F.url_decode(F.regexp_extract(piece, f"^{OPEN}([^>]*)>", 1)).alias("role"),
                        unescape(F.regexp_replace(piece, f"^{OPEN}[^>]*>", "")).alias("text"))
    return F.transform(F.filter(F.split(formatted, CLOSE, -1), lambda piece: piece != ""), turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text at the places to learn, one after another."""
    @F.pandas_udf("string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(["".join(text[s["start"]: s["start"] + s["length"]] for s in places)
                          for text, places in zip(texts, spans)])
    return unescape(read(formatted, learned))
