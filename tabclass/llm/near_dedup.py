"""Near-duplicate documents by MinHash, checked on their full sets of word shingles.

Each document's signature holds the minima of many universal hash functions over its
shingles.  Documents whose signatures agree in a whole band share a bucket, and all that
meet in buckets with the same smallest member form a group.  A group's links are found by
search from document to document: signatures rule out most pairs, full sets decide the
rest, and a document that is reached once is not compared again, so thousands of near
copies cost about one comparison each.  Alternating star operations join the links of
all groups into components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.components import connected_components
from tabclass.llm.shingles import mix, multipliers, shingle_set
from tabclass.llm.tables import keep_rows, stored, text_mark

#: Bands and minima in each.  Texts of similarity s miss all bands with probability
#: (1 - s**ROWS)**BANDS: 2e-8 at 0.85 and 7e-6 at 0.8.
BANDS, ROWS = 30, 5
#: Pairs whose signatures agree this much less than asked for are no links (over 5 standard deviations).
SLACK = 0.18
#: Shingles of the documents that one task compares with each other or with another such block.
BLOCK_SHINGLES = 2_000_000

SIGNATURE = "n long, set_a long, set_b long, bands array<long>, signature binary"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function a * x + b (mod 2**64) over the set, upper half."""
    a, b = (multipliers(BANDS * ROWS, seed)[:, None] for seed in (11, 12))
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (a * shingles[at: at + 2048] + b).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def signature_column(text: Column, size: int) -> Column:
    """Set size, a 128-bit fingerprint of the set, band keys (none if empty) and signature."""
    factors = multipliers(ROWS + 1, seed=21)

    @F.pandas_udf(SIGNATURE)
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            found = shingle_set(value, size)
            least = minima(found)
            bands = mix((least.reshape(BANDS, ROWS) * factors[:ROWS]).sum(axis=1, dtype=np.uint64)
                        + np.arange(BANDS, dtype=np.uint64) * factors[ROWS])
            prints = [int(mix(found * f).sum(dtype=np.uint64).astype(np.int64)) for f in factors[:2]]
            rows.append((len(found), *prints, bands.astype(np.int64) if len(found) else [],
                         least.astype(np.uint16).tobytes()))
        return pd.DataFrame(rows, columns=["n", "set_a", "set_b", "bands", "signature"])

    return sign(text)


def find_links(rows: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple]:
    """Links (a, b) that join each set with all sets it reaches over links in the group.

    Sets are linked if 100 * intersection >= percent * union.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(codes.max() + 1, dtype=bool)
    left, out = np.arange(len(sets)), []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            alike = (signatures[left] == signatures[at]).mean(axis=1) >= percent / 100 - SLACK
            near = left[alike & (100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))]
            if not len(near):
                continue
            own = codes[ends[at] - sizes[at]: ends[at]]
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[codes[ends[i] - sizes[i]: ends[i]]]) for i in near])
            marked[own] = False
            hits = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            out += [(int(rows[root]), int(rows[i])) for i in hits]
            reached += hits.tolist()
            left = np.setdiff1d(left, hits, assume_unique=True)
    return out


def _link_groups(size: int, percent: int):
    def link(group):
        group = group.drop_duplicates("row")
        sets = [shingle_set(text, size) for text in group["text"]]
        signatures = np.stack([np.frombuffer(s, dtype=np.uint16) for s in group["signature"]])
        return pd.DataFrame(find_links(group["row"].to_numpy(), sets, signatures, percent), columns=["u", "v"])
    return link


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: its component of near-duplicates, and whether it stays.

    Words are runs of characters other than ASCII blanks, with A-Z in lower case.  Two
    documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent`` / 100; a shorter text counts as one shingle, and an
    empty or null text is linked with nothing.  Of each component the row with the smallest
    id stays (a null id only if there is no other; of repeated rows, one).

    Columns: ``doc`` (the id), ``component_id`` (the smallest id), ``n_shingles``, ``kept``
    and ``mark`` (a hash of the text).
    """
    texts = docs.select(F.col(id_col).alias("doc"), text_mark(F.col(text_col)).alias("mark"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marks = stored(texts.select("doc", "mark", signature_column(F.col("text"), shingle_words).alias("s"))
                   .select("doc", "mark", "s.*", F.monotonically_increasing_id().alias("row")), "signatures")

    # Equal sets are one member from here on, however many documents share them.
    alike = ["n", "set_a", "set_b"]
    sets = marks.filter("n > 0").groupBy(*alike).agg(F.min("row").alias("member"))
    single = marks.join(sets.select(F.col("member").alias("row")), "row", "left_semi")
    buckets = single.select("row", F.explode("bands").alias("band"))
    firsts = buckets.groupBy("band").agg(F.min("row").alias("first"), F.count("*").alias("size")).filter("size > 1")
    pairs = buckets.join(firsts, "band").select("first", "row").distinct()
    groups = stored(pairs.join(single.select("row", "doc", "mark", "n", "signature"), "row"), "groups")

    links = groups_in_blocks(groups).join(
        texts.withColumnsRenamed({"doc": "id", "mark": "text_mark"}),
        F.expr("mark = text_mark and doc <=> id")).groupBy("first", "a", "b").applyInPandas(
            _link_groups(shingle_words, percent), "u long, v long")
    roots = connected_components(links).withColumnsRenamed({"node": "member"})

    order = F.struct(F.col("doc").isNull().alias("last"), F.col("doc"), F.col("row"))
    placed = (marks.join(sets, alike, "left").join(roots, "member", "left")
              .withColumn("root", F.coalesce("root", "member", "row")))
    chosen = placed.groupBy("root").agg(F.min(order).alias("pick"))
    return placed.join(chosen, "root").select(
        "doc", F.col("pick.doc").alias("component_id"), F.col("n").alias("n_shingles"),
        (F.col("row") == F.col("pick.row")).alias("kept"), "mark")


def groups_in_blocks(groups: DataFrame) -> DataFrame:
    """Members of each group by pairs (a, b) of blocks, so that any two meet in one task.

    A group of ordinary size is one block; each block has about ``BLOCK_SHINGLES`` shingles.
    """
    blocks = groups.groupBy("first").agg(F.expr(f"cast(sum(n) div {BLOCK_SHINGLES} + 1 as int)").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    return (groups.join(blocks, "first").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
            .select("first", "a", "b", "row", "doc", "mark", "signature"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of near-duplicates, with all its columns."""
    marks = mark_near_copies(docs, id_col, text_col, shingle_words, percent)
    same = marks.groupBy("doc", "mark").agg(F.count("*").alias("twins"), F.max("kept").alias("kept"))
    return keep_rows(docs, same.filter("kept").drop("kept"), id_col, text_col)
