"""Fill training sequences with documents that belong together.

A sharded inverted index finds the neighbours.  Documents whose telling words agree go to the
same shard, wherever in the corpus they stand, and a shard holds about ``SHARD_TOKENS`` tokens,
so its index fits in any task.  In a shard, the document that opens a sequence is its seed: the
index ranks all others by BM25, with document frequencies of the whole corpus, and the closest
unused ones follow until the sequence is full.  The one that does not fit is cut, and its rest
opens the next sequence.

What a shard has left for its last, unfilled sequence is dealt and packed again with that of the
other shards, so only the last sequence of all has room left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.tables import small_batches, stored
from tabclass.llm.tokens import encode_texts, share_tokenizer, vocabulary_size

#: Tokens of a shard, or this many sequences if that is more.
SHARD_TOKENS, SHARD_SEQUENCES = 1 << 19, 32
#: A document goes to its shard by the most frequent of its rarest terms, so many of them, among those that
#: several documents have, but not more than this share of all.
TELLING_TERMS, TOO_COMMON = 16, 1 / 20
#: A term that at least this share of a shard's documents have is kept as a row of all their weights.
COMMON = 1 / 16
#: The usual BM25 settings: saturation of repeated terms, and weight of a document's length.
K1, B = 1.2, 0.75

PIECE = "row long, start long, doc_tokens long, length long, sequence_id long, offset long, whole boolean, ids binary"


def weigh(docs: list[np.ndarray], idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and BM25 weight of every distinct term of each document, by document and term."""
    sizes = np.array([len(d) for d in docs])
    key = np.concatenate(docs).astype(np.int64) + np.repeat(np.arange(len(docs)) * len(idf), sizes)
    key.sort()
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times = np.diff(np.append(starts, len(key))).astype(np.float32)
    doc, term = np.divmod(key[starts], len(idf))
    damped = (K1 * (1 - B + B * sizes / mean_length)).astype(np.float32)
    return doc, term, idf[term] * times * np.float32(K1 + 1) / (times + damped[doc])


class Index:
    """An inverted index of documents with the BM25 weight of each posting."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(docs)
        doc, term, weight = weigh(docs, idf, mean_length)
        self.terms, self.of_doc = term, np.searchsorted(doc, np.arange(len(docs) + 1))
        order = np.argsort(term, kind="stable")
        self.doc, self.weight, found = doc[order], weight[order], term[order]
        self.ends = np.searchsorted(found, np.arange(len(idf) + 1))
        common = np.flatnonzero(np.diff(self.ends) >= max(2, COMMON * len(docs)))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(docs)), dtype=np.float32)
        inside = self.row[found] >= 0
        self.common[self.row[found[inside]], self.doc[inside]] = self.weight[inside]

    def scores(self, seed: int) -> np.ndarray:
        """How close each document is to the seed, by all terms of the seed."""
        terms = self.terms[self.of_doc[seed]: self.of_doc[seed + 1]]
        row = self.row[terms]
        rare = terms[row < 0]
        starts, sizes = self.ends[rare], self.ends[rare + 1] - self.ends[rare]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.doc[at], self.weight[at], self.size) + self.common[row[row >= 0]].sum(axis=0)

    def closest(self, seed: int) -> np.ndarray:
        """All documents, the closest first; ties by place."""
        return np.argsort(-self.scores(seed), kind="stable")


def fill(docs: list[np.ndarray], index: Index, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    unused, left = np.ones(len(docs), dtype=bool), len(docs)
    ranked, seed, sequence, room = iter(range(len(docs))), None, 0, length
    while left:
        if seed is not None:
            ranked, seed = iter(index.closest(seed).tolist()), None
        doc = next(d for d in ranked if unused[d])
        unused[doc], left, at = False, left - 1, 0
        while at < len(docs[doc]):
            if room == length:
                seed = doc
            size = min(room, len(docs[doc]) - at)
            yield doc, at, size, sequence, length - room
            at, room = at + size, room - size
            if not room:
                sequence, room = sequence + 1, length


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         length: int = 4096) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    A document's tokens are those of its whole text and ``end_id``; a null or empty text
    is ``end_id`` alone.  Each token lies in exactly one piece.  Columns: ``doc`` (the id;
    repeated or null ids are documents of their own), ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``ids`` (little-endian 32-bit integers).  No documents, no pieces.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    # Two bytes an id, where the vocabulary allows it, halve what is stored and moved.
    kind = "<u2" if max(end_id, vocabulary_size(tokenizer)) < 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([
            np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(kind).tobytes() for ids in encode_texts(shared, texts)])

    with small_batches(spark):
        coded = stored(docs.select(F.col(id_col).alias("doc"), encoded(F.col(text_col)).alias("ids")).withColumn(
            "row", F.monotonically_increasing_id()), "tokens", compression="zstd")
    shared.destroy()
    total = coded.agg(F.count("*").alias("docs"), F.sum(F.octet_length("ids")).alias("bytes")).first()
    frequency = document_frequencies(coded, kind)
    idf = np.log1p((total["docs"] - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    known = spark.sparkContext.broadcast((idf, (total["bytes"] or 0) / width / max(total["docs"], 1)))
    telling = telling_term(frequency, total["docs"], kind, spark)

    tokens = F.expr(f"cast(octet_length(ids) div {width} as bigint)")
    left = coded.select("doc", "row", F.lit(0).cast("long").alias("start"), tokens.alias("doc_tokens"), "ids")
    schema = f"doc {coded.schema['doc'].dataType.simpleString()}, {PIECE}"
    shard_size, packed, last = max(SHARD_TOKENS, SHARD_SEQUENCES * length), [], False
    while not last:
        # Documents lie on a line by their telling term, which is cut into shards; those of one term mix by hash.
        sizes = left.select(telling(F.col("ids")).alias("term"), tokens.alias("n")).groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        by_term = np.zeros(len(frequency) + 1)
        by_term[sizes["term"].to_numpy(dtype=int)] = sizes["n"]
        last = bool(by_term.sum() <= shard_size)
        shards = left.withColumn("shard", F.lit(0).cast("long") if last else shard_of(
            telling(F.col("ids")), F.xxhash64("row", "start"), by_term, shard_size, spark))
        turn = len(packed) << 58

        def pack_shard(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["row", "start"])
            ids = [np.frombuffer(x, dtype=kind) for x in group["ids"]]
            at, start, size, sequence, offset = np.array(list(fill(ids, Index(ids, *known.value), length))).T
            out = group.iloc[at][["doc", "row", "start", "doc_tokens"]]
            room = np.bincount(sequence, size)[sequence] < length
            return out.assign(start=out["start"] + start, length=size, offset=offset, whole=~room | last,
                              sequence_id=turn + (group["shard"].iloc[0] << 24) + sequence,
                              ids=[ids[d][a: a + n].tobytes() for d, a, n in zip(at, start, size)])

        pieces = stored(shards.groupBy("shard").applyInPandas(pack_shard, schema), "pieces", compression="zstd")
        packed.append(pieces.filter("whole"))
        left = pieces.filter("not whole").select("doc", "row", "start", "doc_tokens", "ids")

    @F.pandas_udf("binary")
    def widened(ids: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(x, dtype=kind).astype("<u4").tobytes() for x in ids])

    return reduce(DataFrame.union, packed).select(
        "doc", "start", "length", "doc_tokens", "sequence_id", "offset", widened("ids").alias("ids"))


def telling_term(frequency: np.ndarray, count: int, kind: str, spark: SparkSession):
    """A function for the term that a document goes by, as its place in the order of document frequency.

    A document without any term that tells goes by the number of terms.
    """
    order = np.argsort(frequency, kind="stable")
    order = order[(frequency[order] > 1) & (frequency[order] <= max(2, TOO_COMMON * count))]
    place = np.full(len(frequency), len(frequency), dtype=np.int32)
    place[order] = np.arange(len(order))
    places = spark.sparkContext.broadcast(place)

    @F.pandas_udf("int")
    def telling(rows: pd.Series) -> pd.Series:
        def pick(ids: bytes) -> int:
            found = np.unique(places.value[np.frombuffer(ids, dtype=kind)])
            return found[max(0, min(TELLING_TERMS, len(found) - (found[-1] == len(place))) - 1)]
        return pd.Series([pick(ids) for ids in rows])

    return telling


def shard_of(term: Column, mark: Column, by_term: np.ndarray, shard_size: int, spark: SparkSession) -> Column:
    """The shard of a document: tokens of all terms before its own, and a part of its own term's set by ``mark``."""
    line = spark.sparkContext.broadcast((np.cumsum(by_term) - by_term, by_term))

    @F.pandas_udf("long")
    def shard(terms: pd.Series, marks: pd.Series) -> pd.Series:
        before, own = line.value
        part = (marks.to_numpy().view(np.uint64) >> np.uint64(11)) / (1 << 53)
        return pd.Series(((before[terms] + part * own[terms]) // shard_size).astype(np.int64))

    return shard(term, mark)


def document_frequencies(coded: DataFrame, kind: str) -> np.ndarray:
    """In how many documents each token occurs; as long as the largest id asks for."""
    def count(batches):
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.unique(np.frombuffer(ids, dtype=kind))
                if found[-1] >= len(seen):
                    seen = np.append(seen, np.zeros(int(found[-1]) + 1 - len(seen), dtype=np.int64))
                seen[found] += 1
        terms = np.flatnonzero(seen)
        yield pd.DataFrame({"term": terms, "n": seen[terms]})

    rows = coded.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 1)
    frequency[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return frequency
