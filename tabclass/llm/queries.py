"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import (exact_dedup, fill_middle, license_scan, metric_tree, near_dedup, packing, phrases, piece_counts,
                          quality, secret_scan, tokens, warc_records)
from tabclass.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of every group of documents with the same text (A-Z and a-z alike)."""
    marks = exact_dedup.mark_copies(read_table(spark, data_dir, "documents"), keep="largest")
    return marks.select(F.col("doc").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    marks = near_dedup.mark_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return marks.select(F.col("doc").alias("doc_id"), "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms and the places of all spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["rank"] < 3)
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.describe_spans(known), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("spans")).alias("spans"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = tokens.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return coded.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        tokens.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids"), spark, path), 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by its id's checksum, is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model of the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), path, end_id=2)
    return pieces.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    found = license_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    named, quoted = (F.transform(c, lambda s: s["label"]) for c in ("named", "quoted"))
    starts = F.transform("named", lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.greatest(F.when(F.size("named") > 0, 0.5).otherwise(0.0),
                   F.coalesce(F.array_max(F.transform("quoted", lambda s: s["score"])), F.lit(0.0))).alias("score"))


def derived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page, each referring to its source."""
    return warc_records.derive(read_table(spark, data_dir, "pages"), F.current_timestamp(), "page_id", "url", "html")


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in whole numbers."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = rows.filter(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = finite.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = metric_tree.top_products(whole, whole.filter("vec_id % 50 = 0"), 5, "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document, by greedy longest match."""
    pieces = piece_counts.byte_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_counts.count_pieces(docs, pieces, end=piece_counts.WORD_CLOSED).drop("text")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    found = phrases.mine(read_table(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def gap_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_middle.make_examples(read_table(spark, data_dir, "documents"))
    return made.select(F.col("doc").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
