"""The text operators on whole tables with nulls, repeats and odd texts, against plain Python versions."""

import hashlib
import os
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tabclass.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    def load(name):
        coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        coder.no_truncation()
        coder.no_padding()
        return coder
    return load


def test_exact_copies(spark, odd, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_copies(spark, odd).collect()} == want


def test_secret_spans(spark, odd, texts):
    kinds = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    got = {r.doc_id: r for r in queries.secret_spans(spark, odd).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), rank, name, m.end()) for rank, (name, pattern, group, least) in enumerate(kinds)
                 for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
        spans = [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]
        assert got[i].base_sha256 == sha256(",".join(spans)) and set(spans) <= set(got[i].spans.split(","))
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(f[1] == rank for f in found) for rank in range(3)]


def test_licence_notices(spark, odd, texts):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = {r.doc_id: r for r in queries.licence_notices(spark, odd).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(at, label) for name, label in names.items() for at in range(len(words))
                  if words[at: at + len(name.split())] == name.split()]
        starts, labels = [p[0] for p in places], {p[1] for p in places}
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1


def test_encoded_texts(spark, odd, texts, tokenizer):
    coder = tokenizer("byte_bpe_50k.json")
    want = {}
    for i, text in texts.items():
        ids = coder.encode(text, add_special_tokens=False).ids
        want[i] = len(ids), sha256(",".join(map(str, ids))), sha256(coder.decode(ids, skip_special_tokens=False))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_texts(spark, odd).collect()} == want


def check_pieces(pieces, ids_of):
    """Every token of every document lies in one piece, and sequences have no gaps."""
    assert set(pieces.doc_id) == ids_of.keys()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = ids_of[doc]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096


def test_packed_sequences(spark, odd, texts, tokenizer):
    coder = tokenizer("word_bpe_49k.json")
    ids_of = {i: np.array(coder.encode(t, add_special_tokens=False).ids + [2], dtype="<u4") for i, t in texts.items()}
    check_pieces(queries.packed_sequences(spark, odd).toPandas(), ids_of)


def test_quality_scores(spark, odd, texts):
    got = {r.doc_id: r for r in queries.quality_scores(spark, odd).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    assert got.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for i, r in got.items())
    good, bad = ([r.score for i, r in got.items() if r.held_out and labels.get(i) == label] for label in (1, 0))
    assert good and bad and np.mean([[g > b for b in bad] for g in good]) >= 0.95


def test_derived_records(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    records = queries.derived_records(spark, odd).toPandas()
    assert len(records) == 2 * pages.count() and records.record_id.is_unique
    assert set(records.groupby("refers_to").warc_type.agg(lambda kinds: tuple(sorted(set(kinds))))) == {("conversion", "metadata")}


def test_pipeline_stages(spark, odd):
    docs = read = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.columns == read.columns and 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty(), name
        docs = kept
    packed = corpus_pipeline.run(spark, odd).toPandas()
    assert set(packed.doc) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert (packed.groupby("doc").length.sum() == packed.groupby("doc").doc_tokens.first()).all()
