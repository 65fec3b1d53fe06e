"""Fill-in-the-middle examples, reply trees and common phrases against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabclass.llm import fill_middle, phrases, reply_trees

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example_of(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 50:
        return len(units), "plain", None, None, text
    marked = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if order % 100 < 80 else "psm", len(prefix), len(middle), marked


def test_gap_examples(spark, odd):
    # Texts made up for the test: marks, marks in pieces, control characters, a long text.
    texts = [None, "", " ", " \t\n", "one", "<P> two", "< P> <S >", "a\x00b\x1cc  d　e", "Größe ☃\n", "word " * 50_000, "<<S> x"]
    rows = [(i, t, "x") for i, t in enumerate(texts * 8)] + [(None, "no id here", None), (3, "one", "x")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    for docs in (made_up, spark.read.parquet(f"{odd}/documents.parquet")):
        made = fill_middle.make_examples(docs)
        got = made.withColumn("back", fill_middle.restore_text(F.col("example"), F.col("form"))).collect()
        read = [(r.doc_id, r.text) for r in docs.collect()]
        assert Counter((r.doc, r.n, r.form, r.prefix_chars, r.middle_chars, r.example) for r in got) == Counter(
            (i, *example_of(i, t)) for i, t in read)
        assert Counter((r.doc, r.back) for r in got) == Counter((i, t or "") for i, t in read)
    assert fill_middle.make_examples(made_up.limit(0)).count() == 0


def test_texts_are_cut_in_slices(monkeypatch):
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 10)
    texts = pa.array(["a" * 30, "b", "c c", "d" * 9, "", "e"])
    found = [texts[s].to_pylist() for s in fill_middle.slices(texts)]
    assert sum(found, []) == texts.to_pylist() and max(map(len, found)) < 4
    assert list(fill_middle.slices(texts[:0])) == [slice(0, 0)]


def paths(messages):
    """Root-to-leaf paths of (node, parent) pairs."""
    up, parents = dict(messages), {p for _, p in messages}
    for leaf in up.keys() - parents:
        path = [leaf]
        while up.get(path[-1]) in up:
            path.append(up[path[-1]])
        yield leaf, path[::-1]


def test_branches_of_random_trees(spark):
    # Random reply trees made up for the test; one is a single long thread.
    rng, rows = np.random.default_rng(4), []
    for tree in range(12):
        for node in range(40):
            parent = node - 1 if tree == 0 else int(rng.integers(0, node)) if node > 1 else 0
            rows.append((tree, node, parent if node else None, "user" if rng.integers(2) else "assistant",
                         f"<turn {node}></turn>\n \\{node}", float(rng.integers(5))))
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = reply_trees.format_branches(messages).withColumns({
        "turns": reply_trees.read_turns(F.col("formatted")),
        "loss": reply_trees.learned_text(F.col("formatted"), F.col("learned"))}).collect()
    want, ranked = {}, {}
    for tree in range(12):
        node = {r[1]: r for r in rows if r[0] == tree}
        for leaf, path in paths([(n, r[2]) for n, r in node.items()]):
            want[tree, leaf] = [(node[n][3], node[n][4]) for n in path]
            ranked.setdefault(tree, []).append((-np.mean([node[n][5] for n in path]), leaf))
    assert {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in got} == want
    assert all(r.loss == "".join(t for role, t in want[r.tree, r.leaf] if role == "assistant") for r in got)
    best = {(r.tree, r.leaf) for r in reply_trees.format_branches(messages, best=2).select("tree", "leaf").collect()}
    assert best == {(tree, leaf) for tree, leaves in ranked.items() for _, leaf in sorted(leaves)[:2]}


def test_odd_messages(spark):
    # Made up: null ids, an unknown parent, a circle of replies, a repeated row, a role with marks in it.
    rows = [(None, None, None, "a>b </turn>", None, None), (1, 1, 99, None, "root", 1.0), (1, 2, 1, "assistant", "\\", 1.0),
            (1, 2, 1, "assistant", "\\", 1.0), (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = reply_trees.format_branches(messages).withColumn("turns", reply_trees.read_turns(F.col("formatted"))).collect()
    assert {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in got} == {
        (None, None): [("a>b </turn>", "")], (1, 2): [("", "root"), ("assistant", "\\")]}
    assert reply_trees.format_branches(messages.limit(0)).count() == 0


def test_plain_conversations(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet")
    chained = reply_trees.format_branches(reply_trees.chain_turns(rows, "conv_id", "turn", "role", "text"))
    got = {r.tree: [tuple(t) for t in r.turns] for r in chained.select("tree", reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()}
    want = {}
    for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role is not None, r.role or "",
                                                   r.text is not None, r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    assert got == want


def phrase_table(rows, least, best):
    """Counts, cuts and ranks of phrases by plain counting."""
    counts, out = {}, []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            found[()] += len(words)
            for size in range(1, 6):
                found.update(zip(*[words[i:] for i in range(size)]))
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        swallowed = {p[i: i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                     if a >= long[p[i: i + k]]}
        scored = []
        for p, a in long.items():
            if p not in swallowed:
                score, cut = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, f[()], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counting(spark, odd, monkeypatch, small):
    if small:  # tables burst, branches are handed over, words are forgotten and the map lets most phrases through
        for name, value in {"BURST": 3, "MOST_ENTRIES": 50, "MOST_WORDS": 300, "READ_CHARS": 5000, "COUNT_HASHES": 400, "MAP_BITS": 12}.items():
            monkeypatch.setattr(phrases, name, value)
    rng = np.random.default_rng(9)
    # Made-up texts: common word pairs, repeated sentences, odd white space and breaks.
    rows = [(lang, " ".join(rng.choice(["New York", "the", "a", "of  course", "x\ty", "END. of", "Ä", "one, two three four five six"], 60)))
            for lang in ("en", "de", None) for _ in range(40)] + [("en", None), (None, ""), ("fr", " . ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(3)
    got = [tuple(r) for r in phrases.mine(docs, least=20, best=50).orderBy("lang", "rank").collect()]
    assert got == sorted(phrase_table(rows, 20, 50)) and len(got) > 40


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "too few words")], "lang string, text string")
    assert phrases.mine(docs).count() == 0 and phrases.mine(docs.limit(0)).count() == 0


def test_phrase_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "", 4 * 10**15), ("en", "a b", 10**15), ("en", "a", 10**15 + 7), ("en", "b", 10**15)],
                                   "lang string, phrase string, n long")
    r = phrases.rank_phrases(counts, 10).first()
    assert r.score == 1000 * 10**15 * 4 * 10**15 // ((10**15 + 7) * 10**15)
