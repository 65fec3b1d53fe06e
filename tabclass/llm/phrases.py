"""Phrases whose words stand together more often than chance would have it.

A phrase of two to five words scores by how often it occurs against how often its two parts
do, at the cut where that says least.  Frequent phrases are few, but the phrases of a corpus
are as many as its words, so counting goes in two steps:

* Hashes are counted for one length after another.  A phrase can be frequent only if both of
  its shorter parts are, so most places drop out early.  What passes is a bit in a map of fixed size.
* The phrases that pass are counted exactly, in a trie of words whose leaves are hash tables.
  A full table bursts into one for each next word, and a full trie hands its largest branches
  over as sorted runs, split by the first two words.  Runs of the same words merge in one task.

Two hashes that meet in a bit only let a rare phrase through to the exact count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.shingles import mix, multipliers, word_hashes, word_table
from tabclass.llm.tables import stored

#: Words of the longest phrase, and the longest that is sifted by hash before the exact count.
LONGEST, SIFTED = 5, 4
#: Binary logarithm of the number of bits in the map of frequent phrases (16 MB).
MAP_BITS = 27
#: Characters that are read, and hashes that are counted, at a time.
READ_CHARS, COUNT_HASHES = 4 << 20, 1 << 22
#: Entries of a table before it bursts, of a trie before it hands branches over, and words that a task remembers.
BURST, MOST_ENTRIES, MOST_WORDS = 4096, 1 << 20, 1 << 20

#: What ends a piece of text becomes a comma, and a tab a blank.
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"," * 10 + b" ")


WORD_BYTES = word_table(b" ")


def split_pieces(text: str) -> bytes:
    """Words between blanks, and a comma as a word of its own where a piece ends."""
    return text.encode().lower().translate(BREAKS).replace(b",", b" , ")


def hash_words(pieces: bytes) -> np.ndarray:
    return word_hashes(pieces.decode(), WORD_BYTES)


#: The hash of the end of a piece.
END = hash_words(b",")[0]


class Words:
    """Numbers for the words of a task, from 1 on, and a hash of each; 0 is the end of a piece."""

    def __init__(self):
        self.number = defaultdict(lambda: len(self.number))
        self.number[b","] = 0
        self.hashes = hash_words(b",")

    def read(self, pieces: bytes) -> np.ndarray:
        found = pieces.split()
        out = np.fromiter(map(self.number.__getitem__, found), dtype=np.int32, count=len(found))
        if len(self.number) > len(self.hashes):
            new = islice(self.number, len(self.hashes), None)
            self.hashes = np.append(self.hashes, hash_words(b" ".join(new)))
        return out


def read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Language and words of the texts, about ``READ_CHARS`` at a time."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text)
                size += len(text)
                if size > READ_CHARS:
                    yield lang, split_pieces("\n".join(held))
                    held, size = [], 0
            yield lang, split_pieces("\n".join(held))


def phrase_hashes(lang: str, word: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on, and of the language, made from hashes of words."""
    factor = multipliers(1, seed=31)[0]
    out = np.full(max(0, len(word) - size + 1), pd.util.hash_array(np.array([lang], dtype=object))[0])
    for i in range(size):
        out = out * factor + word[i: i + len(out)]
    return mix(out)


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def lengths(lang: str, word: np.ndarray, bits: np.ndarray, sifted: int, longest: int) -> np.ndarray:
    """How many words from each place on, ``longest`` at most, may form a frequent phrase.

    Phrases of up to ``sifted`` words must be in the map, and longer ones must have both shorter parts.
    """
    inside = word != END
    out = np.zeros(len(word), dtype=np.int8)
    for size in range(1, longest + 1):
        if size > 1:
            inside = inside[:-1] & inside[1:]
        if size <= sifted:
            inside = inside & in_map(bits, phrase_hashes(lang, word, size))
        out[: len(inside)][inside] = size
    return out


class PhraseTrie:
    """How often each sequence of word numbers occurs, by its first word.

    A table under a word holds what follows as bytes, four for each word; one with more than
    ``BURST`` entries becomes a table for each next word.
    """

    def __init__(self):
        self.root: dict[int, Counter | dict] = {}

    def add(self, windows: np.ndarray) -> None:
        """Count rows of word numbers, filled up with zeros."""
        self._add(self.root, np.ascontiguousarray(windows, dtype=">i4"))

    def _add(self, node: dict, rows: np.ndarray) -> None:
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        first = rows[:, 0]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])).tolist()
        rest = np.ascontiguousarray(rows[:, 1:])
        keys = rest.view(f"V{4 * rest.shape[1]}")[:, 0].tolist()
        for word, a, b in zip(first[starts].tolist(), starts, [*starts[1:], len(rows)]):
            below = node.setdefault(word, Counter())
            if type(below) is dict:
                self._add(below, rest[a:b])
                continue
            below.update(keys[a:b])
            if len(below) > BURST and rest.shape[1] > 1:
                node[word] = burst = {}
                for key, n in below.items():
                    burst.setdefault(int.from_bytes(key[:4]), Counter())[key[4:]] = n

    def take(self, words: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Remove the branches of some first words: their sequences in order, and how often each occurs."""
        found = sorted(entry for word in words for entry in branch(self.root.pop(word), word.to_bytes(4)))
        rows = np.frombuffer(b"".join(key for key, _ in found), dtype=">i4").reshape(len(found), -1)
        return rows.astype(np.int32), np.array([n for _, n in found], dtype=np.int64)

    def largest(self, most: int) -> list[int]:
        """First words of the largest branches, as many as it takes to leave ``most`` entries at most."""
        count = lambda node: len(node) if type(node) is Counter else sum(map(count, node.values()))
        sizes = sorted(((count(node), word) for word, node in self.root.items()), reverse=True)
        left, out = sum(n for n, _ in sizes), []
        for n, word in sizes:
            if left <= most:
                break
            out.append(word)
            left -= n
        return out


def branch(node: Counter | dict, head: bytes) -> Iterator[tuple[bytes, int]]:
    for key, below in node.items():
        if type(node) is Counter:
            yield head + key, below
        else:
            yield from branch(below, head + key.to_bytes(4))


def sorted_runs(rows: np.ndarray, counts: np.ndarray, words: Words, runs: int) -> Iterator[tuple[int, list[str], list[int]]]:
    """All phrases that begin the ordered sequences, with their counts, as one run for each number below ``runs``.

    The first two words decide about the run.
    """
    names, factors = list(words.number), multipliers(2, seed=32)
    place = mix(words.hashes[rows[:, 0]] * factors[0] + words.hashes[rows[:, 1]] * factors[1]) % np.uint64(runs)
    alone = mix(words.hashes[rows[:, 0]] * factors[0]) % np.uint64(runs)
    found = defaultdict(lambda: ([], []))
    for size in range(1, rows.shape[1] + 1):
        new = np.append(True, (rows[1:, :size] != rows[:-1, :size]).any(axis=1))[: len(rows)]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts, starts) if len(starts) else counts
        whole = rows[starts, size - 1] > 0
        starts, totals = starts[whole], totals[whole]
        for run, row, n in zip((place if size > 1 else alone)[starts].tolist(), rows[starts, :size].tolist(), totals.tolist()):
            phrases, numbers = found[run]
            phrases.append(b" ".join([names[i] for i in row]).decode())
            numbers.append(n)
    for run, (phrases, numbers) in found.items():
        order = sorted(range(len(phrases)), key=phrases.__getitem__)
        yield run, [phrases[i] for i in order], [numbers[i] for i in order]


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Exact counts of all phrases of up to ``LONGEST`` words that occur ``least`` times in a language.

    ``texts`` has ``lang`` and ``text``.  Columns: ``lang``, ``phrase`` and ``n``; an empty phrase has
    the number of words of its language.
    """
    spark, bits = texts.sparkSession, np.zeros(1 << MAP_BITS - 6, dtype=np.uint64)
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def hash_counter(shared, size: int):
        def count(batches):
            held, n = [], 0
            for lang, pieces in read_texts(batches):
                word = hash_words(pieces)
                at = lengths(lang, word, shared.value, size - 1, size) == size
                held.append(phrase_hashes(lang, word, size)[at[: max(0, len(word) - size + 1)]])
                n += len(held[-1])
                if n > COUNT_HASHES:
                    yield hash_counts(held)
                    held, n = [], 0
            yield hash_counts(held)
        return count

    for size in range(1, SIFTED + 1):
        shared = spark.sparkContext.broadcast(bits)
        frequent = (texts.mapInPandas(hash_counter(shared, size), "hash long, n long")
                    .groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
        place = F.shiftrightunsigned("hash", 64 - MAP_BITS)
        found = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - MAP_BITS}) & 63 as int)))").alias("bits")).toPandas()
        shared.destroy()
        bits[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)

    shared = spark.sparkContext.broadcast(bits)

    def count(batches):
        words, tries, total = Words(), defaultdict(PhraseTrie), Counter()

        def hand_over(most: int) -> Iterator[pd.DataFrame]:
            for lang, trie in tries.items():
                full = trie.largest(most)
                if full:
                    found = sorted_runs(*trie.take(full), words, runs)
                    yield pd.DataFrame(found, columns=["run", "phrases", "counts"]).assign(lang=lang)

        for lang, pieces in read_texts(batches):
            if len(words.number) > MOST_WORDS:
                yield from hand_over(0)
                words = Words()
            found = words.read(pieces)
            total[lang] += int(np.count_nonzero(found))
            size = lengths(lang, words.hashes[found], shared.value, SIFTED, LONGEST)
            at = np.flatnonzero(size)
            filled = np.append(found, np.zeros(LONGEST, dtype=found.dtype))
            windows = np.stack([np.where(size[at] > i, filled[at + i], 0) for i in range(LONGEST)], axis=1)
            if len(windows):
                tries[lang].add(windows)
            yield from hand_over(MOST_ENTRIES)
        yield from hand_over(0)
        yield pd.DataFrame([(-1, [""], [n], lang) for lang, n in total.items()], columns=["run", "phrases", "counts", "lang"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        phrases, counts = (np.concatenate(group[c].to_numpy()) for c in ("phrases", "counts"))
        total = pd.Series(counts).groupby(phrases).sum()
        total = total[(total >= least) | (total.index == "")]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "phrase": total.index, "n": total.to_numpy()})

    handed = texts.mapInPandas(count, "lang string, run int, phrases array<string>, counts array<long>")
    out = stored(handed.groupBy("lang", "run").applyInPandas(merge, "lang string, phrase string, n long"), "phrases")
    shared.destroy()
    return out


def hash_counts(hashes: list[np.ndarray]) -> pd.DataFrame:
    found, n = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), return_counts=True)
    return pd.DataFrame({"hash": found.view(np.int64), "n": n})


def mine(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts suggest.

    Texts, with A-Z in lower case, fall into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at blanks and tabs; phrases lie within pieces.  A phrase of 2 to 5 words that occurs a >= ``least``
    times among n words scores floor(1000 * a * n / (l * r)) at the cut into parts with l and r occurrences
    where that is lowest (ties: the earliest cut).  A phrase that occurs only inside one longer
    phrase is left out.  Ties in score go to the more frequent phrase, then to the first by its bytes.

    Columns: ``lang`` (null counts as ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null texts count as empty; no words give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rank_phrases(count_phrases(texts, least), best)


def rank_phrases(counts: DataFrame, best: int) -> DataFrame:
    """Score and rank phrases from the table that :func:`count_phrases` makes."""
    long = counts.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)

    # Every phrase that lies in a longer one, with the count of the most frequent of those.
    inner = long.filter(F.size("words") > 2).select("lang", F.col("n").alias("around"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = long.join(inner, ["lang", "phrase"], "left").filter(F.col("around").isNull() | (F.col("around") < F.col("n"))).drop("around")

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.expr("inline(transform(sequence(1, size(words) - 1), k -> struct("
                       "k, array_join(slice(words, 1, k), ' ') as head, array_join(slice(words, k + 1, size(words)), ' ') as tail)))"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    whole = part("none", "n").filter("none = ''").drop("none")
    scored = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(whole, "lang").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(38, 0)) * cast(n as decimal(38, 0))) div (cast(l as decimal(38, 0)) * cast(r as decimal(38, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
