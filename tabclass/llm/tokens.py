"""Token ids of whole texts from a table of distinct words.

A text falls into words, each with the white space before it, and a tokenizer treats
every word alike wherever it stands.  So Spark splits the corpus and counts its words, the
most frequent ones are encoded once and shared as a table, and a text's ids are those of
its words in order.  Words beyond the table's bounded size are encoded where they occur,
once for each batch of words kept.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections import Counter
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\s*\S+|\s+")
#: Words in the shared table, and further words that a worker remembers.
TABLE_WORDS, KEPT_WORDS = 200_000, 300_000
#: Words that a task counts before it hands over those that repeat.
COUNTED_WORDS = 1_000_000
#: Words of whole texts that are looked up together.
WORDS_AT_A_TIME = 200_000

#: How the two supported kinds of vocabulary cut a text before pairs are merged.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n"


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, for the characters from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordCoder:
    """Encodes many words at once with the vocabulary of a tokenizer file.

    ``byte_level`` files keep white space and case; the others lower the case, drop white
    space and close each word with a mark.  There the mark becomes a zero byte, which
    makes both kinds plain byte-pair encodings.  Words with a zero byte or with what may be
    a special token are left to the tokenizer itself.
    """

    def __init__(self, file: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec, value = json.loads(file), byte_values()
        end = spec["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_level, self.cut = not end, regex.compile(WORD_END)
        ranks = {}
        for piece, i in spec["model"]["vocab"].items():
            if piece not in special:
                closed = bool(end) and piece.endswith(end)
                ranks[bytes(value[c] for c in (piece.removesuffix(end) if closed else piece)) + b"\0" * closed] = i
        self.mark = next(iter(special))
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00" if end else BYTE_LEVEL, mergeable_ranks=ranks,
                                       special_tokens={self.mark: special[self.mark]})
        self.between = ranks[b"\n\0"] if end else special[self.mark]

    def split(self, text: str) -> list[str]:
        """Pieces of a text, each ending where white space begins.

        Python counts four control characters as white space that tokenizers do not; a
        text with one of them stays whole.
        """
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]
        return WORD.findall(text) if self.byte_level else text.split()

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        odd = [w for w in words if "\0" in w or "<|" in w or not w.strip() or not self.byte_level and len(w.split()) > 1]
        out = {w: np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in odd}
        words = [w for w in words if w not in out]
        if not words:
            return out
        if self.byte_level:
            ids = self.pairs.encode(self.mark.join(words), allowed_special={self.mark})
        else:
            plain = unicodedata.normalize("NFC", "\n".join(words)).replace("\u03a3", "\u03c3").lower()
            ids = self.pairs.encode_ordinary("\0".join(self.cut.findall(plain)) + "\0")
        ids = np.array(ids, dtype="<u4")
        ends = np.append(np.flatnonzero(ids == self.between), len(ids)) * 4
        raw, at = ids.tobytes(), 0
        for word, stop in zip(words, ends.tolist(), strict=True):
            out[word] = raw[at:stop]
            at = stop + 4
        return out


def share_tokenizer(spark: SparkSession, path: str, words: dict[str, bytes] | None = None) -> Broadcast:
    """A tokenizer file for all executors, with ids of words that are known already."""
    return spark.sparkContext.broadcast({"file": Path(path).read_text(encoding="utf-8"), "words": words or {}})


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).get_vocab_size()


def known_words(shared: Broadcast, words: list[str]) -> dict[str, bytes]:
    """Ids of these words, and of others; what a worker builds or learns stays in its copy of the shared value."""
    state = shared.value
    if "coder" not in state:
        state |= {"coder": WordCoder(state["file"]), "known": dict(state["words"])}
    known = state["known"]
    new = set(filterfalse(known.__contains__, words))
    if new:
        if len(known) + len(new) > len(state["words"]) + KEPT_WORDS:
            known = state["known"] = dict(state["words"])
            new = set(words).difference(known)
        known.update(state["coder"].encode(list(new)))
    return known


def encode_words(shared: Broadcast, words: list[str]) -> list[bytes]:
    return list(map(known_words(shared, words).__getitem__, words))


def split_words(shared: Broadcast, text: str) -> list[str]:
    known_words(shared, [])
    return shared.value["coder"].split(text)


def encode_texts(shared: Broadcast, texts: pd.Series) -> list[bytes]:
    """Ids of each text, none for a null or empty one; the new words of many texts are encoded at once."""
    out, held, size = [], [], 0
    for text in texts:
        held.append(split_words(shared, text or ""))
        size += len(held[-1])
        if size > WORDS_AT_A_TIME:
            out += join_ids(shared, held)
            held, size = [], 0
    return out + join_ids(shared, held)


def join_ids(shared: Broadcast, texts: list[list[str]]) -> list[bytes]:
    known = known_words(shared, list(chain.from_iterable(texts)))
    return [b"".join(map(known.__getitem__, words)) for words in texts]


def encode_batch(shared: Broadcast, texts: pd.Series) -> pd.Series:
    """Ids of each text of a batch.

    Spark asks again for the same batch for every further column that is made from the
    ids, so a worker remembers its last one.
    """
    state = shared.value
    if state.get("batch", (None,))[0] is not texts:
        state["batch"] = texts, pd.Series(encode_texts(shared, texts))
    return state["batch"][1]


def word_table(docs: DataFrame, text_col: str, path: str, size: int = TABLE_WORDS) -> dict[str, bytes]:
    """Ids of the corpus's ``size`` most frequent words (ties by word), each encoded once.

    Words that no task meets twice are not counted; they are encoded where they occur.
    """
    shared = share_tokenizer(docs.sparkSession, path)

    def count(batches):
        met: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                met.update(split_words(shared, text or ""))
            if len(met) > COUNTED_WORDS:
                yield repeated_words(met)
                met.clear()
        yield repeated_words(met)

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)

    @F.pandas_udf("binary")
    def ids(part: pd.Series) -> pd.Series:
        return pd.Series(encode_words(shared, part.tolist()))

    table = {word: bytes(code) for word, code in top.select("word", ids("word")).toPandas().itertuples(index=False)}
    shared.destroy()
    return table


def repeated_words(met: Counter[str]) -> pd.DataFrame:
    return pd.DataFrame([(word, n) for word, n in met.items() if n > 1], columns=["word", "n"])


def encode(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The documents with the token ids of their whole texts as ``ids_col``.

    Ids are little-endian 32-bit integers in a binary column, equal to those of the tokenizer file at
    ``path`` without truncation or added special tokens; special tokens spelt out in a text
    are recognised.  Null and empty texts have no ids.
    """
    shared = share_tokenizer(docs.sparkSession, path, word_table(docs, text_col, path))

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return encode_batch(shared, texts)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def read_ids(ids: bytes | None) -> list[int]:
    return np.frombuffer(ids or b"", dtype="<u4").tolist()


def ids_digest(ids: Column) -> Column:
    """SHA-256 (hex) of the ids as decimal numbers, joined by commas."""
    @F.pandas_udf("string")
    def digest(rows: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(",".join(map(str, read_ids(r))).encode()).hexdigest() for r in rows])
    return digest(ids)


def piece_table(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    value = byte_values()
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(value[c] for c in p) if all(c in value for c in p) else p.encode() for p in pieces]


def decode(ids: Column, spark: SparkSession, path: str) -> Column:
    """The text that token ids of a byte-level vocabulary stand for, special tokens included.

    Each id is looked up in the table of pieces; bytes that are no valid UTF-8 become
    replacement characters.  Null counts as no ids; ids outside the vocabulary are an error.
    """
    pieces = spark.sparkContext.broadcast(piece_table(path))

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        piece = pieces.value.__getitem__
        return pd.Series([b"".join(map(piece, read_ids(r))).decode("utf-8", "replace") for r in rows])

    return text(ids)
