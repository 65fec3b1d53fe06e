"""How many word pieces a text has, without building the pieces.

Greedy longest-match segmentation by an automaton: the vocabulary is a trie, and where a
word leaves the trie, a failure link leads to the node of what remains after the longest
pieces are taken off.  How many pieces that takes off is stored with the link, so each
character is read once and only numbers are added.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.tokens import KEPT_WORDS, byte_values

#: Letters, single digits, or other characters in a row.
WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")

#: Stands for the end of a word; no byte has its number.
WORD_CLOSED = chr(256)


class PieceCounter:
    """Trie with failure links and popped-piece counts.

    With a mark ``inner`` (such as ``##``), pieces that begin with it stand only inside a
    word and the others only at its start; without one, every piece may stand anywhere.
    With a mark ``end``, each word is read with it as a last character, so pieces that hold
    it only close words; where none of them fits, the mark is left over and costs nothing.
    """

    def __init__(self, pieces: list[str], inner: str | None = None, end: str = ""):
        self.next: list[dict[str, int]] = [{}, {}]
        self.inside, self.end = int(inner is not None), end
        if end:
            pieces = [*pieces, (inner or "") + end]
        whole = set()
        for piece in pieces:
            node = int(inner is not None and piece.startswith(inner))
            for c in piece.removeprefix(inner) if node else piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            whole.add(node)
        free = self.next[self.inside].get(end)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in whole:
                        self.fail[node], self.popped[node] = self.inside, int(node != free)
                        continue
                    # What follows the parent's longest pieces, with c behind it.
                    rest, popped = self.fail[parent], self.popped[parent]
                    while rest >= 0 and c not in self.next[rest]:
                        popped += self.popped[rest]
                        rest = self.fail[rest]
                    if rest >= 0:
                        self.fail[node], self.popped[node] = self.next[rest][c], popped
            level = below

    def count(self, word: str) -> int:
        """Pieces of the word; 0 if the vocabulary cannot spell it."""
        node = total = 0
        for c in word + self.end:
            while c not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 0
            node = self.next[node][c]
        while node > 1:
            total += self.popped[node]
            node = self.fail[node]
        return total if node >= 0 else 0


def byte_pieces(path: str, end: str = "</w>") -> list[str]:
    """Pieces of a byte-level vocabulary file, each byte as the character of its number.

    The mark ``end`` that closes a word in such files becomes the character ``WORD_CLOSED``.
    """
    value = byte_values()
    vocabulary = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    return ["".join(chr(value.get(c, ord(c))) for c in p.removesuffix(end)) + WORD_CLOSED * p.endswith(end) for p in vocabulary]


def count_pieces(docs: DataFrame, pieces: list[str], text_col: str = "text", inner: str | None = None,
                 end: str = "") -> DataFrame:
    """The documents with ``n_words``, ``n_pieces`` and ``n_unknown``.

    A word in lower case, as UTF-8 bytes, is cut greedily into the longest pieces; one that the
    vocabulary cannot spell counts as one piece and as unknown.  ``inner`` and ``end`` are the
    marks of :class:`PieceCounter`.  Null and empty texts have
    zeros.  Other columns stay, those with the names above are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": pieces})

    @F.pandas_udf("n_words long, n_pieces long, n_unknown long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        state = shared.value
        if "counter" not in state:
            state |= {"counter": PieceCounter(state["pieces"], inner, end), "seen": {}}
        counter, seen, rows = state["counter"], state["seen"], []
        for text in texts:
            words = WORD.findall((text or "").lower())
            new = {w for w in words if w not in seen}
            if len(seen) + len(new) > KEPT_WORDS:
                seen.clear()
                new = set(words)
            seen.update((w, counter.count(w.encode("utf-8", "surrogatepass").decode("latin-1"))) for w in new)
            counts = np.fromiter(map(seen.__getitem__, words), dtype=np.int64, count=len(words))
            unknown = int((counts == 0).sum())
            rows.append((len(words), int(counts.sum()) + unknown, unknown))
        return pd.DataFrame(rows, columns=["n_words", "n_pieces", "n_unknown"])

    names = ["n_words", "n_pieces", "n_unknown"]
    return docs.withColumn("_counts", counted(F.col(text_col))).withColumns(
        {c: F.col(f"_counts.{c}") for c in names}).drop("_counts")
