"""Find licence notices by their rarest words.

Notices are templates whose words are indexed by position.  Of each template, the words
that fewest documents of the corpus contain are looked up; where several of them lie as
far apart as in the template, the template is laid over the file at that place.  It
counts if enough of its words are there, weighed by rarity, and its key phrase is complete.
Plain names of licences are found besides, wherever their words follow each other.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.shingles import word_hashes, word_table

#: Everything but digits, letters and non-ASCII characters separates words.
IS_WORD = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

#: Phrases that name a licence, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, notice and the phrase that it must contain.
TEMPLATES = [
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation", "gnu lesser general public license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", "apache license version 2 0"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "permission to use copy modify and or distribute this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
#: Looked-up words that must agree on a place, and the share of a template's weight that must be there.
VOTES, SHARE = 2, 0.7

FOUND = ("struct<n_words:bigint,named:array<struct<label:string,start:bigint>>,"
         "quoted:array<struct<label:string,start:bigint,score:double>>>")


def _hashes(phrase: str) -> np.ndarray:
    return word_hashes(phrase, IS_WORD)


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Starts at which the phrase's words stand in a row."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def _known_words(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Positions of the words that the sorted vocabulary holds."""
    near = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.flatnonzero(vocabulary[near] == words)


def licence_words() -> np.ndarray:
    """Sorted hashes of all words in the templates."""
    return np.unique(np.concatenate([_hashes(text) for _, text, _ in TEMPLATES]))


def rarity(docs: DataFrame, text_col: str = "text") -> dict[int, float]:
    """Inverse document frequency of each licence word over the whole corpus."""
    vocabulary = licence_words()

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        def indices(text):
            words = word_hashes(text, IS_WORD)
            return np.unique(np.searchsorted(vocabulary, words[_known_words(words, vocabulary)])).astype(np.int32)
        return pd.Series([indices(t) for t in texts])

    total = F.count(F.lit(1))
    found = docs.select(F.explode(F.concat(F.array(F.lit(-1)), present(F.col(text_col)))).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(total.alias("n")).collect()}
    return {int(h): math.log((counts.get(-1, 0) + 1) / (counts.get(i, 0) + 1)) + 0.1 for i, h in enumerate(vocabulary)}


def lookup_places(weights: np.ndarray) -> np.ndarray:
    """Places of a template's rarest words, as many as every match needs to have ``VOTES`` of them.

    A match may lack ``1 - SHARE`` of the weight.  Words that weigh more than that and the
    ``VOTES - 1`` rarest together cannot all but ``VOTES - 1`` be missing.
    """
    order = np.argsort(-weights, kind="stable")
    spare = (1 - SHARE) * weights.sum() + weights[order[: VOTES - 1]].sum()
    return order[: np.searchsorted(np.cumsum(weights[order]), spare * (1 + 1e-9), side="right") + 1]


class PositionIndex:
    """Templates by word: where their rarest words stand in which template."""

    def __init__(self, idf: dict[int, float]):
        self.templates = [(label, _hashes(text), _hashes(key)) for label, text, key in TEMPLATES]
        self.weights = [np.array([idf[int(h)] for h in words]) for _, words, _ in self.templates]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for t, (_, words, _) in enumerate(self.templates):
            for at in lookup_places(self.weights[t]).tolist():
                self.postings.setdefault(int(words[at]), []).append((t, at))
        self.vocabulary = np.array(sorted(self.postings), dtype=np.uint64)

    def quotes(self, words: np.ndarray) -> list[tuple[str, int, float]]:
        """Label, start and share of every template that the words contain."""
        at = _known_words(words, self.vocabulary)
        votes = Counter((t, place - inside) for place, h in zip(at.tolist(), words[at].tolist())
                        for t, inside in self.postings[h])
        out = []
        for (t, start), n in votes.items():
            label, template, key = self.templates[t]
            if n < VOTES:
                continue
            first, last = max(0, start), min(len(words), start + len(template))
            same = words[first:last] == template[first - start: last - start]
            share = self.weights[t][first - start: last - start][same].sum() / self.weights[t].sum()
            if share >= SHARE and len(_places(words[first:last], key)):
                out.append((label, first, float(min(1.0, share))))
        return sorted(out, key=lambda x: (x[1], x[0]))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``named`` (label, start) and ``quoted`` (label, start, score).

    Words have A-Z in lower case; starts count words from 0.  Names and quotes may overlap.
    Null and empty texts have no words and no licences.  Other columns stay, those with
    the names above are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity(docs, text_col))

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        index = PositionIndex(shared.value)
        names = [(label, _hashes(phrase)) for phrase, label in NAMES.items()]
        rows = []
        for text in texts:
            words = word_hashes(text, IS_WORD)
            named = [{"label": label, "start": int(at)} for label, phrase in names for at in _places(words, phrase)]
            quoted = [dict(zip(("label", "start", "score"), q)) for q in index.quotes(words)]
            rows.append((len(words), named, quoted))
        return pd.DataFrame(rows, columns=["n_words", "named", "quoted"])

    return docs.withColumn("_found", found(F.col(text_col))).withColumns(
        {c: F.col(f"_found.{c}") for c in ("n_words", "named", "quoted")}).drop("_found")
