"""Word shingles of a text as sets of 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every bit of the result depends on all bits of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """The first n numbers of a fixed random sequence of odd 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def word_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def word_hashes(text: str, is_word: np.ndarray) -> np.ndarray:
    """A hash for each word of the text, in order, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    inside = is_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    weights = multipliers(int(lengths.max()))
    return mix(np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * weights[place], first))


def shingle_set(text: str, size: int, is_word: np.ndarray = word_table(BLANKS)) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run; none if empty."""
    words = word_hashes(text, is_word)
    if not len(words):
        return words
    size = min(size, len(words))
    factors = multipliers(size, seed=7 * size)
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i: len(words) - size + 1 + i] * factor
    return np.unique(mix(runs))
