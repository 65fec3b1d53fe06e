"""Document quality by attention over passages, learned from document labels alone.

A text is a bag of passages.  Each passage is encoded from its byte pairs, a gated
attention layer weighs the passages, and the weighted mean is scored.  Only documents
carry labels; which passages matter is learned.  The model is fitted on a bounded sample
of labelled documents and then scores any number of texts, each on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a passage, hashed byte pairs, and the sizes of encoding and attention.
PASSAGE, PAIRS, CODE, GATE = 512, 512, 24, 12
#: Features of a passage besides its byte pairs.
EXTRA = 3
#: Labelled documents for training at most.
TRAIN_DOCS = 4000


def passage_features(text: str | None) -> np.ndarray:
    """One row for each passage: shares of its byte pairs, their variety, how much repeats, and length."""
    data = np.frombuffer((text or " ").encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.int32)
    data = np.append(data, 32)
    pair = ((data[:-1] * 257 + data[1:]) * 40503 >> 7) % PAIRS
    place = np.arange(len(pair)) // PASSAGE
    n = int(place[-1]) + 1
    counts = np.bincount(place * PAIRS + pair, minlength=n * PAIRS).reshape(n, PAIRS).astype(np.float32)
    length = counts.sum(axis=1, keepdims=True)
    variety = np.count_nonzero(counts, axis=1).reshape(n, 1) / np.sqrt(length) / 8
    # Stretches of eight bytes that differ, against those that the passage has room for.
    stretch = pair.copy()
    for i in (2, 4, 6):
        stretch[:-i] = stretch[:-i] * 31 + pair[i:]
    met = np.zeros((n, 1024), dtype=bool)
    met[place, (stretch * 40503 >> 9) % 1024] = True
    fresh = np.count_nonzero(met, axis=1).reshape(n, 1) / length * 2
    return np.hstack([np.sqrt(counts / length) * 4, variety, fresh, np.log(length) / 6]).astype(np.float32)


def _forward(w: dict, x: np.ndarray, bags: np.ndarray):
    """Encodings, gates, attention and score of each bag; ``bags`` has the first row of each."""
    code = np.tanh(x @ w["code"] + w["shift"])
    left, right = np.tanh(code @ w["left"]), 1 / (1 + np.exp(-(code @ w["right"])))
    raw = (left * right) @ w["weigh"]
    of = np.repeat(np.arange(len(bags)), np.diff(np.append(bags, len(x))))
    share = np.exp(raw - np.maximum.reduceat(raw, bags)[of])
    share /= np.add.reduceat(share, bags)[of]
    mean = np.add.reduceat(code * share[:, None], bags)
    score = 1 / (1 + np.exp(-np.clip(mean @ w["score"] + w["bias"], -30, 30)))
    return code, left, right, of, share, mean, score


def _gradients(w: dict, x: np.ndarray, bags: np.ndarray, y: np.ndarray) -> dict:
    code, left, right, of, share, mean, score = _forward(w, x, bags)
    error = (score - y) / len(y)
    d_mean = np.outer(error, w["score"])[of]
    d_share = (code * d_mean).sum(axis=1)
    d_raw = share * (d_share - np.add.reduceat(share * d_share, bags)[of])
    d_left = np.outer(d_raw, w["weigh"]) * right * (1 - left ** 2)
    d_right = np.outer(d_raw, w["weigh"]) * left * right * (1 - right)
    d_code = (share[:, None] * d_mean + d_left @ w["left"].T + d_right @ w["right"].T) * (1 - code ** 2)
    return {"code": x.T @ d_code, "shift": d_code.sum(axis=0), "left": code.T @ d_left, "right": code.T @ d_right,
            "weigh": (left * right).T @ d_raw, "score": mean.T @ error, "bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.003,
        decay: float = 1e-4, seed: int = 7) -> dict:
    """Weights learned from bags of passage features and their 0/1 labels, by Adam."""
    rng = np.random.default_rng(seed)
    width = EXTRA + PAIRS
    shapes = {"code": (width, CODE), "shift": (CODE,), "left": (CODE, GATE), "right": (CODE, GATE),
              "weigh": (GATE,), "score": (CODE,), "bias": (1,)}
    w = {k: (rng.standard_normal(s) * s[0] ** -0.5).astype(np.float32) for k, s in shapes.items()}
    first, second, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            sizes = [len(bags[i]) for i in chosen]
            g = _gradients(w, np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
            step += 1
            for k in w:
                slope = g[k] + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                w[k] = (w[k] - rate * (first[k] / (1 - 0.9 ** step))
                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return w


def score_text(w: dict, text: str | None) -> float:
    return float(_forward(w, passage_features(text), np.array([0]))[-1][0])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_docs: int = TRAIN_DOCS) -> dict:
    """Fit the model on at most ``max_docs`` labelled documents, chosen by a hash of their id.

    Rows without label, and labels without document, take no part; the others are learned from
    with all their passages.  Without any labelled document the model is untrained and scores near one half.
    """
    chosen = (labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc"), "doc", "label").limit(max_docs))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_features(t).astype("<f2").tobytes() for t in texts])

    known = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc")
    rows = known.select("doc", "label", features("text").alias("x")).toPandas().sort_values(["doc", "label"])
    bags = [np.frombuffer(x, dtype="<f2").reshape(-1, EXTRA + PAIRS).astype(np.float32) for x in rows["x"]]
    return fit(bags, rows["label"].to_numpy(dtype=np.float32))


def score(text: Column, model: dict) -> Column:
    """Probability of good quality, 0 to 1, from the whole text; null and empty texts count as a blank."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(model, t) for t in texts], dtype="float64")
    return scored(text)
