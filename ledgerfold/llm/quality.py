"""Quality classifier: support vectors over n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .samples import labelled_sample

HASH_BITS = 18
RUNS = 6  # indicators for a word that stands two, three … times in a row
SIZE = (1 << HASH_BITS) + RUNS + 1  # the last one is always on: the bias
_CHUNK = 1 << 20
_MIX = np.uint32(2654435761)


class Model(NamedTuple):
    """Log-count ratios and, over the ratios, the weights of the separating plane."""

    ratios: np.ndarray
    weights: np.ndarray


def indicators(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams in a text: hashed byte trigrams, runs of one word, and the bias.

    Letters become lower- or upper-case classes only through their bytes, so
    case, symbols and separators show. The text is read in chunks of 1 MiB.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    seen = np.zeros(SIZE, dtype=bool)
    seen[-1] = True
    raw = np.frombuffer(data, dtype=np.uint8)
    for start in range(0, max(0, len(raw) - 2), _CHUNK):
        part = raw[start:start + _CHUNK + 2].astype(np.uint32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        seen[(grams * _MIX) >> np.uint32(32 - HASH_BITS)] = True
    words = data.split()
    if any(map(eq, words, words[1:])):
        longest = run = 1
        for same in map(eq, words, words[1:]):
            run = run + 1 if same else 1
            longest = max(longest, run)
        seen[1 << HASH_BITS:(1 << HASH_BITS) + min(longest - 1, RUNS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 7) -> Model:
    """Fit a linear hinge-loss model by dual coordinate descent on ratio-scaled indicators of unit length.

    One class or no rows give a model without weights, whose scores are all one half.
    """
    counts = [np.ones(SIZE), np.ones(SIZE)]
    for row, label in zip(features, labels):
        counts[int(label)][row] += 1
    ratios = np.log(counts[1] / max(1, (labels == 1).sum() + 2)) - np.log(counts[0] / max(1, (labels == 0).sum() + 2))
    ratios[-1] = 1.0
    weights = np.zeros(SIZE)
    if len(set(labels.tolist())) < 2:
        return Model(ratios.astype(np.float32), weights.astype(np.float32))
    rows = [ratios[row] for row in features]
    rows = [r / np.sqrt(r @ r) for r in rows]
    signs, alpha = np.where(labels == 1, 1.0, -1.0), np.zeros(len(rows))
    limit = cost * len(labels) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gap = 1 - signs[i] * (weights[features[i]] @ rows[i])
            new = min(max(alpha[i] + gap, 0.0), limit[i])
            if new != alpha[i]:
                weights[features[i]] += (new - alpha[i]) * signs[i] * rows[i]
                alpha[i] = new
    return Model(ratios.astype(np.float32), weights.astype(np.float32))


def margin(text: str | None, model: Model) -> float:
    row = indicators(text)
    scaled = model.ratios[row]
    return float(scaled @ model.weights[row] / np.sqrt(scaled @ scaled))


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", per_class: int = 3000,
          doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fit on up to ``per_class`` documents of each class; executors turn them into indicators."""
    @F.pandas_udf("array<int>")
    def numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([indicators(t) for t in texts])

    rows = labelled_sample(docs, labels, label, learn, per_class, doc_id, text).select("label", numbers("text").alias("f")).toPandas()
    order = sorted(range(len(rows)), key=lambda i: (rows.label[i], np.asarray(rows.f[i]).tobytes()))  # the same model whatever order rows arrive in
    return fit([np.asarray(rows.f[i]) for i in order], rows.label.to_numpy(dtype=int)[order])


def score(text: Column | str, model: Model) -> Column:
    """Between 0 and 1, above one half on the good side of the plane; null and empty texts are scored by the bias."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-3 * margin(t, model))) for t in texts], dtype=float)

    return scores(text)
