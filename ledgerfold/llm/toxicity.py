"""Toxicity scores learned from confirmed toxic and unlabelled texts (non-negative PU learning)."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .storage import stored

WORD = re.compile(r"\w+")
VOCABULARY = 4000
CLEAR = 2.0  # standard errors by which a word must be more frequent in toxic texts


class Model(NamedTuple):
    """Weight of each known word, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def fit(rows: list[np.ndarray], positive: np.ndarray, size: int, prior: float, steps: int = 300, rate: float = 0.1,
        decay: float = 5e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of positive and unlabelled rows.

    The logistic loss of unlabelled rows taken as negative holds ``prior``
    times that of the positives among them, which is subtracted. Where the rest
    falls below zero the model fits noise, and the step goes up that part's slope instead.
    """
    lengths = np.array([len(r) for r in rows])
    flat = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    p, u = positive / max(1, positive.sum()), ~positive / max(1, (~positive).sum())
    w, b = np.zeros(size), 0.0
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        g = np.bincount(owner, weights=w[flat], minlength=len(rows)) + b
        as_negative = np.logaddexp(0, g)
        rest = u @ as_negative - prior * (p @ as_negative)
        slope_rest = (u - prior * p) * sigmoid(g)
        slope = slope_rest - prior * p * sigmoid(-g) if rest >= 0 else -slope_rest
        grad = np.append(np.bincount(flat, weights=slope[owner], minlength=size) + decay * w, slope.sum())
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", positives: int = 4000, unlabelled: int = 8000,
          prior: float | None = None, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn from up to ``positives`` confirmed toxic documents and ``unlabelled`` other texts.

    Both samples are picked by a hash of the ids that ``learn`` admits. Only the label 1
    is used as such; the share of toxic texts, ``prior``, is that among the admitted labels unless given.
    Executors count the sample's words and keep the ``VOCABULARY`` that set toxic texts
    apart most clearly. The sample is stored, so that the corpus is read once; the driver holds only their numbers for each sampled text.
    """
    known = labels.filter(learn).select(doc_id, F.col(label).cast("int").alias("toxic")).filter("toxic in (0, 1)")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = known.filter("toxic = 1").select(doc_id).distinct()
    pick = lambda df, n: df.orderBy(F.xxhash64(doc_id), doc_id).limit(n)
    others = pick(docs.filter(learn).select(doc_id), unlabelled)
    chosen = pick(confirmed, positives).withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))

    @F.pandas_udf("array<string>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(word_set(t)) for t in texts])

    sample = stored(docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("positive", "text"), "sample")
    sizes = {r.positive: r.n for r in sample.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    n_pos, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_pos or not n_other:
        return Model({}, -1.0)
    share = lambda condition, n: (F.count_if(condition) + 0.5) / (n + 1)
    counts = sample.select("positive", F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.count_if("positive").alias("n"), share(F.col("positive"), n_pos).alias("p"), share(~F.col("positive"), n_other).alias("u"))
    clear = (F.col("p") - F.col("u")) / F.sqrt(F.col("p") * (1 - F.col("p")) / n_pos + F.col("u") * (1 - F.col("u")) / n_other)
    vocabulary = [r.word for r in counts.filter((F.col("n") > 1) & (clear > CLEAR)).orderBy(clear.desc(), "word").limit(VOCABULARY).select("word").collect()]
    place = {w: i for i, w in enumerate(vocabulary)}

    @F.pandas_udf("array<int>")
    def numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(place[w] for w in place.keys() & word_set(t)) for t in texts])

    rows = sample.select("positive", numbers("text").alias("f")).toPandas()
    order = sorted(range(len(rows)), key=lambda i: (rows.positive[i], list(rows.f[i])))
    weights, bias = fit([np.asarray(rows.f[i], dtype=np.int64) for i in order], rows.positive.to_numpy(dtype=bool)[order], len(vocabulary), prior)
    return Model(dict(zip(vocabulary, weights.tolist())), bias)


def score(text: Column | str, model: Model) -> Column:
    """The estimated chance that a text is toxic; null, empty and unknown texts have that of no known word."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = set(model.weights)
        for texts in batches:
            total = [model.bias + math.fsum(model.weights[w] for w in known & word_set(t)) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -40, 40))), dtype=float)

    return scores(text)
