"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A fixed fold number: CRC-32 of the id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(label, text)`` of up to ``per_class`` documents of each class, picked by a hash of their ids.

    ``learn`` is a condition on ``doc_id``; labels of other rows are never read into the sample. Null labels are left out.
    """
    known = labels.select(F.col(doc_id), F.col(label).cast("int").alias("label")).filter(learn & F.col("label").isin(0, 1))
    chosen = reduce(DataFrame.union, [known.filter(F.col("label") == c).orderBy(F.xxhash64(doc_id), doc_id).limit(per_class) for c in (0, 1)])
    return docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("label", "text")
