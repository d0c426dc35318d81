"""Near-copies of documents by SimHash: popcount embedding, grid join, exact check."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .bits import majority_bits
from .near_links import link_near
from .storage import stored

HASH_SEED = 42
_EVEN_BITS = 0x5555555555555555
_CHUNK = 1 << 16  # shingles hashed at once


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """The 64-bit SimHash (as a signed long) of a text's word shingles.

    A-Z are lower-cased; words end at ASCII white space. Every occurrence of a
    shingle counts. A text of fewer words is one shingle; null, empty and
    blank texts have the fingerprint 0.
    """
    def one(text: str | None) -> int:
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        if not words:
            return 0
        width = min(shingle, len(words))
        grams = map(b" ".join, zip(*(words[i:] for i in range(width))))
        n = len(words) - width + 1
        if n <= _CHUNK:
            return majority_bits(_hashes(grams, n), [n])[0]
        return _long_text(grams, n)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([one(t) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _hashes(grams, n: int) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(g, HASH_SEED) for g in islice(grams, n)), dtype=np.uint64, count=n)


def _long_text(grams, n: int) -> int:
    """The same majority for a text of any length, holding one chunk of hashes at a time."""
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        part = _hashes(grams, min(_CHUNK, n - start))
        ones += [int(((part >> np.uint64(k)) & np.uint64(1)).sum()) for k in range(64)]
    return int(sum(1 << k for k in range(64) if 2 * ones[k] > n))


def segment_counts(fingerprint: Column) -> Column:
    """The embedding: the number of ones in each of 32 two-bit segments, two bits apiece."""
    above = F.shiftrightunsigned(fingerprint, 1)
    one = fingerprint.bitwiseXOR(above).bitwiseAND(F.lit(_EVEN_BITS))
    two = fingerprint.bitwiseAND(above).bitwiseAND(F.lit(_EVEN_BITS))
    return one.bitwiseOR(F.shiftleft(two, 1))


def _cells(fingerprint: Column) -> list[Column]:
    """The grid cell in each half of the embedding; the second half's cells are numbered after the first's."""
    counts = segment_counts(fingerprint)
    return [counts.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(counts, 32).bitwiseOR(F.lit(1 << 32))]


def _one_step_up(cell: Column) -> Column:
    """The cell itself and those with one more bit in one segment."""
    def up(i: Column) -> Column:
        shift = (i * 2).cast("int")
        held = F.call_function("shiftrightunsigned", cell, shift).bitwiseAND(F.lit(3))
        return F.when(held < 2, cell + F.call_function("shiftleft", F.lit(1).cast("long"), shift))

    steps = F.filter(F.transform(F.sequence(F.lit(0), F.lit(15)), up), lambda c: c.isNotNull())
    return F.concat(F.array(cell), steps)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(node, root)`` groups of distinct fingerprints ``fp`` linked at up to ``max_bits`` (0 to 3) bits.

    The Manhattan distance of two embeddings never exceeds the number of
    differing bits. Within 3 over all segments means within 1 in one half, so
    a pair meets where one's cell equals the other's or is one step above it
    in that half's grid. Every pair that meets is checked bit by bit.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds all pairs for at most 3 differing bits")
    return link_near(fingerprints.select(F.col("fp").alias("node"), F.col("fp").alias("sim")),
                     lambda sim: F.array(*_cells(sim)), max_bits,
                     lambda sim: F.concat(*[_one_step_up(c) for c in _cells(sim)]))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the documents reachable over links
    of at most ``max_bits`` differing bits. Exact copies share a fingerprint
    and meet the join once. Texts without words have the fingerprint 0 and
    are linked like any other; null ids are never a ``component_id`` unless a
    group has no other; repeated rows stay; an empty table gives no rows.
    """
    docs = stored(docs.select(F.col(doc_id).alias("id"), simhash(F.col(text), shingle).alias("fp")), "fingerprints")
    distinct = stored(docs.groupBy("fp").agg(F.min("id").alias("first")), "distinct")
    groups = link_fingerprints(distinct.select("fp"), max_bits)
    named = stored(distinct.join(groups, F.col("fp") == F.col("node"), "left")
                   .select("fp", "first", F.coalesce("root", "fp").alias("root")), "named")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(named.join(smallest, "root").select("fp", "component_id"), "labels")
    return docs.join(labels, "fp").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
