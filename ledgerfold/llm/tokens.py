"""Token counts by section: encode a document once and map tokens to sections by their offsets."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts were split before byte pairs were merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most", "last")


@lru_cache(maxsize=2)
def _encoder(file: str):
    """The encoder and each token's length in bytes, read once per Python process."""
    import tiktoken

    with open(SparkFiles.get(file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding(file, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section from the tokens' and the sections' end offsets, both ascending.

    A token within one section counts there. One that crosses a boundary counts for the
    section of its first byte, of its last byte, or of most of its bytes (the earlier on a tie).
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    first = np.searchsorted(sections, starts, side="right")
    last = np.searchsorted(sections, ends - 1, side="right")
    owner = {"first": first, "last": last, "most": first}[rule].copy()
    if rule == "most":
        for i in np.flatnonzero(first != last):
            cuts = np.clip(np.concatenate(([starts[i]], sections[first[i]:last[i]], [ends[i]])), starts[i], ends[i])
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(sections))


def count_tokens(docs: DataFrame, text: str = "text", ranks: str | None = None, rule: str = "first") -> DataFrame:
    """One row per section of each document: ``row``, ``section`` (from 0), ``start``, ``chars``, ``tokens``, ``doc_tokens``.

    Sections are the text's lines, each with the newline that ends it; ``start`` and ``chars`` are in characters. A document is
    encoded whole, as it would be in training, and a token over a boundary counts once, by ``rule`` (see ``attribute``),
    so a document's ``tokens`` add up to ``doc_tokens``. Null and empty texts give one empty section without tokens.
    ``ranks`` names a rank file; without it, the one in the folder TOKENIZER_DIR is taken. Spark hands the file to executors.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs.sparkSession.sparkContext.addFile(ranks)
    file = os.path.basename(ranks)

    def one(text: str | None) -> dict:
        encoder, lengths = _encoder(file)
        lines = (text or "").split("\n")
        parts = [line + "\n" for line in lines[:-1]] + lines[-1:]
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in parts])
        found = np.asarray(encoder.encode_ordinary(text), dtype=np.int64) if text else np.zeros(0, dtype=np.int64)
        if len(parts) > 1 and not parts[-1]:  # the text ends with a newline: no section begins after it
            sizes, ends = sizes[:-1], ends[:-1]
        return {"start": np.cumsum(sizes) - sizes, "chars": sizes, "tokens": attribute(np.cumsum(lengths[found]), ends, rule)}

    @F.pandas_udf("start array<long>, chars array<long>, tokens array<long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["start", "chars", "tokens"])

    each = docs.select(F.struct("*").alias("row"), counted(F.col(text)).alias("t"))
    total = F.aggregate("t.tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return each.select("row", total.alias("doc_tokens"), F.posexplode(F.arrays_zip("t.start", "t.chars", "t.tokens")).alias("section", "s")).select(
        "row", "section", "s.start", "s.chars", "s.tokens", "doc_tokens")
