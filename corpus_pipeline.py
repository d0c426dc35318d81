"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix.

Each stage takes ``(spark, docs, root)`` and returns documents in the columns it
got; the last returns every document as often as the mix takes it. ``root`` is the
folder of the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerfold.llm import decontaminate, line_copies, mixing, near_copies, quality
from ledgerfold.llm.samples import fold
from ledgerfold.llm.storage import stored
from ledgerfold.operators.tables import broadcast_if_small
from ledgerfold.sources.parquet import table

BROADCAST_IDS = 500_000  # of documents that go


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, table(spark, root, "labels"), fold("doc_id", 3) != 1)
    return docs.filter(quality.score("text", model) >= 0.5)


def distinct_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that occur before; one whose every word was in such lines goes."""
    df = line_copies.dedup_lines(docs).filter((F.col("n_removed") == 0) | F.col("clean_text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    changed = F.col("n_removed") > 0
    return df.select(*[(F.when(changed, new[c]).otherwise(F.col(f"row.`{c}`")) if c in new else F.col(f"row.`{c}`")).alias(c)
                       for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id, or without one if none has any.

    Documents are told apart by id and text, so a text without copies stays whatever its id. Of
    rows that are equal in both, one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")).alias("key"))
    groups = near_copies.near_copies(rows.select("key", "text"), doc_id="key", shingle=3, max_bits=3)
    groups = groups.groupBy("key").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    rest = groups.select(F.col("key.doc_id").alias("id"), F.col("key.hash").alias("hash"), (F.col("key") == F.col("first")).alias("stays"), "n")
    rest = broadcast_if_small(stored(rest.filter("not stays or n > 1"), "rest"), BROADCAST_IDS)
    found = rows.join(rest, F.col("key.doc_id").eqNullSafe(F.col("id")) & (F.col("key.hash") == F.col("hash")), "left")
    repeated = found.filter("stays").select("row", "id", "hash").dropDuplicates(["id", "hash"])
    return found.filter("stays is null").select("row.*").union(repeated.select("row.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontaminate.decontaminate(docs, table(spark, root, "benchmark"), remove="documents")


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mixed_rows(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("SimHash near-dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is stored and read again by the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), stage.__name__)
    return docs
