"""The operators applied to stored tables; each job takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerfold.sources.parquet import table

from . import (decontaminate, licenses, line_copies, mixing, near_copies as near, quality, search, text_rules, token_files, tokens,
               toxicity, urls)
from .samples import fold


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents with one occurrence left of every group of near-equal lines."""
    df = line_copies.dedup_lines(table(spark, root, "documents"))
    return df.select("row.doc_id", F.col("clean_text").alias("text"), "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the site rule that fits, and whether the page may be used."""
    return urls.filter_urls(table(spark, root, "pages")).select("row.page_id", "host", "path", "rule", "verdict", "reason")


def _scored(docs: DataFrame, score, held_out) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; labels of fold 1 of 3 are held out from learning."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 3) == 1
    model = quality.train(docs, table(spark, root, "labels"), ~held_out)
    return _scored(docs, quality.score("text", model), held_out)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the first document of its group of near copies."""
    return near.near_copies(table(spark, root, "documents"), shingle=3, max_bits=3)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every document's whole text and whether line-first cleaning keeps it."""
    df = text_rules.apply_rules(table(spark, root, "documents"))
    return df.select("row.doc_id", *[c for c in df.columns if c not in ("row", "clean_text")])


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that lie in benchmark windows, and a digest of the items they come from."""
    df = decontaminate.find_hits(table(spark, root, "documents"), table(spark, root, "benchmark"), window=13)
    df = df.select("doc_id", F.col("n_words").cast("long").alias("n_words"), decontaminate.words_hit(F.col("spans")).alias("n_hit"),
                   F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    return df.withColumn("contaminated", decontaminate.contaminated(F.col("n_hit"), F.col("n_words")))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return tokens.count_tokens(table(spark, root, "documents")).select(
        "row.doc_id", "section", "start", "chars", "tokens", "doc_tokens")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licences and the licence sentences they were recognised by."""
    return licenses.scan_licenses(table(spark, root, "documents")).select("row.doc_id", "licenses", "sentence_ids", "sentences")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being toxic; labels of fold 0 of 5 are held out from learning."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train(docs, table(spark, root, "labels"), ~held_out)
    return _scored(docs, toxicity.score("text", model), held_out)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(table(spark, root, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded into token files; where each begins there, its length and a checksum of its ids, as read back."""
    folder = token_files.write_tokens(table(spark, root, "documents"))
    size = F.octet_length("ids") / 4
    return token_files.read_tokens(spark, folder).select("doc_id", "start", size.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
