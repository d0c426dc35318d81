"""Mixing sources to target weights by nested hash thresholds, without sorting the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W, functions as F

from ledgerfold.operators.tables import broadcast_if_small

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12  # of the hash, per level: at most 4,096 sums for each source
LEVELS = 5  # 60 bits in all; below that, only repeated rows share a bucket
BROADCAST_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from one row per source.

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` times all sizes by them. No target exceeds ``most`` times
    its source's size; what is above is shared again by weight. Sources are
    capped in the order of size to weight, so that running sums over that
    order show where capping ends. Works on one row per source.
    """
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1)
    df = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    everything = W.partitionBy()
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    free = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rate = free / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = F.first(F.when(F.col("rate") * F.col("weight") < F.col("cap"), F.col("rate")), ignorenulls=True).over(whole)
    return df.withColumn("rate", rate).select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _bucket(level: int):
    """The bits of the document's hash that number its bucket on this level."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``base`` copies of every document and the hash prefix up to which one more is taken.

    Each level sums sizes by source and bucket, finds the bucket in which the
    running sum reaches the budget, and hands only that bucket's documents
    to the next level. The last bucket is taken if that comes nearer the target.
    """
    size = F.greatest("source_size", F.lit(1))
    base = F.floor(F.col("target") / size)
    edge = stored(targets.select("source", "source_size", "target", base.alias("base"), F.lit(0).cast("long").alias("prefix"),
                                 (F.col("target") - base * F.col("source_size")).alias("left")), "edge")
    inside = docs
    for level in range(LEVELS):
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(W.partitionBy("source").orderBy("bucket"))
        budget = broadcast_if_small(edge.select(F.col("source").alias("s"), "left"), BROADCAST_ROWS)
        cut = (sums.withColumn("upto", running).join(budget, F.col("source").eqNullSafe(F.col("s")))
               .filter(F.col("upto") >= F.col("left")).groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("cut")))
        old = edge
        edge = stored(old.alias("o").join(cut.alias("c"), F.col("o.source").eqNullSafe(F.col("c.source")), "left").select(
            "o.source", "source_size", "target", "base",
            (F.shiftleft("prefix", BUCKET_BITS) + F.coalesce("cut.bucket", F.lit(0))).alias("prefix"),
            F.greatest(F.col("left") - F.coalesce(F.col("cut.upto") - F.col("cut.words"), F.lit(0)), F.lit(0.0)).alias("left"),
            F.coalesce("cut.words", F.lit(0)).alias("words")), "edge")
        bounds = broadcast_if_small(edge.select(F.col("source").alias("s"), "prefix"), BROADCAST_ROWS)
        inside = docs.join(bounds, docs.source.eqNullSafe(F.col("s"))
                           & (F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)) == F.col("prefix"))
                           ).select(*docs.columns)
    whole = F.col("words") - F.col("left") < F.col("left")
    return edge.select("source", "source_size", "target", "base",
                       (F.col("prefix") - F.when(whole, 0).otherwise(1)).alias("upto"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per document: ``row`` (the input row), ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts words (null text: 0). ``copies`` says how often the mix
    takes the document: as often as the target holds its whole source, and once
    more if the hash of id and text lies below the source's threshold. A
    source's taken words miss its target by half a document at most (by more
    only where repeated rows share a hash). Null sources form one source, sources
    without words have target 0, and an empty table gives no rows.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(doc_id, text).alias("hash"))
    narrow = stored(keyed.select("source", "size", "hash"), "sizes")
    per_source = stored(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    cuts = _thresholds(narrow, source_targets(per_source, weights, share, most))
    cuts = broadcast_if_small(cuts.withColumnRenamed("source", "s"), BROADCAST_ROWS)
    more = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) <= F.col("upto")
    return keyed.join(cuts, keyed.source.eqNullSafe(F.col("s"))).select(
        "row", "size", "source_size", "target", (F.col("base") + more.cast("int")).cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, in its own columns."""
    taken = mix(docs, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
