"""Connected groups of a link table, by alternating star steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import stored


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node of ``links``; ``root`` is the smallest node reachable.

    Each pass hangs every node's larger neighbours below its smallest one
    (large star), then its smaller neighbours (small star), until nothing
    changes; a chain of n links takes about log n passes. Minima are
    aggregated before the shuffle and stored, so that the join of a hub with
    its many neighbours is one that adaptive execution splits. Links with a
    null end or from a node to itself are ignored; no links give no rows.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = stored(links.filter(F.col(a) != F.col(b)).select(high.alias("v"), low.alias("u")).distinct(), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = stored(both.groupBy(F.col("v").alias("hub")).agg(F.min("u").alias("m"))
                       .select("hub", F.least("hub", "m").alias("m")), "least")
        large = (both.join(least, both.v == least.hub).filter(F.col("u") > F.col("v"))
                 .select(F.col("u").alias("v"), F.col("m").alias("u")).distinct())
        roots = large.groupBy(F.col("v").alias("hub")).agg(F.min("u").alias("m"))
        small = (large.join(roots, large.v == roots.hub)
                 .select(F.explode(F.array(F.struct(F.col("v"), F.col("m").alias("u")),
                                           F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
                 .select("e.v", "e.u").filter("v != u").distinct())
        edges = stored(small, "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the link table."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
