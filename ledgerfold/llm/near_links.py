"""Groups of near-equal 64-bit fingerprints that meet under shared keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .graph import connected_groups
from .storage import stored


def link_near(nodes: DataFrame, own_keys: Callable[[Column], Column], max_bits: int,
              probe_keys: Callable[[Column], Column] | None = None,
              verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """``(node, root)`` groups of ``nodes`` (``node``, ``sim``) whose ``sim`` differ in up to ``max_bits`` bits.

    Two nodes are compared where a key of ``probe_keys(sim)`` of one equals a key of
    ``own_keys(sim)`` of the other; without ``probe_keys``, where they share an own key.
    The caller picks keys under which all pairs in range meet. ``verify`` takes
    pairs ``(a, b)`` of nodes in range and returns those that are linked.

    First every member of a bucket is compared with the bucket's smallest node. That joins
    most of a crowd of near copies with as many links as it has members. The full
    join then returns only pairs whose ends are still in different groups, so a crowd
    never emits all its pairs, and no link between groups is lost.
    """
    near = F.bit_count(F.col("sim").bitwiseXOR(F.col("other_sim"))) <= max_bits
    own = nodes.select("node", "sim", F.explode(own_keys(F.col("sim"))).alias("key"))
    leaders = (own.groupBy("key").agg(F.min(F.struct("node", "sim")).alias("lead"), F.count("*").alias("n"))
               .filter("n > 1").select("key", F.col("lead.node").alias("other"), F.col("lead.sim").alias("other_sim"), "n"))
    beside = (F.col("node") != F.col("other")) & near
    # Of a bucket of two, its only pair is all that is needed.
    shared = stored(own.join(stored(leaders, "leaders"), "key").filter(beside | (F.col("n") > 2 if not probe_keys else F.lit(False))), "shared")
    pairs = shared.filter(beside)
    stars = stored(verify(stored(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(), "pairs")), "stars")
    crowds = connected_groups(stars).withColumnRenamed("node", "member")

    def in_crowds(rows: DataFrame) -> DataFrame:
        return rows.join(crowds, F.col("node") == F.col("member"), "left").select("node", "sim", F.coalesce("root", "node").alias("crowd"), *rows.columns[2:])

    if probe_keys:
        known = stored(in_crowds(nodes.select("node", "sim")), "crowds")
        own = known.select("*", F.explode(own_keys(F.col("sim"))).alias("key"))
        probe, apart = known.select("*", F.explode(probe_keys(F.col("sim"))).alias("key")), F.col("crowd") != F.col("other_crowd")
    else:
        own = probe = stored(in_crowds(shared.filter("n > 2").select("node", "sim", "key")), "crowds")
        apart = F.col("crowd") < F.col("other_crowd")
    other = own.select(F.col("key").alias("other_key"), F.col("crowd").alias("other_crowd"), F.col("node").alias("other"), F.col("sim").alias("other_sim"))
    pairs = probe.join(other, (F.col("key") == F.col("other_key")) & apart & near).select(F.col("node").alias("a"), F.col("other").alias("b"))
    links = verify(stored(pairs.distinct(), "pairs"))
    return connected_groups(stored(links.union(stars), "links"))
