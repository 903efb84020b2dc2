"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

SPLITS = 32  # tasks over which the neighbours of one node are dealt


def _summary(edges: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.bit_xor(F.xxhash64(h))).first())


def _with_smallest(edges: DataFrame, own: bool) -> DataFrame:
    """(u, v, m) for every edge: m is the smallest neighbour of u, or u itself if `own` and smaller.

    A node may have most of the graph as neighbours. They are dealt over SPLITS tasks, each of which reduces its
    share to one row; the answer goes back to the shares that exist.
    """
    dealt = edges.withColumn("share", F.pmod(F.xxhash64("v"), F.lit(SPLITS)))
    shares = dealt.groupBy("u", "share").agg(F.min("v").alias("low"))
    low = shares.groupBy("u").agg(F.min("low").alias("m"), F.collect_list("share").alias("shares"))
    low = low.select("u", F.least("m", "u").alias("m") if own else F.col("m"), F.explode("shares").alias("share"))
    return dealt.join(low, ["u", "share"]).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (u, v); root is the component's smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours to its
    smallest one, then itself and its smaller neighbours. Paths shorten by a constant factor each
    time, so the number of rounds grows with the logarithm of the component's size. Each
    round's edges are written to the shared folder; only their count and digest reach Spark's driver.
    Self-loops and repeated edges are harmless; a node with only a self-loop is left out.
    """
    e = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    e = stored(e, "edges")
    last = _summary(e)
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        e = (_with_smallest(both, own=True).where("v > u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct())
        e = (_with_smallest(e, own=False).select(F.inline(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))))
             .where("u > v").distinct())
        e = stored(e, "edges")
        now = _summary(e)
        if now == last:
            break
        last = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
