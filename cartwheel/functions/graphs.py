"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.frames import stored


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between longs or texts: node and root, the same root for all nodes
    that links connect. Nodes without a link to another node are left out.

    In each round every node merges into the one of its neighbours, or itself,
    that comes first in an order drawn anew by hashing, and links follow the
    merged nodes. This at least halves a long chain on average and leaves
    almost nothing of a dense group, so the rounds grow with the logarithm of
    the longest chain. A node with many links is aggregated before the shuffle.
    """
    links, merges = stored(_distinct(links), "links"), []
    while not links.isEmpty():
        draw = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node).alias("turn"), node.alias("node"))
        ends = links.union(links.select("b", "a"))
        merges.append(stored(
            ends.groupBy("a").agg(F.min(draw(F.col("b"))).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", draw(F.col("a")))["node"].alias("root")), "merges"))
        a, b = (merges[-1].toDF(end, f"{end}_root") for end in "ab")
        links = stored(_distinct(links.join(a, "a").join(b, "b").selectExpr("a_root a", "b_root b")), "links")
    if not merges:
        return links.toDF("node", "root")
    roots = merges[0]
    for later in merges[1:]:
        roots = roots.join(later.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return roots


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
