"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from links (a, b).

    Each turn joins every node's larger neighbours, then its smaller ones, to
    the smallest it knows. Paths shrink by half or more in a turn, and links
    never grow in number, until only stars are left. Nodes are longs.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        met = links.join(least, "a")
        links = stored(met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(met.select("a", "least"))
                       .where("a <> b").distinct(), "links")
        last, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
