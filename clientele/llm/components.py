"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.store import keep


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked to, for every node of ``links`` (a, b).

    Each pass hangs all neighbours of a node that are larger than it, and then
    the node with its smaller neighbours, on the smallest of them.  The links
    become stars after a number of passes that grows with the logarithm of the
    longest chain.  Hubs are only ever aggregated and joined, never gathered.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("s"))
        links = keep(small.select(F.col("s.a").alias("a"), F.col("s.low").alias("b")).where("a != b").distinct(), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
