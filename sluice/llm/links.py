"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """``u, low``: the smallest node among ``u`` and those it links to (``v``)."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long); the root is
    the smallest node that can be reached.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components whole and bring them closer to stars, in a number of steps that
    grows with the logarithm of their size. Links stay in tables throughout."""
    def down(df):
        return df.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    edges, before = stored(down(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_lowest(both), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = down(large)
        low = _lowest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(down(small.unionByName(low.select("u", F.col("low").alias("v")))), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
