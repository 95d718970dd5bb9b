"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.common import saved


def _mark(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map each linked node to the smallest node it can reach: columns ``node``, ``root``.

    Alternating stars: every node first points its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows, until each component is a
    star around its minimum. Grouped minima combine before the shuffle, so a
    node with very many links costs one row per task; the number of passes
    grows with the logarithm of the longest chain. Nodes without a link to
    another node are absent. Links with a NULL end are ignored.
    """
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
                  .distinct(), "links")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        low = low.select("u", F.least("u", "low").alias("low"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.union(least.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, mark = mark, _mark(edges)
        if before == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
