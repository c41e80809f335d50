"""Connected components of a link table, by stars that shrink towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.runtime import cut_lineage, release


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable node of every linked node, as ``(node, root)``.

    ``links`` may hold repeated, reversed and self links; links with a null end
    are ignored. Each pass connects every node's neighbours to the smallest of
    them, first the larger ones, then the smaller ones. Minima are combined
    before any shuffle, and the links of a popular node stay spread over the
    join's tasks. The number of passes grows with the logarithm of the longest
    chain. Every pass is stored, so a lost executor costs one pass at most.
    """
    links = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        passed = cut_lineage(_to_smallest_below(_to_smallest_above(links)), "links")
        release(links)
        links = passed


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("v", "u").toDF("u", "v"))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(low, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    below = links.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return below.union(low).distinct()
