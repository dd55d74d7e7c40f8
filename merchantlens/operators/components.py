"""Connected components of a large graph given as edges between comparable nodes (integers or text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both keep the
    components and turn them into stars around their smallest node in a number
    of passes that grows with the logarithm of the longest path.  Minima are
    aggregated before the shuffle and joined back, so a node with very many
    neighbours is not gathered in one task.  Null ends and self-links are ignored;
    an empty input gives an empty result.
    """
    links = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    links = materialize(links, "links")
    before = None
    while True:
        links = materialize(_toward_smaller(_toward_larger(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _toward_larger(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of itself and its neighbours."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return (links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).join(smallest, "node")
            .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = links.join(smallest, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionAll(smallest.select("hi", F.col("low").alias("lo"))).distinct()
