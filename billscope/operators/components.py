"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from billscope.sinks.tables import store_table


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Every node of ``edges`` with the least node it is linked to:
    (``node``, ``component``).  Self-links keep a node without other links.

    Alternates two rewrites until nothing changes: a node's larger neighbours
    are linked to its least neighbour, then its smaller neighbours and itself
    are.  Components are kept, paths halve, so the number of passes grows with
    the logarithm of the longest chain.  Each pass is aggregates and joins on
    node ids; no neighbour list is ever gathered.
    """
    both = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    both = store_table(both, "links")
    links = both.where("a > b")
    while not _all_stars(links):
        links = store_table(_towards_least(_towards_least(links, True), False), "links")
    roots = both.select(F.col("b").alias("a")).distinct().join(links.select("a"), "a", "left_anti")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.select(F.col("a").alias("node"), F.col("a").alias("component")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    up = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    sides = up.unionByName(down).groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sides.where("up > 1 or up = 1 and down = 1").isEmpty()


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the least among them and the node:
    its larger neighbours, or its smaller ones and the node itself."""
    if larger:
        near = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("l")).select("l.a", "l.b")
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()
