"""Connected components of a graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from encore.session import checkpoint_root


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest of its neighbours and itself.

    Neighbours are never collected, so a node with very many of them is no row of its own.
    """
    ends = edges.select("a", "b")
    if larger:
        ends = ends.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = ends.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that edges (``a``, ``b``) link it to.

    The smallest nodes themselves, and those without a link to another one, have no row.

    Each round moves links towards the smallest nodes, until every node is linked to the smallest
    one of its component alone. The number of rounds grows with the logarithm of the longest chain.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
