"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.tables import drop_staged, staged


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest among them and the node itself.

    Upward, only neighbours above the node move; else only those below it, and the node.
    """
    if upward:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low"))
    moved = near.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    low = F.least("low", "a")
    if upward:
        tied = moved.where("b > a").select(F.col("b").alias("a"), low.alias("b"))
    else:
        tied = moved.select(F.col("b").alias("a"), low.alias("b")).unionAll(
            least.select("a", F.col("low").alias("b"))
        )
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: id, component.

    `links` has columns a and b, of one orderable type; direction, repeats and links of a node to
    itself do not matter. Nodes that are their own component are left out. Each pass halves the
    depth of the trees at least; passes end when every node hangs on its component's smallest.
    No node's neighbours are ever gathered in one place, only their minimum.
    """
    links = staged(links.where("a != b").select("a", "b"), "links")
    state = None
    while True:
        before, links = links, staged(_stars(_stars(links, upward=True), upward=False), "links")
        drop_staged(before)
        found = links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if found == state or found[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = found
