"""Who can be reached from where along directed links, loops included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.sources.writers import written


def steps_up(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node, every node at or above it and the fewest steps there: node, above, steps.

    `links` has node and above, `nodes` has node; links that leave `nodes` are ignored. Breadth first:
    a round takes only the pairs that the last one found first, one link further, and a pair keeps the
    round in which it is found. So loops end, and the number of rounds is the longest of all shortest ways.
    The result has a row for each pair, which in an organisation is about its depth times its size.
    """
    known = nodes.select(F.col("node").alias("above")).distinct()
    links = written(
        links.where("node != above").select("node", "above").distinct().join(known, "above", "left_semi"),
        "links",
    )
    onward = links.select(F.col("node").alias("via"), "above")
    rounds = [written(known.select(F.col("above").alias("node"), "above"), "reached")]
    while True:
        found = (
            rounds[-1]
            .withColumnRenamed("above", "via")
            .join(onward, "via")
            .select("node", "above")
            .distinct()
            .join(reduce(DataFrame.unionByName, rounds), ["node", "above"], "left_anti")
        )
        new = written(found, "reached")
        if new.isEmpty():
            break
        rounds.append(new)
    numbered = [pairs.withColumn("steps", F.lit(i)) for i, pairs in enumerate(rounds)]
    return reduce(DataFrame.unionByName, numbered)
