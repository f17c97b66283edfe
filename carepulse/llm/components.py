"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, from links (a, b): node, root.

    Every round hangs the larger neighbours of a node on its smallest one, and
    then its smaller neighbours too. Paths at least halve, so a few rounds
    suffice, and no step holds a component in one task. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        down = hung.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = down.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
