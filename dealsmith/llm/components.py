"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another.

    ``links`` has the columns ``a`` and ``b``.  Two steps repeat until nothing moves: the larger
    neighbours of every node are tied to its smallest neighbour, then the smaller neighbours are.
    Each step keeps the components as they are, and the number of rounds grows with the logarithm of
    the longest chain.  Links stay distributed and every round is written to the shared folder.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        if not seen[0]:
            break
        both = links.select(F.col("high").alias("node"), F.col("low").alias("peer")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("peer"))
        )
        least = both.groupBy("node").agg(F.min("peer").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("peer > node").select(F.col("peer").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")
        )
        links = saved(smaller.select("link.*").where("high <> low").distinct())
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
