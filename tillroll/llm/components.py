"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Each round points a node's larger neighbours, and then the node itself, at its smallest
    neighbour; links shrink to stars around the smallest node of each component in a
    logarithmic number of rounds. All rounds run on tables in the shared folder.
    """
    edges = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        # large star: larger neighbours of a node move to the node's smallest neighbour
        edges = edges.join(least.withColumnRenamed("node", "low"), "low").select("high", F.col("least").alias("low")).distinct()
        # small star: smaller neighbours of a node, and the node, move to the smallest of them
        lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(lowest, "high").select(F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            F.struct("high", F.col("least").alias("low")))).alias("edge")).select("edge.*").filter("high != low").distinct()
        edges = stored(moved, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
