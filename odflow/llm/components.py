"""Connected components of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest one it knows, then does so with its smaller
    neighbours. What is left are stars around the smallest nodes. The number of
    rounds grows with the logarithm of the longest chain. Each round is written
    out, so a lost executor costs that round alone.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        moved = pairs.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(least.select("a", F.col("least").alias("b")).union(moved).distinct(), "links")
        before, state = state, pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.toDF("node", "component").union(roots)
