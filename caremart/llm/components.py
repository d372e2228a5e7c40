"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.scratch import stored


def _round(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then every node's own links, on the smallest neighbour."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.join(least, "node").where(F.col("other") > F.col("node")).select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    moved = larger.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link; the root is the smallest node it can reach.

    ``links`` has two integer columns; their order, repeats and links of a node to itself do not
    matter. The rounds needed grow with the logarithm of the longest path. Every round is stored,
    so a lost machine repeats one round at most.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current, seen = stored(pairs.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        current, seen = stored(_round(current), "links"), state
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(current.select("low", "low").distinct())
