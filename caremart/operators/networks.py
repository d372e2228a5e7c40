"""Connected groups in a graph of any size, by joins and groupings alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.session import shared_folder


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node, and the node itself, to the lowest node next to it."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = both.join(lowest, "a").where("b > low").select("b", "low")
    return moved.union(lowest.where("a > low")).toDF("a", "b").distinct()


def networks(links: DataFrame) -> DataFrame:
    """(node, network) of every node in ``links``, whose two columns are the ends of each link.

    A network is named by its lowest node. Links are rewired to ever lower nodes until every node points
    at the lowest of its network, which takes few passes even for long chains. Each pass is stored in the
    shared folder, so a lost machine costs one pass at most.
    """
    spark = links.sparkSession
    folder = f"{shared_folder(spark)}/networks-{uuid.uuid4().hex}"
    edges = links.toDF("a", "b").where("a is not null and b is not null")
    nodes = edges.select("a").union(edges.select("b")).distinct()
    before, step = None, 0
    while True:
        _to_lowest(edges).write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
    lowest = edges.groupBy("a").agg(F.min("b").alias("network"))
    return nodes.join(lowest, "a", "left").select(F.col("a").alias("node"), F.coalesce("network", "a").alias("network"))
