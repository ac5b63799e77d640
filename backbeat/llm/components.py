"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of
    ``links`` (columns ``a`` and ``b``, no nulls) but the components' smallest.

    Links are rewired in turn towards the smallest neighbour of each node, from
    its larger and then from its smaller side, until every node hangs on the
    smallest of its component. Nodes are never gathered in lists, and each step is
    checkpointed.
    """
    links = _ordered(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("b").agg(F.min("a").alias("low")).withColumn("low", F.least("low", "b"))
        # larger neighbours of every node move to the node's smallest neighbour
        large = links.select(F.col("a").alias("node"), F.col("b").alias("other")).join(
            least.withColumnRenamed("b", "node"), "node"
        )
        links = _ordered(large.select(F.col("low").alias("a"), F.col("other").alias("b"))).checkpoint()
        # a node's smaller neighbours move to the smallest of them
        least = links.groupBy("b").agg(F.min("a").alias("low"))
        small = links.join(least, "b")
        moved = small.select(F.col("low").alias("a"), F.col("a").alias("b"))
        links = _ordered(moved.unionByName(least.select(F.col("low").alias("a"), "b"))).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    )
