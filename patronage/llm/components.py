"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import staged

MAX_ROUNDS = 60


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``a`` of links (a, b): the smallest ``b`` or ``a`` itself."""
    return (links.groupBy("a").agg(F.min("b").alias("m"))
            .select("a", F.least("a", "m").alias("m")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Returns (node, label), one row per node that has a link to another node.
    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the node and its smaller neighbours likewise, until every
    node hangs on its component's smallest one. Rounds grow with the logarithm of the longest
    chain. Both steps aggregate before they join, so that a node with very many
    links is no larger a group than any other. The smallest neighbours are shuffled on their own for
    the joins, which lets adaptive execution divide such a node's links among tasks.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = staged(tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                     "links")
    before = digest(current)
    for _ in range(MAX_ROUNDS):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(both.join(_to_smallest(both).repartition("a"), "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(_to_smallest(both).withColumnRenamed("m", "b")))
        smallest = _to_smallest(large)
        small = (large.join(smallest.repartition("a"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.withColumnRenamed("m", "b")))
        current = staged(tidy(small), "links")
        after = digest(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)
