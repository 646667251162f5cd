"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node that ``links`` (``a``, ``b``: long, never null) names.

    Returns ``node`` and ``component``, the smallest node it is connected with,
    itself included.  Every step hangs each node's larger neighbours, then its
    smaller ones, on its smallest neighbour, until each component is a star.
    Steps grow with the logarithm of the longest path.  A node with very many
    links costs one aggregate and one join row a link, never one large group.
    Each step is checkpointed, so lineage stays short and lost executors cost no
    more than the step they were in.
    """
    links = (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        least = _least(both).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smaller = larger.join(_least(larger), "a")
        links = (
            smaller.filter(F.col("b") != F.col("least"))
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", "least"))
            .distinct()
            .checkpoint()
        )
