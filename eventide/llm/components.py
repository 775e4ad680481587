"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.corpus import saved


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Link each pair (a, b), a > b, so that both ends point to the lowest end that either knows.

    Tables that are used more than once are saved, so that no plan repeats the steps before it.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    # every larger neighbour moves to the lowest node around
    wide = saved(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    # then the smaller neighbours of each node move to the lowest of them
    least = wide.groupBy("a").agg(F.min("b").alias("low"))
    moved = wide.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return least.select("a", F.col("low").alias("b")).unionAll(moved).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its lowest node.

    ``links`` has the columns ``a`` and ``b``.  Each step shrinks paths to stars, so the
    number of steps grows with the logarithm of the longest path.  Neighbours are only
    aggregated and joined, never gathered in one task.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        links = saved(_lowest_neighbour(links))
        now = state(links)
        if now == before:
            break
        before = now
    return saved(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
