"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.runtime import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b) with the smallest node it can reach.

    Returns (node, label). Every round links the larger neighbours of each node
    to the smallest one, then the smaller ones; the edges shrink to stars around
    the labels within a few rounds. All work is partial minima and joins, so a node
    with very many neighbours is no hot spot. Rows with a null end are left out.
    """
    now = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    sign = None
    while True:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        own = least.select("a", F.col("low").alias("b"))
        now = cut_lineage(small.union(own).distinct())
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == sign:
            break
        sign = total
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).union(now.select("b", "b").distinct())
