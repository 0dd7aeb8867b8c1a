"""Personalized PageRank after a graph has changed, from the ranks stored before.

The ranks of all iterations are kept. In each iteration only two kinds of nodes
send a correction: those whose out-neighbours changed, and those whose own rank
did. A small change to a large graph therefore costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import ppr
from minekit.runtime import cut_lineage


#: A rank that a correction brings down to this share of itself is gone; what remains is rounding.
_NOTHING = 1e-12


def store_ranks(graph: DataFrame, source: int, path: str, iterations: int = 3, alpha: float = 0.5) -> None:
    """Write the rank vectors of all iterations, 0 included, under ``path``."""

    def keep(ranks: DataFrame, i: int) -> DataFrame:
        ranks.write.mode("overwrite").parquet(f"{path}/iteration={i}")
        return ranks.sparkSession.read.parquet(f"{path}/iteration={i}")

    keep(ppr.start_vector(graph, source), 0)
    ppr.ppr_ranks(graph, source, iterations, alpha, keep)


def changed_nodes(old: DataFrame, new: DataFrame) -> DataFrame:
    """node, before, after: out-neighbours of the nodes that joined, left, or changed them; null where there is no such node."""
    both = old.select("node", F.col("neighbors").alias("before")).join(new.select("node", F.col("neighbors").alias("after")), "node", "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def ranks_after_changes(spark: SparkSession, path: str, new: DataFrame, changes: DataFrame, source: int, iterations: int = 3, alpha: float = 0.5) -> DataFrame:
    """node, old_rank, new_rank for every id ranked before or after, 0 where it is not.

    ``path`` holds the stored ranks of the old graph, ``new`` is the new graph and
    ``changes`` come from ``changed_nodes``.
    """
    ppr.require_node(new, source)
    changes = cut_lineage(changes)
    same = cut_lineage(new.select("node", "neighbors", "degree").join(changes.select("node"), "node", "left_anti"))
    lines = lambda side: changes.where(F.col(side).isNotNull()).select("node", F.col(side).alias("neighbors"), F.size(side).alias("degree"))
    correction = spark.createDataFrame([], "node bigint, rank double")
    for i in range(iterations):
        before = spark.read.parquet(f"{path}/iteration={i}").join(changes.select("node"), "node", "left_semi")
        own = correction.join(changes.select("node"), "node", "left_semi")
        after = before.union(own).groupBy("node").agg(F.sum("rank").alias("rank"), F.max(F.abs("rank")).alias("most"))
        after = after.where(F.abs("rank") > _NOTHING * F.col("most")).drop("most")
        taken_back = before.select("node", (-F.col("rank")).alias("rank")).join(lines("before"), "node")
        sent = correction.where("rank != 0").join(same, "node").unionByName(after.join(lines("after"), "node")).unionByName(taken_back)
        correction = cut_lineage(ppr.messages(sent, alpha, [], F.lit(source)).groupBy("node").agg(F.sum("mass").alias("rank")))
    stored = spark.read.parquet(f"{path}/iteration={iterations}").select("node", F.col("rank").alias("old_rank"))
    both = stored.join(correction, "node", "full")
    old = F.coalesce("old_rank", F.lit(0.0))
    new_rank = old + F.coalesce("rank", F.lit(0.0))
    return both.select("node", old.alias("old_rank"), F.when(new_rank > _NOTHING * old, new_rank).otherwise(0.0).alias("new_rank"))
