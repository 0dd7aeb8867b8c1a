"""Degree statistics of a directed graph held as ``node, neighbors, degree`` rows.

Nodes are the adjacency rows; an id that edges point at without a row of its
own is a *missing target*. Repeated edges and self-loops count everywhere.
In-degree aggregates partially before its shuffle, which absorbs hub targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minekit.sources.adjacency import edges


def graph_size(graph: DataFrame) -> DataFrame:
    """One row: nodes, edges."""
    return graph.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("edges"),
    )


def out_degrees(graph: DataFrame) -> DataFrame:
    """node, out_degree (0 for a lone id)."""
    return graph.select("node", F.col("degree").cast("bigint").alias("out_degree"))


def in_degrees(graph: DataFrame) -> DataFrame:
    """node, in_degree for every id some edge points at."""
    return (
        edges(graph)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def out_degree_histogram(graph: DataFrame) -> DataFrame:
    """degree, node_count over nodes, degree 0 included."""
    return (
        out_degrees(graph)
        .groupBy(F.col("out_degree").alias("degree"))
        .agg(F.count(F.lit(1)).alias("node_count"))
    )


def in_degree_histogram(graph: DataFrame) -> DataFrame:
    """degree, node_count over edge targets; there is no degree 0."""
    return (
        in_degrees(graph)
        .groupBy(F.col("in_degree").alias("degree"))
        .agg(F.count(F.lit(1)).alias("node_count"))
    )


def node_degrees(graph: DataFrame) -> DataFrame:
    """node, has_line, out_degree (null for missing targets), in_degree (0 when none)."""
    outs = graph.select("node", F.col("degree").cast("bigint").alias("out_degree"), F.lit(True).alias("_line"))
    return outs.join(in_degrees(graph), "node", "full").select(
        "node",
        F.coalesce(F.col("_line"), F.lit(False)).alias("has_line"),
        "out_degree",
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree"),
    )


def top_in_degree(graph: DataFrame, k: int = 10) -> DataFrame:
    """rank_pos, node, in_degree of the ``k`` most pointed-at ids (ties by node)."""
    top = in_degrees(graph).orderBy(F.desc("in_degree"), F.asc("node")).limit(k)
    order = Window.orderBy(F.desc("in_degree"), F.asc("node"))
    return top.select(F.row_number().over(order).cast("int").alias("rank_pos"), "node", "in_degree")


def leak_report(graph: DataFrame) -> DataFrame:
    """node, kind, in_degree for dangling nodes (no out-edges) and missing targets."""
    degrees = node_degrees(graph)
    return degrees.filter(F.col("out_degree").isNull() | (F.col("out_degree") == 0)).select(
        "node",
        F.when(F.col("has_line"), F.lit("dangling")).otherwise(F.lit("missing")).alias("kind"),
        "in_degree",
    )


def graph_profile(graph: DataFrame, malformed: DataFrame) -> DataFrame:
    """One row: nodes, edges, dangling, missing_targets, self_loops, max_out_degree,
    max_in_degree, malformed_lines."""
    outs = graph.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("edges"),
        F.count(F.when(F.col("degree") == 0, 1)).alias("dangling"),
        F.coalesce(
            F.sum(F.size(F.filter("neighbors", lambda n: n == F.col("node")))), F.lit(0)
        ).cast("bigint").alias("self_loops"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
    )
    ins = node_degrees(graph).agg(
        F.count(F.when(~F.col("has_line"), 1)).alias("missing_targets"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )
    bad = malformed.agg(F.count(F.lit(1)).alias("malformed_lines"))
    return outs.crossJoin(F.broadcast(ins)).crossJoin(F.broadcast(bad)).select(
        "nodes", "edges", "dangling", "missing_targets", "self_loops",
        "max_out_degree", "max_in_degree", "malformed_lines",
    )


# Quantile levels reported for each degree distribution.
QUANTILES = [0.5, 0.9, 0.99, 1.0]


def degree_quantiles(graph: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """direction, q, degree from a mergeable quantile sketch; rank error <= count / accuracy.

    The maximum is exact (q = 1.0 uses ``max``).
    """
    levels = [q for q in QUANTILES if q < 1.0]

    def summarize(df: DataFrame, col: str, direction: str) -> DataFrame:
        agg = df.agg(
            F.percentile_approx(col, levels, accuracy).alias("qs"), F.max(col).alias("top")
        )
        pairs = [F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("degree")) for i, q in enumerate(levels)]
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("degree")))
        return agg.select(F.lit(direction).alias("direction"), F.inline(F.array(*pairs)))

    out = summarize(out_degrees(graph), "out_degree", "out")
    inn = summarize(in_degrees(graph), "in_degree", "in")
    return out.unionByName(inn).select(
        "direction", F.col("q").cast("double").alias("q"), F.col("degree").cast("bigint").alias("degree")
    )
