"""Personalized PageRank (PPR) by repeated message passing over DataFrames.

The rank vector starts with mass 1 on the source ``s``. In one iteration a
node holding mass ``r`` with ``d > 0`` out-edges sends ``r * (1 - a) / d`` along
each edge and ``r * a`` back to ``s``; a node without out-edges sends all of
``r`` to ``s``. A node's new rank is the sum it receives; ids that were never
reached have no row, and mass sent to an id without an adjacency row is lost
in the next iteration. Nothing is renormalized. ``a`` is the jump factor.

Each iteration is one join of the rank vector to the adjacency (kept cached and
hash-partitioned by node, so only the rank side moves) and one aggregate by
target, whose partial aggregation absorbs the hot source and hub targets. The
rank vector is checkpointed every iteration so plans stay short.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.runtime import cut_lineage

MAX_ITERATIONS = 1000


def prepare_graph(graph: DataFrame) -> DataFrame:
    """Adjacency hash-partitioned by node and cached for the iterations.

    A graph that is already cached is taken as prepared and returned as is.
    """
    if graph.is_cached:
        return graph
    spark = graph.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(graph.select("node", "neighbors", "degree").repartition(parts, "node"))


def _release(prepared: DataFrame, given: DataFrame) -> None:
    """Drop the cache made by ``prepare_graph`` once the results no longer need it."""
    if prepared is not given:
        prepared.unpersist()


def require_node(graph: DataFrame, node: int) -> None:
    if not graph.filter(F.col("node") == F.lit(node)).limit(1).collect():
        raise ValueError(f"source {node} is not a node of the graph")


def start_vector(graph: DataFrame, source: int) -> DataFrame:
    """The rank vector of iteration 0: (source, 1.0)."""
    spark = graph.sparkSession
    return spark.range(1).select(F.lit(source).cast("bigint").alias("node"), F.lit(1.0).alias("rank"))


def messages(ranked: DataFrame, alpha: float, keys: list[str], source_col) -> DataFrame:
    """keys, node, mass: what nodes with their rank, neighbors and degree send to others and back to the source."""
    targets = F.concat(F.col("neighbors"), F.array(source_col.cast("bigint")))
    sent = ranked.select(*keys, "rank", "degree", F.posexplode(targets).alias("_pos", "_target"))
    mass = (
        F.when(F.col("_pos") < F.col("degree"), F.col("rank") * F.lit(1.0 - alpha) / F.col("degree"))
        .when(F.col("degree") > 0, F.col("rank") * F.lit(alpha))
        .otherwise(F.col("rank"))
    )
    return sent.select(*keys, F.col("_target").alias("node"), mass.alias("mass"))


def ppr_step(ranks: DataFrame, graph: DataFrame, source: int, alpha: float) -> DataFrame:
    """One iteration: node, rank."""
    msgs = messages(ranks.join(graph, "node"), alpha, [], F.lit(source))
    return msgs.groupBy("node").agg(F.sum("mass").alias("rank"))


def multi_source_step(ranks: DataFrame, graph: DataFrame, alpha: float) -> DataFrame:
    """One iteration for many sources at once: ranks and result are ``source, node, rank``."""
    joined = ranks.join(graph, "node")
    msgs = messages(joined, alpha, ["source"], F.col("source"))
    return msgs.groupBy("source", "node").agg(F.sum("mass").alias("rank"))


def rank_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: delta, the largest |new - old| over ids in either vector (missing counts 0)."""
    joined = old.select("node", F.col("rank").alias("_old")).join(
        new.select("node", F.col("rank").alias("_new")), "node", "full"
    )
    diff = F.abs(F.coalesce(F.col("_new"), F.lit(0.0)) - F.coalesce(F.col("_old"), F.lit(0.0)))
    return joined.agg(F.coalesce(F.max(diff), F.lit(0.0)).alias("delta"))


def ppr_ranks(graph: DataFrame, source: int, iterations: int = 3, alpha: float = 0.5,
              checkpoint: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """The sparse rank vector (node, rank) after a fixed number of iterations."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    given, graph = graph, prepare_graph(graph)
    require_node(graph, source)
    keep = checkpoint or (lambda df, i: cut_lineage(df))
    ranks = start_vector(graph, source)
    for i in range(1, iterations + 1):
        ranks = keep(ppr_step(ranks, graph, source, alpha), i)
    if iterations:
        _release(graph, given)
    return ranks


def ppr_converged(graph: DataFrame, source: int, alpha: float = 0.5, tolerance: float | None = None,
                  max_iterations: int = MAX_ITERATIONS, start: tuple[DataFrame, int] | None = None,
                  checkpoint: Callable[[DataFrame, int], DataFrame] | None = None,
                  on_iteration: Callable[[int, float], bool | None] | None = None) -> tuple[DataFrame, int]:
    """Iterate until the largest change is below ``tolerance`` (default 0.5 / nodes).

    Returns the final vector and the number of iterations run (at least one).
    ``start`` resumes from a saved (vector, iteration); ``checkpoint`` stores
    each new vector; ``on_iteration(i, delta)`` runs after each iteration and
    stops the loop early (returning what exists) when it returns ``False``.
    Raises ``RuntimeError`` when ``max_iterations`` pass without convergence.
    """
    given, graph = graph, prepare_graph(graph)
    require_node(graph, source)
    if tolerance is None:
        tolerance = 0.5 / graph.count()
    keep = checkpoint or (lambda df, i: cut_lineage(df))
    ranks, done = start if start else (start_vector(graph, source), 0)
    try:
        while True:
            if done >= max_iterations:
                raise RuntimeError(f"no convergence within {max_iterations} iterations")
            new = keep(ppr_step(ranks, graph, source, alpha), done + 1)
            delta = rank_delta(ranks, new).first()["delta"]
            ranks, done = new, done + 1
            if on_iteration is not None and on_iteration(done, delta) is False and delta >= tolerance:
                return ranks, done
            if delta < tolerance:
                return ranks, done
    finally:
        _release(graph, given)


def top_ranks(ranks: DataFrame, k: int = 10, by: list[str] | None = None) -> DataFrame:
    """rank_pos, node, rank of the ``k`` highest ranks (ties by node), per ``by`` group if given."""
    from pyspark.sql import Window

    # Ranks equal to 12 significant digits are ties: summation order leaves noise
    # below that, however small the ranks, and exact ties must fall back to the node id.
    order_cols = [F.format_string("%.11e", "rank").cast("double").desc(), F.asc("node")]
    if by:
        w = Window.partitionBy(*by).orderBy(*order_cols)
        ranked = ranks.withColumn("rank_pos", F.row_number().over(w)).filter(F.col("rank_pos") <= k)
        return ranked.select(*by, F.col("rank_pos").cast("int"), "node", "rank")
    top = ranks.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return top.select(F.row_number().over(w).cast("int").alias("rank_pos"), "node", "rank")


def multi_source_ppr(graph: DataFrame, sources: DataFrame, iterations: int = 3, alpha: float = 0.5) -> DataFrame:
    """source, node, rank after ``iterations`` for every source in ``sources`` (column ``source``)
    that is a node, all sources advancing together in one job per iteration."""
    given, graph = graph, prepare_graph(graph)
    valid = sources.select(F.col("source").cast("bigint").alias("node")).distinct().join(
        graph.select("node"), "node", "left_semi"
    )
    ranks = valid.select(F.col("node").alias("source"), "node", F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        ranks = cut_lineage(multi_source_step(ranks, graph, alpha))
    if iterations:
        _release(graph, given)
    return ranks


def multi_source_converged(graph: DataFrame, sources: DataFrame, alpha: float = 0.5, tolerance: float | None = None,
                           max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """source, node, rank, iterations: the converged vector of every source in ``sources`` that is a node.

    All sources advance together. One whose largest change falls below ``tolerance``
    (default 0.5 / nodes) leaves with its vector, so later iterations carry only the others.
    """
    graph = prepare_graph(graph)
    if tolerance is None:
        tolerance = 0.5 / max(1, graph.count())
    ranks = cut_lineage(multi_source_ppr(graph, sources, 0))
    finished = ranks.limit(0).withColumn("iterations", F.lit(0))
    for done in range(1, max_iterations + 1):
        if ranks.isEmpty():
            return finished
        new = cut_lineage(multi_source_step(ranks, graph, alpha))
        old = ranks.withColumnRenamed("rank", "old")
        change = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
        still = new.join(old, ["source", "node"], "full").groupBy("source").agg(F.max(change).alias("delta")).where(F.col("delta") >= tolerance)
        still = cut_lineage(still.select("source"))
        finished = finished.union(new.join(still, "source", "left_anti").withColumn("iterations", F.lit(done)))
        ranks = cut_lineage(new.join(still, "source", "left_semi"))
    if ranks.isEmpty():
        return finished
    raise RuntimeError(f"no convergence within {max_iterations} iterations")


def ppr_truncated(graph: DataFrame, source: int, alpha: float = 0.5, epsilon: float = 1e-6,
                  tolerance: float | None = None, max_iterations: int = MAX_ITERATIONS) -> tuple[DataFrame, int]:
    """Approximate converged PPR with a push threshold.

    A node spreads its mass along its edges only when each edge's share would
    reach ``epsilon``; otherwise it sends all its mass back to the source, as a
    jump. Mass is conserved exactly as in the full iteration, but the set of
    nodes that send along edges stays near the source, so per-iteration work
    is bounded by the mass above the threshold instead of the reached graph.
    The per-iteration error is at most the mass of nodes below the threshold.
    """
    given, graph = graph, prepare_graph(graph)
    require_node(graph, source)
    if tolerance is None:
        tolerance = 0.5 / graph.count()
    ranks, done = start_vector(graph, source), 0
    while done < max_iterations:
        joined = ranks.join(graph, "node")
        share = F.col("rank") * F.lit(1.0 - alpha) / F.col("degree")
        pushed = joined.withColumn(
            "degree", F.when((F.col("degree") > 0) & (share >= epsilon), F.col("degree")).otherwise(F.lit(0))
        ).withColumn("neighbors", F.when(F.col("degree") > 0, F.col("neighbors")).otherwise(F.array().cast("array<bigint>")))
        msgs = messages(pushed, alpha, [], F.lit(source))
        new = cut_lineage(msgs.groupBy("node").agg(F.sum("mass").alias("rank")))
        delta = rank_delta(ranks, new).first()["delta"]
        ranks, done = new, done + 1
        if delta < tolerance:
            _release(graph, given)
            return ranks, done
    _release(graph, given)
    raise RuntimeError(f"no convergence within {max_iterations} iterations")
