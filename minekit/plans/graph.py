"""Peer graph jobs: each reads ``peer_adjacency`` from a data folder.

The adjacency text is parsed once per job (see ``minekit.sources.adjacency``);
malformed lines are quarantined, and jobs that must report them write the
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import graph as g
from minekit.operators import nearest, ppr, structure
from minekit.runtime import content_tag, cut_lineage, job_dir, read_table, try_read_parquet
from minekit.sources.adjacency import read_graph, read_malformed

SOURCE = 0
ITERATIONS = 3
JUMP = 0.5
SWEEP_JUMPS = (0.15, 0.5)
HUB_SOURCES = range(0, 16)
MASS_ITERATIONS = 10


class JobInterrupted(RuntimeError):
    """Raised when a resumable job is told to stop early; its saved progress stays."""


def read_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """node, neighbors, degree; writes the parsed graph and the malformed lines as tables."""
    base = job_dir(spark, "read_adjacency", data_dir, out_dir)
    read_malformed(spark, data_dir).write.mode("overwrite").parquet(base + "/malformed")
    read_graph(spark, data_dir).write.mode("overwrite").parquet(base + "/graph")
    return spark.read.parquet(base + "/graph")


def graph_size(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row: nodes, edges. Skipped malformed lines are written to a quarantine table."""
    base = job_dir(spark, "graph_size", data_dir, out_dir)
    read_malformed(spark, data_dir).write.mode("overwrite").parquet(base + "/malformed")
    return g.graph_size(read_graph(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: size, dangling, missing targets, self-loops, maximum degrees, malformed lines."""
    return g.graph_profile(cut_lineage(read_graph(spark, data_dir)), read_malformed(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degrees(read_graph(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degrees(read_graph(spark, data_dir))


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degree_histogram(read_graph(spark, data_dir))


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degree_histogram(read_graph(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.node_degrees(read_graph(spark, data_dir))


def top_in_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_in_degree(read_graph(spark, data_dir), 10)


def graph_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.leak_report(read_graph(spark, data_dir))


def degree_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_quantiles(read_graph(spark, data_dir))


def ppr_ranks(spark: SparkSession, data_dir: str, source: int = SOURCE,
              iterations: int = ITERATIONS, alpha: float = JUMP) -> DataFrame:
    """node, rank: the whole sparse vector after a fixed number of iterations."""
    return ppr.ppr_ranks(read_graph(spark, data_dir), source, iterations, alpha)


def ppr_top(spark: SparkSession, data_dir: str, source: int = SOURCE,
            iterations: int = ITERATIONS, alpha: float = JUMP) -> DataFrame:
    """rank_pos, node, rank: the ten highest ranks after a fixed number of iterations."""
    return ppr.top_ranks(ppr_ranks(spark, data_dir, source, iterations, alpha), 10)


def rank_delta(spark: SparkSession, data_dir: str, source: int = SOURCE,
               iteration: int = ITERATIONS, alpha: float = JUMP) -> DataFrame:
    """One row: delta between the vectors of iterations ``iteration - 1`` and ``iteration``."""
    if iteration < 1:
        raise ValueError("iteration must be >= 1")
    graph = ppr.prepare_graph(read_graph(spark, data_dir))
    before = ppr.ppr_ranks(graph, source, iteration - 1, alpha)
    after = ppr.ppr_ranks(graph, source, iteration, alpha)
    delta = cut_lineage(ppr.rank_delta(before, after))
    graph.unpersist()
    return delta


def ppr_converged(spark: SparkSession, data_dir: str, source: int = SOURCE, alpha: float = JUMP) -> DataFrame:
    """rank_pos, node, rank, iterations: top ten after iterating to convergence."""
    ranks, done = ppr.ppr_converged(read_graph(spark, data_dir), source, alpha)
    return ppr.top_ranks(ranks, 10).withColumn("iterations", F.lit(done).cast("int"))


def ppr_converged_sweep(spark: SparkSession, data_dir: str, source: int = SOURCE,
                        alphas=SWEEP_JUMPS) -> DataFrame:
    """jump_factor, rank_pos, node, rank, iterations for each jump factor, run apart."""
    graph = ppr.prepare_graph(read_graph(spark, data_dir))
    parts = []
    for alpha in alphas:
        ranks, done = ppr.ppr_converged(graph, source, alpha)
        parts.append(
            ppr.top_ranks(ranks, 10).select(
                F.lit(float(alpha)).alias("jump_factor"), "rank_pos", "node", "rank",
                F.lit(done).cast("int").alias("iterations"),
            )
        )
    graph.unpersist()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ppr_mass_by_iteration(spark: SparkSession, data_dir: str, source: int = SOURCE,
                          alpha: float = JUMP, iterations: int = MASS_ITERATIONS) -> DataFrame:
    """iteration, reached, total_mass, delta for iterations 0..``iterations``."""
    graph = ppr.prepare_graph(read_graph(spark, data_dir))
    ppr.require_node(graph, source)
    vectors = [ppr.start_vector(graph, source)]
    for i in range(1, iterations + 1):
        vectors.append(cut_lineage(ppr.ppr_step(vectors[-1], graph, source, alpha)))
    rows = []
    for i, vec in enumerate(vectors):
        stats = vec.agg(F.count(F.lit(1)).alias("reached"), F.sum("rank").alias("total_mass"))
        if i == 0:
            delta = stats.select(F.lit(None).cast("double").alias("delta"))
        else:
            delta = ppr.rank_delta(vectors[i - 1], vec)
        rows.append(
            stats.crossJoin(delta).select(
                F.lit(i).cast("int").alias("iteration"), "reached", "total_mass", "delta"
            )
        )
    graph.unpersist()
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def ppr_multi_source(spark: SparkSession, data_dir: str, sources=HUB_SOURCES,
                     iterations: int = ITERATIONS, alpha: float = JUMP) -> DataFrame:
    """source, rank_pos, node, rank: top ten per source, all sources in one job per iteration."""
    src = spark.createDataFrame([(int(s),) for s in sources], "source bigint")
    ranks = ppr.multi_source_ppr(read_graph(spark, data_dir), src, iterations, alpha)
    return ppr.top_ranks(ranks, 10, by=["source"]).select("source", "rank_pos", "node", "rank")


def ppr_converged_multi_source(spark: SparkSession, data_dir: str, sources=HUB_SOURCES, alpha: float = JUMP) -> DataFrame:
    """source, rank_pos, node, rank, iterations: top ten per source, each source stopping at its own iteration."""
    src = spark.createDataFrame([(int(s),) for s in sources], "source bigint")
    ranks = cut_lineage(ppr.multi_source_converged(read_graph(spark, data_dir), src, alpha))
    runs = ranks.select("source", F.col("iterations").cast("int").alias("iterations")).distinct()
    return ppr.top_ranks(ranks, 10, by=["source"]).join(runs, "source")


def ppr_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, rank_pos, node, rank_estimate: the ten ids closest to every node, each rank within 0.005 of the exact one."""
    return nearest.nearest(read_graph(spark, data_dir))


def peer_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """node, neighbours, triangles, clustering: how tightly the neighbourhood of every id is knit."""
    return structure.triangles(read_graph(spark, data_dir))


def peer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """node, component, component_size: which ids hang together, edge direction ignored."""
    return structure.components(read_graph(spark, data_dir))


def peer_reach_by_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """hops, reached_pairs_estimate: how much of the graph a search reaches within 0 to 7 hops."""
    return structure.reach_by_hops(read_graph(spark, data_dir))


def ppr_converged_resumable(spark: SparkSession, data_dir: str, source: int = SOURCE, alpha: float = JUMP,
                            out_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """node, rank, iterations of the converged vector, saving every iteration.

    Each iteration's vector is written as a table and then recorded in a
    progress table with its delta. A new run reads the progress, resumes from
    the last recorded iteration and gives the same rows as one uninterrupted
    run. ``stop_after`` stops this run after that many new iterations
    (raising ``JobInterrupted``), as an operator stop would.
    """
    tag = content_tag(read_table(spark, data_dir, "peer_adjacency"))
    base = job_dir(spark, "ppr_converged_resumable", data_dir, out_dir) + f"/{tag}/s={source}/a={alpha}"
    graph = ppr.prepare_graph(read_graph(spark, data_dir))
    tolerance = 0.5 / graph.count()
    progress = try_read_parquet(spark, base + "/progress")
    start = None
    if progress is not None:
        last = progress.orderBy(F.desc("iteration")).first()
        if last is not None:
            done = int(last["iteration"])
            vec = spark.read.parquet(f"{base}/iterations/i={done}")
            if last["delta"] < tolerance:
                graph.unpersist()
                return vec.select("node", "rank", F.lit(done).cast("int").alias("iterations"))
            start = (vec, done)

    def save(df: DataFrame, i: int) -> DataFrame:
        path = f"{base}/iterations/i={i}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    started = [0]

    def record(i: int, delta: float):
        spark.createDataFrame([(i, float(delta))], "iteration int, delta double").write.mode("append").parquet(
            base + "/progress"
        )
        started[0] += 1
        if stop_after is not None and started[0] >= stop_after and delta >= tolerance:
            raise JobInterrupted(f"stopped after iteration {i}")

    try:
        ranks, done = ppr.ppr_converged(graph, source, alpha, tolerance, start=start, checkpoint=save,
                                        on_iteration=record)
    finally:
        graph.unpersist()
    return ranks.select("node", "rank", F.lit(done).cast("int").alias("iterations"))


def ppr_approx(spark: SparkSession, data_dir: str, source: int = SOURCE, alpha: float = JUMP,
               epsilon: float = 1e-6) -> DataFrame:
    """rank_pos, node, rank, iterations: top ten of converged PPR with mass below ``epsilon`` not propagated."""
    ranks, done = ppr.ppr_truncated(read_graph(spark, data_dir), source, alpha, epsilon)
    return ppr.top_ranks(ranks, 10).withColumn("iterations", F.lit(done).cast("int"))


# DuckDB: the parsed graph (malformed lines skipped, identical lines once, a node's lines in order).
GRAPH_SQL = r"""
parsed AS (SELECT line_id, line, regexp_extract_all(line, '\S+') AS fields FROM peer_adjacency),
good AS (
  SELECT line_id, list_transform(fields, lambda f: f::BIGINT) AS ids FROM parsed
  WHERE len(fields) > 0
    AND len(list_filter(fields, lambda f: NOT regexp_full_match(f, '[0-9]+') OR TRY_CAST(f AS BIGINT) IS NULL)) = 0
),
distinct_lines AS (SELECT ids, min(line_id) AS first_line FROM good GROUP BY ids),
graph AS (
  SELECT ids[1] AS node, flatten(list(ids[2:] ORDER BY first_line)) AS neighbors
  FROM distinct_lines GROUP BY ids[1]
),
edges AS (SELECT node AS src, unnest(neighbors) AS dst FROM graph),
indeg AS (SELECT dst AS node, count(*)::BIGINT AS in_degree FROM edges GROUP BY dst),
malformed AS (
  SELECT line_id FROM parsed
  WHERE len(fields) > 0
    AND len(list_filter(fields, lambda f: NOT regexp_full_match(f, '[0-9]+') OR TRY_CAST(f AS BIGINT) IS NULL)) > 0
)
"""

READ_ADJACENCY_SQL = "WITH" + GRAPH_SQL + "SELECT node, neighbors, len(neighbors)::INT AS degree FROM graph"

GRAPH_SIZE_SQL = "WITH" + GRAPH_SQL + """
SELECT count(*)::BIGINT AS nodes, coalesce(sum(len(neighbors)), 0)::BIGINT AS edges FROM graph
"""

OUT_DEGREES_SQL = "WITH" + GRAPH_SQL + "SELECT node, len(neighbors)::BIGINT AS out_degree FROM graph"

IN_DEGREES_SQL = "WITH" + GRAPH_SQL + "SELECT node, in_degree FROM indeg"

OUT_DEGREE_HISTOGRAM_SQL = "WITH" + GRAPH_SQL + """
SELECT len(neighbors)::BIGINT AS degree, count(*)::BIGINT AS node_count FROM graph GROUP BY 1
"""

IN_DEGREE_HISTOGRAM_SQL = "WITH" + GRAPH_SQL + """
SELECT in_degree AS degree, count(*)::BIGINT AS node_count FROM indeg GROUP BY 1
"""

NODE_DEGREES_SQL = "WITH" + GRAPH_SQL + """
SELECT coalesce(g.node, i.node) AS node, g.node IS NOT NULL AS has_line,
       len(g.neighbors)::BIGINT AS out_degree, coalesce(i.in_degree, 0)::BIGINT AS in_degree
FROM graph g FULL JOIN indeg i ON g.node = i.node
"""

TOP_IN_DEGREE_NODES_SQL = "WITH" + GRAPH_SQL + """
SELECT row_number() OVER (ORDER BY in_degree DESC, node)::INT AS rank_pos, node, in_degree
FROM indeg ORDER BY in_degree DESC, node LIMIT 10
"""

GRAPH_LEAK_REPORT_SQL = "WITH" + GRAPH_SQL + """
SELECT g.node, 'dangling' AS kind, coalesce(i.in_degree, 0)::BIGINT AS in_degree
FROM graph g LEFT JOIN indeg i ON g.node = i.node WHERE len(g.neighbors) = 0
UNION ALL
SELECT i.node, 'missing' AS kind, i.in_degree FROM indeg i ANTI JOIN graph g ON g.node = i.node
"""

GRAPH_SUMMARY_SQL = "WITH" + GRAPH_SQL + """
SELECT (SELECT count(*) FROM graph)::BIGINT AS nodes,
       (SELECT coalesce(sum(len(neighbors)), 0) FROM graph)::BIGINT AS edges,
       (SELECT count(*) FROM graph WHERE len(neighbors) = 0)::BIGINT AS dangling,
       (SELECT count(*) FROM indeg ANTI JOIN graph USING (node))::BIGINT AS missing_targets,
       (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_loops,
       (SELECT coalesce(max(len(neighbors)), 0) FROM graph)::BIGINT AS max_out_degree,
       (SELECT coalesce(max(in_degree), 0) FROM indeg)::BIGINT AS max_in_degree,
       (SELECT count(*) FROM malformed)::BIGINT AS malformed_lines
"""


def _ppr_recursion_sql(source: int, alpha: float, iterations: int) -> str:
    """Recursive CTE ``r(it, node, rank)`` holding every iteration's vector up to ``iterations``."""
    return f"""
r(it, node, rank) AS (
  SELECT 0, {source}::BIGINT, 1.0::DOUBLE
  UNION ALL
  SELECT it, node, sum(mass) FROM (
    SELECT r.it + 1 AS it, m.node, m.mass
    FROM r JOIN graph g ON g.node = r.node,
    LATERAL (
      SELECT unnest(neighbors) AS node, (r.rank * {1.0 - alpha!r}::DOUBLE) / len(g.neighbors) AS mass
      UNION ALL
      SELECT {source}::BIGINT, CASE WHEN len(g.neighbors) > 0 THEN r.rank * {alpha!r}::DOUBLE ELSE r.rank END
    ) m
    WHERE r.it < {iterations}
  ) GROUP BY it, node
)
"""


PPR_RANKS_SQL = "WITH RECURSIVE" + GRAPH_SQL + "," + _ppr_recursion_sql(0, 0.5, 3) + """
SELECT node, rank FROM r WHERE it = 3
"""

PPR_TOP_SQL = "WITH RECURSIVE" + GRAPH_SQL + "," + _ppr_recursion_sql(0, 0.5, 3) + """
SELECT row_number() OVER (ORDER BY round(rank, 12) DESC, node)::INT AS rank_pos, node, rank
FROM r WHERE it = 3 ORDER BY round(rank, 12) DESC, node LIMIT 10
"""

RANK_DELTA_SQL = "WITH RECURSIVE" + GRAPH_SQL + "," + _ppr_recursion_sql(0, 0.5, 3) + """
SELECT max(abs(coalesce(b.rank, 0) - coalesce(a.rank, 0))) AS delta
FROM (SELECT * FROM r WHERE it = 2) a FULL JOIN (SELECT * FROM r WHERE it = 3) b ON a.node = b.node
"""

PPR_MASS_BY_ITERATION_SQL = "WITH RECURSIVE" + GRAPH_SQL + "," + _ppr_recursion_sql(0, 0.5, 10) + """,
its AS (SELECT DISTINCT it FROM r),
stats AS (SELECT it, count(*)::BIGINT AS reached, sum(rank) AS total_mass FROM r GROUP BY it),
deltas AS (
  SELECT its.it, (SELECT max(abs(coalesce(b.rank, 0) - coalesce(a.rank, 0)))
                  FROM (SELECT * FROM r WHERE it = its.it - 1) a
                  FULL JOIN (SELECT * FROM r WHERE it = its.it) b ON a.node = b.node) AS delta
  FROM its WHERE its.it > 0
)
SELECT s.it::INT AS iteration, s.reached, s.total_mass, d.delta
FROM stats s LEFT JOIN deltas d ON d.it = s.it
"""


def _converged_sql(source: int, alpha: float, cap: int) -> str:
    return "WITH RECURSIVE" + GRAPH_SQL + "," + _ppr_recursion_sql(source, alpha, cap) + f""",
tol AS (SELECT 0.5 / count(*) AS tol FROM graph),
deltas AS (
  SELECT b.it, max(abs(coalesce(b.rank, 0) - coalesce(a.rank, 0))) AS delta
  FROM r b LEFT JOIN r a ON a.it = b.it - 1 AND a.node = b.node WHERE b.it > 0 GROUP BY b.it
  UNION ALL
  SELECT a.it + 1, max(a.rank) FROM r a
  WHERE a.it < {cap} AND NOT EXISTS (SELECT 1 FROM r b WHERE b.it = a.it + 1 AND b.node = a.node)
  GROUP BY a.it
),
stop AS (SELECT min(it) AS it FROM (SELECT it, max(delta) AS delta FROM deltas GROUP BY it), tol WHERE delta < tol.tol)
"""


PPR_CONVERGED_SQL = _converged_sql(0, 0.5, 60) + """
SELECT row_number() OVER (ORDER BY round(rank, 12) DESC, node)::INT AS rank_pos, node, rank, stop.it::INT AS iterations
FROM r, stop WHERE r.it = stop.it ORDER BY round(rank, 12) DESC, node LIMIT 10
"""

PPR_CONVERGED_RESUMABLE_SQL = _converged_sql(0, 0.5, 60) + """
SELECT node, rank, stop.it::INT AS iterations FROM r, stop WHERE r.it = stop.it
"""

PPR_MULTI_SOURCE_SQL = "WITH RECURSIVE" + GRAPH_SQL + """,
r(it, source, node, rank) AS (
  SELECT 0, node, node, 1.0::DOUBLE FROM graph WHERE node BETWEEN 0 AND 15
  UNION ALL
  SELECT it, source, node, sum(mass) FROM (
    SELECT r.it + 1 AS it, r.source, m.node, m.mass
    FROM r JOIN graph g ON g.node = r.node,
    LATERAL (
      SELECT unnest(neighbors) AS node, (r.rank * 0.5::DOUBLE) / len(g.neighbors) AS mass
      UNION ALL
      SELECT r.source, CASE WHEN len(g.neighbors) > 0 THEN r.rank * 0.5::DOUBLE ELSE r.rank END
    ) m
    WHERE r.it < 3
  ) GROUP BY it, source, node
),
ranked AS (
  SELECT source, node, rank, row_number() OVER (PARTITION BY source ORDER BY round(rank, 12) DESC, node) AS rank_pos
  FROM r WHERE it = 3
)
SELECT source, rank_pos::INT AS rank_pos, node, rank FROM ranked WHERE rank_pos <= 10
"""

PEER_TRIANGLES_SQL = "WITH" + GRAPH_SQL + """,
ids AS (SELECT node FROM graph UNION SELECT dst FROM edges),
pairs AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
k AS (SELECT a AS node, count(*)::BIGINT AS neighbours FROM pairs GROUP BY a),
t AS (
  SELECT x.a AS node, count(*)::BIGINT AS triangles
  FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b
  WHERE x.b < y.b GROUP BY x.a
)
SELECT node, coalesce(neighbours, 0)::BIGINT AS neighbours, coalesce(triangles, 0)::BIGINT AS triangles,
       CASE WHEN neighbours >= 2 THEN 2.0::DOUBLE * coalesce(triangles, 0) / (neighbours * (neighbours - 1)) END AS clustering
FROM ids LEFT JOIN k USING (node) LEFT JOIN t USING (node)
"""
