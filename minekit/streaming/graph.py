"""Streaming out-degree histogram over adjacency lines as they arrive.

Lines are de-duplicated by ``line_id`` and then by their parsed fields (an
identical line counts once), both in streaming state; the per-node degree is a
streaming sum, so a node's later line raises its degree. Updated degrees are
appended per batch (a degree only grows, so a node's current degree is its
largest), and the histogram is rewritten from them after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.plans import graph as graph_plans
from minekit.runtime import job_dir
from minekit.sources.adjacency import split_adjacency
from minekit.streaming.common import run_until_caught_up, stream_table


def out_degree_histogram_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_batches: int | None = None) -> DataFrame:
    """degree, node_count over the nodes received so far (degree 0 included)."""
    base = job_dir(spark, "out_degree_histogram_stream", data_dir, out_dir)
    raw = stream_table(spark, data_dir, "peer_adjacency").dropDuplicates(["line_id"])
    ids = F.transform("fields", lambda f: f.cast("bigint"))
    lines = (
        split_adjacency(raw)
        .filter(F.col("valid"))
        .select(ids.alias("ids"))
        .dropDuplicates(["ids"])
        .select(F.col("ids")[0].alias("node"), (F.size("ids") - 1).alias("degree"))
    )
    degrees = lines.groupBy("node").agg(F.sum("degree").alias("degree"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/degrees/batch={batch_id}")
        current = spark.read.parquet(base + "/degrees").groupBy("node").agg(F.max("degree").alias("degree"))
        current.groupBy(F.col("degree").cast("bigint").alias("degree")).agg(
            F.count(F.lit(1)).alias("node_count")
        ).write.mode("overwrite").parquet(base + "/histogram")

    run_until_caught_up(degrees, on_batch, base + "/checkpoint", "update", max_batches)
    return spark.read.parquet(base + "/histogram")


# DuckDB: the final histogram equals the batch histogram.
OUT_DEGREE_HISTOGRAM_STREAM_SQL = graph_plans.OUT_DEGREE_HISTOGRAM_SQL
