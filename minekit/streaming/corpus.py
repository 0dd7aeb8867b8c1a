"""Streaming corpus jobs: running token line counts and a continuously refreshed PMI table.

The token counts de-duplicate lines by ``line_id`` in streaming state. Every line emits
one key per distinct token plus one line key (token ``""``, which no token
can be), so one stateful count yields both ``N`` and ``n(x)``. Updated counts are appended per batch
(counts only grow, so the current value of a key is its largest count).

The PMI job merges each micro-batch into stored counts, as a load of its own (see
``minekit.plans.incremental``). These are its state, as there are far too many pairs for a row of streaming state each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import text as ops
from minekit.operators.text import LINE_KEY
from minekit.plans import corpus as corpus_plans
from minekit.plans import incremental
from minekit.runtime import job_dir, one_row
from minekit.sources.corpus import corpus_lines
from minekit.streaming.common import run_until_caught_up, stream_table

THRESHOLD = 50


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = stream_table(spark, data_dir, "play_lines")
    return raw.select("line_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).dropDuplicates(["line_id"])


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def current_counts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    updates = spark.read.parquet(path)
    return updates.groupBy(*keys).agg(F.max("count").alias("count"))


def token_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_batches: int | None = None) -> DataFrame:
    """token, line_count, probability over all lines received so far."""
    base = job_dir(spark, "token_counts_stream", data_dir, out_dir)
    lines = _distinct_lines(spark, data_dir)
    keys = ops.line_token_sets(lines).select(
        F.explode(F.array_union(F.array(F.lit(LINE_KEY)), F.col("tokens"))).alias("token")
    )
    counts = keys.groupBy("token").count()
    run_until_caught_up(counts, _write_updates(base + "/updates"), base + "/checkpoint", max_batches=max_batches)
    current = current_counts(spark, base + "/updates", ["token"])
    n = one_row(current.filter(F.col("token") == LINE_KEY).select(F.col("count").alias("_n")))
    return current.filter(F.col("token") != LINE_KEY).crossJoin(n).select(
        "token", F.col("count").alias("line_count"), (F.col("count") / F.col("_n")).alias("probability")
    )


def corpus_pmi_stream(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD, out_dir: str | None = None,
                      max_batches: int | None = None) -> DataFrame:
    """The PMI table (threshold ``threshold``) over all lines received so far.

    Each batch stores only the counts of its own new lines. Every new line changes ``N`` and so
    all PMI values, which is why they are computed from the stored counts once the
    stream has caught up, for any threshold.
    """
    ops.check_threshold(threshold)
    base = job_dir(spark, "corpus_pmi_stream", data_dir, out_dir)
    store = f"{base}/{incremental.STORE}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_new_lines(spark, corpus_lines(batch, ("line_id", "text")), store, batch_id)

    run_until_caught_up(stream_table(spark, data_dir, "play_lines"), on_batch, base + "/progress", "append", max_batches)
    table = f"{base}/pmi/t={threshold}"
    incremental.pmi_from_totals(spark, store, threshold).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


# DuckDB: the final tables equal the batch jobs' results over the whole table.
TOKEN_COUNTS_STREAM_SQL = corpus_plans.TOKEN_LINE_PROBABILITIES_SQL
CORPUS_PMI_STREAM_SQL = corpus_plans.CORPUS_PMI_SQL
