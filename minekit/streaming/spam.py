"""Streaming spam jobs: classify test documents as they arrive, and train online.

Classification de-duplicates ``line_id`` in streaming state and scores each
micro-batch against the fixed saved model. Online training replays each
micro-batch in ``line_id`` order on top of the current weights table, writes
the new weights as a version and commits the batch id, so a restart resumes
from the last committed model and a replayed batch is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import linear, sgd
from minekit.runtime import cut_lineage, job_dir, read_table, try_read_parquet
from minekit.sources.instances import parse_instances
from minekit.sources.model_text import model_from_lines
from minekit.streaming.common import run_until_caught_up, stream_table


def spam_classify_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """line_id, doc_id, label, score, prediction for every test line received."""
    base = job_dir(spark, "spam_classify_stream", data_dir, out_dir)
    # A merge join keeps the model, which may be large, from passing through Spark's driver with every micro-batch.
    model = cut_lineage(model_from_lines(read_table(spark, data_dir, "model_lines"))).hint("merge")
    lines = parse_instances(stream_table(spark, data_dir, "spam_test").dropDuplicates(["line_id"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        linear.classify(batch, model).write.mode("overwrite").parquet(f"{base}/predictions/batch={batch_id}")

    run_until_caught_up(lines, on_batch, base + "/checkpoint", "append", max_batches)
    return spark.read.parquet(base + "/predictions").drop("batch")


def spam_train_online_stream(spark: SparkSession, data_dir: str, collection: str = "feed_a",
                             delta: float = sgd.DELTA, out_dir: str | None = None,
                             max_batches: int | None = None) -> DataFrame:
    """feature, weight of the model after every training line of ``collection`` received so far."""
    base = job_dir(spark, "spam_train_online_stream", data_dir, out_dir) + f"/{collection}"
    raw = stream_table(spark, data_dir, "spam_train").filter(F.col("collection") == collection)
    lines = parse_instances(raw.dropDuplicates(["line_id"])).filter(F.col("usable"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        commits = try_read_parquet(spark, base + "/commits")
        done = [] if commits is None else [int(r["batch"]) for r in commits.collect()]
        if batch_id in done:
            return
        start = None
        if done:
            start = spark.read.parquet(f"{base}/weights/b={max(done)}").select(
                F.lit("all").alias("seq"), "feature", "weight"
            )
        inst = batch.select(F.lit("all").alias("seq"), "line_id", "y", "features")
        weights = sgd.train_sequences(inst, "seq", ["line_id"], delta, start)
        weights.select("feature", "weight").write.mode("overwrite").parquet(f"{base}/weights/b={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("append").parquet(base + "/commits")

    run_until_caught_up(lines, on_batch, base + "/checkpoint", "append", max_batches)
    commits = try_read_parquet(spark, base + "/commits")
    if commits is None:
        return spark.createDataFrame([], "feature string, weight double")
    last = int(commits.agg(F.max("batch")).first()[0])
    return spark.read.parquet(f"{base}/weights/b={last}")
