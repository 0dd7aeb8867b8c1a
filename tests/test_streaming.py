"""Streaming and incremental jobs: rows arrive in several files, runs stop part way, results equal batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F
from minekit.plans import corpus, graph, incremental, spam
from minekit.runtime import job_dir
from minekit.streaming import corpus as corpus_stream
from minekit.streaming import graph as graph_stream
from minekit.streaming import spam as spam_stream
from minekit.streaming.common import run_until_caught_up, stream_table
from oracle import rows_of
from tables import data_dir


def split_table(spark, src, table, pieces, dst, order="line_id", extra=()):
    """Copy ``table`` into ``pieces`` files of consecutive rows (the first piece repeated at the end)."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    bounds = df.approxQuantile(order, [i / pieces for i in range(1, pieces)], 0.0) if pieces > 1 else []
    edges = [None, *bounds, None]
    parts = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order) <= edges[i + 1])
        parts.append(part)
    parts.append(parts[0])  # a redelivery of the first file
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(dst, f"tmp-{table}-{i}"))
        written = [f for f in os.listdir(os.path.join(dst, f"tmp-{table}-{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(dst, f"tmp-{table}-{i}", written[0]), os.path.join(dst, f"{table}-{i:02d}.parquet"))
    for name in extra:
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(os.path.join(dst, f"{name}.parquet"))


def arrived(spark, src, table, pieces=3, extra=(), order="line_id"):
    dst = tempfile.mkdtemp(prefix="arrivals-")
    split_table(spark, src, table, pieces, dst, order=order, extra=extra)
    return dst


def same(a, b):
    assert a.columns == b.columns
    assert rows_of(a) == rows_of(b)


def test_token_counts_stream_restarts(spark, sf001, scratch):
    src = arrived(spark, sf001, "play_lines")
    out = scratch + "/stream-tokens"
    corpus_stream.token_counts_stream(spark, src, out_dir=out, max_batches=1)
    corpus_stream.token_counts_stream(spark, src, out_dir=out, max_batches=2)
    final = corpus_stream.token_counts_stream(spark, src, out_dir=out)
    same(final, corpus.corpus_token_line_probabilities(spark, sf001))


def test_corpus_pmi_stream_restarts(spark, sf001, scratch):
    src = arrived(spark, sf001, "play_lines")
    out = scratch + "/stream-pmi"
    corpus_stream.corpus_pmi_stream(spark, src, threshold=5, out_dir=out, max_batches=2)
    final = corpus_stream.corpus_pmi_stream(spark, src, threshold=5, out_dir=out)
    same(final, corpus.corpus_pmi(spark, sf001, threshold=5))
    higher = corpus_stream.corpus_pmi_stream(spark, src, threshold=9, out_dir=out)
    same(higher, corpus.corpus_pmi(spark, sf001, threshold=9))


def test_incremental_pmi_over_loads(spark, sf001, scratch):
    folder = tempfile.mkdtemp(prefix="loads-")
    lines = spark.read.parquet(f"{sf001}/play_lines.parquet")
    path = os.path.join(folder, "play_lines.parquet")
    out = scratch + "/incremental"
    for bound in (100, 250, None):
        part = lines if bound is None else lines.filter(F.col("line_id") <= bound)
        part.write.mode("overwrite").parquet(path)
        incremental.corpus_pmi_incremental(spark, folder, threshold=5, out_dir=out)
    again = incremental.corpus_pmi_incremental(spark, folder, threshold=5, out_dir=out)
    same(again, corpus.corpus_pmi(spark, sf001, threshold=5))


def test_pairs_are_stored_as_tables_of_counters(spark, sf001, scratch):
    for job, name in [(incremental.corpus_pmi_incremental, "corpus_pmi_incremental"), (corpus_stream.corpus_pmi_stream, "corpus_pmi_stream")]:
        out = f"{scratch}/few-rows-{name}"
        job(spark, sf001, out_dir=out)
        stored = spark.read.parquet(f"{job_dir(spark, name, sf001, out)}/{incremental.STORE}/pairs")
        assert 0 < stored.count() < 200


def test_out_degree_stream(spark, sf001, scratch):
    src = arrived(spark, sf001, "peer_adjacency")
    out = scratch + "/stream-degree"
    graph_stream.out_degree_histogram_stream(spark, src, out_dir=out, max_batches=1)
    final = graph_stream.out_degree_histogram_stream(spark, src, out_dir=out)
    same(final, graph.out_degree_histogram(spark, sf001))


def test_spam_streams(spark, sf001, scratch):
    src = arrived(spark, sf001, "spam_test", extra=("model_lines",))
    out = scratch + "/stream-spam"
    spam_stream.spam_classify_stream(spark, src, out_dir=out, max_batches=1)
    final = spam_stream.spam_classify_stream(spark, src, out_dir=out)
    same(final, spam.spam_classify(spark, sf001))
    train_src = arrived(spark, sf001, "spam_train", pieces=1)
    model = spam_stream.spam_train_online_stream(spark, train_src, out_dir=out)
    same(model, spam.spam_train_model(spark, sf001))


def test_small_files_share_a_batch(spark, sf001):
    src = arrived(spark, sf001, "play_lines")
    spark.conf.set("minekit.stream.batch.bytes", str(1 << 26))
    out, batches = tempfile.mkdtemp(prefix="batches-"), []
    try:
        lines = stream_table(spark, src, "play_lines")
        run_until_caught_up(lines, lambda df, batch_id: batches.append(df.count()), out, "append")
    finally:
        spark.conf.set("minekit.stream.batch.bytes", "1")
    assert len(batches) == 1 and batches[0] == sum(spark.read.parquet(f"{src}/{f}").count() for f in os.listdir(src) if f.startswith("play_lines"))
