"""Streaming word lookups: answer requests as they arrive against the corpus statistics.

Requests are de-duplicated by ``request_id`` in streaming state (a redelivered
request is answered once; late rows, with an earlier ``asked_at``, are
answered too). Every run first stores the words of the corpus, for pair requests as an index, of which
a micro-batch reads only the partitions of its own words. Its answers are written under its batch id, so a
replayed batch replaces its own answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import lookups
from minekit.plans import requests as request_plans
from minekit.runtime import cut_lineage, job_dir
from minekit.sources.corpus import read_corpus
from minekit.sources.requests import classify_requests, pair_requests, partner_requests
from minekit.sources.word_index import WordIndex
from minekit.streaming.common import run_until_caught_up, stream_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = stream_table(spark, data_dir, "word_requests")
    return classify_requests(raw)


def word_pair_lookup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_batches: int | None = None) -> DataFrame:
    """request_id, asked_at, token1, token2, cooc_count, lift, pmi for every two-word request received."""
    base = job_dir(spark, "word_pair_lookup_stream", data_dir, out_dir)
    index = WordIndex.write(read_corpus(spark, data_dir), base + "/index")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        pairs = pair_requests(batch)
        words = index.words(pairs.select(F.explode(F.array("token1", "token2")).alias("token")))
        answers = lookups.pair_lookup(words, pairs, index.lines)
        out = answers.join(batch.select("request_id", "asked_at"), "request_id")
        out.select("request_id", "asked_at", "token1", "token2", "cooc_count", "lift", "pmi").write.mode(
            "overwrite"
        ).parquet(f"{base}/answers/batch={batch_id}")
        batch.filter(F.col("status") != "pair").select("request_id", "query", "status").write.mode(
            "overwrite"
        ).parquet(f"{base}/rejected/batch={batch_id}")

    run_until_caught_up(_requests(spark, data_dir), on_batch, base + "/checkpoint", "append", max_batches)
    return spark.read.parquet(base + "/answers").drop("batch")


def word_top_partners_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_batches: int | None = None) -> DataFrame:
    """request_id, token, token_count, rank, partner, cooc_count, share for every partner request received."""
    base = job_dir(spark, "word_top_partners_stream", data_dir, out_dir)
    corpus = lookups.encoded_corpus(read_corpus(spark, data_dir))
    corpus.lines = cut_lineage(corpus.lines)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        answers = lookups.top_partners(corpus, partner_requests(batch))
        answers.select("request_id", "token", "token_count", "rank", "partner", "cooc_count", "share").write.mode(
            "overwrite"
        ).parquet(f"{base}/answers/batch={batch_id}")
        batch.filter(F.col("status") != "partners").select("request_id", "query", "status").write.mode(
            "overwrite"
        ).parquet(f"{base}/rejected/batch={batch_id}")

    run_until_caught_up(_requests(spark, data_dir), on_batch, base + "/checkpoint", "append", max_batches)
    return spark.read.parquet(base + "/answers").drop("batch")


# DuckDB: the final pair answers equal the batch lookup plus each request's asked_at.
WORD_PAIR_LOOKUP_STREAM_SQL = request_plans.WORD_PAIR_LOOKUP_SQL.replace(
    "SELECT request_id, token1, token2, cooc_count, lift, CASE WHEN lift > 0 THEN log10(lift) END AS pmi\nFROM lifted",
    "SELECT l.request_id, a.asked_at, l.token1, l.token2, l.cooc_count, l.lift,\n"
    "       CASE WHEN l.lift > 0 THEN log10(l.lift) END AS pmi\n"
    "FROM lifted l JOIN (SELECT request_id, any_value(asked_at)::TIMESTAMP AS asked_at FROM word_requests GROUP BY request_id) a\n"
    "  USING (request_id)",
)

# DuckDB: the final partner answers equal the batch ones without lift and pmi.
WORD_TOP_PARTNERS_STREAM_SQL = (
    "SELECT request_id, token, token_count, rank, partner, cooc_count, share FROM ("
    + request_plans.WORD_TOP_PARTNERS_SQL
    + ")"
)
