"""Incremental PMI: merge new corpus loads into stored counts and refresh the PMI table.

Each run reads the corpus table, takes the lines whose ``line_id`` no
committed load holds yet as the next load, and stores that load's lines,
new words, token line counts and pair counts as partitions of four
tables. A commit row is appended only after all four are written, so a run
stopped half way is redone by the next one, and a load merged twice changes
nothing. The PMI table is then rewritten from the committed totals.

Pair counts cannot be pruned here, since a pair below the threshold now may
pass it after later loads. They are stored as compressed tables of counters (see
``minekit.operators.pair_blocks``), which take about a byte for each pair. For
that every word keeps the id that it got from its first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import pair_blocks
from minekit.operators import text as ops
from minekit.operators.ranking import global_positions
from minekit.plans import corpus as corpus_plans
from minekit.runtime import cut_lineage, job_dir, one_row, try_read_parquet
from minekit.sources.corpus import read_corpus

THRESHOLD = 50
PMI_COLUMNS = "token1 string, token2 string, pmi double, cooc_count bigint, token1_count bigint, token2_count bigint"
#: Folder of the stored tables; another layout of the tables needs another name.
STORE = "counters"


def _committed(spark: SparkSession, base: str) -> list[int]:
    commits = try_read_parquet(spark, base + "/commits")
    if commits is None:
        return []
    return sorted({int(r["load"]) for r in commits.select("load").collect()})


def _part(spark: SparkSession, base: str, table: str, loads: list[int]) -> DataFrame | None:
    df = try_read_parquet(spark, f"{base}/{table}")
    if df is None or not loads:
        return None
    return df.filter(F.col("load").isin(loads))


def merge_new_lines(spark: SparkSession, lines: DataFrame, base: str, load: int | None = None) -> int | None:
    """Merge the lines not yet committed as one new load; returns its number, or None if nothing is new.

    With ``load``, the load gets that number, and nothing happens if it is committed already.
    """
    loads = _committed(spark, base)
    if load in loads:
        return None
    merged = _part(spark, base, "lines", loads)
    fresh = lines if merged is None else lines.join(merged.select("line_id"), "line_id", "left_anti")
    if load is None:
        load = (max(loads) + 1) if loads else 0
    ops.line_token_sets(fresh).write.mode("overwrite").parquet(f"{base}/lines/load={load}")
    sets = spark.read.parquet(f"{base}/lines/load={load}")
    bounds = sets.agg(F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
                      F.count(F.lit(1)).alias("lines"))
    if not bounds.first()["lines"]:
        return None
    ops.token_line_counts(sets).write.mode("overwrite").parquet(f"{base}/tokens/load={load}")
    ids, words = _word_ids(spark, base, loads, load)
    pair_blocks.counter_tables(ops.encoded_sets(sets, ids), words).write.mode("overwrite").parquet(f"{base}/pairs/load={load}")
    bounds.select(F.lit(load).alias("load"), "*").write.mode("append").parquet(base + "/commits")
    return load


def _word_ids(spark: SparkSession, base: str, loads: list[int], load: int) -> tuple[DataFrame, int]:
    """token, id of all words up to ``load``, whose new words are stored with the next free ids, and the largest id."""
    tokens = spark.read.parquet(f"{base}/tokens/load={load}").select("token")
    known = _part(spark, base, "words", loads)
    last = 0 if known is None else known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = tokens if known is None else tokens.join(known, "token", "left_anti")
    # In hashed order, so that frequent words are spread over all groups of ids.
    ranked = global_positions(new, [F.xxhash64("token"), F.col("token")], "id")
    ranked.select("token", (F.col("id") + last).cast("int").alias("id")).write.mode("overwrite").parquet(f"{base}/words/load={load}")
    ids = _part(spark, base, "words", [*loads, load]).select("token", "id")
    return ids, ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def pmi_from_totals(spark: SparkSession, base: str, threshold: int = THRESHOLD) -> DataFrame:
    """PMI rows (both directions) from the committed count tables."""
    loads = _committed(spark, base)
    if not loads:
        return spark.createDataFrame([], PMI_COLUMNS)
    tokens = _part(spark, base, "tokens", loads).groupBy("token").agg(F.sum("line_count").alias("line_count"))
    frequent = tokens.filter(F.col("line_count") >= threshold).join(_part(spark, base, "words", loads).select("token", "id"), "token")
    counted = pair_blocks.pairs_in_tables(_part(spark, base, "pairs", loads), threshold, one_corpus=len(loads) == 1)
    keyed = counted.select(ops.pair_key(F.col("a"), F.col("b")).alias("pair"), F.col("n").alias("cooc_count"))
    n = one_row(_part(spark, base, "lines", loads).agg(F.count(F.lit(1)).alias("_n")))
    joined = ops.decode_pairs(keyed, cut_lineage(frequent), counts=True).crossJoin(n)
    lift = ops.lift_expr("cooc_count", "_n", "token1_count", "token2_count")
    one_way = joined.select("token1", "token2", "cooc_count", "token1_count", "token2_count",
                            F.log10(lift).alias("pmi"))
    return ops.mirror_pairs(
        one_way, ["pmi", "cooc_count"], swap={"token1_count": "token2_count", "token2_count": "token1_count"}
    ).select("token1", "token2", "pmi", "cooc_count", "token1_count", "token2_count")


def corpus_pmi_incremental(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                           out_dir: str | None = None) -> DataFrame:
    """Merge any new corpus lines, rewrite the PMI table and return it."""
    ops.check_threshold(threshold)
    base = job_dir(spark, "corpus_pmi_incremental", data_dir, out_dir)
    merge_new_lines(spark, read_corpus(spark, data_dir), f"{base}/{STORE}")
    pmi_from_totals(spark, f"{base}/{STORE}", threshold).write.mode("overwrite").parquet(f"{base}/pmi/t={threshold}")
    return spark.read.parquet(f"{base}/pmi/t={threshold}")


# DuckDB: after merging every line the table equals the batch PMI table.
CORPUS_PMI_INCREMENTAL_SQL = corpus_plans.CORPUS_PMI_SQL
