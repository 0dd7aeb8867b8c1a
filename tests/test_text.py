"""Corpus statistics: tokenizer cases, a hand-worked corpus, and DuckDB oracles on dirty data."""

import math
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from minekit.functions.text import tokenize
from minekit.operators import text as ops
from minekit.plans import corpus
from minekit.sources.corpus import corpus_lines
from minekit.sources.text_files import text_corpus, text_lines
from oracle import assert_same
from tables import corpus_rows, data_dir

CORPUS = ["The cat sat.", "the cat, the CAT!", "A dog sat", "", "Don't pat the dog", "42 --"]


@pytest.fixture(scope="module")
def small(spark):
    return data_dir(spark, play_lines=corpus_rows(CORPUS))


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Don't STOP", ["don't", "stop"]),
        ("rock'n'roll", ["rock'n", "roll"]),
        ("'tis dogs' b2b e-mail", ["tis", "dogs", "b", "b", "e", "mail"]),
        ("café über", ["caf", "ber"]),
        ("it’s", ["it", "s"]),
        ("İx", ["i", "x"]),
        ("", []),
        (None, []),
    ],
)
def test_tokenizer(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokenize(F.col("t")).alias("k")).first()["k"] == tokens


def test_small_counts(spark, small):
    assert corpus.corpus_line_count(spark, small).first()["line_count"] == 6
    assert corpus.corpus_distinct_tokens(spark, small).first()["distinct_tokens"] == 7
    assert corpus.corpus_distinct_pairs(spark, small).first()["distinct_pairs"] == 24
    occ = {r["token"]: r["occurrences"] for r in corpus.corpus_token_counts(spark, small).collect()}
    assert occ == {"the": 4, "cat": 3, "dog": 2, "sat": 2, "a": 1, "don't": 1, "pat": 1}
    probs = {r["token"]: (r["line_count"], r["probability"]) for r in corpus.corpus_token_line_probabilities(spark, small).collect()}
    assert probs["the"] == (3, 0.5) and probs["cat"] == (2, 2 / 6) and probs["pat"] == (1, 1 / 6)


def test_small_top_tokens(spark, small):
    rows = corpus.corpus_top_tokens(spark, small, k=50).orderBy("rank").collect()
    assert [r["token"] for r in rows] == ["the", "cat", "dog", "sat", "a", "don't", "pat"]
    assert [r["rank"] for r in rows] == list(range(1, 8))
    assert [r["token"] for r in corpus.corpus_top_tokens(spark, small, k=2).collect()] == ["the", "cat"]


def test_position_pairs_versus_lines(spark, small):
    pos = {(r[0], r[1]): r[2] for r in corpus.corpus_pair_position_counts(spark, small).collect()}
    assert pos[("the", "cat")] == 5 and pos[("cat", "the")] == 5
    lines = {(r[0], r[1]): r[2] for r in corpus.corpus_cooccurrence_counts(spark, small, threshold=1).collect()}
    assert lines[("the", "cat")] == 2
    assert all(a != b for a, b in pos)


def test_small_pmi(spark, small):
    rows = corpus.corpus_pmi(spark, small, threshold=2).collect()
    assert sorted((r["token1"], r["token2"]) for r in rows) == [("cat", "the"), ("the", "cat")]
    for r in rows:
        assert math.isclose(r["pmi"], math.log10(2), rel_tol=1e-12)
        assert r["cooc_count"] == 2


@pytest.mark.parametrize("bad", [0, -3, 1.5, None, True])
def test_threshold_must_be_positive_integer(spark, small, bad):
    with pytest.raises(ValueError):
        corpus.corpus_pmi(spark, small, threshold=bad)


def test_pmi_is_symmetric_and_bounded(spark, sf001):
    rows = {(r[0], r[1]): r for r in corpus.corpus_pmi(spark, sf001, threshold=5).collect()}
    for (a, b), r in rows.items():
        back = rows[(b, a)]
        assert back["pmi"] == r["pmi"] and back["cooc_count"] == r["cooc_count"]
        assert r["cooc_count"] <= min(r["token1_count"], r["token2_count"])


def test_pruning_changes_nothing(spark, sf001):
    lines = corpus_lines(spark.read.parquet(f"{sf001}/play_lines.parquet"))
    sets = ops.line_token_sets(lines)
    unpruned = (
        ops.unordered_pairs(sets).groupBy("token1", "token2").count().filter("count >= 5")
        .withColumnRenamed("count", "cooc_count")
    )
    pruned = ops.cooccurrence_unordered(sets, ops.token_line_counts(sets), 5)
    assert sorted(unpruned.collect()) == sorted(pruned.collect())


def test_blocks_cover_long_lines(spark):
    # Made-up words: one line longer than several pair blocks, one short line, one empty.
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = sorted({"w" + letters[i // 26] + letters[i % 26] for i in range(300)})
    texts = [" ".join(reversed(words)), "aa ab", ""]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")
    got = [(r["token1"], r["token2"]) for r in ops.unordered_pairs(ops.line_token_sets(lines)).collect()]
    expected = {(a, b) for i, a in enumerate(words) for b in words[i + 1:]} | {("aa", "ab")}
    assert len(got) == len(expected)
    assert set(got) == expected


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/play_lines.parquet")
    a = ops.pmi(corpus_lines(raw), 5)
    b = ops.pmi(corpus_lines(raw.repartition(7)), 5)
    key = lambda r: (r["token1"], r["token2"])
    ra = sorted(a.collect(), key=key)
    rb = sorted(b.collect(), key=key)
    assert [key(r) for r in ra] == [key(r) for r in rb]
    assert all(math.isclose(x["pmi"], y["pmi"], rel_tol=1e-12, abs_tol=1e-15) for x, y in zip(ra, rb))


@pytest.mark.parametrize(
    "job, sql",
    [
        ("read_corpus_lines", "READ_CORPUS_LINES_SQL"),
        ("tokenize_corpus", "TOKENIZE_LINES_SQL"),
        ("corpus_line_count", "LINE_COUNT_SQL"),
        ("corpus_token_counts", "TOKEN_COUNTS_SQL"),
        ("corpus_token_line_probabilities", "TOKEN_LINE_PROBABILITIES_SQL"),
        ("corpus_distinct_tokens", "DISTINCT_TOKENS_SQL"),
        ("corpus_distinct_pairs", "DISTINCT_PAIRS_SQL"),
        ("corpus_top_tokens", "TOP_TOKENS_SQL"),
        ("corpus_cooccurrence_counts", "COOCCURRENCE_COUNTS_SQL"),
        ("corpus_pmi", "CORPUS_PMI_SQL"),
        ("corpus_pmi_ranked", "PMI_RANKED_SQL"),
        ("corpus_summary", "CORPUS_SUMMARY_SQL"),
        ("corpus_pmi_by_play", "CORPUS_PMI_BY_PLAY_SQL"),
    ],
)
def test_oracles_on_dirty_tables(spark, odd, job, sql):
    assert_same(getattr(corpus, job)(spark, odd), odd, getattr(corpus, sql))


def test_position_pairs_oracle(spark, sf001):
    assert_same(corpus.corpus_pair_position_counts(spark, sf001), sf001, corpus.PAIR_POSITION_COUNTS_SQL)


def test_text_files_feed_the_same_jobs(spark, scratch):
    folder = os.path.join(scratch, "text-corpus")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "plays.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(CORPUS) + "\n")
    lines = corpus_lines(text_corpus(spark, folder), ("line_id", "text"))
    assert ops.line_count(lines).first()["line_count"] == 6
    rows = ops.pmi(lines, 2).collect()
    assert sorted((r["token1"], r["token2"]) for r in rows) == [("cat", "the"), ("the", "cat")]


def test_text_lines_follow_the_files(spark, scratch):
    # Files of very different sizes, cut into many splits that Spark packs largest first.
    folder = os.path.join(scratch, "uneven-text")
    os.makedirs(folder, exist_ok=True)
    want = []
    for name, count in (("a", 3), ("b", 900), ("c", 1), ("d", 400)):
        rows = [f"{name} {i}" for i in range(count)]
        want += rows
        with open(os.path.join(folder, f"{name}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r["line_id"] for r in rows}) == len(want)
    assert [r["line"] for r in sorted(rows, key=lambda r: r["line_id"])] == want


def test_lift_order_is_exact(spark):
    # Counts beyond the precision of doubles: neighbours, equal fractions in other terms, and small ones.
    big = 10**12
    rows = [(big - i, big + j, big - k) for i in range(3) for j in range(3) for k in range(3)]
    rows += [(1, 2, 3), (2, 4, 3), (1, 1, 1), (5, 5, 7), (1, 3, 3), (3, 9, 3), (1, big, big), (1, big, big - 1)]
    df = spark.createDataFrame(rows, "c bigint, x bigint, y bigint")
    found = df.withColumn("key", ops.lift_order(F.col("c"), F.col("x"), F.col("y"))).collect()
    value = {(r["c"], r["x"], r["y"]): Fraction(r["c"], r["x"] * r["y"]) for r in found}
    for a in found:
        for b in found:
            fa, fb = value[a["c"], a["x"], a["y"]], value[b["c"], b["x"], b["y"]]
            assert (a["key"] < b["key"], a["key"] == b["key"]) == (fa < fb, fa == fb)


def test_line_count_reads_only_ids(spark, small):
    plan = corpus.corpus_line_count(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint>" in plan
