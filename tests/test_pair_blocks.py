"""Pairs counted block by block equal pairs counted one by one, also over many groups and in long lines."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from minekit.operators import pair_blocks
from minekit.operators import text as ops

WORDS = 300


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(7)
    sizes = [0, 1, 2, 5, 9] * 30 + [120, 280, WORDS]
    return [sorted(rng.sample(range(1, WORDS + 1), n)) for n in sizes]


@pytest.fixture(scope="module")
def sets(spark, lines):
    return spark.createDataFrame([(i, ids) for i, ids in enumerate(lines)], "line_id bigint, ids array<int>").repartition(3)


@pytest.fixture(scope="module")
def expected(lines):
    return Counter(pair for ids in lines for pair in combinations(ids, 2))


@pytest.mark.parametrize("group_words", [6000, 17])
def test_pair_counts(sets, expected, monkeypatch, group_words):
    monkeypatch.setattr(pair_blocks, "GROUP_WORDS", group_words)
    found = {(r.a, r.b): r.n for r in pair_blocks.pair_counts(sets, WORDS, 3).collect()}
    assert found == {pair: n for pair, n in expected.items() if n >= 3}
    assert len(expected) > len(found) > 0


def test_only_pairs_asked_for(spark, sets, expected):
    asked = [(1, 2), (5, 299), (8, 16), (40, 41), (299, 300)]
    found = pair_blocks.pair_counts(sets, WORDS, asked=spark.createDataFrame(asked, "a int, b int")).collect()
    assert sorted((r.a, r.b, r.n) for r in found) == [(*pair, expected[pair]) for pair in asked]


def test_partners_of_words_asked_for(spark, sets, expected):
    asked = spark.createDataFrame([(1, 1), (9, 3), (WORDS, 1)], "x int, least int")
    found = pair_blocks.partner_counts(sets, WORDS, asked).collect()
    both = Counter({**expected, **{(b, a): n for (a, b), n in expected.items()}})
    assert sorted((r.x, r.y, r.n) for r in found) == sorted((a, b, n) for (a, b), n in both.items() if a in (1, WORDS) or a == 9 and n >= 3)
    some = pair_blocks.partner_counts(sets, WORDS, asked, 2).collect()
    for x in (1, 9, WORDS):
        best = [sorted((-r.n, r.y) for r in rows if r.x == x)[:2] for rows in (found, some)]
        assert best[0] == best[1]
    assert len(some) < len(found)


def test_pair_number(sets, expected):
    assert pair_blocks.pair_number(sets, WORDS).first()["pairs"] == len(expected)
    assert pair_blocks.pair_number(sets.limit(0), WORDS).first()["pairs"] == 0


def test_stored_tables_add_up(spark, sets, lines, expected, monkeypatch):
    monkeypatch.setattr(pair_blocks, "TABLE_WORDS", 70)
    few = [[x for x in ids if x <= 100] for ids in lines[::2]]
    fewer = spark.createDataFrame([(ids,) for ids in few], "ids array<int>")
    one, other = pair_blocks.counter_tables(sets, WORDS), pair_blocks.counter_tables(fewer, 100)
    assert {(r.a, r.b): r.n for r in pair_blocks.pairs_in_tables(one, one_corpus=True).collect()} == expected
    both = expected + Counter(pair for ids in few for pair in combinations(ids, 2))
    assert {(r.a, r.b): r.n for r in pair_blocks.pairs_in_tables(one.union(other), 3).collect()} == {pair: n for pair, n in both.items() if n >= 3}


def test_counters_beyond_a_byte(spark):
    sets = spark.range(70_000).select(F.array(F.lit(1), F.lit(2)).alias("ids"))
    assert [tuple(r) for r in pair_blocks.pairs_in_tables(pair_blocks.counter_tables(sets, 2)).collect()] == [(1, 2, 70_000)]


@pytest.mark.parametrize("job", [ops.pmi, ops.pmi_ranked, ops.corpus_profile])
def test_no_row_for_every_pair(spark, job):
    lines = spark.createDataFrame([(1, "a b c"), (2, "b c d")], "line_id bigint, text string")
    assert "explode(slice(" not in job(lines)._jdf.queryExecution().optimizedPlan().toString()
