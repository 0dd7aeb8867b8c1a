"""Request latency, threshold curve, next words and the word index, against plain versions."""

import datetime as dt
import random

import pytest

from minekit.operators import latency
from minekit.operators.ranking import running
from minekit.plans import corpus, spam
from minekit.sources.word_index import WordIndex
from oracle import assert_same
from tables import corpus_rows, data_dir
from test_plans import plan


def test_running_totals_cross_ranges(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(60), rng.randrange(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, at bigint, v int")
    got = running(df, "at", {"total": ("sum", "v"), "top": ("max", "v")}, partitions=7).collect()
    assert len(got) == len(rows)
    for r in got:
        seen = [v for _, at, v in rows if at <= r["at"]]
        assert (r.total, r.top) == (sum(seen), max(seen))
    for r in running(df, "at", {"top": ("max", "v"), "total": ("sum", "v")}, before=True, partitions=7).collect():
        seen = [v for _, at, v in rows if at < r["at"]]
        assert (r.total, r.top) == (sum(seen), max(seen, default=None))


def test_latency_of_requests(spark):
    # Made-up requests; many share the second in which they were typed or arrived.
    rng = random.Random(6)
    start = dt.datetime(2026, 1, 31, 22, tzinfo=dt.timezone.utc)
    asked = {i: start + dt.timedelta(seconds=rng.randrange(12_000)) for i in range(400)}
    came = [(i % 390 + 5, asked.get(i % 390 + 5, start) + dt.timedelta(seconds=rng.choice([0, 0, 1, 300, 9000]), microseconds=rng.choice([0, 250_000]))) for i in range(600)]
    typed = spark.createDataFrame([(i, t, rng.choice(["pair", "partners", "empty"])) for i, t in asked.items()], "request_id long, asked_at timestamp, status string")
    first = {}
    for i, t in came:
        first[i] = min(t, first.get(i, t))
    arrivals = spark.createDataFrame([*first.items(), (9999, start)], "request_id long, arrived_at timestamp")
    status = {r.request_id: r.status for r in typed.collect()}
    both = [(i, asked[i], first[i]) for i in asked if i in first]
    want = []
    for day in {a.date() for _, a, _ in both}:
        mine = [x for x in both if x[1].date() == day]
        late = sum(any(a2 > a and c2 < c for _, a2, c2 in both) for _, a, c in mine)
        delays = sorted((c - a).total_seconds() for _, a, c in mine)
        p95 = next(d for d in delays if 100 * sum(x <= d for x in delays) >= 95 * len(delays))
        want.append((day, len(mine), sum(status[i] != "empty" for i, _, _ in mine), late, p95))
    assert sorted(map(tuple, latency.arrival_report(typed, arrivals).collect())) == sorted(want)
    assert len(want) == 2


def test_threshold_curve_of_the_saved_model_ends_with_all_lines(spark, odd):
    curve = sorted(spam.spam_threshold_curve(spark, odd).collect(), key=lambda r: -r.threshold)
    assert all(a.spam_caught <= b.spam_caught and a.ham_lost <= b.ham_lost for a, b in zip(curve, curve[1:]))
    total = spam.spam_evaluate(spark, odd).first()
    assert (curve[-1].spam_caught, curve[-1].ham_lost) == (total.positives, total.negatives)


def test_next_words_of_odd_lines(spark):
    folder = data_dir(spark, play_lines=corpus_rows(["a a a b", "One", None, "", "A, b! a-b", "b"]))
    got = {(r.token, r.rank): (r.follower, r.follow_count, r.probability) for r in corpus.next_word_table(spark, folder).collect()}
    assert got == {("a", 1): ("b", 3, 0.6), ("a", 2): ("a", 2, 0.4), ("b", 1): ("a", 1, 1.0)}


@pytest.mark.parametrize(
    "job, sql",
    [
        (corpus.next_word_table, corpus.NEXT_WORD_TABLE_SQL),
        (corpus.word_index, corpus.WORD_INDEX_SQL),
    ],
)
def test_oracles_on_dirty_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_lookups_read_only_their_partitions(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"the {w} word{'x' * (i % 20)}") for i, w in enumerate(["night", "day", "sea"] * 40)], "line_id long, text string")
    index = WordIndex.write(lines, str(tmp_path / "index"))
    assert index.lines == 120 and index.word("night").count() == 40 and index.word("none").count() == 0
    text = plan(index.word("night"))
    assert "PartitionFilters: [isnotnull(bucket" in text and "EqualTo(token,night)" in text
    wanted = spark.createDataFrame([("night",), ("sea",), ("none",)], "token string")
    found = index.words(wanted)
    assert found.groupBy("token").count().orderBy("token").collect() == [("night", 40), ("sea", 40)]
    assert "PartitionFilters: [bucket" in plan(found) or "PartitionFilters: [isnotnull(bucket" in plan(found)
