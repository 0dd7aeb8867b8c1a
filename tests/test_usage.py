"""Similar and typical words against SQL and worked examples."""

import math

import pytest
from minekit.plans import corpus
from oracle import assert_same
from tables import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(corpus.similar_words, corpus.SIMILAR_WORDS_SQL), (corpus.play_typical_words, corpus.PLAY_TYPICAL_WORDS_SQL)],
)
def test_equal_to_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_typical_words_of_small_plays(spark):
    rows = [(1, 1, 1, "X", "Storm! storm"), (2, 1, 2, "X", None), (3, 2, 1, "X", "calm"), (4, 2, 2, "X", "calm the"), (4, 2, 2, "X", "calm the"), (5, 3, 1, None, "")]
    folder = data_dir(spark, play_lines=rows)
    got = sorted(corpus.play_typical_words(spark, folder).collect())
    assert [tuple(r)[:5] for r in got] == [(1, 1, "storm", 1, 1), (2, 1, "calm", 2, 2), (2, 2, "the", 1, 1)]
    # "calm" stands in both lines of play 2 and in none of the three others.
    assert math.isclose(got[1].score, 2 * (2 * math.log(5 / 2) + 3 * math.log(5 / 3)))
