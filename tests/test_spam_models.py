"""Votes of several models, the jointly trained model and the sweep over shard counts, against plain versions."""

import math
from collections import defaultdict

import numpy as np
import pytest
from minekit.plans import spam
from tables import data_dir


def replay(lines, delta=0.002):
    weights = defaultdict(float)
    for y, features in lines:
        p = 1 / (1 + math.exp(-sum(weights[f] for f in features)))
        for f in features:
            weights[f] += (y - p) * delta
    return weights


def split(lines):
    return [r for r in sorted(lines.collect(), key=lambda r: r.line_id)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_votes(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    collections = defaultdict(list)
    for r in split(spam.training_lines(spark, data)):
        if r.usable:
            collections[r.collection].append((r.y, r.features))
    models = [replay(lines) for lines in collections.values()]
    want = []
    for r in split(spam.test_lines(spark, data)):
        votes = sum(round(sum(m.get(f, 0.0) for f in r.features), 9) > 0 for m in models)
        want.append((r.line_id, r.doc_id, r.label, votes, "spam" if 2 * votes > len(models) else "ham"))
    assert sorted(map(tuple, spam.spam_classify_by_vote(spark, data).collect())) == sorted(want)


def test_a_model_without_features_never_votes_spam(spark):
    # Made-up documents; two of the four collections train nothing or only an empty model.
    train = [(1, "a", "d1 spam x"), (2, "b", "d2 spam x"), (3, "c", "d3 ham"), (4, "c", "d4 spam"), (5, "d", "d5 other x")]
    folder = data_dir(spark, spam_train=train, spam_test=[(1, "t1 ham x"), (2, "t2 ?"), (3, " ")])
    got = sorted(map(tuple, spam.spam_classify_by_vote(spark, folder).collect()))
    assert got == [(1, "t1", "ham", 2, "spam"), (2, "t2", "?", 0, "ham")]


def loss(rows, weights):
    scores = [sum(weights[f] for f in features) * (1 if y else -1) for y, features in rows]
    return float(np.logaddexp(0, -np.array(scores)).sum()) + sum(w * w for w in weights.values()) / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_joint_model_has_the_smallest_loss(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = [(r.y, r.features) for r in split(spam.training_lines(spark, data)) if r.usable]
    got = {r.feature: r.weight for r in spam.spam_train_joint(spark, data).collect()}
    assert got.keys() == {f for _, features in rows for f in features}
    # The loss curves upwards by at least half a squared distance, so its gradient bounds what is left to gain.
    gradient = dict(got)
    for y, features in rows:
        p = 1 / (1 + math.exp(-sum(got[f] for f in features)))
        for f in features:
            gradient[f] += p - y
    assert sum(g * g for g in gradient.values()) / 2 < 0.001 * loss(rows, got)


def test_sweep_over_shard_counts(spark, sf001):
    rows = [r for r in split(spam.training_lines(spark, sf001)) if r.usable and r.collection == "feed_a"]
    tests = [r for r in split(spam.test_lines(spark, sf001)) if r.label in ("spam", "ham")]
    want = []
    for n in (1, 3):
        shards = defaultdict(list)
        for r in rows:
            shards[r.line_id % n].append((r.y, r.features))
        model = defaultdict(float)
        for lines in shards.values():
            for f, w in replay(lines).items():
                model[f] += w / len(shards)
        scores = [(r.label, round(sum(model.get(f, 0.0) for f in r.features), 9)) for r in tests]
        pairs = [(s > h) + (s == h) / 2 for a, s in scores if a == "spam" for b, h in scores if b == "ham"]
        want.append((n, len(model), 100 * (1 - sum(pairs) / len(pairs))))
    got = sorted(map(tuple, spam.spam_train_sharded_sweep(spark, sf001, shard_counts=(1, 3)).collect()))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[2] for r in got], [r[2] for r in want])
