"""Spam training, scoring, text round trips and ROC on a worked example and on the shipped tables."""

import ast
import math

import pytest
from minekit.plans import spam
from minekit.runtime import job_dir
from tables import data_dir

# Made-up training and test documents.
TRAIN = [(1, "c", "d1 spam a b"), (2, "c", "d2 ham b c"), (3, "c", "d3 spam a a"), (4, "c", "d4 other z")]
TEST = [(1, "t1 spam a"), (2, "t2 ham c"), (3, "t3 spam z"), (4, "t4 ham"), (5, "t5 ham a c")]
MODEL = {"a": 0.627540669, "b": -0.031088250, "c": -0.281088250}


def model_text(weights):
    return [("part-00000", repr((f, w))) for f, w in weights.items()]


@pytest.fixture(scope="module")
def small(spark):
    return data_dir(spark, spam_train=TRAIN, spam_test=TEST, model_lines=model_text(MODEL))


def weights(df):
    return {r["feature"]: r["weight"] for r in df.collect()}


def close(got, want, tol=1e-9):
    return got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=tol) for k in want)


def test_one_pass(spark, small):
    assert close(weights(spam.spam_train_model(spark, small, collection="c", delta=0.5)), MODEL)


def test_shards_average(spark, small):
    got = weights(spam.spam_train_sharded(spark, small, shards=2, collection="c", delta=0.5))
    assert close(got, {"a": 0.313770334, "b": 0.0, "c": -0.125})


def test_shuffled_order(spark, small):
    got = weights(spam.spam_train_shuffled(spark, small, seed=1, collection="c", delta=0.5))
    assert close(got, {"a": 0.688770334, "b": -0.084756137, "c": -0.273526471})
    order = sorted(spam.seeded_shuffle(spark, small, seed=1, collection="c").collect(), key=lambda r: r["seq"])
    assert [r["doc_id"] for r in order] == ["d3", "d1", "d2", "d4"]


def test_resume_equals_one_pass(spark):
    first = data_dir(spark, spam_train=TRAIN[:2])
    part = weights(spam.spam_train_model(spark, first, collection="c", delta=0.5))
    second = data_dir(spark, spam_train=TRAIN[2:], model_lines=model_text(part))
    got = weights(spam.spam_train_resume(spark, second, collection="c", delta=0.5))
    assert close(got, MODEL)


def test_resume_keeps_untouched(spark):
    folder = data_dir(spark, spam_train=TRAIN, model_lines=model_text({"zz": 1.5, "a": 0.0}))
    got = weights(spam.spam_train_resume(spark, folder, collection="c", delta=0.5))
    assert got["zz"] == 1.5 and "z" not in got


def test_classify_and_roc(spark, small):
    rows = {r["doc_id"]: (r["score"], r["prediction"]) for r in spam.spam_classify(spark, small).collect()}
    assert math.isclose(rows["t1"][0], 0.627540669) and rows["t1"][1] == "spam"
    assert math.isclose(rows["t2"][0], -0.281088250) and rows["t2"][1] == "ham"
    assert rows["t3"] == (0.0, "ham") and rows["t4"] == (0.0, "ham")
    assert math.isclose(rows["t5"][0], 0.346452419, abs_tol=1e-9) and rows["t5"][1] == "spam"
    report = spam.spam_evaluate(spark, small).first()
    assert (report["positives"], report["negatives"]) == (2, 3)
    assert math.isclose(report["one_minus_roca_pct"], 25.0)


def test_restartable_matches_one_pass(spark, sf001, scratch):
    out = scratch + "/sgd-restart"
    stops = 0
    while True:
        try:
            resumed = weights(spam.spam_train_restartable(spark, sf001, budget=600, out_dir=out, stop_after=1))
            break
        except spam.JobInterrupted:
            stops += 1
    assert stops >= 2
    assert close(resumed, weights(spam.spam_train_model(spark, sf001)), 1e-12)


def test_chunks_do_not_change_the_model(spark, sf001):
    lines = spam.training_lines(spark, sf001).filter("collection = 'feed_a' AND usable")
    one = weights(spam.train_model(lines))
    many = weights(spam.train_model(lines, budget=1500))
    assert close(one, many, 1e-12)


def brute_force(lines, delta=0.002):
    w = {}
    for words in lines:
        if len(words) < 2 or words[1] not in ("spam", "ham"):
            continue
        y = 1 if words[1] == "spam" else 0
        s = sum(w.get(f, 0.0) for f in words[2:])
        p = 1.0 / (1.0 + math.exp(-s))
        for f in words[2:]:
            w[f] = w.get(f, 0.0) + (y - p) * delta
    return w


def test_model_matches_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/spam_train.parquet").filter("collection = 'feed_a'").orderBy("line_id").collect()
    want = brute_force([r["line"].split() for r in rows])
    assert close(weights(spam.spam_train_model(spark, sf001)), want, 1e-12)


def test_saved_model_reads_every_part(spark, odd):
    got = weights(spam.read_model(spark, odd))
    want = {}
    for r in spark.read.parquet(f"{odd}/model_lines.parquet").collect():
        if r["line"].strip():
            f, v = ast.literal_eval(r["line"].strip())
            want[f] = float(v)
    assert got == want


def test_instances_parse(spark):
    # Made-up document lines with odd spacing, labels and a blank.
    rows = [(1, "c", "x1  spam\tf1 f1 \r"), (2, "c", "x2 HAM"), (3, "c", "   "), (4, "c", "lonely")]
    folder = data_dir(spark, spam_train=rows)
    got = {r["line_id"]: (r["doc_id"], r["label"], r["features"], r["usable"]) for r in spam.read_instances(spark, folder).collect()}
    assert got == {1: ("x1", "spam", ["f1", "f1"], True), 2: ("x2", "HAM", [], False)}


def test_dirty_tables_match_brute_force(spark, odd):
    train = spark.read.parquet(f"{odd}/spam_train.parquet").filter("collection = 'feed_a'").orderBy("line_id").collect()
    want = brute_force([r["line"].split() for r in train])
    assert close(weights(spam.spam_train_model(spark, odd)), want, 1e-12)
    saved = {}
    for r in spark.read.parquet(f"{odd}/model_lines.parquet").collect():
        if r["line"].strip():
            f, v = ast.literal_eval(r["line"].strip())
            saved[f] = float(v)
    tests = spark.read.parquet(f"{odd}/spam_test.parquet").collect()
    got = {r["line_id"]: r["score"] for r in spam.spam_classify(spark, odd).collect()}
    expected = {}
    for r in tests:
        words = r["line"].split()
        if len(words) >= 2:
            expected[r["line_id"]] = sum(saved.get(f, 0.0) for f in words[2:])
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in expected)


def test_scores_of_training_lines(spark, small):
    got = {r["doc_id"]: r["score"] for r in spam.score_instances(spark, small).collect()}
    assert close(got, {"d1": 0.596452419, "d2": -0.3121765, "d3": 1.255081338, "d4": 0.0})


def test_train_and_evaluate(spark, small):
    row = spam.spam_train_and_evaluate(spark, small, collection="c", delta=0.5).first()
    assert (row["model_features"], row["test_rows"], row["predicted_spam"]) == (3, 5, 2)
    assert math.isclose(row["one_minus_roca_pct"], 25.0)
    assert math.isclose(spam.spam_evaluate_approx(spark, small).first()[0], 25.0, rel_tol=0.03)


def test_every_collection_has_its_model(spark):
    # Made-up collections with number-like names; the second has no document that trains.
    train = [(i, "01", line) for i, _, line in TRAIN] + [(9, "02", "x1 other z")]
    folder = data_dir(spark, spam_train=train, spam_test=TEST)
    models = spam.spam_train_per_collection(spark, folder, delta=0.5).collect()
    assert {r["collection"] for r in models} == {"01"}
    assert close({r["feature"]: r["weight"] for r in models}, MODEL)
    rows = {r["collection"]: tuple(r)[1:] for r in spam.spam_evaluate_per_collection(spark, folder, delta=0.5).collect()}
    assert rows.keys() == {"01", "02"}
    assert rows["01"][:2] == (3, 2) and math.isclose(rows["01"][2], 25.0)
    assert rows["02"][:2] == (0, 0) and math.isclose(rows["02"][2], 50.0)


def test_skipped_lines_are_counted(spark, scratch):
    folder = data_dir(spark, spam_train=[*TRAIN, (5, "c", "lonely"), (6, "c", "alone ")])
    out = scratch + "/skipped"
    spam.spam_train_model(spark, folder, collection="c", out_dir=out)
    path = job_dir(spark, "spam_train_model", folder, out) + "/skipped_count"
    assert spark.read.parquet(path).first()["skipped_lines"] == 2
