"""Removal of repeated passages against a direct comparison of all windows."""

import random

from minekit.llm.repeats import remove_repeats


def brute_force(rows, window=50):
    lowest = {}
    words = {doc: (text or "").encode().split() for doc, text in rows}
    for doc, w in words.items():
        for i in range(len(w) - window + 1):
            run = tuple(w[i : i + window])
            lowest[run] = min(doc, lowest.get(run, doc))
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if lowest[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def texts():
    rng = random.Random(8)
    vocabulary = ["a", "b", "É", "c d"] + [f"w{i}" for i in range(300)]
    some = lambda n: rng.choices(vocabulary, k=n)
    passages = [some(n) for n in (49, 50, 51, 80, 200)] + [["x"] * 130, ["a", "b"] * 60, ["x"] * 49]
    out = ["", None, " \n", "x " * 49, "x " * 50, "x " * 51, "x " * 4000, "x\t" * 4100, "a b " * 900]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += some(rng.choice([0, 1, 30, 120])) + rng.choice(passages)[rng.choice([0, 0, 1]) :]
        out.append(rng.choice([" ", "\n", "  "]).join(parts))
    out += out[20:30] + [" ".join(some(400)) for _ in range(5)]
    rng.shuffle(out)
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(t, d, "clash", d) for d, t in rows], "text string, doc_id long, block string, id long").repartition(3)
    kept = remove_repeats(docs)
    assert kept.columns == ["text", "doc_id", "block", "id", "repeats"]
    return {r.doc_id: (r.repeats.n_words, r.repeats.n_removed, " ".join(x.decode() for x in (r.text or "").encode().split())) for r in kept.collect()}


def test_kept_words_equal_brute_force(spark):
    rows = list(enumerate(texts()))
    assert found(spark, rows) == brute_force(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert found(spark, []) == {}
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (7, text)], "doc_id long, text string")
    rows = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.repeats.n_removed, r.text == text) for r in rows) == [(0, 60, False), (3, 0, True), (3, 0, True), (7, 60, False)]
