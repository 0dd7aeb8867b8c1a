"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

from minekit.llm import jaccard

SCHEMA = "doc_id long, text string, id string, block string"


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
        sets[doc] = runs
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {d: new if x == old else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=60)
    out = ["", None, "  \t\n", "one two", "One  TWO", "two one", "a b c d e", "É b c d e", "é b c d e", "x " * 5000, "x " * 6000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([12, 40, 90, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    out += [" ".join(rng.choices(vocabulary, k=12) + shared) for _ in range(30)]
    rng.shuffle(out)
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(d, t, "clash", "clash") for d, t in rows], SCHEMA).repartition(3)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}


def test_components_equal_brute_force(spark):
    rows = list(enumerate(texts()))
    assert found(spark, rows) == brute_force(rows)


def test_large_families_are_multiplied_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FAMILY_BLOCK", 500)
    rows = list(enumerate(texts()))
    assert found(spark, rows) == brute_force(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert found(spark, []) == {}
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    rows = jaccard.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (2, 2), (3, 2), (3, 2)]
