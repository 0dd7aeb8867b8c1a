"""Leaks of benchmark items, exact and reworded, against clean documents."""

import random

from minekit.llm import decontamination
from minekit.llm.decontamination import common_words, leaks


def test_common_words_is_the_longest_common_subsequence():
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(0, 80)), rng.integers(0, 6, 90)
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_words(a, b) == table[-1, -1]


def test_leaks(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    some = lambda n: rng.choices(words, k=n)
    items = [[*some(rng.randint(8, 60)), ".", *some(5)] for _ in range(30)]
    docs, planted = [(-1, None), (-2, ""), (-3, "  \n"), (None, "x"), (-4, "w1 " * 20_000)], set()
    for i in range(300):
        text = some(rng.choice([0, 40, 500]))
        if i % 3 == 0:
            item = list(items[i // 3 % 30])
            if i % 2 and len(item) > 20:  # reworded: some words replaced, none moved
                for _ in range(len(item) // 8):
                    item[rng.randrange(len(item) - 6)] = rng.choice(words)
            at = rng.randint(0, len(text))
            text = [*text[:at], *(x.upper() + "," for x in item), *text[at:]]
            planted.add((i, i // 3 % 30))
        docs.append((i, " ".join(text)))
    table = spark.createDataFrame([(d, t, "clash", 0) for d, t in docs] + [(0, docs[5][1], "again", 0)], "doc_id long, text string, item_id string, id int")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, " "), (None, "w1 w2")], "item_id long, text string")
    found = leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert len(found) == len(planted) + 1
    assert leaks(table.limit(0), benchmark).collect() == leaks(table, benchmark.limit(0)).collect() == []


def test_an_item_in_a_third_of_the_documents(spark):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randrange(20_000)}" for _ in range(n)]
    item, other, copied = some(20), some(20), some(300)
    copied[100:120] = item
    docs = [(i, " ".join(copied if i % 3 == 0 else some(300))) for i in range(600)]
    docs += [(1000, " ".join(some(70) + item + some(70))), (1001, " ".join(some(70) + other + some(70)))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks(table, benchmark).collect()}
    assert found == {(i, 1) for i in [*range(0, 600, 3), 1000]} | {(1001, 2)}


def test_a_short_item_of_rather_common_words(spark):
    """The other words of its passages are as rare as can be."""
    rng = random.Random(8)
    item, rare = [f"w{i}" for i in range(8)], [f"r{i}" for i in range(20)]
    some = lambda n: [f"x{rng.randrange(10**6)}" for _ in range(n)]
    docs = []
    for i in range(800):
        text = some(320)
        text[rng.randrange(320)] = item[i % 8]
        docs.append((i, " ".join(text)))
    docs.append((1000, " ".join(some(70) + item + some(70))))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(rare))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks(table, benchmark).collect()] == [(1000, 1)]


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(7)
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(12)]
    table = spark.createDataFrame([(i, f"before it {x} after it") for i, x in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[4])], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CELLS", 5 * 100)
    assert [len(x.ids) for x in decontamination.read_benchmark(benchmark)] == [5, 5, 3]
    assert {(r.doc_id, r.item_id) for r in leaks(table, benchmark).collect()} == {(i, i) for i in range(12)} | {(4, 3)}
