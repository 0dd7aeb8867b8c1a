"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from minekit.llm import search

DOCS, ITEMS = "doc_id long, text string, item string, rank int", "item_id long, text string, doc string"


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def brute_force(docs, items, most):
    counts = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    number, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    rows = []
    for i, words in wanted.items():
        scores = []
        for d, c in counts:
            m = 50 + (50 * c.total() * number) // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        rows += [(i, at + 1, d, -s) for at, (s, d) in enumerate(sorted(scores)[:most])]
    return sorted(rows, key=repr)


def tables():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "漢字", "Ab", "aB", "x2"]
    text = lambda k: rng.choice([" ", ", ", "-"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(k))
    docs = [None, "", " .,;", "w1", "w1 w1", "\x00w1\x7fw2_w3", "Ab'aB"] + [text(rng.choice([1, 5, 40, 200])) for _ in range(600)]
    docs += [docs[9]] * 150 + [text(30_000)]
    docs = [(i * 7 % 5003, t) for i, t in enumerate(docs)] + [(3, "w5 w6"), (3, "w5 w6"), (None, "w5 w6 w7")]
    items = [(i, text(rng.choice([1, 3, 20, 60]))) for i in range(25)] + [(30, None), (31, ""), (32, "unheard of"), (33, "w5"), (33, "w6 w6"), (33, "w6 w6"), (None, "w7"), (34, docs[300][1])]
    return docs, items


@pytest.mark.parametrize(("most", "cells"), [(50, 1 << 22), (3, 2000)])
def test_best_documents(spark, monkeypatch, most, cells):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    docs, items = tables()
    left = spark.createDataFrame([(d, t, "clash", 0) for d, t in docs], DOCS).repartition(3)
    right = spark.createDataFrame([(i, t, "clash") for i, t in items], ITEMS)
    got = sorted((tuple(r) for r in search.rank_documents(left, right, most).collect()), key=repr)
    assert got == brute_force(docs, items, most)


def test_subtrees_that_cannot_win_are_left_out(monkeypatch):
    scored = []
    plain = search.Tree._scores
    monkeypatch.setattr(search.Tree, "_scores", lambda self, node, *rest: scored.append(node.high - node.low) or plain(self, node, *rest))
    # Half the documents hold term 0, the others term 1, which alone the item asks for.
    first = np.arange(2001)
    tree = search.Tree(first, first[:-1] % 2, np.ones(2000, dtype=int), np.full(2000, 100), np.arange(2000))
    best = search.Best(1, 5)
    tree.search(np.array([[0.0], [1000.0]]), best)
    assert best.doc[:, 0].tolist() == [1, 3, 5, 7, 9]
    assert sum(scored) <= 2 * search.LEAF


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []
