"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from minekit.llm import spelling

LETTERS = "abcdefghijkxyzÀéßöÿ"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, min_length, min_count, ratio=2):
    low = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(low(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices(LETTERS, k=rng.randrange(3, 12))) for _ in range(60)]
    out = [None, "", "12 !? 漢字", "ab" * 3000, "ab" * 3000 + "a", "ab" * 3000 + " " + "ab" * 3000 + "a", "aaaaa aaaaaa aaaaaaa aaaaaaaa", "Aaaaa ÀÀÀÀÀ ààààà ààààà"]
    out += ["stonwork " * 3, "stonework " * 6, "stoneworks " * 12, "stoneworkss " * 30]
    for _ in range(500):
        word = rng.choice(words[: rng.randrange(1, 60)])
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", rng.choice(LETTERS)]) + word[i + rng.randrange(2) :]
        out.append(" ".join([word, word.upper()] * rng.randrange(1, 5)))
    return out


@pytest.mark.parametrize(("symbols", "min_length", "min_count"), [(5, 5, 3), (2, 1, 1)])
def test_all_pairs_one_edit_apart(spark, symbols, min_length, min_count):
    data = texts()
    docs = spark.createDataFrame([(t, "clash", 1) for t in data], "text string, word string, n int").repartition(6)
    got = spelling.spelling_variants(docs, min_length=min_length, min_count=min_count, symbols=symbols).collect()
    want = brute_force(data, min_length, min_count)
    assert len(got) == len(want) > 50
    assert {r.word: tuple(r)[1:] for r in got} == want
    assert any(r.root not in (r.word, r.form) for r in got)


def test_neighbourhoods_are_complete():
    words = ["abcab", "a", "", "bbbb"]
    owner, key = spelling.neighbour_keys(pa.array(words), 3)
    letters, first = spelling.reduced(pa.array(words), 3)
    # One letter for every symbol, to spell reduced words.
    symbol = {int(spelling.reduced(pa.array([c]), 3)[0][0]): c for c in "abcdefghij"}
    for i in range(len(words)):
        form = "".join(symbol[int(s)] for s in letters[first[i] : first[i + 1]])
        cut = [form[:j] + form[j + 1 :] for j in range(len(form))]
        put = [form[:j] + c + form[j:] for j in range(len(form) + 1) for c in symbol.values()]
        changed = [form[:j] + c + form[j + 1 :] for j in range(len(form)) for c in symbol.values()]
        want = spelling.word_keys(pa.array(sorted({form, *cut, *put, *changed})), 3)
        assert sorted(want.tolist()) == sorted(key[owner == i].tolist())


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
