"""Text measures against a direct count, and line frequencies on small hosts."""

import random
import re

from minekit.llm import quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_a_direct_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b a b a b a", "É|é ##\nÉ|é ##\n\né", "   x\x85y", "word " * 9000]
    texts += [rng.choice([" ", "\n"]).join(rng.choices(["a", "b&", "É", "dd", "e\n", "<f>"] + [str(i) for i in range(200)], k=rng.randint(1, 300))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "h", "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, source string, row string")
    rows = quality.judge(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        expected = measures(texts[r.doc_id]) if len(texts[r.doc_id] or "") < 40_000 else (9000, 36000, 0, 0, 9000, True)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected


def test_frequent_lines_deplete_documents_but_not_copies(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menu, article = some(100), [some(40), some(40)]
    full = [(i, menu + "\n" + some(60), None) for i in range(120)]
    depleted = [(i, menu.upper() + " \n" + some(5), None) for i in range(200, 210)]
    copies = [(i, "\n".join(article), "b") for i in range(1000, 1150)]
    elsewhere = [(2000, menu, "b")]
    docs = spark.createDataFrame(full + depleted + copies + elsewhere, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {d for d, r in rows.items() if not r.kept} == set(range(200, 210))
    assert rows[0].n_frequent == 100 and rows[1000].n_frequent == rows[2000].n_frequent == 0
    assert quality.without_lines(full[0][1], rows[0].frequent) == full[0][1].split("\n")[1]


def test_common_words_and_copies_do_not_hide_a_frequent_line(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    some = lambda n: rng.choices(words, k=n)
    menu = "\n".join(" ".join(some(8)) for _ in range(5))
    pages = [(i, menu + "\n" + " ".join(some(150)), "a") for i in range(300)]
    page = some(200)
    copies = [(i, menu + "\n" + " ".join(page), "a") for i in range(1000, 2500)]
    near = []
    for i in range(3000, 5000):  # a few words of the article differ in each
        article = list(page)
        article[rng.randrange(200)] = f"x{i}"
        near.append((i, "\n".join(" ".join(article[k : k + 20]) for k in range(0, 200, 20)), "b"))
    docs = spark.createDataFrame(pages + copies + near, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {rows[i].n_frequent for i, *_ in pages + copies} == {40}
    assert {rows[i].n_frequent for i, *_ in near} == {0}


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
