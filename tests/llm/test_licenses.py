"""Fixed phrases against a plain word search, and the signature rules on sample notices."""

import random
import re

import pytest
from minekit.llm.licenses import PHRASES, RULES, detections, scan_licenses


def search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), sorted({x for _, x in at})


def test_phrases_equal_a_word_search(spark):
    rng = random.Random(4)
    parts = ["under the MIT License", "Apache License, Version 2", "Apache License, Version 2.0", "cc-by-nc", "CC BY NC", "under", "the", "mit", "é", "cc", "by", "x1", "license"]
    texts = [None, "", "...", " cc by nc ", "cc by nc cc by nc", "under the mit licenses", "cc by " * 9000 + "nc", "CC (BY) NC", "cc by  nc"]
    texts += [rng.choice([" ", "\n", "-", " _"]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    for _ in range(150):  # any separators, and only words of the phrases, so that most texts hold nothing else
        words = " ".join(rng.choices(list(PHRASES), k=rng.randint(1, 2))).split()
        texts.append("".join(w + rng.choice([" ", "  ", " (", ") ", "\t", "/", "...\n"]) for w in words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, id string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == search(texts[r.doc_id])
        assert set(r.base_labels) <= set(r.all_labels) and 0 <= r.score <= 1


@pytest.mark.parametrize(("text", "labels"), [
    ("spdx license identifier apache 2 0", {"apache-2"}),
    ("released under the gnu general public license version 3", {"gpl-3"}),
    ("licensed under the bsd 3 clause license", {"bsd-3-clause"}),
    ("distributed under cc by nc sa 4 0 and the zlib license", {"cc-by-nc-sa", "zlib"}),
    ("a driving license for transmitting", set()),
])
def test_rules_name_the_licence(text, labels):
    assert {x[2] for x in detections(text.encode())} == labels


def test_contained_detections_give_way():
    (one,) = detections(b"released under the mit license")
    assert one == (0, 30, "mit", 0.95)
    assert len(RULES) > 200


def test_notices_without_the_word_licence(spark):
    notices = {"Released under GPL 3.": "gpl-3", "Distributed under the MPL 2.0": "mpl-2", "available under Creative Commons Attribution 4.0": "cc-by",
               "SPDX-License-Identifier: Open Font License": "ofl-1.1", "under the Open Font License 1.1 license": "ofl-1.1", "a plain text": None}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.doc_id: r.all_labels for r in scan_licenses(docs).collect()} == {i: [x] if x else [] for i, x in enumerate(notices.values())}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
