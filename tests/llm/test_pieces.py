"""Equality with the SentencePiece library without dropout, and exact round trips with it."""

import random

import numpy as np
import pytest
import sentencepiece
from minekit.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.model_bytes()


def texts():
    rng = random.Random(6)
    words = ["the", "Therewith", "", " ", "été", "①", "\n", "\t", "ab" * 40, "x" * 200, "日本語", "𝄞", "nation", "in", "12345", "don't", "\x00"]
    odd = [None, "", " ", "   ", "a", " a ", "\n", "internationalisation " * 3000, "y" * 30_000]
    return odd + [rng.choice([" ", "", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]


def cut(ids, counts):
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_no_dropout_equals_the_library(model):
    own, library = pieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    found = cut(*own.encode(texts(), np.zeros(len(texts()), dtype=np.uint64)))
    assert found == [library.encode(x or "") for x in texts()]


def test_dropout_varies_and_decodes_exactly(model):
    own, all_texts = pieces.Pieces(model), [*texts(), "▁", "a▁ b", " ▁▁"]
    runs = []
    for key in (1, 1, 2):
        ids, counts = own.encode(all_texts, np.full(len(all_texts), key, dtype=np.uint64), 0.2)
        assert own.decode(ids, counts) == [x or "" for x in all_texts]
        runs.append(cut(ids, counts))
    assert runs[0] == runs[1] != runs[2]


def test_every_place_has_its_own_dropout(model):
    own, text = pieces.Pieces(model), "internationalisation of the nation " * 500
    ids, counts = own.encode([text, text], np.array([1, 2], dtype=np.uint64), 0.1)
    one, other = cut(ids, counts)
    assert one != other
    words, starts = set(), [i for i, x in enumerate(one) if own.raw[own.raw_start[x]] == 32] + [len(one)]
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if own.decode(np.array(one[a:b]), np.array([b - a])) == ["internationalisation"]:
            words.add(tuple(one[a:b]))
    assert len(words) > 10
    single = [x for x in one if own.decode(np.array([x]), np.array([1])) == ["of"]]
    assert 400 < len(single) < 500


def test_a_long_word_alone(model):
    own = pieces.Pieces(model)
    ids, counts = own.encode(["y" * 100], np.zeros(1, dtype=np.uint64), 0.1)
    assert own.decode(ids, counts) == ["y" * 100]


def test_both_agendas_agree(model, monkeypatch):
    own, some = pieces.Pieces(model), [x for x in texts() if x and len(x) < 3000]
    keys = np.full(len(some), 9, dtype=np.uint64)
    short = cut(*own.encode(some, keys, 0.3))
    monkeypatch.setattr(pieces, "LONG_WORD", 1)
    assert cut(*own.encode(some, keys, 0.3)) == short


def test_tables(spark, model):
    rows = [(i, x, "clash") for i, x in enumerate(texts())] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    found = pieces.encode(docs, model)
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in found.collect())
    restored = {r.doc_id: r.text for r in pieces.decode(found, model).collect()}
    assert restored == {i: x or "" for i, x, _ in rows}
    assert pieces.encode(docs.limit(0), model).collect() == []
