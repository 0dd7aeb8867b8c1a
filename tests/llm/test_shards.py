"""Exact round trips through the shards, and the permutation of slots."""

import base64
import random

import numpy as np
import pytest
from minekit.llm import shards
from pyspark.sql import functions as F
from test_plans import plan


@pytest.mark.parametrize("total", [1, 2, 3, 7, 64, 1000, 65_537])
def test_slots_are_a_keyed_permutation(total):
    one, two = (shards.slots(np.arange(total), total, key) for key in (1, 2))
    assert sorted(one) == sorted(two) == list(range(total))
    assert total < 60 or (one != two).mean() > 0.8
    assert (shards.slots(np.arange(total)[::3], total, 1) == one[::3]).all()


def texts():
    rng = random.Random(7)
    words = ["the", "été", "\n", "", "don't", "日本", "x" * 50, "12", "\t", "end.", "\n\n", "\r\n "]
    return [None, "", " ", "a  b", "a ", " a", "a\n b", "word " * 4000] + [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]


def test_words_are_encoded_as_in_the_whole_text():
    tokenizer = shards.Tokenizer(shards.rank_bytes())
    for text in texts():
        assert np.frombuffer(tokenizer.encode(text or ""), dtype="<u2").tolist() == tokenizer.model.encode_ordinary(text or "")


def test_round_trip_and_resumed_reading(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(4)
    table = shards.token_shards(docs, shards.rank_bytes(), key=3, sequence=32, shard=50).checkpoint()
    total = sum(r.n_sequences for r in table.collect())
    assert sorted(r.n_sequences for r in table.collect())[1:] == [50] * (-(-total // 50) - 1)
    found = sorted(shards.read_sequences(table).collect())
    assert [r.slot for r in found] == list(range(total)) and all(len(r.record) == 64 for r in found)
    assert sorted(shards.read_sequences(table, 75, 130).collect()) == found[75:130]
    model = shards.Tokenizer(shards.rank_bytes()).model
    tokens = {i: sorted(np.frombuffer(r.record, dtype="<u2")[:-1].tobytes() for r in found if r.id == i) for i, _, _ in rows}
    for i, text, _ in rows:
        ids = [*model.encode_ordinary(text or ""), 50256]
        ids += [50256] * (-len(ids) % 32)
        assert tokens[i] == sorted(np.array(ids[k : k + 31], dtype="<u2").tobytes() for k in range(0, len(ids), 32))


def test_empty_table(spark):
    assert shards.token_shards(spark.createDataFrame([], "doc_id long, text string"), shards.rank_bytes()).collect() == []


def test_resumed_reading_opens_only_later_files(spark, tmp_path):
    docs = spark.createDataFrame([(None if i == 9 else i, t) for i, t in enumerate(texts())], "doc_id long, text string").repartition(3)
    path = str(tmp_path / "shards")
    table = shards.write_shards(docs, shards.rank_bytes(), path, sequence=8, shard=10, per_file=4)
    total = sum(r.n_sequences for r in table.collect())
    assert table.columns == ["shard", "first_slot", "n_sequences", "stride", "data", "ids"]
    every = sorted(shards.read_sequences(table).collect(), key=lambda r: r.slot)
    assert [r.slot for r in every] == list(range(total)) and any(r.id is None for r in every)
    files = table.select("first_slot", F.input_file_name().alias("file")).collect()
    slots_of = {f: sorted(r.first_slot for r in files if r.file == f) for f in {r.file for r in files}}
    assert len(slots_of) > 8 and all(b - a == 10 for s in slots_of.values() for a, b in zip(s, s[1:]))
    start, stop = total // 2, total // 2 + 60
    later = shards.open_shards(spark, path, start, stop)
    assert sorted(shards.read_sequences(later, start, stop).collect(), key=lambda r: r.slot) == every[start:stop]
    opened = {r.file for r in later.select(F.input_file_name().alias("file")).collect()}
    assert opened == {f for f, s in slots_of.items() if s[-1] + 10 > start and s[0] < stop}
    assert "PartitionFilters: [isnotnull(to_slot" in plan(later)


def test_large_vocabularies_have_wider_ids(spark):
    parts = [bytes([a]) for a in range(256)] + [bytes([a, b]) for a in range(256) for b in range(256)]
    ranks = b"\n".join(base64.b64encode(x) + b" %d" % i for i, x in enumerate(parts))
    (row,) = shards.token_shards(spark.createDataFrame([(1, "zz")], "doc_id long, text string"), ranks, sequence=3).collect()
    assert row.stride == 12 and np.frombuffer(row.data, dtype="<u4").tolist() == [parts.index(b"zz"), 65_792, 65_792]


def test_writing_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.write_shards(docs, shards.rank_bytes(), str(tmp_path / "none")).collect() == []
