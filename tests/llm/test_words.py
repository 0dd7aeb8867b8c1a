"""Words of text columns: hashes and the memory they take."""

import tracemalloc

import pyarrow as pa

from minekit.llm.words import slices, words_of


def test_memory_for_words_stays_a_small_multiple_of_the_slice():
    # Made up for the test: 8 MB of short words.
    batch = pa.record_batch({"text": pa.array(["some words of a text " * 400] * 1000)})
    words_of(batch["text"][:1])
    tracemalloc.start()
    count = sum(len(words_of(part["text"]).hash) for part in slices(iter([batch]), "text"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 5 * 400 * 1000
    assert most < 40 << 20
