"""White-space words of whole text columns as numpy arrays of 64-bit hashes.

The tasks of several operators need the words of every document, in order, as
numbers. Here one Arrow string column becomes flat arrays over all its words,
without a Python object for each word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task turns into arrays at a time; a longer document stands alone.
SLICE_BYTES = 1 << 20

#: 0 white space, 1 part of a word, 2 ASCII punctuation where it is kept apart.
_KIND = np.ones(256, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND_APART = _KIND.copy()
_KIND_APART[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 2
_KIND_BARE = np.where(_KIND_APART == 2, 0, _KIND_APART)
#: Spreads the byte values over 64 bits before they are weighted by position.
_SPREAD = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass
class Words:
    """The words of some documents: word i has hash[i] and covers data[start[i]:end[i]].

    Document d owns the words first[d] to first[d + 1].
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if data is not None and len(column) else b""
    return raw, offsets - offsets[0]


def words_of(column: pa.Array, lower: bool = False, marks: str = "kept") -> Words:
    """Split every row at white space (space, tab to carriage return) and hash its words.

    `lower` folds the letters A to Z first. ASCII punctuation is `kept` in words, makes
    words of its own (`apart`), or separates words like white space (`dropped`).
    """
    raw, offsets = text_bytes(column)
    if lower:
        raw = raw.translate(_LOWER)
    data = np.frombuffer(raw, dtype=np.uint8)
    kind = {"kept": _KIND, "apart": _KIND_APART, "dropped": _KIND_BARE}[marks][data]
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= kind[1:] != kind[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]  # a row's first word may follow the last row's last without a space
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    return Words(data, start, end, _hashes(data, inside, start, end), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    # Each array has 8 bytes for every byte of text, so no more than two are kept at a time.
    place = np.arange(int(length.sum()), dtype=np.int64)
    place -= np.repeat(first, length)
    value = np.cumprod(np.full(int(length.max()), _BASE, dtype=np.uint64))[place]
    del place
    value *= _SPREAD[data[inside]]
    return mix(np.add.reduceat(value, first) + length.astype(np.uint64))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a document, and the first word of each run."""
    total = len(words.hash) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.zeros(total, dtype=np.uint64)
    for i in range(size):
        value = value * _BASE + words.hash[i : i + total]
    at = np.arange(total)
    whole = at + size <= np.repeat(words.first[1:], words.counts())[:total]
    return mix(value[whole]), at[whole]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most `most` bytes of text, one row at least."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
    # Python workers outlive their tasks and would hold this memory beside that of the next ones.
    pa.default_memory_pool().release_unused()
