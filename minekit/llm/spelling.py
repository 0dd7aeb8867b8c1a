"""Groups of spelling variants: words one edit apart, and the common form of each.

Comparing all words of a corpus is out of the question, and so is listing every word
one edit away over the whole alphabet. So letters are hashed to a few symbols.
Words one edit apart are at most one edit apart as symbols too, and the full
neighbourhood of a reduced word is small. Neighbourhoods are listed once per distinct
reduced word and joined to the reduced words that exist; only words behind such
a match are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.llm.storage import stored
from minekit.llm.words import mix, text_bytes
from minekit.runtime import cut_lineage

#: A word: letters of English and of the Latin-1 range.
WORD = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Symbols that letters are reduced to. More symbols list more neighbours and compare fewer words.
SYMBOLS = 5
#: Letters times symbols whose neighbourhoods a task lists at a time; a longer word stands alone.
_CELLS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words (A to Z lower-cased) of at least `min_length` letters that occur `min_count` times or more: (word, n)."""
    words = docs.select(F.explode(F.regexp_extract_all(docs[text].cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    lower = words.where(F.length("word") >= min_length).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return lower.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def reduced(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as symbols from 0, one after another, and where each word begins."""
    raw, _ = text_bytes(words)
    letters = np.frombuffer(raw.decode("utf-8").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    length = pa.compute.utf8_length(words).fill_null(0).to_numpy(zero_copy_only=False)
    return (mix(letters + np.uint64(1)) % np.uint64(symbols)).astype(np.int64), np.append(0, np.cumsum(length))


class _Hashes:
    """Hashes of symbol sequences in a form that an edit changes with a few operations."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray, kinds: int):
        self.value = mix(np.arange(1, kinds + 1, dtype=np.uint64)) | np.uint64(1)
        length = np.diff(first)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(int(length.max(initial=0)) + 1, _BASE, dtype=np.uint64)))
        self.place = np.arange(len(symbols)) - np.repeat(first[:-1], length)
        self.added = self.value[symbols] * self.power[self.place]
        self.before = np.append(np.uint64(0), np.cumsum(self.added, dtype=np.uint64))
        self.whole = self.before[first[1:]] - self.before[first[:-1]]


def word_keys(words: pa.Array, symbols: int = SYMBOLS) -> np.ndarray:
    """The key of every word's reduced form."""
    letters, first = reduced(words, symbols)
    return mix(_Hashes(letters, first, symbols).whole)


def neighbour_keys(words: pa.Array, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all reduced forms at most one edit from each word's: (number of the word, key), each pair once."""
    letters, first = reduced(words, symbols)
    hashes = _Hashes(letters, first, symbols)
    length = np.diff(first)
    word = np.repeat(np.arange(len(words)), length)
    whole, after = hashes.whole[word], hashes.before[first[1:]][word] - hashes.before[1:]
    start = hashes.before[:-1] - hashes.before[first[:-1]][word]
    owners, keys = [np.arange(len(words)), word], [hashes.whole, start + after * _UNDO]
    for value in hashes.value:
        there = value * hashes.power[hashes.place]
        owners += [word, word, np.arange(len(words))]
        keys += [whole - hashes.added + there, start + there + (hashes.added + after) * np.uint64(_BASE), hashes.whole + value * hashes.power[length]]
    owner, key = np.concatenate(owners), mix(np.concatenate(keys))
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))[: len(key)]
    return owner[new], key[new]


def _with_keys(symbols: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_keys(batch["word"], symbols).view(np.int64))], names=["word", "n", "key"])

    return keyed


def _neighbourhoods(symbols: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pa.compute.utf8_length(batch["word"]).to_numpy(zero_copy_only=False)) * symbols
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _CELLS, side="right")))
                part = batch.slice(at, to - at)
                owner, key = neighbour_keys(part["word"], symbols)
                yield pa.RecordBatch.from_arrays([part["key"].take(pa.array(owner)), pa.array(key.view(np.int64))], names=["key", "near_key"])
                at = to

    return listed


def near_words(counts: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """For every word of `counts` (word, n), all words that one inserted, deleted or replaced letter turns it into.

    Returns (word, n, near, near_n); each pair appears from both sides.
    """
    words = stored(counts.mapInArrow(_with_keys(symbols), "word string, n long, key long"))
    forms = words.groupBy("key").agg(F.min("word").alias("word"))
    # All words of a form have the same neighbourhood, so one of them stands for it.
    listed = forms.mapInArrow(_neighbourhoods(symbols), "key long, near_key long")
    links = listed.join(forms.select(F.col("key").alias("near_key")), "near_key")
    other = words.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    candidates = words.join(links, "key").join(other, "near_key")
    return candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form; every round doubles the steps taken."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while now.where("open").limit(1).count():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = cut_lineage(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open")))
    return now.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """Every word of a corpus with the more common word that it is likely a variant of.

    Returns (word, form, root string, n, n_near, form_n long). Words are runs of Latin letters with
    A to Z lower-cased, of `min_length` letters or more, that occur `min_count` times or more. `n_near` counts the words one
    edit away. `form` is the most common of these (the first in code-point order among equals) if it is at least `ratio`
    times as common as the word, else null. `root` is where following forms ends. Null and empty texts have no words,
    repeated rows count each time, other columns are left out, and an empty table gives no rows.
    """
    counts = stored(word_counts(docs, text, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(counts, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.max("n").alias("n"), best)
    common = F.when(-F.col("best.minus") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n")))
    near = cut_lineage(near.select("word", "n_near", common.alias("common")).select("word", "n_near", "common.*"))
    known = counts.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return known.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
