"""Removal of long word passages that already occur in an earlier document.

Recompression finds them. Every round replaces runs of one symbol, then pairs of a
"left" and a "right" symbol, by new symbols. A symbol's name is the hash of what it
stands for, so all tasks name equal content alike. Whether a symbol arises depends
only on the words around it; each symbol carries that span of words. So if a window
of words occurs elsewhere, so does every symbol whose span lies in the window.

After the last round, one exchange of symbol counts shows which high-level symbols
occur more than once in the corpus. Only windows without an unshared symbol can
repeat. A second exchange compares these whole windows and verifies the repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minekit.llm.blocks import answers_of, ask, in_blocks, occurrences, restored, seen_lower
from minekit.llm.words import Words, grams, mix, slices, words_of
from minekit.runtime import read_table

#: Rounds of run and pair naming; each leaves about three quarters of the symbols.
ROUNDS = 5
_FAR = 1 << 60
_LAST = np.iinfo(np.int64).max


@dataclass
class Symbols:
    """Symbols in text order: name, document, and the span of words that decides each."""

    name: np.ndarray
    doc: np.ndarray
    low: np.ndarray
    high: np.ndarray


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Drop every word in a run of `window` words that also starts in a document with a smaller id.

    Words are separated by white space. Repeats are judged on the input, so a passage
    stays whole in the first document that has it. Null and blank texts have no words.
    A null id counts as larger than all others. Rows that share an id do not
    displace each other. Other columns of `docs` are kept, whatever their names.

    Returns the columns of `docs`, in which `text` holds the input text where nothing
    was removed and else the kept words joined by one space, plus a struct
    `repeats` (n_words long, n_removed long).
    """
    rows, ranges = in_blocks(docs, id_column, text, keep=True)
    groups = rows.groupBy("block")
    symbols = ask(groups, lambda own: _block_symbols(own), occurrences, ranges)
    windows = ask(groups.cogroup(symbols.groupBy("block")), lambda own, found: _block_windows(window, own, found)[0], seen_lower, ranges)
    answers = symbols.withColumn("step", F.lit(0)).union(windows.withColumn("step", F.lit(1)))
    schema = T.StructType([rows.schema["rest"], *T.StructType.fromDDL("text string, n_words long, n_removed long")])
    kept = groups.cogroup(answers.groupBy("block")).applyInArrow(lambda own, found: _kept(window, own, found), schema)
    columns = restored(docs, text)
    return kept.select(*columns, F.struct("n_words", "n_removed").alias("repeats"))


def symbols_of(text: Words) -> Symbols:
    """Name runs and pairs of words round by round."""
    at = np.arange(len(text.hash))
    now = Symbols(text.hash, text.documents(), at, at + 1)
    for number in range(ROUNDS):
        if len(now.name):
            now = _name_pairs(_name_runs(now), number)
    return now


def _around(now: Symbols, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of the span of the symbol before `first`, and end of that after `last`; far away at a document's edge."""
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(now.name) - 1)
    low = np.where((first > 0) & (now.doc[before] == now.doc[first]), now.low[before], -_FAR)
    high = np.where((last < len(now.name) - 1) & (now.doc[after] == now.doc[last]), now.high[after], _FAR)
    return low, high


def _name_runs(now: Symbols) -> Symbols:
    new = np.concatenate([[True], (now.name[1:] != now.name[:-1]) | (now.doc[1:] != now.doc[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    length = (last - first + 1).astype(np.uint64)
    low, high = _around(now, first, last)
    name = np.where(length > 1, mix(now.name[first] + length), now.name[first])
    return Symbols(name, now.doc[first], np.minimum(low, now.low[first]), np.maximum(high, now.high[last]))


def _name_pairs(now: Symbols, number: int) -> Symbols:
    right = (mix(now.name ^ np.uint64(number + 1)) & np.uint64(1)).astype(bool)
    pair = np.flatnonzero(~right[:-1] & right[1:] & (now.doc[:-1] == now.doc[1:]))
    at = np.arange(len(now.name))
    low, high = _around(now, at, at)  # a left symbol depends on its successor, a right one on its predecessor
    low, high = np.where(right, np.minimum(low, now.low), now.low), np.where(right, now.high, np.maximum(high, now.high))
    name = now.name.copy()
    name[pair] = mix(now.name[pair] * np.uint64(3) + mix(now.name[pair + 1]))
    low[pair] = np.minimum(now.low[pair], now.low[pair + 1])
    high[pair] = np.maximum(now.high[pair], now.high[pair + 1])
    left = np.ones(len(name), dtype=bool)
    left[pair + 1] = False
    return Symbols(name[left], now.doc[left], low[left], high[left])


def _texts(docs: pa.Table):
    """The words of a block in bounded parts, with the document ids of each part."""
    for part in slices(docs.select(["id", "text"]).to_batches(), "text"):
        yield words_of(part["text"]), part["id"].fill_null(_LAST).to_numpy()


def _block_symbols(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    names = [symbols_of(text).name for text, _ in _texts(docs)]
    keys, counts = np.unique(np.concatenate(names), return_counts=True)
    return keys, counts.astype(np.int64)


def _block_windows(window: int, docs: pa.Table, answers: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Distinct windows that may repeat with their lowest document id; also each part's windows and their places."""
    texts = list(_texts(docs))
    levels = [symbols_of(text) for text, _ in texts]
    times = answers_of(answers)[np.unique(np.concatenate([x.name for x in levels]), return_inverse=True)[1]] if answers.num_rows else np.zeros(0)
    places, ids, at = [], [], 0
    for (text, owner), level in zip(texts, levels, strict=True):
        alone = times[at : at + len(level.name)] == 1
        at += len(level.name)
        whole, begin = grams(text, window)
        spans = alone & (level.high - level.low <= window)
        change = np.bincount(np.maximum(level.high[spans] - window, 0), minlength=len(text.hash) + 1)
        change -= np.bincount(level.low[spans] + 1, minlength=len(text.hash) + 1)
        open_ = np.cumsum(change)[begin] == 0
        places.append((whole[open_], begin[open_]))
        ids.append(owner[text.documents()[begin[open_]]])
    keys, own = np.concatenate([x[0] for x in places]), np.concatenate(ids)
    order = np.lexsort((own, keys))
    first = order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])] if len(order) else order
    return (keys[first], own[first].astype(np.int64)), places


def _kept(window: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    step = answers["step"].to_numpy()
    (keys, lowest), places = _block_windows(window, docs, answers.filter(pa.array(step == 0)))
    earlier = answers_of(answers.filter(pa.array(step == 1))).astype(bool)
    out, n_words, n_removed = [], [], []
    texts = docs["text"].to_pylist()
    for (text, owner), (whole, begin) in zip(_texts(docs), places, strict=True):
        at = np.searchsorted(keys, whole)
        again = begin[earlier[at] | (owner[text.documents()[begin]] > lowest[at])] if len(begin) else begin
        change = np.bincount(again, minlength=len(text.hash) + 1) - np.bincount(again + window, minlength=len(text.hash) + 1)
        gone = np.cumsum(change)[:-1] > 0
        for low, high in zip(text.first[:-1], text.first[1:], strict=True):
            removed = int(np.count_nonzero(gone[low:high]))
            if removed:
                raw = text.data[text.start[low] : text.end[high - 1]].tobytes().split()
                out.append(b" ".join([raw[i] for i in np.flatnonzero(~gone[low:high])]).decode())
            else:
                out.append(texts[len(out)])
            n_words.append(high - low)
            n_removed.append(removed)
    return pa.table([docs["rest"], pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["rest", "text", "n_words", "n_removed"])


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document without the passages of earlier documents."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "repeats.*", F.sha2(words, 256).alias("kept_sha256"))
