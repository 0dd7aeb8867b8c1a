"""Counting and comparing keys over all documents in blocks.

Documents and keys (shingles, word windows) form a very large sparse matrix.
Here each task holds one block of documents and ships its distinct keys as
packed arrays, one per range of keys. Another task per range sees the keys of
all blocks, combines them and sends one short answer per key back to the block.
A frequent key thus costs one entry per block, never one row per document, and
no task holds more than one block or one range.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text of one block of documents, unless the session sets `minekit.block.bytes`; a task
#: needs about twenty times as much memory. Every block sends one array to every range,
#: so the larger a corpus is, the larger its blocks should be.
BLOCK_BYTES = 6 << 20
LEAST_RANGES = 64
BLOCKS_PER_PARTITION = 3

_CELL = "part int, block long, keys binary, counts binary"
_ANSWER = "part int, block long, answers binary"


def in_blocks(docs: DataFrame, id_column: str, text: str, keep: bool = False) -> tuple[DataFrame, int]:
    """Deal documents into blocks of bounded text, as columns `id`, `text` and `block`.

    With `keep`, a struct `rest` carries all columns but the text; `restored` brings them back.
    Returns the rows and the number of key ranges that suits them.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = math.ceil(size / int(docs.sparkSession.conf.get("minekit.block.bytes", str(BLOCK_BYTES))))
    partitions = max(least, math.ceil(blocks / BLOCKS_PER_PARTITION))
    rest = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text])
    named = docs.select(docs[id_column].cast("long").alias("id"), docs[text].cast("string").alias("text"), *[rest.alias("rest")] * keep)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(BLOCKS_PER_PARTITION * partitions))
    return named.withColumn("block", block).repartition(partitions, "block"), max(LEAST_RANGES, 1 << (blocks // 2).bit_length())


def restored(docs: DataFrame, text: str) -> list[Column]:
    """The columns of `docs`, in their order, from `text` and `rest`."""
    return [F.col("text" if c == text else f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns)]


def ask(groups, emit: Callable, combine: Callable, ranges: int) -> DataFrame:
    """Combine the keys of all blocks.

    `groups` are documents grouped by block, cogrouped with earlier answers or not.
    `emit` turns a group's tables into sorted distinct uint64 keys and an int64 value for each.
    `combine` gets the values of one range, the order that sorts them by key and
    where each key starts in that order; it returns one uint8 for each value.
    """
    cells = groups.applyInArrow(_cells_of(emit, ranges, groups), _CELL)
    return cells.groupBy("part").applyInArrow(lambda found: _combined(combine, found), _ANSWER)


def _cells_of(emit: Callable, ranges: int, groups) -> Callable:
    if type(groups).__name__ == "PandasCogroupedOps":
        return lambda docs, answers: _cells(emit(docs, answers), docs, ranges)
    return lambda docs: _cells(emit(docs), docs, ranges)


def _cells(found: tuple[np.ndarray, np.ndarray], docs: pa.Table, ranges: int) -> pa.Table:
    keys, values = found
    edges = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << np.uint64(65 - ranges.bit_length()))
    edges = np.concatenate([[0], edges, [len(keys)]])
    full = np.flatnonzero(np.diff(edges))
    cut = lambda array: pa.array([array[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary())
    block = docs["block"][0].as_py() if docs.num_rows else 0
    return pa.table([pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int64()), cut(keys), cut(values)], names=["part", "block", "keys", "counts"])


def _combined(combine: Callable, cells: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(cells["keys"].to_pylist()), dtype=np.uint64)
    values = np.frombuffer(b"".join(cells["counts"].to_pylist()), dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    answers = combine(values, order, first).astype(np.uint8).tobytes()
    ends = np.cumsum([len(x) // 8 for x in cells["keys"].to_pylist()])
    packed = [answers[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table([cells["part"], cells["block"], pa.array(packed, pa.binary())], names=["part", "block", "answers"])


def occurrences(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a key's values over all blocks, at most 255."""
    total = np.minimum(np.add.reduceat(values[order], first), 255)
    return _back(total, order, first)


def seen_lower(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1 where another block has a lower value for the key."""
    return _back(np.minimum.reduceat(values[order], first), order, first) < values


def _back(per_key: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.repeat(per_key, np.diff(np.append(first, len(order))))
    return out


def answers_of(answers: pa.Table) -> np.ndarray:
    """A block's answers, in the order of its sorted keys."""
    parts = np.argsort(answers["part"].to_numpy())
    packed = answers["answers"].to_pylist()
    return np.frombuffer(b"".join(packed[i] for i in parts), dtype=np.uint8)
