"""Count pairs of words that share lines, in memory that is bounded by the vocabulary.

A corpus has far more pairs than words, so shuffling pairs, or keeping a hash entry for
each, costs many times the corpus. Here the words are dealt to groups, and each two groups
make a block: a table with a counter for every word of one group against every word of the
other. Only the words of the lines are shuffled, to the blocks they touch, and each block is
counted by one task. Only results leave it, such as the pairs that reach a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most words of a group; a block's counters take 4 bytes for each two words, 144 MB at most.
GROUP_WORDS = 6000
#: Least number of groups, so that a small vocabulary is still counted by many tasks.
LEAST_GROUPS = 8
#: Pairs that a task writes out at a time, of lines with few words each.
STEP = 1 << 20
#: From so many pairs on, a line's share of a block is added on its own.
LONG = 256
#: Words on each side of a stored table of counters. Tables stored with another number can't be added to these.
TABLE_WORDS = 6000
_PACKED = "block int, sizes binary, firsts binary, seconds binary"


def _blocks(groups: int) -> list[tuple[int, int]]:
    """The two groups of each block, by block number."""
    return [(i, j) for j in range(groups) for i in range(j + 1)]


def _pack(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """For each batch of lines and each block: how many words of both groups every line has, and these words."""
    for batch in batches:
        lists = batch.column(0)
        lines, ids = len(lists), lists.flatten().to_numpy(zero_copy_only=False)
        line = np.repeat(np.arange(lines), lists.value_lengths().to_numpy(zero_copy_only=False))
        group = ids % groups
        found = np.bincount(group.astype(np.int64) * lines + line, minlength=groups * lines).reshape(groups, lines)
        places = [(ids[group == g] // groups).astype(np.uint16) for g in range(groups)]
        rows = []
        for block, (i, j) in enumerate(_blocks(groups)):
            both = found[i] > 1 if i == j else (found[i] > 0) & (found[j] > 0)
            if both.any():
                sizes = np.stack([found[i][both], found[j][both]]).astype(np.uint16)
                firsts, seconds = (places[g][np.repeat(both, found[g])].tobytes() for g in (i, j))
                rows.append((block, sizes.tobytes(), firsts, b"" if i == j else seconds))
        if rows:
            block, *packed = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)], ["block", "sizes", "firsts", "seconds"])


def _add(table: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> None:
    """Add 1 to ``table`` for every word of ``firsts`` with every word of ``seconds`` in the same line."""
    n, m = sizes.astype(np.int64)
    first_end, second_end = np.cumsum(n), np.cumsum(m)
    long = n * m >= LONG
    for i, j, a, b in zip(first_end[long].tolist(), second_end[long].tolist(), n[long].tolist(), m[long].tolist()):
        table[firsts[i - a : i, None], seconds[j - b : j]] += 1  # a line has each word once
    short = np.repeat(~long, n)
    words, partners, start = firsts[short].astype(np.int64), np.repeat(m, n)[short], np.repeat(second_end - m, n)[short]
    for at in range(0, len(words), STEP // LONG):
        k = partners[at : at + STEP // LONG]
        within = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
        other = seconds[np.repeat(start[at : at + len(k)], k) + within]
        np.add.at(table.reshape(-1), np.repeat(words[at : at + len(k)] * table.shape[1], k) + other, np.int32(1))


def _tables(batches: Iterator[pa.RecordBatch], groups: int, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The two groups, the counters and the pairs asked for of the block whose rows a task gets."""
    block, table, asked = None, None, []
    for batch in batches:
        for block, sizes, firsts, seconds in zip(*(c.to_pylist() for c in batch.columns)):
            table = np.zeros((width, width), np.int32) if table is None else table
            if sizes is None:
                asked.append(firsts)
            else:
                a = np.frombuffer(firsts, np.uint16)
                _add(table, np.frombuffer(sizes, np.uint16).reshape(2, -1), a, np.frombuffer(seconds, np.uint16) if seconds else a)
    if table is not None:
        i, j = _blocks(groups)[block]
        if i == j:  # each pair was counted in both directions, and each word with itself
            for row in range(width):
                table[row, : row + 1] = 0
        yield i, j, table, np.frombuffer(b"".join(asked), ">i4").reshape(-1, 2)


def _packed_lines(sets: DataFrame, groups: int) -> DataFrame:
    return sets.select("ids").mapInArrow(lambda batches: _pack(batches, groups), _PACKED)


def _shape(words: int) -> tuple[int, int]:
    """Number of groups, and words of the largest, for ids from 1 to ``words``."""
    groups = max(LEAST_GROUPS, -(-words // GROUP_WORDS))
    return groups, words // groups + 1


def _per_block(packed: DataFrame, groups: int) -> DataFrame:
    return packed.repartitionById(len(_blocks(groups)), F.col("block"))


def pair_counts(sets: DataFrame, words: int, least: int = 1, asked: DataFrame | None = None) -> DataFrame:
    """a, b, n for ids a < b: the number n of lines with both, where it is ``least`` or more.

    ``sets`` has a column ``ids``, each line's different word ids, from 1 to ``words``. With ``asked``,
    a table of different pairs a < b, only these are returned.
    """
    groups, width = _shape(words)
    everything = asked is None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, j, table, wanted in _tables(batches, groups, width):
            if not everything:
                low = wanted % groups == i
                first = np.where(low[:, 0], wanted[:, 0], wanted[:, 1]) // groups
                second = np.where(low[:, 0], wanted[:, 1], wanted[:, 0]) // groups
                found = [(first, second)]
            else:
                rows = max(1, STEP // width)
                found = ((r + at, c) for at in range(0, width, rows) for r, c in [np.nonzero(table[at : at + rows] >= least)])
            for r, c in found:
                n, x, y = table[r, c], r * groups + i, c * groups + j
                keep = n >= least
                columns = np.minimum(x, y)[keep].astype(np.int32), np.maximum(x, y)[keep].astype(np.int32), n[keep].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["a", "b", "n"])

    packed = _packed_lines(sets, groups)
    if asked is not None:
        i, j = F.least(F.col("a") % groups, F.col("b") % groups), F.greatest(F.col("a") % groups, F.col("b") % groups)
        pair = F.unhex(F.lpad(F.hex(F.shiftleft(F.col("a").cast("bigint"), 32).bitwiseOR(F.col("b").cast("bigint"))), 16, "0"))
        nothing = F.lit(None).cast("binary")
        packed = packed.union(asked.select((F.shiftright(j * (j + 1), 1) + i).cast("int"), nothing, pair, nothing))
    return _per_block(packed, groups).mapInArrow(count, "a int, b int, n bigint")


def partner_counts(sets: DataFrame, words: int, asked: DataFrame, k: int | None = None) -> DataFrame:
    """x, y, n: the number n of lines that every id x asked for shares with each other id y.

    ``sets`` and ``words`` are as for ``pair_counts``. ``asked`` holds different ids x, each with the
    ``least`` n wanted. With ``k``, a block returns only the ``k`` largest n of each x, smaller y first
    among equal ones, so the ``k`` largest of all are among the rows.
    """
    groups, width = _shape(words)

    def rows(i: int, j: int, table: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for least, x in wanted.tolist():
            sides = [(i, j, table[x // groups]), (j, i, table[:, x // groups])]
            for own, other, counts in sides:
                if x % groups == own:
                    y = np.flatnonzero(counts >= least)
                    if k is not None and len(y) > k:
                        n = counts[y]
                        last = np.partition(n, -k)[-k]
                        above = y[n > last]
                        y = np.concatenate([above, y[n == last][: k - len(above)]])
                    yield np.full(len(y), x, np.int32), (y * groups + other).astype(np.int32), counts[y].astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, j, table, wanted in _tables(batches, groups, width):
            found = rows(i, j, table, wanted)
            while some := list(islice(found, max(1, STEP // width))):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*some)], ["x", "y", "n"])

    own, nothing = F.col("x") % groups, F.lit(None).cast("binary")
    sent = asked.select("x", "least", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
    i, j = F.least("own", "other"), F.greatest("own", "other")
    word = F.unhex(F.lpad(F.hex(F.shiftleft(F.col("least").cast("bigint"), 32).bitwiseOR(F.col("x").cast("bigint"))), 16, "0"))
    packed = _packed_lines(sets, groups).union(sent.select((F.shiftright(j * (j + 1), 1) + i).cast("int"), nothing, word, nothing))
    return _per_block(packed, groups).mapInArrow(count, "x int, y int, n bigint")


def pair_number(sets: DataFrame, words: int) -> DataFrame:
    """One row: pairs, the number of different pairs of ids that share a line; ``sets`` and ``words`` as for ``pair_counts``."""
    groups, width = _shape(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, table, _ in _tables(batches, groups, width):
            yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(table)], pa.int64())], ["pairs"])

    found = _per_block(_packed_lines(sets, groups), groups).mapInArrow(count, "pairs bigint")
    return found.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"))


def _compressed(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), codec="zstd", asbytes=True)


def _counters(packed: bytes, kind: type, shape: tuple[int, int]) -> np.ndarray:
    size = shape[0] * shape[1] * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True), kind).reshape(shape)


def counter_tables(sets: DataFrame, words: int) -> DataFrame:
    """i, j, start, rows, low, high: the counters of all pairs of words that share a line, about a byte for each pair.

    ``sets`` and ``words`` are as for ``pair_counts``. A pair has the same place in the tables of every
    corpus whose words have the same ids, also if one has more words, so stored tables can be added up with ``pairs_in_tables``.
    """
    width = TABLE_WORDS
    groups = max(1, -(-words // width))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, j, table, _ in _tables(batches, groups, width):
            for start in range(0, width, STEP // width):
                some = table[start : start + STEP // width]
                if some.any():
                    # Nearly all counters fit in a byte, which leaves little to compress in the rest.
                    packed = [_compressed(some.astype(np.uint8)), _compressed(some >> 8)]
                    values = [*(pa.array([v], pa.int32()) for v in (i, j, start, len(some))), *(pa.array([v], pa.binary()) for v in packed)]
                    yield pa.RecordBatch.from_arrays(values, ["i", "j", "start", "rows", "low", "high"])

    # Words of consecutive ids form a group, so that later words only add groups.
    placed = F.transform("ids", lambda x: ((x - 1) % width * groups + F.floor((x - 1) / width)).cast("int"))
    packed = _packed_lines(sets.select(placed.alias("ids")), groups)
    return _per_block(packed, groups).mapInArrow(store, "i int, j int, start int, rows int, low binary, high binary")


def pairs_in_tables(tables: DataFrame, least: int = 1, one_corpus: bool = False) -> DataFrame:
    """a, b, n for ids a < b: the sum n of their counters in all ``tables``, where it is ``least`` or more.

    Tables of ``one_corpus`` hold each pair once and are not shuffled.
    """
    width = TABLE_WORDS

    def pairs(i: int, j: int, start: int, rows: int, packed: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        total = 0
        for low, high in packed:
            counts = _counters(high, np.int32, (rows, width)) << 8
            counts |= _counters(low, np.uint8, counts.shape)
            total = counts if len(packed) == 1 else total + counts.astype(np.int64)
        r, c = np.nonzero(total >= least)
        x, y = i * width + start + r + 1, j * width + c + 1
        columns = np.minimum(x, y).astype(np.int32), np.maximum(x, y).astype(np.int32), total[r, c].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["a", "b", "n"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *place, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                yield pairs(*place, [(low, high)])

    def added(part: pa.Table) -> pa.Table:
        *place, low, high = (c.to_pylist() for c in part.columns)
        return pa.Table.from_batches([pairs(*(v[0] for v in place), list(zip(low, high)))])

    tables = tables.select("i", "j", "start", "rows", "low", "high")
    if one_corpus:
        return tables.mapInArrow(each, "a int, b int, n bigint")
    return tables.groupBy("i", "j", "start").applyInArrow(added, "a int, b int, n bigint")
