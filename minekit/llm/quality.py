"""Quality rules for documents: measures of each text, and lines that fill a host's pages.

A host's boilerplate shows as lines that very many of its documents share. Lines are
normalised and hashed, and the different documents of each are counted per host. Copies
of one document must not turn its own lines into boilerplate, so all copies and near
copies count once. They show by the rest of their text: each line carries several keys
made from the document's other lines, and documents that share one of them are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minekit.llm.words import grams, mix, slices, text_bytes, words_of
from minekit.runtime import cut_lineage, read_table

MIN_WORDS = 50
#: A text fails when more than this part of its words stands in repeated 3-word windows.
MAX_REPEATED_PERCENT = 50
#: A line in more different documents of one host than this is boilerplate.
LINE_DOCUMENTS = 100
#: A document is depleted when less than this part of its words is left.
LEFT_PERCENT = 20

#: Keys of a document's other lines, each made from the lowest hashes of word runs in so many orders. Texts that
#: are 90% alike nearly always share a key; those that are half alike mostly share none.
_KEYS, _ORDERS = 6, 4
_RUN = 5
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, _KEYS * _ORDERS, dtype=np.uint64) | np.uint64(1)
_NONE = np.uint64((1 << 64) - 1)
#: Two keys of 32 bits stand in each of these columns.
_PACKED = [f"others{i}" for i in range(_KEYS // 2)]

_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\x0c"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line without differences in case and white space."""
    return xxhash.xxh64_intdigest(b" ".join(line.decode(errors="replace").lower().encode().split())) - (1 << 63)


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measure every text and decide whether it is kept; one row for each row of `docs`.

    Returns (id_column, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed boolean, n_frequent long, kept boolean, frequent array<long>, row long).
    `n_frequent` counts the words in boilerplate lines, whose hashes are in `frequent`.
    `row` is a hash of id, host and text. Null texts count as empty and fail; a null
    host is a host of its own.
    """
    row = row_hash(docs, id_column, text, host)
    rows = docs.select(docs[id_column].alias("id"), docs[host].cast("string").alias("host"), row.alias("row"), docs[text].cast("string").alias("text"))
    found = T.StructType.fromDDL(f"{_MEASURES}, lines array<struct<line: long, words: long, {', '.join(f'{x}: long' for x in _PACKED)}>>")
    measured = cut_lineage(rows.mapInArrow(_measured, T.StructType([*rows.drop("text").schema, *found])))

    lines = measured.select("host", "row", F.explode("lines").alias("line")).select("host", "row", "line.*")
    frequent = _in_different_documents(lines).select(F.col("host").alias("of"), F.col("line").alias("often"))
    hit = lines.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often"))).dropDuplicates(["row", "line"])
    lost = hit.groupBy(F.col("row").alias("hit")).agg(F.sum("words").alias("n_frequent"), F.collect_list("line").alias("frequent"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_frequent", F.lit(0))
    return measured.join(lost, measured["row"] == lost["hit"], "left").select(
        F.col("id").alias(id_column), *[x.split()[0] for x in _MEASURES.split(", ")],
        failed.alias("base_failed"), (F.col("n_words") - left).alias("n_frequent"),
        (~failed & (100 * left >= LEFT_PERCENT * F.col("n_words"))).alias("kept"), "frequent", "row",
    )


def _in_different_documents(lines: DataFrame) -> DataFrame:
    """The lines (host, line) that stand in more than LINE_DOCUMENTS different documents."""
    many = lines.groupBy("host", "line").count().where(F.col("count") > LINE_DOCUMENTS).select(F.col("host").alias("of"), F.col("line").alias("often"))
    kinds = lines.join(many, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often"))).select("host", "line", F.struct(*_PACKED).alias("others"))
    for i in range(_KEYS):  # of the documents that share a key, one goes on to the next
        key = F.shiftrightunsigned(F.col(f"others.{_PACKED[i // 2]}"), 32 * (i % 2)).bitwiseAND(0xFFFFFFFF)
        kinds = kinds.groupBy("host", "line", key.alias("key")).agg(F.min("others").alias("others"))
    return kinds.groupBy("host", "line").count().where(F.col("count") > LINE_DOCUMENTS)


def row_hash(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> Column:
    """Key of a row for `judge`: rows with the same key are equal and get the same verdict."""
    return F.xxhash64(docs[id_column], docs[host].cast("string"), docs[text].cast("string"))


def without_lines(text: str | None, frequent: list[int] | None) -> str | None:
    """A text without the lines whose hashes are given."""
    if not frequent:
        return text
    gone = set(frequent)
    return b"\n".join(x for x in text.encode().split(b"\n") if not x.strip() or line_hash(x) not in gone).decode()


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words = words_of(part["text"])
        counts = words.counts()
        repeated = _repeated_words(words)
        raw, offsets = text_bytes(part["text"])
        rows, spans, total = [], [], 0
        for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            text = raw[low:high]
            lines = [x for x in text.split(b"\n") if x.strip()]
            distinct = set(lines)
            sums: dict[int, int] = {}
            places: dict[int, int] = {}
            for x in lines:
                key, size = line_hash(x), len(x.split())
                sums[key] = sums.get(key, 0) + size
                spans.append((total + places.setdefault(key, len(places)), size))
            total += len(sums)
            rows.append({
                "n_words": counts[i],
                "word_chars": len(text.translate(None, _NOT_COUNTED)), "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
                "n_dup_lines": len(lines) - len(distinct), "n_repeat_words": repeated[i],
                "lines": sums,
            })
        new = {name: pa.array([r[name] for r in rows], pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
        each = np.array([len(r["lines"]) for r in rows])
        columns = [pa.array([x for r in rows for x in values(r["lines"])], pa.int64()) for values in (dict.keys, dict.values)]
        columns += [pa.array(x) for x in _keys_of_others(words.hash, np.array(spans, dtype=np.int64).reshape(-1, 2), each)]
        new["lines"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(each)), pa.int32()), pa.StructArray.from_arrays(columns, ["line", "words", *_PACKED]))
        yield pa.RecordBatch.from_arrays([part["id"], part["host"], part["row"], *new.values()], names=["id", "host", "row", *new])


def _keys_of_others(hashes: np.ndarray, spans: np.ndarray, each: np.ndarray) -> list[np.ndarray]:
    """For every distinct line of some documents, the packed keys of the document's other lines.

    `spans` has the number of the distinct line and the words of every line in the text,
    `each` the number of distinct lines in every document.
    """
    if not len(spans):
        return [np.zeros(0, dtype=np.int64) for _ in _PACKED]
    line = np.repeat(np.arange(len(spans)), spans[:, 1])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(min(_RUN, len(hashes))):  # a run ends with its line at the latest
        inside = line[i:] == line[: len(line) - i]
        runs = runs * np.uint64(0x9E3779B97F4A7C15)
        runs[: len(line) - i] += np.where(inside, hashes[i:], 0)
    distinct = spans[line, 0]
    order = np.argsort(distinct, kind="stable")
    runs, first = mix(runs)[order], np.searchsorted(distinct[order], np.arange(each.sum()))
    full = each[each > 0]
    begin = np.cumsum(full) - full
    keys = np.zeros((_KEYS, len(first)), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        own = np.minimum.reduceat(runs * factor, first)
        lowest = np.repeat(np.minimum.reduceat(own, begin), full)
        second = np.repeat(np.minimum.reduceat(np.where(own == lowest, _NONE, own), begin), full)
        keys[i // _ORDERS] = mix(keys[i // _ORDERS] + np.where(own == lowest, second, lowest))
    return [(keys[i] >> np.uint64(32) | keys[i + 1] >> np.uint64(32) << np.uint64(32)).view(np.int64) for i in range(0, _KEYS, 2)]


def _repeated_words(words) -> list[int]:
    """Per document, the words that stand in a 3-word window found at least twice in it."""
    runs, at = grams(words, 3)
    edges = np.searchsorted(at, words.first)
    out = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        own = runs[low:high]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            out.append(_covered(np.isin(own, twice)))
        else:
            out.append(0)
    return out


def _covered(starts: np.ndarray) -> int:
    padded = np.concatenate([starts, [False, False]])
    return int(np.count_nonzero(padded | np.roll(padded, 1) | np.roll(padded, 2)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents")).drop("frequent", "row")
