"""Token sequences in training order, as binary shards of fixed stride.

Documents become token ids and are cut into sequences of equal length. A keyed
Feistel permutation gives every sequence its slot in the training order: it maps the
sequence's number to another number below the same total, so no order has to be
sorted or stored. A shard holds the sequences of one range of slots, in order, and a
file holds one range of shards. The sequence of slot s is thus found by division, and
a reader that resumes at any slot opens only the files from there on.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minekit.llm.storage import stored
from minekit.llm.words import mix, slices
from minekit.runtime import job_dir, read_table

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 512
SHARD = 1024
#: Shards in a file at most; with the lengths above, 128 MiB.
FILE = 128
ROUNDS = 6
#: Words whose ids a worker remembers at most.
REMEMBERED = 300_000


def end_token(ranks: bytes) -> int:
    """The first id after the vocabulary: it ends every document and fills its last sequence."""
    return max(int(line.split()[1]) for line in ranks.splitlines()) + 1


def id_type(end: int) -> str:
    """Ids take 16 bits where all fit, and 32 otherwise."""
    return "H" if end < 1 << 16 else "I"


class Tokenizer(dict):
    """Byte-pair ids of texts as packed numbers; remembers those of words, which a space always begins anew."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.type = id_type(end_token(ranks))
        self.model = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = array(self.type, self.model.encode_ordinary(text)).tobytes()
        if len(text) < 40:
            self[text] = found
        return found

    def encode(self, text: str) -> bytes:
        if "  " in text or text[-1:] == " ":  # runs of spaces are cut in other places
            return array(self.type, self.model.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, [" " + x for x in rest]))


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to total - 1, applied to some of these numbers."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for each in keys:
            left, right = right, left ^ (mix(right + each) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]  # outside the range: walk on along the cycle
    return out.astype(np.int64)


def token_shards(docs: DataFrame, ranks: bytes, key: int = 0, sequence: int = SEQUENCE, shard: int = SHARD, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and lay their sequences out in training order.

    Returns one row per shard: (shard long, first_slot long, n_sequences long,
    stride int, data binary, ids array). `data` holds n_sequences records of `stride`
    bytes, little-endian token ids of 16 bits, or 32 if the vocabulary needs them; `ids` names
    the document of each record, null for one without an id.
    Every document, null and empty ones too, ends with one end token, and its last
    sequence is filled up with more. All shards but the last hold `shard` sequences.
    """
    return _laid_out(docs, ranks, key, sequence, shard, FILE, id_column, text)[0]


def write_shards(docs: DataFrame, ranks: bytes, path: str, key: int = 0, sequence: int = SEQUENCE, shard: int = SHARD, per_file: int = FILE, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the rows of `token_shards` to the folder `path`, replacing its tables, and return them as read back.

    Each task writes one file with one range of slots, at most `per_file` shards. The
    file's folder names the range, so that `open_shards` finds it without opening others.
    """
    shards, width = _laid_out(docs, ranks, key, sequence, shard, per_file, id_column, text)
    start = F.col("first_slot") - F.col("first_slot") % width
    ranges = shards.withColumns({"from_slot": start, "to_slot": start + width})
    writer = ranges.write.mode("overwrite").option("compression", "zstd")
    # Without rows no folder would be made, and the columns would be lost.
    (writer.partitionBy("from_slot", "to_slot") if width else writer).parquet(path)
    return open_shards(docs.sparkSession, path)


def open_shards(spark: SparkSession, path: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """The written shards of the files that hold slots from `start` up to `stop`; no other file is opened."""
    files = spark.read.parquet(path).where(F.col("to_slot") > start)
    return (files if stop is None else files.where(F.col("from_slot") < stop)).drop("from_slot", "to_slot")


def _laid_out(docs: DataFrame, ranks: bytes, key: int, sequence: int, shard: int, per_file: int, id_column: str, text: str) -> tuple[DataFrame, int]:
    """The shards, each partition with one range of slots in order, and the length of these ranges; 0 without documents."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    end = array(id_type(end_token(ranks)), [end_token(ranks)]).tobytes()
    size = len(end) * sequence

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, task = Tokenizer(shared.value), 0, TaskContext.get().partitionId()
        for part in slices(batches, "text"):
            found = [encoder.encode(x or "") + end for x in part["text"].to_pylist()]
            count = np.array([-(-len(x) // size) for x in found], dtype=np.int64)
            number = first + np.cumsum(count) - count
            first += int(count.sum())
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([task] * len(found), pa.int32()), pa.array(number), pa.array(count), pa.array(found, pa.binary())], names=["id", "task", "number", "n", "tokens"])

    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("task int, number long, n long, tokens binary")])
    # Written once: the numbers given to sequences must not change when a task runs again.
    tokens = stored(rows.mapInArrow(tokenized, schema))

    counts = sorted(tokens.groupBy("task").agg(F.sum("n")).collect())  # a number for each task
    total = sum(n for _, n in counts)
    before = np.zeros(max([t for t, _ in counts], default=0) + 1, dtype=np.int64)
    for (task, _), offset in zip(counts, np.cumsum([0, *(n for _, n in counts)]), strict=False):
        before[task] = offset

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = end * sequence
        for part in slices(batches, "tokens"):
            count = part["n"].to_numpy()
            start = before[part["task"].to_numpy()] + part["number"].to_numpy()
            owner = np.repeat(np.arange(len(count)), count)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            slot = slots(start[owner] + inside, total, key)
            records = [(x + fill)[i : i + size] if i + size > len(x) else x[i : i + size] for x, n in zip(part["tokens"].to_pylist(), count, strict=True) for i in range(0, n * size, size)]
            yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(owner)), pa.array(slot), pa.array(records, pa.binary())], names=["id", "slot", "record"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            number = batch["slot"].to_numpy() // shard
            edges = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if held and a < b and held[0]["slot"][0].as_py() // shard != number[a]:
                    yield whole_shard(held)
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield whole_shard(held)

    def whole_shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        records = pa.Table.from_batches(parts)
        first, n = records["slot"][0].as_py(), records.num_rows
        ids = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays(records["id"].chunks))
        data = pa.array([b"".join(records["record"].to_pylist())], pa.binary())
        numbers = [pa.array([x], pa.int64()) for x in (first // shard, first, n)]
        return pa.RecordBatch.from_arrays([*numbers, pa.array([size], pa.int32()), data, ids], names=["shard", "first_slot", "n_sequences", "stride", "data", "ids"])

    # Slots are dense, so ranges of equal length hold equally many sequences.
    shards = -(-total // shard)
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shards // per_file))
    width = -(-shards // files) * shard
    one = T.StructType([rows.schema["id"], *T.StructType.fromDDL("slot long, record binary")])
    whole = T.StructType.fromDDL("shard long, first_slot long, n_sequences long, stride int, data binary").add("ids", T.ArrayType(rows.schema["id"].dataType))
    file = F.floor(F.col("slot") / F.lit(max(width, 1))).cast("int")
    ranges = tokens.mapInArrow(placed, one).repartitionById(max(1, -(-total // max(width, 1))), file)
    return ranges.sortWithinPartitions("slot").mapInArrow(packed, whole), width


def read_sequences(shards: DataFrame, start: int = 0, stop: int | None = None) -> DataFrame:
    """Sequences of the slots from `start` up to `stop`: (slot long, id, record binary), to be read in order of slot.

    Only the shards that hold these slots are unpacked. For written shards, take those of `open_shards`.
    """
    last = F.col("first_slot") + F.col("n_sequences")
    some = shards.where((last > start) & (F.col("first_slot") < stop if stop is not None else F.lit(True)))
    record = F.posexplode("ids").alias("at", "id")
    rows = some.select("first_slot", "stride", "data", record).select(
        (F.col("first_slot") + F.col("at")).alias("slot"), "id", F.expr("substring(data, at * stride + 1, stride)").alias("record")
    )
    return rows.where((F.col("slot") >= start) & (F.col("slot") < stop if stop is not None else F.lit(True)))


def rank_bytes(path: str | None = None) -> bytes:
    """The ranks of a byte-level byte-pair vocabulary; by default those in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All documents as token sequences in training order, written as shards."""
    return write_shards(read_table(spark, data_dir, "documents"), rank_bytes(), job_dir(spark, "document_shards", data_dir, out_dir))
