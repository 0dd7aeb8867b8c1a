"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

The documents by n-grams incidence matrix is multiplied with its transpose in
blocks. Bounds that follow from the set sizes keep the product small without
losing a pair:

1. Blocks of documents exchange counts with ranges of n-grams, which gives every
   n-gram's document count. With t the threshold, a document of n n-grams can only
   match another if t * n of them occur elsewhere, and any match shares one of the
   document's n - ceil(t * n) + 1 rarest.
2. Documents that share such a rare n-gram form families.
3. A family's rows are multiplied block by block. Overlap counts become links where
   they reach the bound; a document already linked to the group under test needs no
   further count, since only connected groups are asked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.llm.blocks import answers_of, ask, in_blocks, occurrences
from minekit.llm.components import components
from minekit.llm.words import grams, mix, slices, words_of
from minekit.runtime import cut_lineage, read_table

#: Total n-grams of the documents that one task multiplies with another such block.
FAMILY_BLOCK = 1_000_000

_SETS = "id long, size long, content long, rare array<long>, grams binary"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100.

    Texts are lower-cased (A to Z) and cut at white space. A document's set holds
    its distinct runs of `words` words; a shorter text is one run. Null and blank
    texts have no set and link with nothing. Rows with a null id keep a null
    component. Repeated ids are one node, and each of their rows is returned.

    Returns (id_column, n_shingles long, component_id long): the set size, and the
    smallest id reachable over links.
    """
    rows, ranges = in_blocks(docs, id_column, text)
    groups = rows.groupBy("block")
    counts = ask(groups, lambda own: _block_grams(words, own), occurrences, ranges)
    sets = cut_lineage(groups.cogroup(counts.groupBy("block")).applyInArrow(lambda own, found: _sets(words, percent, own, found), _SETS))

    known = sets.where("id is not null and size > 0")
    copies = known.groupBy("content").agg(F.min("id").alias("first"))
    same = known.join(copies, "content").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b")
    single = known.where("grams is not null").join(copies.select("content", F.col("first").alias("id")), ["content", "id"]).dropDuplicates(["id", "content"])
    found = components(same.union(_linked(single, percent)))
    return (
        sets.join(found, sets["id"] == found["node"], "left")
        .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("label", "id").alias("component_id"))
    )


def _linked(single: DataFrame, percent: int) -> DataFrame:
    """Edges that connect exactly the documents connected by links, from one row per set."""
    rare = single.select("id", F.explode("rare").alias("gram"))
    lowest = rare.groupBy("gram").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    near = rare.join(lowest, "gram").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    members = cut_lineage(single.join(components(near), F.col("id") == F.col("node")).select("id", "size", "grams", "label"))

    families = members.groupBy("label").agg(F.sum("size").alias("total"))
    families = families.withColumn("blocks", F.ceil(F.col("total") / FAMILY_BLOCK))
    small = families.where("blocks = 1").agg(F.sum("total")).first()[0] or 0
    bins = max(int(single.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8 * small // FAMILY_BLOCK)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        members.join(families, "label")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label"), F.lit(bins))).otherwise(-1 - F.abs("label")))
        .select("bin", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "label", "id", "size", "grams")
    )
    return dealt.groupBy("bin", "i", "j").applyInArrow(lambda rows: _multiply(percent, rows), "a long, b long")


def _multiply(percent: int, rows: pa.Table) -> pa.Table:
    """Links within each family of the rows, enough of them to connect all linked documents."""
    rows = rows.sort_by([("label", "ascending"), ("size", "ascending")])
    label, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], label[1:] != label[:-1], [True]]))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high - low > 1:
            sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["grams"].slice(low, high - low).to_pylist()]
            found += [(ids[low + a], ids[low + b]) for a, b in _family_links(sets, percent)]
    a, b = (np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in (zip(*found, strict=True) if found else ((), ())))
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _family_links(sets: list[np.ndarray], percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links from a row of the incidence matrix to the rows not yet reached, row after row.

    `sets` are ordered by size, so the rows whose size allows a link are a slice.
    """
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    size = np.array([len(x) for x in sets])
    start = np.cumsum(size) - size
    marked = np.zeros(int(column.max()) + 1, dtype=np.int64)
    open_rows, open_size, open_start, open_column = np.arange(len(sets)), size, start, column
    out, reached = [], []
    while len(open_rows):
        row = reached.pop() if reached else open_rows[0]
        mine = column[start[row] : start[row] + size[row]]
        low = np.searchsorted(open_size, -(-percent * size[row] // 100))
        high = np.searchsorted(open_size, 100 * size[row] // percent, side="right")
        marked[mine] = 1
        linked = np.zeros(len(open_rows), dtype=bool)
        if high > low:
            begin, end = open_start[low], open_start[high - 1] + open_size[high - 1]
            both = np.add.reduceat(marked[open_column[begin:end]], open_start[low:high] - begin)
            linked[low:high] = 100 * both >= percent * (size[row] + open_size[low:high] - both)
        marked[mine] = 0
        if linked.any():
            new = open_rows[linked]
            out.append((np.full(len(new), row), new))
            reached += [x for x in new if x != row]
            left = ~linked
            open_column = open_column[np.repeat(left, open_size)]
            open_rows, open_size = open_rows[left], open_size[left]
            open_start = np.cumsum(open_size) - open_size
    return out


def _shingles(words: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word runs of each row, and how many each row has."""
    hashes, sizes = [], []
    for part in slices(docs.to_batches(), "text"):
        text = words_of(part["text"], lower=True)
        runs, at = grams(text, words)
        edges = np.searchsorted(at, text.first)
        for row, count in enumerate(text.counts()):
            if count >= words:
                own = np.sort(runs[edges[row] : edges[row + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                whole = text.hash[text.first[row] : text.first[row + 1]]
                own = mix(np.bitwise_xor.reduce(mix(whole + np.arange(1, count + 1, dtype=np.uint64)), keepdims=True)) if count else whole
            hashes.append(own)
            sizes.append(len(own))
    return np.concatenate(hashes), np.array(sizes, dtype=np.int64)


def _block_grams(words: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(_shingles(words, docs)[0], return_counts=True)
    return keys, counts.astype(np.int64)


def _sets(words: int, percent: int, docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Each row's set; its n-grams only where enough of them occur in other documents."""
    grams_, sizes = _shingles(words, docs)
    everywhere = answers_of(counts)[np.unique(grams_, return_inverse=True)[1]] if len(grams_) else np.zeros(0, dtype=np.uint8)
    content, rare, packed, at = [], [], [], 0
    for size in sizes:
        own, times = grams_[at : at + size], everywhere[at : at + size]
        at += size
        need = -(-percent * size // 100)
        candidate = size and np.count_nonzero(times > 1) >= need
        content.append(int(np.add.reduce(mix(own)).astype(np.int64)))
        packed.append(own.tobytes() if candidate else None)
        first = np.argsort(times, kind="stable")[: size - need + 1] if candidate else []
        rare.append(own[first][times[first] > 1].astype(np.int64) if candidate else None)
    columns = [docs["id"], pa.array(sizes), pa.array(content, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(packed, pa.binary())]
    return pa.table(columns, names=["id", "size", "content", "rare", "grams"])


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document over links of 80% shared 5-word runs."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
