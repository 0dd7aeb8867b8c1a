"""Ranked lexical search: the best documents of a whole corpus for each of many items.

Documents are reduced to the terms that some item has, in order of frequency. In that
form documents share beginnings, and a prefix tree over them groups similar
ones. Every subtree knows the highest count of each of its terms and its
lowest length measure, which together bound the score of all its documents. Each task
searches its trees depth-first, the most promising subtree first, and leaves out,
item by item, subtrees that cannot reach the best documents found so far. Every
task keeps only its best documents per item; a window picks the best of those.

All scores are whole numbers, so the ranking does not depend on how the documents are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minekit.llm.storage import stored, stored_together
from minekit.llm.words import Words, slices, text_bytes, words_of
from minekit.runtime import cut_lineage, read_table

MOST = 50
#: Documents in a leaf of a tree, and terms by which a tree tells documents apart.
LEAF, DEPTH = 64, 24
#: Items times their terms that are searched for at a time; a table of that size goes to every task.
BLOCK_CELLS = 1 << 22
#: Letters A to Z become lower-case, other ASCII characters than letters and digits separate terms.
_TERMS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(column: pa.Array) -> Words:
    """The terms of every text: runs of letters and digits, where any non-ASCII character counts as a letter."""
    raw, offsets = text_bytes(column)
    plain = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.translate(_TERMS)))
    return words_of(plain)


def weight(documents: int, holding: int) -> int:
    """What a term counts that `holding` of all documents have: the rarer, the more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_measure(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """100 for a document of average length; half of it does not depend on the length."""
    return 50 + 50 * n * documents // total


def credit(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What `tf` occurrences of a term add per unit of its weight; it rises with `tf` and falls with `m`."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


@dataclass
class Items:
    """Items as term numbers; `terms` are the sorted hashes of all their terms."""

    ids: list
    terms: np.ndarray
    items: list[np.ndarray]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Term number of every hash, -1 where no item has it."""
        numbers = np.full(len(hashes), -1)
        if len(self.terms):
            # Most terms of a text belong to no item; the first bits of the hash tell for nearly all.
            first = np.zeros(1 << 18, dtype=bool)
            first[self.terms >> np.uint64(46)] = True
            some = np.flatnonzero(first[hashes >> np.uint64(46)])
            at = np.minimum(np.searchsorted(self.terms, hashes[some]), len(self.terms) - 1)
            numbers[some] = np.where(self.terms[at] == hashes[some], at, -1)
        return numbers


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The items with any term, in blocks whose tables fit in a task."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = terms_of(part["text"])
            hashes = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["row"], hashes], names=["row", "terms"])

    rows = cut_lineage(items.select(items[item_id].alias("id"), items[text].cast("string").alias("text")).distinct().withColumn("row", F.monotonically_increasing_id()))
    words = rows.select("row", "text").mapInArrow(split, "row long, terms array<long>")
    whole = rows.select("row", "id").join(words, "row").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    block: list = []
    size = 0
    for row in whole.where(F.size("terms") > 0).orderBy("id").toLocalIterator():
        if block and (len(block) + 1) * (size + len(row.terms)) > BLOCK_CELLS:
            yield _block(block)
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield _block(block)


def _block(rows: list) -> Items:
    hashes = [np.array(r.terms, dtype=np.int64).view(np.uint64) for r in rows]
    terms = np.unique(np.concatenate(hashes))
    return Items([r.id for r in rows], terms, [np.searchsorted(terms, h) for h in hashes])


def _vectors(items: Items):
    """Per document its id, number of terms, and the counts of the terms that items have."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = terms_of(part["text"])
            numbers = items.numbers(words.hash)
            known = numbers >= 0
            size = max(1, len(items.terms))
            pair, tf = np.unique(words.documents()[known] * size + numbers[known], return_counts=True)
            first = pa.array(np.searchsorted(pair, np.arange(part.num_rows + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(first, pa.array(x, pa.int32())) for x in (pair % size, tf)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(words.counts()), *lists], names=["id", "n", "terms", "tf"])

    return counted


class Best:
    """The best documents of every item so far, highest score first, equal scores by smallest id."""

    def __init__(self, items: int, most: int):
        self.score = np.zeros((most, items), dtype=np.int64)
        self.doc = np.full((most, items), np.iinfo(np.int64).max)

    def reached(self, items: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether a document with this score and id would be among an item's best."""
        last = self.score[-1, items]
        return (score > last) | ((score == last) & (score > 0) & (doc < self.doc[-1, items]))

    def add(self, items: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        """Take in the scores (documents by items) of some documents."""
        better = self.reached(items, score, doc[:, None]).any(axis=0)
        items, score = items[better], score[:, better]
        scores = np.concatenate([self.score[:, items], score])
        docs = np.concatenate([self.doc[:, items], np.broadcast_to(doc[:, None], score.shape)])
        order = np.lexsort((docs, -scores), axis=0)[: len(self.score)]
        self.score[:, items] = np.take_along_axis(scores, order, axis=0)
        self.doc[:, items] = np.take_along_axis(docs, order, axis=0)


@dataclass
class Node:
    """A subtree: documents low to high in tree order, and what bounds their scores."""

    low: int
    high: int
    terms: np.ndarray
    most: np.ndarray
    m: int
    doc: int
    children: list[Node]


class Tree:
    """A prefix tree over documents, each a sequence of terms in order of frequency (term 0 is the most frequent).

    Document d has the terms term[first[d]:first[d + 1]], ascending, with the counts `tf`.
    """

    def __init__(self, first: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, doc: np.ndarray):
        length = np.diff(first)
        start = np.zeros((len(doc), DEPTH), dtype=np.int64)
        place = np.arange(len(term)) - np.repeat(first[:-1], length)
        near = place < DEPTH
        start[np.repeat(np.arange(len(doc)), length)[near], place[near]] = term[near] + 1
        order = np.lexsort(start.T[::-1])
        start = start[order]
        differ = start[1:] != start[:-1]
        #: How many terms a document shares with the one before it, DEPTH at most.
        self.shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), DEPTH))
        self.first = np.append(0, np.cumsum(length[order]))
        at = np.arange(len(term)) - np.repeat(self.first[:-1] - first[order], length[order])
        self.term, self.tf, self.m, self.doc = term[at], tf[at], m[order], doc[order]
        self.root = self._node(0, len(doc))

    def _node(self, low: int, high: int) -> Node:
        children: list[Node] = []
        if high - low > LEAF:
            shared = self.shared[low + 1 : high]
            cuts = low + 1 + np.flatnonzero(shared == shared.min()) if shared.min() < DEPTH else np.arange(low + LEAF, high, LEAF)
            edges = [low]
            for cut, after in zip(cuts.tolist(), [*cuts[1:].tolist(), high], strict=True):
                if after - edges[-1] > LEAF:  # small neighbours stay together
                    edges.append(cut)
            children = [self._node(a, b) for a, b in zip(edges, [*edges[1:], high], strict=True)]
        if children:
            terms, most = np.concatenate([c.terms for c in children]), np.concatenate([c.most for c in children])
        else:
            part = slice(self.first[low], self.first[high])
            terms, most = self.term[part], self.tf[part]
        order = np.argsort(terms, kind="stable")
        terms, most = terms[order], most[order]
        new = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        most = np.maximum.reduceat(most, new) if len(new) else most
        return Node(low, high, terms[new], most, int(self.m[low:high].min()), int(self.doc[low:high].min()), children)

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Bring `best` up to date; `weights` has a row per term and a column per item.

        Products are exact: they stay below 2 ** 53 for items of up to 300,000 different terms.
        """
        items = np.arange(weights.shape[1])
        self._search(self.root, items, self._bound(self.root, items, weights), weights, best)

    def _bound(self, node: Node, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return credit(node.most, node.m).astype(float) @ weights[np.ix_(node.terms, items)]

    def _search(self, node: Node, items: np.ndarray, bound: np.ndarray, weights: np.ndarray, best: Best) -> None:
        items = items[best.reached(items, bound, node.doc)]
        if not len(items):
            return
        if not node.children:
            best.add(items, self._scores(node, items, weights), self.doc[node.low : node.high])
            return
        bounds = [self._bound(child, items, weights) for child in node.children]
        for i in sorted(range(len(bounds)), key=lambda i: -bounds[i].max()):
            self._search(node.children[i], items, bounds[i], weights, best)

    def _scores(self, node: Node, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        part = slice(self.first[node.low], self.first[node.high])
        row = np.repeat(np.arange(node.high - node.low), np.diff(self.first[node.low : node.high + 1]))
        credits = np.zeros((node.high - node.low, len(node.terms)))
        credits[row, np.searchsorted(node.terms, self.term[part])] = credit(self.tf[part], self.m[node.low : node.high][row])
        return (credits @ weights[np.ix_(node.terms, items)]).astype(np.int64)


def _searched(items: Items, holding: np.ndarray, documents: int, total: int, most: int):
    order = np.argsort(-holding, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(order), len(items.items)))
        for i, item in enumerate(items.items):
            weights[rank[item], i] = [weight(documents, int(h)) for h in holding[item]]
        best = Best(len(items.items), most)
        for batch in batches:
            if batch.num_rows:
                terms, tf = batch["terms"], batch["tf"]
                first = terms.offsets.to_numpy().astype(np.int64)
                first -= first[0]
                term = rank[terms.flatten().to_numpy()]
                sort = np.lexsort((term, np.repeat(np.arange(batch.num_rows), np.diff(first))))
                m = length_measure(batch["n"].to_numpy(), documents, total)
                Tree(first, term[sort], tf.flatten().to_numpy().astype(np.int64)[sort], m, batch["id"].to_numpy()).search(weights, best)
        place, item = np.nonzero(best.score)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(best.doc[place, item]), pa.array(best.score[place, item])], names=["item", "doc", "score"])

    return searched


def rank_documents(
    docs: DataFrame, items: DataFrame, most: int = MOST, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", item_text: str = "text"
) -> DataFrame:
    """The `most` documents with the highest scores above 0 for every item.

    Returns (item_id, rank int from 1, doc_id long, score long); equal scores rank by ascending
    document id. Texts are compared whole, by their terms. Null and empty texts have none: they are never found
    and find nothing. Documents need ids that fit in a long; those without one count in the
    statistics but are not found. Repeated documents rank one after the other. Items that share an id are one item with the terms of
    all. Other columns are left out.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    blocks = item_blocks(items, item_id, item_text)
    first, second = next(blocks, None), next(blocks, None)
    if first is None:
        found = items.select(F.col(item_id).alias("id"), F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).limit(0)
    elif second is None:
        found = _found(texts, items.schema[item_id], first, most)
    else:
        found = stored_together(_found(texts, items.schema[item_id], block, most) for part in ([first, second], blocks) for block in part)
    return found.select(F.col("id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def _found(texts: DataFrame, id_field, items: Items, most: int) -> DataFrame:
    vectors = stored(texts.mapInArrow(_vectors(items), "id long, n long, terms array<int>, tf array<int>").where("n > 0"))
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(items.terms), dtype=np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of this block
        holding[term] = count
    best = vectors.where("id is not null").mapInArrow(_searched(items, holding, documents, total, most), "item long, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = texts.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item long, id {id_field.dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("id", "rank", "doc", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
