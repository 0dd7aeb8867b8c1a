"""Documents that hold items of a benchmark, also reworded ones.

Passages of all documents are TF-IDF vectors. A randomised singular value
decomposition, summed up over all tasks, gives the directions in which the
passages use the benchmark's words together. Passages and items are compared by
cosine in that latent space. Candidates then have to share the item's words in order
(longest common subsequence), and its answer, which is its last sentence.

Every task knows the items it searches for; their words are the only columns that
matter to a comparison. Other words of a passage count in its length. A large benchmark
is searched for in blocks of items, so that its size does not matter to memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minekit.llm.storage import stored, stored_together
from minekit.llm.words import Words, mix, slices, words_of
from minekit.runtime import read_table

#: Words of half a passage; passages overlap by half.
HALF = 32
RANK = 128
#: Words in a larger part of all half passages than this carry no weight, except in items that mostly consist of them.
COMMON = 0.02
#: Least cosine of a passage and an item; lower for items that are too short or too common to reach it.
COSINE = 0.2
#: Share of an item's weighted words found in order that proves it, alone or with most of the answer's.
SURE, LIKELY, ANSWER = 0.75, 0.5, 0.75
_MATRIX_ROWS = 256
#: Bytes of terms, and of text, that a task works on at a time.
SLICE, TEXT_SLICE = 1 << 20, 1 << 19
#: Items times their words in a block of the benchmark, at most; matrices of that size go to every task.
BLOCK_CELLS = 1 << 24


@dataclass
class Benchmark:
    """Items as term numbers; `terms` are the sorted word hashes of the vocabulary."""

    ids: list[int]
    terms: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]

    def numbers(self, words: Words) -> np.ndarray:
        """Term number of every word, -1 for words outside the benchmark."""
        if not len(self.terms):
            return np.full(len(words.hash), -1)
        # Most words are not in the benchmark; a small table of the hashes' first bits tells for nearly all.
        first = np.zeros(1 << 16, dtype=bool)
        first[self.terms >> np.uint64(48)] = True
        some = np.flatnonzero(first[words.hash >> np.uint64(48)])
        found = words.hash[some]
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        numbers = np.full(len(words.hash), -1)
        numbers[some] = np.where(self.terms[at] == found, at, -1)
        return numbers


def _plain_words(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the lower-case words without punctuation around them."""
    words = _bare(pa.array(texts, pa.string()))
    return np.split(words.hash, words.first[1:-1]) if texts else []


def _bare(column: pa.Array) -> Words:
    """Words without ASCII punctuation, in lower case of any alphabet."""
    return words_of(pc.utf8_lower(column), marks="dropped")


def read_benchmark(benchmark: DataFrame, id_column: str = "item_id", text: str = "text") -> Iterator[Benchmark]:
    """The items in blocks, one block at least. Null and blank items are left out; texts that share an id stay together."""
    rows = benchmark.select(benchmark[id_column].alias("id"), benchmark[text].alias("text")).where("id is not null and text is not null").distinct().orderBy("id", "text")
    block: list[Row] = []
    size = 0
    for row in rows.toLocalIterator():
        more = len(re.findall(r"\w+", row.text))
        if block and row.id != block[-1].id and (len(block) + 1) * (size + more) > BLOCK_CELLS:
            yield _block(block)
            block, size = [], 0
        block.append(row)
        size += more
    yield _block(block)


def _block(rows: list[Row]) -> Benchmark:
    items = _plain_words([r.text for r in rows])
    answers = _plain_words([([x for x in re.split(r"[.!?\n]+", r.text) if x.strip()] or [""])[-1] for r in rows])
    full = [i for i, x in enumerate(items) if len(x)]
    terms = np.unique(np.concatenate([items[i] for i in full])) if full else np.zeros(0, dtype=np.uint64)
    return Benchmark([rows[i].id for i in full], terms, [np.searchsorted(terms, items[i]) for i in full], [np.searchsorted(terms, answers[i]) for i in full])


@dataclass
class Halves:
    """Half passages of some documents: the weighted terms in each, and its document."""

    half: np.ndarray
    term: np.ndarray
    number: int
    size: np.ndarray
    doc: np.ndarray


def _passages(known: Benchmark):
    """Per document its number of words, and the terms of each half passage, so that texts are split into words only once."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_SLICE):
            words = _bare(part["text"])
            numbers = known.numbers(words)
            counts = words.counts()
            each = -(-counts // HALF)
            first = np.append(0, np.cumsum(each))
            place = np.arange(len(numbers)) - np.repeat(words.first[:-1], counts)
            found = numbers >= 0
            filled = np.bincount((np.repeat(first[:-1], counts) + place // HALF)[found], minlength=int(first[-1])).astype(np.uint8)
            terms = np.split(numbers[found].astype(np.int32), np.cumsum(np.bincount(words.documents()[found], minlength=len(counts)))[:-1])
            columns = [[x.tobytes() for x in np.split(filled, first[1:-1])], [x.tobytes() for x in terms]]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(counts), *[pa.array(x, pa.binary()) for x in columns]], names=["id", "words", "filled", "terms"])

    return numbered


def _halves(part: pa.RecordBatch) -> Halves:
    counts = part["words"].to_numpy()
    each = -(-counts // HALF)
    filled = np.frombuffer(b"".join(part["filled"].to_pylist()), dtype=np.uint8)
    size = np.full(len(filled), HALF)
    last = np.cumsum(each)[each > 0] - 1
    size[last] = counts[each > 0] - HALF * (each[each > 0] - 1)
    term = np.frombuffer(b"".join(part["terms"].to_pylist()), dtype=np.int32)
    return Halves(np.repeat(np.arange(len(filled)), filled), term, len(filled), size, np.repeat(np.arange(len(counts)), each))


def _row_sums(rows: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of rows[at] over the runs of `at` that begin at `first`.

    All runs add their first row, then their second, and so on, the longest runs in front.
    """
    length = np.diff(np.append(first, len(at)))
    order = np.argsort(-length, kind="stable")
    start, sums = first[order], rows[at[first[order]]]
    longer = len(length) - np.cumsum(np.bincount(length))
    for i in range(1, len(longer) - 1):
        sums[: longer[i]] += rows[at[start[: longer[i]] + i]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def _frequencies(passages: DataFrame, benchmark: Benchmark) -> tuple[np.ndarray, int]:
    """In how many half passages each term occurs, and their total."""
    size = len(benchmark.terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(size, dtype=np.int64)
        for part in slices(batches, "terms", SLICE):
            halves = _halves(part)
            seen += np.bincount(np.unique(halves.half * size + halves.term) % size, minlength=size)
            total += halves.number
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], total))], names=["term", "n"])

    found = dict(passages.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return np.array([found.get(i, 0) for i in range(size)], dtype=np.int64), found.get(-1, 0)


def _weights(known: Benchmark, seen: np.ndarray, total: int) -> np.ndarray:
    """Weight of every term: the rarer the higher, and none for common words that no item depends on.

    A text with many copies makes all its words common. An item in it would lose them
    all, so items keep their common words if these are more than half of the item.
    """
    # In a very small corpus "common" has no meaning.
    heavy = seen <= max(20, COMMON * total)
    kept = heavy.copy()
    for item in known.items:
        if 2 * np.count_nonzero(heavy[item]) < len(item):
            kept[item] = True
    return np.where(kept, np.log((total + 1) / (seen + 1)) + 0.1, 0).astype(np.float32)


def _directions(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Orthonormal basis (terms by rank) of the space that holds most of the passages' vectors.

    One pass multiplies random directions by the passages' matrix and its transpose.
    """
    size = len(weights)
    rank = min(RANK, size)
    start = np.random.default_rng(1).standard_normal((size, rank)).astype(np.float32) * weights[:, None]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), dtype=np.float32)
        for part in slices(batches, "terms", SLICE):
            halves = _halves(part)
            some = weights[halves.term] > 0
            half, term = halves.half[some], halves.term[some]
            if len(half):
                new = np.append(True, half[1:] != half[:-1])
                seen = _row_sums(start, term, np.flatnonzero(new))
                order = np.argsort(term, kind="stable")
                ordered = term[order]
                edge = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                total[ordered[edge]] += _row_sums(seen, (np.cumsum(new) - 1)[order], edge) * weights[ordered[edge]][:, None]
        full = np.flatnonzero(total.any(axis=1))
        for at in range(0, len(full), _MATRIX_ROWS):
            rows = full[at : at + _MATRIX_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array([x.tobytes() for x in total[rows]], pa.binary())], names=["term", "row"])

    def summed(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, dtype=np.float32) for x in rows["row"].to_pylist()], axis=0, dtype=np.float32)
        return pa.table({"term": rows["term"][:1], "row": pa.array([total.tobytes()], pa.binary())})

    sums = passages.mapInArrow(multiplied, "term long, row binary").groupBy("term").applyInArrow(lambda rows: summed(rows), "term long, row binary")
    product = np.zeros((size, rank))
    for row in sums.collect():  # benchmark words by rank
        product[row.term] = np.frombuffer(row.row, dtype=np.float32)
    left, values, _ = np.linalg.svd(product, full_matrices=False)
    return left[:, values > values[:1].max(initial=0) * 1e-6]


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of terms."""
    places: dict[int, int] = {}
    for i, x in enumerate(one.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    free = all_ = (1 << len(one)) - 1
    for x in other.tolist():
        taken = free & places.get(x, 0)
        free = ((free + taken) | (free - taken)) & all_
    return len(one) - free.bit_count()


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns (id_column, item_id, cosine double, common double, answer double): the best
    cosine of a passage, and the shares of the item's and of its answer's weighted
    words found there in order. Null and blank texts hold nothing; without items or
    documents there are no rows. Each row of a repeated id is judged by itself.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text"))
    blocks = read_benchmark(benchmark)
    first, second = next(blocks), next(blocks, None)
    found = _leaks_of(rows, first) if second is None else stored_together(_leaks_of(rows, x) for x in chain([first, second], blocks))
    return found.withColumnRenamed("id", id_column)


def _leaks_of(rows: DataFrame, known: Benchmark) -> DataFrame:
    """The pairs for one block of items."""
    stores = T.StructType([rows.schema["id"], *T.StructType.fromDDL("words long, filled binary, terms binary")])
    passages = stored(rows.mapInArrow(_passages(known), stores).where("words > 0"))
    seen, total = _frequencies(passages, known)
    weights = _weights(known, seen, total)
    basis = _directions(passages, weights)

    vectors = np.zeros((len(known.items), len(weights)), dtype=np.float32)
    for row, item in zip(vectors, known.items, strict=True):
        np.add.at(row, item, weights[item])
    length = np.linalg.norm(vectors, axis=1)
    vectors /= np.maximum(length, 1e-9)[:, None]
    missed = vectors - vectors @ basis @ basis.T
    poor = missed[np.linalg.norm(missed, axis=1) > 0.3]  # items that the directions hardly show get their own
    basis = np.concatenate([basis, np.linalg.qr(poor.T)[0]], axis=1).astype(np.float32)
    # An item with SURE of its words in a passage of the rarest words must pass, so the products of weak items are raised.
    reached = SURE * length / np.sqrt(length**2 + 2 * HALF * weights.max(initial=0) ** 2 + 1e-9)
    raised = (COSINE / np.clip(reached, 1e-9, COSINE)).astype(np.float32)
    latent = basis @ (vectors @ basis).T * weights[:, None] * raised  # what a word adds to a passage's product with each item
    shared = rows.sparkSession.sparkContext.broadcast((known, weights, latent, raised))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "terms", SLICE):
            found = _search(_halves(part), *shared.value)
            owner = pa.array([x[0] for x in found], pa.int64())
            values = [pa.array([x[i] for x in found], pa.int64() if i == 1 else pa.float64()) for i in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([part["id"].take(owner), *values], names=["id", "item_id", "cosine", "common", "answer"])

    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("item_id long, cosine double, common double, answer double")])
    return passages.mapInArrow(searched, schema)


def _search(halves: Halves, known: Benchmark, weights: np.ndarray, latent: np.ndarray, raised: np.ndarray) -> list[tuple[int, int, float, float, float]]:
    weight = weights[halves.term]
    some = weight > 0
    half, term, weight = halves.half[some], halves.term[some], weight[some]
    if not len(half) or not len(known.ids):
        return []
    top = float(weights.max())
    square = np.bincount(half, weight**2, halves.number) + top**2 * np.maximum(0, halves.size - np.bincount(halves.half, minlength=halves.number))
    most = np.bincount(half, latent.max(axis=1)[term], halves.number)
    joined = np.append(halves.doc[1:] == halves.doc[:-1], False)
    both = lambda x: x + np.where(joined, np.append(x[1:], 0), 0)
    square = np.maximum(both(square), 1e-9)
    # No item gets more from a passage than the most that each of its words adds to any item.
    near = np.flatnonzero(both(most) >= 0.999 * COSINE * np.sqrt(square))
    if not len(near):
        return []
    needed = np.zeros(halves.number + 1, dtype=bool)
    needed[near] = needed[near + 1] = True
    use = needed[half]
    row = np.cumsum(needed) - 1
    sums = np.zeros((int(needed.sum()), latent.shape[1]), dtype=np.float32)
    first = np.flatnonzero(np.append(True, half[use][1:] != half[use][:-1]))
    sums[row[half[use][first]]] = _row_sums(latent, term[use], first)
    passage = sums[row[near]] + np.where(joined[near], 1, 0)[:, None] * sums[np.minimum(row[near] + 1, len(sums) - 1)]
    cosine = passage / np.sqrt(square[near])[:, None]

    holds = np.zeros((len(known.items), len(weights)), dtype=bool)
    for row, item in zip(holds, known.items, strict=True):
        row[item] = True
    there = np.zeros(len(weights), dtype=bool)
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    start = np.searchsorted(halves.half, np.arange(halves.number + 1))
    first_half = np.searchsorted(halves.doc, np.arange(halves.doc[-1] + 2))
    for at, item in zip(*np.nonzero(cosine >= COSINE), strict=True):
        doc = int(halves.doc[near[at]])
        low, high = max(int(near[at]) - 1, int(first_half[doc])), min(int(near[at]) + 4 + len(known.items[item]) // HALF, int(first_half[doc + 1]))
        around = halves.term[start[low] : start[high]]
        content = known.items[item][weights[known.items[item]] > 0]
        # Only the item's own words can be common; often too few of them are there at all.
        around = around[holds[item, around] & (weights[around] > 0)]
        there[around] = True
        enough = np.count_nonzero(there[content]) >= LIKELY * len(content)
        there[around] = False
        if not enough:
            continue
        shares = [common_words(content, around) / len(content) if len(content) else 1.0]
        if shares[0] < LIKELY:
            continue
        answer = known.answers[item][weights[known.answers[item]] > 0]
        shares.append(common_words(answer, around) / len(answer) if len(answer) else 1.0)
        if shares[0] >= SURE or shares[1] >= ANSWER:
            key = (doc, known.ids[item])
            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (shares[0], shares[1], float(cosine[at, item] / raised[item])))
    return [(doc, item, cos, common, answer) for (doc, item), (common, answer, cos) in best.items()]


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
