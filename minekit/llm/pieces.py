"""SentencePiece encoding with merge dropout, and exact decoding.

The vocabulary comes from a trained byte-pair model. Spaces become a visible mark, and
in each word the best-ranked neighbouring pieces merge first. With dropout, a keyed
hash decides for each merge that comes up on the agenda whether it is skipped, anew at
every place of every text. The same seed gives the same pieces again; other seeds cut
the same text differently. All of them decode to it.

A task merges all distinct words of a few megabytes of text at once, one merge per
word and step, in arrays. Only where a merge is skipped, a word is merged again for its
own place. Very long words go through an agenda of their own.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minekit.llm.words import mix, slices
from minekit.runtime import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Words of more characters have their own agenda.
LONG_WORD = 48

_NEVER = np.int64(1 << 62)
_SLOTS = 1 << 20
_PLACE = np.int64((1 << 32) - 1)
#: Marks a character without a piece; it never merges and becomes its UTF-8 bytes.
_RAW = 1 << 24


class Pieces:
    """A byte-pair vocabulary in arrays, to encode and decode many texts at a time."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        ids = {n: i for i, n in enumerate(names) if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))}
        places = {score: place for place, score in enumerate(sorted({own.get_score(i) for i in ids.values()}, reverse=True))}
        self.byte_ids = np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        self.character = np.arange(0x110000, dtype=np.int64) | _RAW
        for name, i in ids.items():
            if len(name) == 1:
                self.character[ord(name)] = i
        self.character[ord(" ")] = ids[SPACE]
        self.character[ord(SPACE)] = ord(SPACE) | _RAW  # the mark itself must not read as a space

        merges = {ids[n[:at]] << 32 | ids[n[at:]]: (places[own.get_score(i)], i) for n, i in ids.items() for at in range(1, len(n)) if n[:at] in ids and n[at:] in ids}
        # A hash table of the pairs: a pair stands in its slot or in one of the few after it.
        pairs = np.array(list(merges), dtype=np.int64)
        self.pair, self.rank, self.merged = np.full((3, _SLOTS + 64), -1, dtype=np.int64)
        self.depth = 1
        for pair, slot in zip(pairs.tolist(), _slots(pairs).tolist(), strict=True):
            own_slot = slot
            while self.pair[slot] >= 0:
                slot += 1
            self.pair[slot], self.rank[slot], self.merged[slot] = pair, *merges[pair]
            self.depth = max(self.depth, slot - own_slot + 1)

        raw = [n.replace(SPACE, " ").encode() if n in ids else b"" for n in names]
        for byte, i in enumerate(self.byte_ids):
            raw[i] = bytes([byte])
        self.raw_length = np.array([len(x) for x in raw])
        self.raw_start = np.cumsum(self.raw_length) - self.raw_length
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = _slots(key)
        found = self.pair[at]
        for _ in range(self.depth - 1):
            other = np.flatnonzero((found != key) & (found >= 0))
            at[other] += 1
            found[other] = self.pair[at[other]]
        return np.where(found == key, self.rank[at], _NEVER), self.merged[at]

    def _cut(self, symbols: np.ndarray, length: np.ndarray, key: np.ndarray, dropout: float, made: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge within words; returns the remaining symbols and their number in each word.

        `made` receives the words and the merges of every step, as rank << 32 | place.
        """
        if not len(symbols):
            return symbols, np.zeros(len(length), dtype=np.int64)
        word = np.repeat(np.arange(len(length)), length)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(length) - length, length)
        rank, merged = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = _NEVER
        ended: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.where(rank < _NEVER, rank << 32 | np.arange(len(word)), _NEVER), first)
            live = best < _NEVER
            at = best[live] & _PLACE
            if not live.all():
                stay = np.repeat(live, np.diff(np.append(first, len(word))))
                ended.append((word[~stay], symbols[~stay]))
                at = (np.cumsum(stay) - 1)[at]
                word, symbols, place, rank, merged = (x[stay] for x in (word, symbols, place, rank, merged))
            if dropout:
                skipped = _skipped(rank[at], place[at], key[word[at]], dropout)
                rank[at[skipped]] = _NEVER
                at = at[~skipped]
            if made is not None:
                made.append((word[at], rank[at] << 32 | place[at]))
            symbols[at] = merged[at]
            left = np.ones(len(word), dtype=bool)
            left[at + 1] = False
            word, symbols, place, rank, merged = (x[left] for x in (word, symbols, place, rank, merged))
            at = at - np.arange(len(at))
            new = np.concatenate([at, at[place[at] > 0] - 1])
            after = np.minimum(new + 1, len(word) - 1)
            rank[new], merged[new] = self._pairs(symbols[new], symbols[after])
            rank[new[(after == new) | (word[after] != word[new])]] = _NEVER
        if not ended:
            return symbols, np.zeros(len(length), dtype=np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*ended, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(length))

    def _cut_long(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """The same for one long word, with a heap as its agenda."""
        parts, after, before = symbols.tolist(), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank, merged = self._pairs(symbols[:-1], symbols[1:])
        agenda = [(int(rank[i]), int(i), parts[i], parts[i + 1], int(merged[i])) for i in np.flatnonzero(rank < _NEVER)]
        heapq.heapify(agenda)
        while agenda:
            best, i, left, right, into = heapq.heappop(agenda)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            if dropout and _skipped(np.array([best]), np.array([i]), np.array([key]), dropout)[0]:
                continue
            parts[i], parts[j], after[i] = into, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            ends = [(a, after[a]) for a in (before[i], i) if a >= 0 and after[a] < len(parts)]
            if ends:
                new = self._pairs(*(np.array([parts[e[side]] for e in ends]) for side in (0, 1)))
                for (a, b), found, into in zip(ends, *(x.tolist() for x in new), strict=True):
                    if found < _NEVER:
                        heapq.heappush(agenda, (found, a, parts[a], parts[b], into))
        return np.array([x for x in parts if x >= 0], dtype=np.int64)

    def encode(self, texts: list[str | None], keys: np.ndarray, dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number for each; `keys` (uint64) choose the merges to skip."""
        marked = [" " + x if x else "" for x in texts]
        size = np.array([len(x) for x in marked], dtype=np.int64)
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)
        if not len(codes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        begins = codes == 32
        begins[1:] &= codes[:-1] != 32
        ends = np.cumsum(size)
        begins[(ends - size)[size > 0]] = True
        first = np.flatnonzero(begins)
        length = np.diff(np.append(first, len(codes)))
        owner = np.searchsorted(ends, first, side="right")
        symbols = self.character[codes]

        place = np.arange(len(codes)) - np.repeat(first, length)
        power = np.cumprod(np.full(LONG_WORD, 0x9E3779B97F4A7C15, dtype=np.uint64))
        name = np.add.reduceat(codes * power[np.minimum(place, LONG_WORD - 1)], first)
        long_ = length > LONG_WORD
        short = np.flatnonzero(~long_)
        _, shown, entry = np.unique(mix(name + mix(length.astype(np.uint64)))[short], return_index=True, return_inverse=True)
        one = short[shown]
        letters = lambda some: symbols[_ranges(first[some], length[some])]
        own = mix(keys[owner] + (np.arange(len(first)) - np.searchsorted(owner, owner)).astype(np.uint64))  # of each word at its place
        made: list[tuple[np.ndarray, np.ndarray]] = []
        flat, count = self._cut(letters(one), length[one], own[one], 0.0, made if dropout else None)
        if made:
            again = _with_skips(made, entry, own[short], dropout)
            entry[again] = len(one) + np.arange(len(again))
            cut = self._cut(letters(short[again]), length[short[again]], own[short[again]], dropout)
            flat, count = np.concatenate([flat, cut[0]]), np.concatenate([count, cut[1]])
        shorts = len(count)
        longs = [self._cut_long(symbols[first[i] : first[i] + length[i]], own[i], dropout) for i in np.flatnonzero(long_)]
        flat, count = np.concatenate([flat, *longs]), np.concatenate([count, np.array([len(x) for x in longs], dtype=np.int64)])
        flat, count = self._with_bytes(flat, count)

        entries = np.empty(len(first), dtype=np.int64)
        entries[~long_] = entry
        entries[long_] = shorts + np.arange(len(longs))
        ids = flat[_ranges((np.cumsum(count) - count)[entries], count[entries])]
        return ids.astype(np.int32), np.bincount(owner, count[entries], len(texts)).astype(np.int64)

    def _with_bytes(self, flat: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their bytes."""
        raw = np.flatnonzero(flat >= _RAW)
        if not len(raw):
            return flat, count
        encoded = [self.byte_ids[list(chr(x - _RAW).encode())] for x in flat[raw].tolist()]
        width = np.ones(len(flat), dtype=np.int64)
        width[raw] = [len(x) for x in encoded]
        out = np.repeat(flat, width)
        out[np.repeat(flat >= _RAW, width)] = np.concatenate(encoded)
        ends = np.append(0, np.cumsum(width))[np.cumsum(count)]
        return out, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts whose ids stand in a row, `counts` for each."""
        length = self.raw_length[ids]
        data = self.raw[_ranges(self.raw_start[ids], length)].tobytes()
        ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a + 1 : b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _slots(pair: np.ndarray) -> np.ndarray:
    return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - _SLOTS.bit_length())).astype(np.int64)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))


def _skipped(rank: np.ndarray, place: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge of this rank at this character of a word is dropped."""
    return mix((rank << 32 | place).astype(np.uint64) ^ key) < np.uint64(dropout * (1 << 64))


def _with_skips(made: list[tuple[np.ndarray, np.ndarray]], entry: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    """The places whose key skips one of the merges `made` in their word, `entry`."""
    word, merge = (np.concatenate(x) for x in zip(*made, strict=True))
    merge = merge[np.argsort(word, kind="stable")]
    steps = np.bincount(word, minlength=int(entry.max()) + 1)
    tried = merge[_ranges((np.cumsum(steps) - steps)[entry], steps[entry])]
    at = np.repeat(np.arange(len(entry)), steps[entry])
    return np.unique(at[_skipped(tried >> 32, tried & _PLACE, key[at], dropout)])


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece byte-pair model; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts: (id_column, token_ids array<int>, n_tokens long, exact boolean).

    `exact` tells that the ids decode to the text. Null and empty texts have no ids.
    Seed, id and place in the text decide which merges a word skips.
    """
    shared, loaded = docs.sparkSession.sparkContext.broadcast(model), []

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded[0] if loaded else loaded.append(Pieces(shared.value)) or loaded[0]
        for part in slices(batches, "text"):
            texts = part["text"].to_pylist()
            ids, counts = pieces.encode(texts, mix(part["key"].to_numpy().astype(np.uint64)), dropout)
            same = [a == (b or "") for a, b in zip(pieces.decode(ids, counts), texts, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part["id"], lists, pa.array(counts), pa.array(same)], names=["id", "token_ids", "n_tokens", "exact"])

    key = F.xxhash64(F.lit(seed), docs[id_column])
    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text"), key.alias("key"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("token_ids array<int>, n_tokens long, exact boolean")])
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, model: bytes, id_column: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """Turn ids back into texts: (id_column, text string); null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for part in batches:
            lists = part["ids"].to_pylist()
            flat = np.array([x for row in lists for x in row or []], dtype=np.int64)
            texts = pieces.decode(flat, np.array([len(row or []) for row in lists], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string())], names=["id", "text"])

    rows = tokens.select(tokens[id_column].alias("id"), tokens[token_ids].alias("ids"))
    return rows.mapInArrow(decoded, T.StructType([rows.schema["id"], T.StructField("text", T.StringType())])).withColumnRenamed("id", id_column)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with merge dropout."""
    return encode(read_table(spark, data_dir, "documents"), model_bytes())
