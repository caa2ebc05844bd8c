"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern. Most of them
are whole tokens: a minimal perfect hash over the vocabulary finds their rank
with one probe. The others are merged pair by pair, lowest rank first: short ones
many at a time in arrays, long ones with a heap of candidate pairs over a doubly
linked list of byte pieces.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import text_chunks

# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern means it (Unicode's White_Space). A run of other characters, with one space before it,
# is cut into pre-tokens without regard to its neighbours, so that its ids can be kept for its next occurrence.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
_QUICK_RUNS = re.compile(r" ?\S+|\s+(?!\S)|\s+").findall  # the same for texts without the characters below
_NO_SPACE = re.compile("[\x1c-\x1f]").search
_CACHED_RUNS = 1 << 18
_TEXT_BYTES = 1 << 20  # encoded at a time
_NO_TOKEN = (1 << 20) - 1  # stands beyond both ends of a pre-token
_NO_RANK = 1 << 30
_LONG = 64  # bytes from which a pre-token is merged by itself
_BLOCK = 1 << 13  # pre-tokens merged together


def _halves(key: bytes) -> tuple[int, int, int]:
    h = hash(key) & 0xFFFFFFFFFFFFFFFF  # each process builds its own table
    return h & 0xFFFFFFFF, (h >> 16) & 0xFFFFFFFF, h >> 32


class PerfectHash:
    """Maps each of n keys to its own slot of n. Keys fall into buckets; a bucket's displacement sends all its keys
    to free slots, and a bucket of one key names its slot. ``get`` gives a key's value, or None for other keys."""

    def __init__(self, values: dict[bytes, int]):
        self.size = n = max(1, len(values))
        self.buckets = n // 3 + 1
        groups: dict[int, list] = {}
        for key in values:
            a, b, c = _halves(key)
            groups.setdefault(a % self.buckets, []).append((b, c, key))
        self.shift = [0] * self.buckets
        self.slots: list = [None] * n
        large = sorted((x for x in groups.items() if len(x[1]) > 1), key=lambda x: (-len(x[1]), x[0]))
        for bucket, keys in large:
            d = 1
            while len(at := {self._slot(b, c, d) for b, c, _ in keys}) < len(keys) or any(self.slots[x] for x in at):
                d += 1
            self.shift[bucket] = d
            for b, c, key in keys:
                self.slots[self._slot(b, c, d)] = (key, values[key])
        free = (k for k, x in enumerate(self.slots) if x is None)
        for bucket, keys in groups.items():
            if len(keys) == 1:
                at = next(free)
                self.shift[bucket], self.slots[at] = -at, (keys[0][2], values[keys[0][2]])

    def _slot(self, b: int, c: int, d: int) -> int:
        return -d if d <= 0 else ((b ^ d * 0x9E3779B1) * (c | 1) >> 7) % self.size

    def get(self, key: bytes) -> int | None:
        a, b, c = _halves(key)
        found = self.slots[self._slot(b, c, self.shift[a % self.buckets])]
        return found[1] if found and found[0] == key else None


def pair_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """Rank of each token by the ranks of two tokens that make it up, left << 20 | right."""
    return {ranks[token[:k]] << 20 | ranks[token[k:]]: rank for token, rank in ranks.items()
            for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}


def merge_bytes(ids: list[int], pairs: dict[int, int]) -> tuple[int, ...]:
    """Ranks that remain of the single bytes' ranks ``ids`` after merging, again and again, the leftmost pair of
    the lowest rank.

    pair[k] is the rank of piece k joined with the next one, or -1; heap entries that no longer agree with it are stale.
    """
    n, rank_of = len(ids), pairs.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [rank_of(a << 20 | b, -1) for a, b in zip(ids, ids[1:])]
    pair.append(-1)
    heap = [r << 32 | k for k, r in enumerate(pair) if r >= 0]
    heapify(heap)
    while heap:
        top = heappop(heap)
        k, rank = top & 0xFFFFFFFF, top >> 32
        if pair[k] != rank:
            continue
        right = after[k]
        ids[k], ids[right], pair[right] = rank, -1, -1
        after[k] = follow = after[right]
        if follow < n:
            before[follow] = k
            pair[k] = r = rank_of(rank << 20 | ids[follow], -1)
            if r >= 0:
                heappush(heap, r << 32 | k)
        else:
            pair[k] = -1
        ahead = before[k]
        if ahead >= 0:
            pair[ahead] = r = rank_of(ids[ahead] << 20 | rank, -1)
            if r >= 0:
                heappush(heap, r << 32 | ahead)
    return tuple([x for x in ids if x >= 0])


class PairTable:
    """Ranks of many pairs at once: an open-addressed table that holds each pair and its rank in one number."""

    def __init__(self, pairs: dict[int, int]):
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        entries = keys << 20 | np.fromiter(pairs.values(), np.int64, len(pairs))
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.slots = np.full(1 << self.bits, -1)
        at, left = self._slot(keys), np.arange(len(pairs))
        while len(left):
            free = left[self.slots[at[left]] < 0]
            self.slots[at[free]] = entries[free]
            left = left[self.slots[at[left]] != entries[left]]
            at[left] = self._next(at[left])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & (1 << self.bits) - 1

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or _NO_RANK."""
        keys = left << 20 | right
        at = self._slot(keys)
        found = self.slots[at]
        ranks = np.where(found >> 20 == keys, found & _NO_TOKEN, _NO_RANK)
        open_ = np.flatnonzero((found >= 0) & (ranks == _NO_RANK))
        while len(open_):
            at[open_] = self._next(at[open_])
            found = self.slots[at[open_]]
            hit = found >> 20 == keys[open_]
            ranks[open_[hit]] = found[hit] & _NO_TOKEN
            open_ = open_[(found >= 0) & ~hit]
        return ranks


def _ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``values`` with these starts and sizes, end to end."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def merge_many(ids: np.ndarray, sizes: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """``merge_bytes`` for many short pre-tokens, whose bytes' ranks lie end to end: the ranks that remain, and how many of each.

    Row k of each array holds the k-th piece of every pre-token; a pair's rank and place are one number, so that the
    least one is the leftmost pair of the lowest rank.
    """
    n, width = len(sizes), int(sizes.max())
    place, columns = np.arange(width + 1)[:, None], np.arange(n)
    inside = place < sizes
    piece = np.where(inside, ids[np.minimum(np.cumsum(sizes) - sizes + place, len(ids) - 1)], _NO_TOKEN)
    pair = np.full((width + 1, n), _NO_RANK * _LONG)
    pair[:-1] = table.get(piece[:-1].ravel(), piece[1:].ravel()).reshape(width, n) * _LONG + place[:-1]
    after, before = (np.repeat(place + step, n, 1).ravel() for step in (1, -1))
    flat_piece, flat_pair, word = piece.ravel(), pair.ravel(), columns
    while True:
        least = pair.min(0)[word]
        going = least < _NO_RANK * _LONG
        word, least = word[going], least[going]
        if not len(word):
            break
        k, rank = least % _LONG, least // _LONG
        at = k * n + word
        right = after[at] * n + word
        follow = after[right]
        ahead = before[at] % (width + 1)  # before the first piece comes the last row, which holds no token
        flat_piece[at], flat_piece[right], flat_pair[right] = rank, -1, _NO_RANK * _LONG
        after[at], before[follow * n + word] = follow, k
        flat_pair[at] = table.get(rank, flat_piece[follow * n + word]) * _LONG + k
        flat_pair[ahead * n + word] = table.get(flat_piece[ahead * n + word], rank) * _LONG + ahead
    kept = inside & (piece >= 0)
    return piece.T[kept.T], kept.sum(0)


class ByteBpe:
    """Encoder and decoder for the lines ``base64(token) rank`` of a rank file."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.whole, self.words = PerfectHash(ranks), regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}")).findall
        self.tokens = tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.pairs, self.byte_rank = pair_ranks(ranks), np.array([ranks[bytes([k])] for k in range(256)])
        self.table = PairTable(self.pairs)
        self._forget()

    def _forget(self):
        """Start without known runs: each has a number, and its ids are a range of ``ids``."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different pre-tokens, and where each one's begin and how many it has."""
        found = np.array([-1 if rank is None else rank for rank in map(self.whole.get, words)], np.int64)
        ids, starts, sizes, end = [found], np.arange(len(words)), np.ones(len(words), np.int64), len(words)
        length = np.fromiter(map(len, words), np.int64, len(words))
        rest = np.flatnonzero(found < 0)
        rest = rest[np.argsort(length[rest], kind="stable")]
        short = rest[length[rest] < _LONG]
        for k in range(0, len(short), _BLOCK):
            block = short[k:k + _BLOCK]
            raw = np.frombuffer(b"".join([words[w] for w in block.tolist()]), np.uint8)
            merged, counts = merge_many(self.byte_rank[raw], length[block], self.table)
            ids.append(merged)
            starts[block], sizes[block] = end + np.cumsum(counts) - counts, counts
            end += len(merged)
        for w in rest[len(short):].tolist():
            ids.append(np.array(merge_bytes(self.byte_rank[np.frombuffer(words[w], np.uint8)].tolist(), self.pairs)))
            starts[w], sizes[w] = end, len(ids[-1])
            end += len(ids[-1])
        return np.concatenate(ids), starts, sizes

    def _learn(self, runs: list[str]):
        """Add the ids of runs that are not known."""
        # A line feed belongs to no run of other characters, so that one search cuts all of these.
        spaces, others = [r for r in runs if r.isspace()], [r for r in runs if not r.isspace()]
        cut = self.words("\n".join(others)) if others else []
        last = np.fromiter(map("\n".__eq__, cut), bool, len(cut))
        run = np.concatenate([np.cumsum(last)[~last], np.arange(len(spaces)) + len(others)])
        cut = [w for w in cut if w != "\n"] + spaces
        number = {w: k for k, w in enumerate(dict.fromkeys(cut))}
        ids, starts, sizes = self._word_ids([w.encode() for w in number])
        at = np.fromiter(map(number.__getitem__, cut), np.int64, len(cut))
        counts = np.bincount(run, sizes[at], len(runs)).astype(np.int64)
        self.known.update(zip(others + spaces, range(len(self.known), len(self.known) + len(runs))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.sizes = np.concatenate([self.sizes, counts])
        self.ids = np.concatenate([self.ids, _ranges(ids, starts[at], sizes[at]).astype(np.int32)])

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has."""
        found = [_RUNS(text) if _NO_SPACE(text) else _QUICK_RUNS(text) for text in texts]
        runs = list(chain.from_iterable(found))
        if len(self.known) > _CACHED_RUNS:
            self._forget()
        if new := list(set(runs).difference(self.known)):
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return _ranges(self.ids, self.starts[at], sizes), np.diff(ends)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _codec(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def _vocabulary(spark: SparkSession, rank_file: str):
    """The rank file's bytes for the executors; a vocabulary is under a few MB and doesn't grow with the data."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text. A null text is encoded as an empty one, which has no ids."""
    lines = _vocabulary(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        codec, ids, counts = _codec(lines.value), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for chunk in text_chunks([pa.RecordBatch.from_arrays([text], ["text"])], "text", _TEXT_BYTES):
            found, sizes = codec.encode_all([x or "" for x in chunk["text"].to_pylist()])
            ids.append(found)
            counts.append(sizes)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for. Null ids give no bytes."""
    lines = _vocabulary(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        codec = _codec(lines.value)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends, flat = np.cumsum(sizes), ids.flatten().to_numpy(zero_copy_only=False)
        return pa.array([codec.decode(flat[end - size:end].tolist()) for size, end in zip(sizes.tolist(), ends.tolist())], pa.binary())

    return docs.withColumn(bytes_col, text(F.col(ids_col)))
