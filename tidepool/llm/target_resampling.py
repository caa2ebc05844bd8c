"""Sampling documents by how much more common their words and word runs are in a target corpus.

Features are runs of one to three words, hashed into buckets by CRC-32. A dictionary of words carries each word's CRC
and length. An Aho-Corasick automaton over the dictionary reads a text and emits these at each occurrence; the CRC of a
run follows from those of its words, so that no run is ever put together. A task adds the words that it misses to its
dictionary. A document's weight is the sum of its features' gains; the draw adds Gumbel noise and keeps the highest
scores, which samples without replacement in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import text_chunks, utf8
from tidepool.operators.ranking import global_position

BUCKETS = 10_000
_CHUNK_BYTES = 4 << 20
_DICTIONARY_WORDS = 1 << 17
_LONGEST = 64  # longer words are not worth a place in the dictionary

_bytes = np.arange(256)
_letter = (_bytes >= 128) | (_bytes >= 48) & (_bytes <= 57) | (_bytes >= 97) & (_bytes <= 122)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_PLAIN = np.where(_letter[_lower], _lower, 32).astype(np.uint8)  # a word's byte in lower case, or a space


def _byte_steps() -> np.ndarray:
    """CRC-32 of one more byte: the reflected polynomial's remainders."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    return step


_STEPS = _byte_steps()


def _shifts(most: int) -> np.ndarray:
    """shifts[n, k, b]: what byte k of a CRC, with value b, becomes when n bytes follow."""
    rows = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(most):
        rows.append(rows[-1] >> 8 ^ _STEPS[rows[-1] & 255])
    return np.stack(rows)


_SHIFTS = _shifts(_LONGEST)


def _followed(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC's part in that of its text with ``length`` more bytes."""
    crc, length = crc.copy(), length.copy()
    rows = np.arange(len(crc))
    while len(rows):
        step = np.minimum(length[rows], _LONGEST)
        c = crc[rows]
        crc[rows] = _SHIFTS[step, 0, c & 255] ^ _SHIFTS[step, 1, c >> 8 & 255] ^ _SHIFTS[step, 2, c >> 16 & 255] ^ _SHIFTS[step, 3, c >> 24]
        length[rows] -= step
        rows = rows[length[rows] > 0]
    return crc


class WordReader:
    """CRC and length of every word of a text, from an automaton over the words seen so far."""

    def __init__(self, most_words: int = _DICTIONARY_WORDS):
        self.most_words = most_words
        self.words: dict[bytes, int] = {}
        self.built = 0
        self.crc, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.automaton = None

    def _build(self) -> None:
        # A word's delimiters are part of its key, so that it is found only as a whole; neighbours share one.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for word, n in self.words.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", n)
        self.automaton.make_automaton()
        self.built = len(self.words)
        self.crc = np.fromiter(map(crc32, self.words), np.uint32, self.built)
        self.length = np.fromiter(map(len, self.words), np.int64, self.built)

    def read(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, CRC and length of each word of ``data``, which begins and ends with a space and has no other delimiter."""
        space = data == 32
        ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        length = ends - np.flatnonzero(~space[1:] & space[:-1]) - 1
        crc, raw = np.zeros(len(ends), np.uint32), data.tobytes()
        missed = np.ones(len(ends), bool)
        if self.built:
            found = np.fromiter((x for match in self.automaton.iter(raw.decode("latin-1")) for x in match), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            crc[at], missed[at] = self.crc[found[:, 1]], False
        missed = np.flatnonzero(missed)
        words = [raw[e - n:e] for e, n in zip(ends[missed].tolist(), length[missed].tolist())]
        crc[missed] = np.fromiter(map(crc32, words), np.uint32, len(words))
        for word in words:
            if len(self.words) >= self.most_words:
                break
            if len(word) < _LONGEST:
                self.words.setdefault(word, len(self.words))
        if len(self.words) > self.built + self.built // 4:  # building again costs a share of what was read since
            self._build()
        return ends, crc, length


_reader = WordReader()


def feature_buckets(texts: pa.ChunkedArray, reader: WordReader | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of one to three words, and the number of words of each text."""
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "", " ")
    data, offsets = utf8(spaced)
    ends, crc, length = (reader or _reader).read(np.concatenate([[np.uint8(32)], _PLAIN[data]]))
    words = np.diff(np.searchsorted(ends, offsets, "right"))
    text = np.repeat(np.arange(len(words)), words)
    spaced = _followed(np.full(len(crc), crc32(b" "), np.uint32), length) ^ crc
    rows, runs, run = [text], [crc], crc
    for n in (1, 2):
        run = _followed(run[:-1], length[n:] + 1) ^ spaced[n:]
        inside = text[n:] == text[:len(text) - n]
        rows.append(text[n:][inside])
        runs.append(run[inside])
    return np.concatenate(rows), np.concatenate(runs) % BUCKETS, words


def count_buckets(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Number of features in each bucket over all texts. Each task sends one row for each bucket at most."""

    def count(batches):
        sums = np.zeros(BUCKETS, np.int64)
        for chunk in text_chunks(batches, "text", _CHUNK_BYTES):
            sums += np.bincount(feature_buckets(chunk["text"])[1], minlength=BUCKETS)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(sums[found])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    sums = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        sums[bucket] = n
    return sums


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed share of the target to that of the raw texts, rounded down."""
    of_raw, of_target = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_raw / ((s + 1.0) * of_target))) for s, t in zip(raw.tolist(), target.tolist())])


def weigh(docs: DataFrame, target: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, 1000 times the log-odds that a text is of the target's kind.

    ``target`` needs the column ``text_col`` too. Null texts and texts without words have no features and weight 0.
    Columns of ``docs`` with the name of a new one are replaced. Words are runs of letters a to z in either case, digits
    and characters beyond ASCII.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(docs, text_col), count_buckets(target, text_col)))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def score(text: pa.Array) -> pa.Array:
        parts = []
        for chunk in text_chunks([pa.RecordBatch.from_arrays([text], ["text"])], "text", _CHUNK_BYTES):
            row, bucket, words = feature_buckets(chunk["text"])
            weight = np.zeros(len(words), np.int64)
            np.add.at(weight, row, gains.value[bucket])
            parts.append((words, np.bincount(row, minlength=len(words)), weight))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n_words", "n_features", "weight"])

    new = ["n_words", "n_features", "weight"]
    return docs.withColumn("_found", score(F.col(text_col))).withColumns({x: F.col("_found")[x] for x in new}).drop("_found")


def draw(weighed: DataFrame, percent: int, id_col: str = "doc_id", least_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score``, the weight with Gumbel noise, and ``rank``, from 1, of the highest ``percent`` of the documents that
    have ``least_words``; others get a null rank.

    The noise depends on ``seed`` and the id alone, so that a repeated draw agrees. Ties go to the smaller id; rows that
    share an id take the ranks beside each other, in no fixed order. A null id draws like any other and comes first.
    All rows with enough words move to be sorted, so leave out texts here and join them to the drawn ids.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("bigint")).drop("rank")
    enough = F.col("n_words") >= least_words
    placed = global_position(scored.where(enough), [F.desc("score"), F.asc(id_col)], "rank")
    most = F.lit(percent * placed.count() // 100)
    return placed.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))
