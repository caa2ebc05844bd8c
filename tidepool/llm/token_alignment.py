"""Alignment of two tokenizers over a corpus, and how common each aligned pair of tokens is.

Tokenizer A encodes a space and the text, tokenizer B the text, before which it puts a space itself. Two tokens are
linked where their bytes overlap. Where a token of both ends, a group of tokens ends.

For each pair of linked ids, an inverted index keeps a compressed bitmap of the documents that hold it, and bitmaps of
the binary digits of how often each holds it again. Documents are numbered within blocks. In a block the bitmaps are
counted, and blocks share no document, so that a pair's document count is a sum over blocks. The counts go back to the
documents through the same bitmaps.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm.text_arrays import text_chunks
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

BLOCK_BYTES = 4 << 20  # text of a block; a longer text has its own
_BLOCK_DOCS = 4096
_ID_BITS = 19
_CACHED_UNITS = 1 << 18
_BATCH_UNITS = 1 << 13  # encoded at a time, since the tokenizers' own results are large
_SEGMENT = 4 << 20

# Both tokenizers start a token at a space after one of these characters, none of which is white space. What lies
# between two such places, a unit, is therefore encoded alike wherever it stands.
_CLOSED = r"[!-~\u00c0-\u07ff\u2010-\u2027\u3040-\ud7ff]"
_cut = re.compile(rf"(?<={_CLOSED}) (?!\Z)")
_other_spaces = re.compile(rf"(?<!{_CLOSED}) | \Z").search


def _segments(text: str):
    """The text in parts of bounded length where it has a place to cut."""
    at = 0
    while len(text) - at > _SEGMENT and (found := _cut.search(text, at + _SEGMENT)):
        yield text[at:found.start()]
        at = found.end()
    yield text[at:]


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, and the
    others, in order, as the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Units(dict):
    """Numbers units in the order of their first appearance."""

    def __missing__(self, unit: str) -> int:
        self[unit] = n = len(self)
        return n


class Aligner:
    """Aligned tokens of units, each unit computed once as long as it is kept."""

    def __init__(self, byte_level_json: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        self.a, self.b = Tokenizer.from_buffer(byte_level_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        byte_of = _byte_characters()
        entries = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in x) if all(c in byte_of for c in x) else x.encode() for x in entries]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁", x) for x in pieces):
            raise ValueError("a piece goes on after a space, so texts can't be cut there")
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(k) else x.replace("▁", " ").encode()
                        for k, x in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes)]
        self.names = [[[f"{k}{mark}" for k in range(len(x))] for mark in marks]
                      for x, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))]
        self.clear()

    def clear(self) -> None:
        self.units, self.text, self.size = _Units(), [], 0
        self.good = np.zeros(0, bool)
        self.counts = np.zeros((3, 0), np.int64)  # tokens of A, tokens of B, groups
        self.first, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)  # links of each unit, a << _ID_BITS | b

    def learn(self) -> None:
        """Align the units that were numbered since the last call."""
        units = islice(self.units, len(self.text), None)
        gc.disable()  # no cycles are made, and the collector would look through all results again and again
        try:
            while new := list(islice(units, _BATCH_UNITS)):
                self._learn(new)
        finally:
            gc.enable()

    def _learn(self, new: list[str]) -> None:
        a_ids = [x.ids for x in self.a.encode_batch([f" {x}" for x in new], add_special_tokens=False)]
        b_ids = self.b.encode(new, num_threads=1)
        good = np.zeros(len(new), bool)
        for k, unit in enumerate(new):
            raw = f" {unit}".encode()
            good[k] = b"".join(map(self.a_bytes.__getitem__, a_ids[k])) == raw == b"".join(map(self.b_bytes.__getitem__, b_ids[k]))
            self.size += len(raw)
        tokens, counts, ends = [], [], []
        for ids, length in zip((a_ids, b_ids), self.lengths):
            ids = [x if ok else [] for x, ok in zip(ids, good)]
            counts.append(np.array(list(map(len, ids)), np.int64))
            tokens.append(np.array([t for x in ids for t in x], np.int64))
            ends.append(np.cumsum(length[tokens[-1]]))
        # Between two neighbouring ends of any token lie bytes of one token of A and one of B: a link.
        cuts, common = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        a, b = (t[np.searchsorted(e, cuts)] for t, e in zip(tokens, ends))
        last = np.cumsum(counts[0])
        unit_end = np.concatenate([[0], ends[0]])[last]
        link_end, group_end = np.searchsorted(cuts, unit_end, "right"), np.searchsorted(common, unit_end, "right")
        self.text += self._groups(tokens, ends, common, np.cumsum(counts[0]) + np.cumsum(counts[1]))
        self.first = np.concatenate([self.first, self.first[-1] + link_end])
        self.pairs = np.concatenate([self.pairs, a << _ID_BITS | b])
        self.counts = np.concatenate([self.counts, [*counts, np.diff(group_end, prepend=0)]], 1)
        self.good = np.concatenate([self.good, good])

    def _groups(self, tokens, ends, common, unit_end) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` of each unit."""
        groups = [np.searchsorted(common, e) for e in ends]
        order = [np.arange(len(groups[0])) + np.searchsorted(groups[1], groups[0]),
                 np.arange(len(groups[1])) + np.searchsorted(groups[0], groups[1], "right")]
        shown = np.empty(len(tokens[0]) + len(tokens[1]), object)
        for t, e, at, (inside, closing) in zip(tokens, ends, order, self.names):
            shown[at] = [closing[x] if c else inside[x] for x, c in zip(t.tolist(), np.isin(e, common).tolist())]
        shown, start, out = shown.tolist(), 0, []
        for end in unit_end.tolist():
            out.append("".join(shown[start:end])[:-1])
            start = end
        return out

    def read(self, text: str | None) -> np.ndarray:
        """Numbers of the text's units."""
        if not text:
            return np.zeros(0, np.int64)
        number = self.units.__getitem__
        return np.concatenate([np.fromiter(map(number, _cut.split(x) if _other_spaces(x) else x.split(" ")), np.int64)
                               for x in _segments(text)])


_TYPES = {"block": pa.int64(), "doc": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(),
          "a": pa.int32(), "b": pa.int32(), "docs": pa.int64(), "bitmap": pa.list_(pa.int64())}


@lru_cache(1)
def _aligner(byte_level_json: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_level_json, piece_model)


def _index(doc: np.ndarray, unit: np.ndarray, aligner: Aligner) -> dict[str, pa.Array]:
    """Pairs of linked ids with their number of documents and their bitmaps.

    A bitmap is a list of ``plane << 39 | place << 32 | bits``, one for each 32 documents of which it has some. Plane 0
    has the documents with the pair; plane 1 + k has digit k of how often each has it again.
    """
    both, times = np.unique(doc << 32 | unit, return_counts=True)
    doc, unit = both >> 32, both & 0xFFFFFFFF
    many = np.diff(aligner.first)[unit]
    row = np.repeat(np.arange(len(unit)), many)
    link = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + aligner.first[unit][row]
    key = aligner.pairs[link] << 12 | doc[row]
    order = np.argsort(key)
    key = key[order]
    at = np.flatnonzero(np.diff(key, prepend=-1))
    again = np.add.reduceat(times[row][order], at) - 1 if len(at) else at
    key = key[at]
    words, owners = [], []
    for plane in range(1 + int(again.max(initial=0)).bit_length()):
        part = key[(again >> plane - 1 & 1) == 1] if plane else key
        start = np.flatnonzero(np.diff(part >> 5, prepend=-1))
        if len(start):
            words.append(np.bitwise_or.reduceat(1 << (part & 31), start) | (part[start] >> 5 & 127) << 32 | plane << 39)
            owners.append(part[start] >> 12)
    words, owners = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (words, owners))
    order = np.argsort(owners, kind="stable")
    words, owners = words[order], owners[order]
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    held = np.bitwise_count(words & 0xFFFFFFFF).astype(np.int64) * (words >> 39 == 0)
    docs = np.add.reduceat(held, first) if len(first) else held
    pair = owners[first]
    return {"a": pa.array((pair >> _ID_BITS).astype(np.int32)), "b": pa.array((pair & (1 << _ID_BITS) - 1).astype(np.int32)),
            "docs": pa.array(docs), "bitmap": pa.ListArray.from_arrays(pa.array(np.append(first, len(words)), pa.int32()), pa.array(words))}


def _align_block(texts: list[str | None], aligner: Aligner) -> tuple[dict, dict]:
    """Columns of the documents and of the pairs of one block."""
    if len(aligner.units) > _CACHED_UNITS or aligner.size > BLOCK_BYTES:
        aligner.clear()
    rows = [aligner.read(x) for x in texts]
    aligner.learn()
    rows = [x if aligner.good[x].all() else x[:0] for x in rows]
    doc, unit = np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate([np.zeros(0, np.int64), *rows])
    shown = aligner.text.__getitem__
    sums = [np.bincount(doc, x[unit], len(rows)).astype(np.int64) for x in aligner.counts]
    found = {"doc": pa.array(np.arange(len(rows), dtype=np.int32)), **dict(zip(("n_a", "n_b", "n_groups"), map(pa.array, sums))),
             "groups": pa.array([";".join(map(shown, x.tolist())) for x in rows])}
    return found, _index(doc, unit, aligner)


def align(docs: DataFrame, byte_level_json: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
          keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Aligned tokens of every document, and how common its aligned pairs are in all of ``docs``.

    ``byte_level_json`` is the file of a byte-level tokenizer (A), ``piece_model`` that of a piece model with byte
    fallback (B). One row per row of ``docs``: ``id_col``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the numbers of
    tokens, groups and links; ``n_best``, the links whose pair no other pair with this id of A exceeds in documents;
    ``count_sum``, the sum of the document counts over the links; ``groups``, the ids as ``a1,a2|b1;a3|b2``, or what ``keep`` makes of
    this text before it is stored.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty ``groups``. Rows that
    share an id are documents of their own. Other columns of ``docs`` are left out, so that no names can clash.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_json, piece_model):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = spark.sparkContext.broadcast(tuple(files))  # vocabularies: a few MB, whatever the corpus
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = (f"id {id_type}, block bigint, doc int, n_a bigint, n_b bigint, n_groups bigint, groups string, "
              "a int, b int, docs bigint, bitmap array<bigint>")

    def blocks(batches):
        aligner, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for chunk in text_chunks(batches, "text", BLOCK_BYTES):
            types = {"id": chunk.schema.field("id").type} | _TYPES
            for at in range(0, chunk.num_rows, _BLOCK_DOCS):
                part = chunk.slice(at, _BLOCK_DOCS)
                found, pairs = _align_block(part["text"].to_pylist(), aligner)
                for columns in ({"id": part["id"].combine_chunks(), **found}, pairs):
                    n = len(next(iter(columns.values())))
                    columns["block"] = pa.array(np.full(n, block))
                    table = pa.table({name: columns.get(name, pa.nulls(n, t)) for name, t in types.items()})
                    yield from table.to_batches(max_chunksize=1 << 14)
                block += 1

    aligned = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(blocks, schema)
    stored = materialize(aligned.withColumn("groups", F.when(F.col("doc").isNotNull(), keep(F.col("groups")))), new_work_dir(spark, "aligned-pairs"))
    index = stored.where("a IS NOT NULL")
    counts = index.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    scores = (index.select("block", "a", "b", "bitmap").join(counts, ["a", "b"]).select("block", "bitmap", "count", "best")
              .groupBy("block").applyInArrow(_return_scores, "block bigint, doc int, n_links bigint, n_best bigint, count_sum bigint"))
    found = stored.where("doc IS NOT NULL").select("block", "doc", "id", "n_a", "n_b", "n_groups", "groups")
    return found.join(scores, ["block", "doc"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_links", "n_best", "count_sum")),
        "groups")


def _return_scores(pairs: pa.Table) -> pa.Table:
    """Sums over the links of each document of a block, from its pairs' bitmaps and counts."""
    pairs = pairs.combine_chunks()
    bitmap = pairs["bitmap"].combine_chunks()
    words = bitmap.flatten().to_numpy()
    row = np.repeat(np.arange(len(bitmap)), np.diff(bitmap.offsets.to_numpy()))
    bits = np.flatnonzero(np.unpackbits((words & 0xFFFFFFFF).astype("<u4").view(np.uint8), bitorder="little"))
    word = bits >> 5
    doc = (words[word] >> 32 & 127) << 5 | bits & 31
    plane, row = words[word] >> 39, row[word]
    times = 1 << np.maximum(plane - 1, 0)
    sums = np.zeros((3, _BLOCK_DOCS), np.int64)
    for k, value in enumerate((times, times * pairs["best"].to_numpy()[row], times * pairs["count"].to_numpy()[row])):
        np.add.at(sums[k], doc, value)
    found = np.flatnonzero(sums[0])
    return pa.table({"block": np.full(len(found), pairs["block"][0].as_py()), "doc": found.astype(np.int32),
                     "n_links": sums[0][found], "n_best": sums[1][found], "count_sum": sums[2][found]})
