"""Remove passages that an earlier document already holds.

A window is a run of ``window`` consecutive words of one document. A word goes
if any window over it also stands in a document with a smaller id; overlapping
windows join to the maximal repeats. Windows are judged on the input texts.

How it runs: each task hashes the windows of some thousand documents and settles
those that repeat among them at once, so that however common a passage is, a
task sends it on for one document only. The open windows are exchanged by hash
in packed form; each range of hashes finds the smallest document per window and
answers with the windows that the others lose. The answers join the documents
by id, and the words that remain are put together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import mix, split_words, text_chunks, utf8, windows

_NO_ID = (1 << 63) - 1
_OPEN = "part int, ids binary, sums binary, counts binary, firsts binary, gaps binary, wide binary, hashes binary"
_ANSWERS = "part int, ids binary, sums binary, counts binary, at binary"
_LOST = "_lost_id bigint, _lost_sum bigint, _lost_at binary"
_HASH_BYTES = 7
_LOST_TYPE = pa.schema([("_lost_id", pa.int64()), ("_lost_sum", pa.int64()), ("_lost_at", pa.binary())])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _losers(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for each window that also stands in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    begin = _runs(hashes[order])
    smallest = np.minimum.reduceat(ids[order], begin) if len(begin) else ids[:0]
    lost = np.zeros(len(ids), bool)
    lost[order] = ids[order] > np.repeat(smallest, np.diff(np.append(begin, len(order))))
    return lost


def _thin(ids: np.ndarray, sums: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Of each run of neighbouring windows, every n-th and the last: they cover the same words."""
    step = (np.diff(at.astype(np.int64)) != 1) | (np.diff(ids) != 0) | (np.diff(sums) != 0)
    begin = np.flatnonzero(np.append(True, step)) if len(at) else np.zeros(0, np.int64)
    size = np.diff(np.append(begin, len(at)))
    nth = np.arange(len(at)) - np.repeat(begin, size)
    return np.flatnonzero((nth % n == 0) | (nth == np.repeat(size, size) - 1))


def _by_document(ids: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bytes, bytes, bytes]:
    """Where each document begins among neighbouring windows, and packed ids, checksums and counts."""
    begin = _runs(ids, sums)
    count = np.diff(np.append(begin, len(ids)))
    return begin, ids[begin].tobytes(), sums[begin].astype(np.uint32).tobytes(), count.astype(np.uint32).tobytes()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def _open_windows(n: int, parts: int):
    """Map task: the windows that are open after comparing the documents of one chunk, packed by part."""
    def run(batches):
        turn = TaskContext.get().partitionId()
        for chunk in text_chunks(batches, "text", 8 << 20):
            data, offsets = utf8(chunk["text"])
            words = split_words(data, offsets)
            hashes, at = windows(words, n)
            text = words.text[at]
            ids, sums = chunk["id"].to_numpy()[text], chunk["sum"].to_numpy()[text]
            at = at - words.first[text]
            lost = _losers(hashes, ids)
            rows = []
            if lost.any():
                i, s, p = ids[lost], sums[lost], at[lost]
                keep = _thin(i, s, p, n)
                rows.append((turn % parts, *_by_document(i[keep], s[keep])[1:], p[keep].astype(np.uint32).tobytes(), b"", b"", b""))
                turn += 1
            hashes, ids, sums, at = hashes[~lost], ids[~lost], sums[~lost], at[~lost]
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edge = np.searchsorted(part[order], np.arange(parts + 1))
            for k in range(parts):
                own = order[edge[k]:edge[k + 1]]
                if len(own):
                    i, s, p = ids[own], sums[own], at[own]
                    begin, *documents = _by_document(i, s)
                    gap = np.diff(p, prepend=0)
                    gap[begin] = 0
                    wide = gap[gap > 254].astype(np.uint32)
                    low = hashes[own].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
                    rows.append((k, *documents, p[begin].astype(np.uint32).tobytes(),
                                 np.minimum(gap, 255).astype(np.uint8).tobytes(), wide.tobytes(), low.tobytes()))
            yield _batch(rows, _OPEN)

    return run


def _settle(parts: int):
    """Reduce task: all open windows of one range of hashes; gives what each document loses, packed by document part."""

    def run(batches):
        ids, sums, at, hashes, settled = [], [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                count = np.frombuffer(row["counts"], np.uint32)
                i = np.repeat(np.frombuffer(row["ids"], np.int64), count)
                s = np.repeat(np.frombuffer(row["sums"], np.uint32), count)
                first = np.frombuffer(row["firsts"], np.uint32)
                if not row["hashes"]:
                    settled.append((i, s, first))
                    continue
                gap = np.frombuffer(row["gaps"], np.uint8).astype(np.uint32)
                gap[gap == 255] = np.frombuffer(row["wide"], np.uint32)
                place = np.cumsum(gap, dtype=np.int64)
                ids.append(i)
                sums.append(s)
                at.append((place + np.repeat(first - place[np.cumsum(count) - count], count)).astype(np.uint32))
                full = np.zeros((len(gap), 8), np.uint8)
                full[:, :_HASH_BYTES] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, _HASH_BYTES)
                hashes.append(full.view(np.uint64)[:, 0])
        if ids:
            ids = np.concatenate(ids)
            lost = np.flatnonzero(_losers(np.concatenate(hashes), ids))
            del hashes
            settled.append((ids[lost], np.concatenate(sums)[lost], np.concatenate(at)[lost]))
        for i, s, p in settled:
            part = (mix(i.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edge = _runs(part[order])
            rows = []
            for own in np.split(order, edge[1:]) if len(edge) else ():
                rows.append((int(part[own[0]]), *_by_document(i[own], s[own])[1:], p[own].tobytes()))
            yield _batch(rows, _ANSWERS)

    return run


def _collect(n: int):
    """Reduce task: the lost windows of one part of the documents, one row for each document."""

    def run(batches):
        found = []
        for batch in batches:
            for row in batch.to_pylist():
                count = np.frombuffer(row["counts"], np.uint32)
                found.append((np.repeat(np.frombuffer(row["ids"], np.int64), count),
                              np.repeat(np.frombuffer(row["sums"], np.uint32), count), np.frombuffer(row["at"], np.uint32)))
        if found:
            ids, sums, at = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((at, sums, ids))
            order = order[_thin(ids[order], sums[order], at[order], n)]
            ids, sums, at = ids[order], sums[order].astype(np.int64), at[order]
            begin = _runs(ids, sums)
            yield pa.RecordBatch.from_arrays([pa.array(ids[begin]), pa.array(sums[begin]), pa.array(
                [x.tobytes() for x in np.split(at, begin[1:])], pa.binary())], schema=_LOST_TYPE)

    return run


def _keep_words(n: int):
    @F.arrow_udf("struct<kept_text: string, n_words: bigint, n_removed: bigint>")
    def keep(text: pa.Array, lost: pa.Array) -> pa.Array:
        data, offsets = utf8(text)
        kept, total, removed = [], [], []
        for k, answers in enumerate(lost):
            raw = data[offsets[k]:offsets[k + 1]]
            words = split_words(raw, np.array([0, len(raw)]))
            size = len(words.starts)
            change = np.zeros(size + 1, np.int32)
            at = np.frombuffer(answers.as_py() or b"", np.uint32)
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            stays = np.cumsum(change[:size]) == 0
            own = raw.tobytes()
            kept.append(b" ".join([own[a:b] for a, b in zip(words.starts[stays].tolist(), words.ends[stays].tolist())]))
            total.append(size)
            removed.append(size - int(stays.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["kept_text", "n_words", "n_removed"])

    return keep.asNondeterministic()  # so that a filter on its result doesn't cut every text a second time


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Add ``kept_text`` (the words that stay, joined by one space), ``n_words`` and ``n_removed``.

    A null text has no words and gives an empty ``kept_text``. Ids are integers; a
    null id counts as the largest. Rows with the same id do not take words from each
    other. Columns of ``docs`` that have the name of a new column are replaced.
    """
    spark = docs.sparkSession
    id_, sum_ = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)), F.coalesce(
        F.crc32(F.col(text_col).cast("binary")), F.lit(0))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # A part holds the windows of about 16 MB of text, whatever the corpus.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (16 << 20)))
    packed = docs.select(id_.alias("id"), sum_.alias("sum"), F.col(text_col).alias("text")).mapInArrow(
        _open_windows(window, parts), _OPEN)
    lost = (packed.repartitionById(parts, F.col("part")).mapInArrow(_settle(parts), _ANSWERS)
            .repartitionById(parts, F.col("part")).mapInArrow(_collect(window), _LOST))
    out = (docs.withColumns({"_doc_key": id_, "_doc_sum": sum_})
           .join(lost, (F.col("_doc_key") == F.col("_lost_id")) & (F.col("_doc_sum") == F.col("_lost_sum")), "left")
           .withColumn("_kept", _keep_words(window)(F.col(text_col), F.col("_lost_at"))))
    return (out.withColumns({c: F.col(f"_kept.{c}") for c in ("kept_text", "n_words", "n_removed")})
            .drop("_kept", "_lost_id", "_lost_sum", "_lost_at", "_doc_key", "_doc_sum"))
