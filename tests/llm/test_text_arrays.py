"""Word arrays against regular expressions."""

import re

import numpy as np
import pyarrow as pa

from tidepool.llm import text_arrays
from tidepool.llm.text_arrays import split_words, text_chunks, utf8, windows


def test_words_and_windows(monkeypatch):
    monkeypatch.setattr(text_arrays, "_SEGMENT", 16)
    texts = ["one two", None, "", "three\tfour  Five\n", "one", "x" * 50 + " two one two", "É é two"]
    column = pa.chunked_array([texts[:3], texts[3:]], pa.string())
    data, offsets = utf8(column)
    w = split_words(data, offsets)
    flat = [x for t in texts for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [bytes(data[a:b]).decode() for a, b in zip(w.starts, w.ends)] == flat
    assert len(set(w.hashes.tolist())) == len(set(flat))
    assert w.counts.tolist() == [2, 0, 0, 3, 1, 4, 3]
    h, at = windows(w, 2)
    assert [flat[k] for k in at] == ["one", "three", "four", "x" * 50, "two", "one", "É", "é"]
    assert h[0] == h[5] and len(set(h.tolist())) == 7
    low = split_words(data, offsets, lower=True).hashes
    assert low[4] == split_words(*utf8(pa.array(["five"]))).hashes[0]


def test_chunks_keep_every_row():
    batches = [pa.RecordBatch.from_pydict({"text": ["a" * k for k in range(40)] + [None]})] * 3
    parts = list(text_chunks(batches, "text", limit=100))
    assert sum(p.num_rows for p in parts) == 123
    assert all(p.num_rows == 1 or sum(len(x or "") for x in p["text"].to_pylist()) <= 100 for p in parts)
    assert np.all([p.num_rows > 0 for p in parts])
