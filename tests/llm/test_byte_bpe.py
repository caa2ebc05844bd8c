"""Encoding against the tiktoken library, decoding as an exact round trip."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tidepool.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash, decode, encode, merge_bytes, merge_many

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(FILE, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rnd = random.Random(3)
    pool = ["the", "Thatblere", " ", "\n\n", "\t", "'s", "'ll", "12345", "é", "ß", "日本語", "🙂", "$$$", "<|endoftext|>", " ", "a" * 300]
    return ["", " ", "aaaaaaaaaaaaaaaaa", "x" * 20_000] + ["".join(rnd.choices(pool, k=rnd.randint(1, 60))) for _ in range(300)]


def test_equals_library(library):
    with open(FILE, "rb") as f:
        codec = ByteBpe(f.read())
    for t in texts():
        assert codec.encode(t) == library.encode_ordinary(t), t[:80]


def test_perfect_hash():
    table = {str(k).encode(): k for k in range(5000)}
    found = PerfectHash(table)
    assert all(found.get(k) == v for k, v in table.items()) and found.get(b"no") is None
    assert None not in found.slots


def test_frames(spark, library):
    rows = [(k, t) for k, t in enumerate(texts())] + [(None, None), (1, "again")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    out = decode(encode(df, FILE), FILE).collect()
    assert sorted(map(str, [(r.doc_id, r.token_ids) for r in out])) == sorted(map(str, [(i, library.encode_ordinary(t or "")) for i, t in rows]))
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in out)
    assert decode(encode(df.limit(0), FILE), FILE).count() == 0


def test_merging_together_equals_merging_alone():
    with open(FILE, "rb") as f:
        codec = ByteBpe(f.read())
    rnd = random.Random(5)
    words = [bytes(rnd.choices(b"aehinorst ", k=rnd.randint(1, 60))) for _ in range(3000)] + [b"a" * 60]
    ids, sizes = merge_many(codec.byte_rank[list(b"".join(words))], np.array([len(w) for w in words]), codec.table)
    ends = np.cumsum(sizes)
    assert [tuple(ids[b - n:b]) for n, b in zip(sizes, ends)] == [merge_bytes(codec.byte_rank[list(w)].tolist(), codec.pairs) for w in words]
