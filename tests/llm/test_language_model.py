"""Word scores against plain counting; the bit model against the laws of probability and held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def test_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm, "_FREQUENT", 500)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n "), (-4, "THE the É é"), (-4, "zzz")], docs.schema)
    docs = docs.union(odd)
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    got = lm.score(docs, docs.where(~held)).collect()
    rows = [(i, WORD.findall((t or "").translate(LOWER)), h) for i, t, h in docs.select("doc_id", "text", held).collect()]
    count = Counter(w for _, words, h in rows if not h for w in [*words, "\n"])
    n, v = sum(count.values()), len(count)
    want = sorted((i, len(w) + 1, sum(count[x] > 0 for x in [*w, "\n"]), round(sum(math.log10((count[x] + 1) / (n + v + 1)) for x in [*w, "\n"]), 4))
                  for i, w, _ in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    assert all(r.score < 0 for r in got)
    assert lm.score(docs.limit(0), docs.limit(0)).count() == 0


def test_next_byte_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([(k, f"abc cab {k % 7} bca") for k in range(300)], "doc_id int, text string")
    model = lm.train(docs)
    whole = 10 ** lm.text_log10(pa.array(["abc ca"]), model)[0]
    stream = np.array([*b"abc ca", 0], np.uint8)
    total = 0
    for byte in range(256):  # all bytes that can follow
        stream[-1] = byte
        begins, bit, slots = lm._events(stream, model["paths"])
        refined = lm._mixed(*lm._inputs(slots, model), model)[1].astype(float)
        total += np.exp(-np.log1p(np.exp(np.where(bit == 1, -refined, refined)))[begins[6]:].sum())
    assert abs(total - 1) < 1e-6 and 0 < whole < 1


def test_tuning_texts_are_different_and_have_words(spark):
    texts = [None] * 3000 + ["", " \n "] * 500 + ["the same text"] * 3000 + [f"text number {k}" for k in range(2000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    model = lm.train(docs)
    # The weights are learned from one copy of every text with words.
    stream, _ = lm.byte_stream(pa.array(sorted({t for t in texts if t and t.strip()})))
    assert model["learned_bits"] == len(lm._events(stream, model["paths"])[1])
    # All copies of a text are counted.
    model = lm.train(spark.createDataFrame([("ab",)] * 9, "text string"))
    _, bit, slots = lm._events(np.frombuffer(b"ab\n", np.uint8), model["paths"])
    assert np.allclose(np.abs(model["odds"][0][slots[0]]), np.log(9.1 / 0.1))


def test_neighbours_do_not_matter(spark):
    docs = spark.createDataFrame([(k, f"abc cab {k % 7} bca") for k in range(50)], "doc_id int, text string")
    model = lm.train(docs)
    texts = ["abc", "", "cab 1", "A b  c", None, "x" * 900]
    together = lm.text_log10(pa.array(texts), model)
    assert np.allclose(together, [lm.text_log10(pa.array([t], pa.string()), model)[0] for t in texts])


def test_long_texts_are_scored_in_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"abc cab {k % 7} bca", 5, "x") for k in range(50)], "doc_id int, text string, score int, n_tokens string")
    model = lm.train(docs)
    texts = pa.array(["abc cab bca " * 400, "short one", "cab " * 90])
    whole = lm.text_log10(texts, model)
    monkeypatch.setattr(lm, "_CHUNK", 300)
    assert np.allclose(whole, lm.text_log10(texts, model))
    # Columns of the input give way to new ones of the same name.
    assert lm.score(docs, docs).columns == ["doc_id", *lm._SCORES]


def test_held_out_texts_beat_the_word_model(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    ours, base, size = lm.score(docs, docs.where(~held)).where(held).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print("log10 a token", ours / size, base / size)
    assert ours > base
