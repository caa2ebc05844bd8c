"""Weights and ranks against counts of joined word runs in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa

from tidepool.llm.target_resampling import WordReader, draw, feature_buckets, weigh


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_buckets(text):
    words = plain_words(text)
    return [crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def texts(seed=1, n=300):
    rnd = random.Random(seed)
    pool = ["the", "The", "a", "Zürich", "ÄB", "x1", "...", "\n", ",", "日本", "\x00", "data-set", "w" * 200, "w" * 63, "w" * 64, "of", "ab", "b"]
    return ["".join(rnd.choice(pool) + rnd.choice(["", " ", "  ", "_"]) for _ in range(rnd.randint(1, 80))) for _ in range(n)]


def test_buckets_equal_joined_runs():
    rows = ["", None, "a", "a b", "A b c", "long" * 50_000, *texts()]
    reader = WordReader(most_words=30)  # fewer than there are, so that some words are never in the dictionary
    for _ in range(2):
        row, bucket, words = feature_buckets(pa.chunked_array([pa.array(rows)]), reader)
        for k, text in enumerate(rows):
            assert sorted(bucket[row == k].tolist()) == sorted(plain_buckets(text)), text
            assert words[k] == len(plain_words(text))
    assert len(reader.words) == 30


def plain_draw(docs, target):
    features = {k: plain_buckets(t) for k, t in docs}
    s, t = Counter(b for x in features.values() for b in x), Counter(b for x in target for b in plain_buckets(x))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows, able = {}, []
    for k, text in docs:
        weight = sum(map(gain, features[k]))
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[k] = [len(features[k]), weight, score, None]
        if len(plain_words(text)) >= 20:
            able.append((-score, k))
    for rank, (_, k) in enumerate(sorted(able)[:20 * len(able) // 100], 1):
        rows[k][3] = rank
    return rows


def test_draw_equals_plain_draw(spark):
    docs, target = list(enumerate(["", None, *texts()])), texts(2, 20)
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    out = draw(weigh(df, spark.createDataFrame([(x,) for x in target], "text string")), 20)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in out.collect()} == plain_draw(docs, target)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, weight string, rank int"
    none, target = spark.createDataFrame([], schema), spark.createDataFrame([("a b",)], "text string")
    assert draw(weigh(none, target), 5).count() == 0
    rows = [(1, "a b c " * 10, "x", 7)] * 4 + [(None, "a b " * 10, None, None)]
    out = draw(weigh(spark.createDataFrame(rows, schema), target.limit(0)), 60).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3] and len({r.score for r in out if r.doc_id == 1}) == 1
