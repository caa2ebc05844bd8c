"""Balance, gapless slots and togetherness of equal texts."""

from collections import defaultdict

from tidepool.llm.sharding import shard_by_bytes


def check(df, shards, slack):
    rows = shard_by_bytes(df, shards).collect()
    sizes, slots, texts = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[r.text].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(x - mean) <= slack * mean for x in sizes.values())
    return rows, texts


def test_equal_bytes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows, texts = check(docs, 16, 0.2)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert sum(len(x) > 1 for x in texts.values()) <= 15


def test_hot_text_is_split_by_id(spark):
    rows = [(k, "same text" if k % 3 else "é" * (k % 50), 1) for k in range(6000)] + [(None, None, 2), (None, None, 3), (5, "", 4)]
    got, texts = check(spark.createDataFrame(rows, "doc_id bigint, text string, slot int").repartition(5), 7, 0.01)
    assert len(got) == 6003 and len(texts["same text"]) > 1


def test_few_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id bigint, text string")
    assert shard_by_bytes(df, 4).count() == 3
    assert shard_by_bytes(df.limit(0), 4).count() == 0
