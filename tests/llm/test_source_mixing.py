"""The mix against the laws it keeps: targets, whole passes, full slots and texts that are cut from the documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm.source_mixing import draw_counts, mix, pack, permuted, source_targets


def test_targets():
    assert source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, 250 / 3, 500 / 3]  # the first is full
    assert source_targets([10, 1000], [1, 1], 0.5, 2) == [20.0, 485.0]
    assert source_targets([5, 5], [3, 1], 2, 2) == [10.0, 10.0] and source_targets([], [], 1, 2) == []


def test_permutation_is_one(spark):
    for n in (1, 2, 3, 100, 1777):
        rows = spark.range(n).select("id", permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(7)).alias("to")).collect()
        assert sorted(r.to for r in rows) == list(range(n))
        if n > 99:
            assert sum(abs(r.id - r.to) for r in rows) > n * n / 5  # a random permutation moves numbers by n / 3


def test_counts_fill_every_slot():
    counts = draw_counts([1000, 10, 0, 333], 100, 3)
    assert counts.sum(0).tolist() == [1000, 10, 0, 333] and set(counts.sum(1)[:-1]) == {100}
    assert draw_counts([], 100, 3).sum() == 0 and draw_counts([0], 100, 3).tolist() == [[0]]


@pytest.fixture(scope="module")
def documents():
    rnd = random.Random(4)
    source = lambda: rnd.choices(["a", "b", "é", None, "tiny"], [50, 20, 10, 10, 1])[0]
    rows = [(k, " \n".join(f"{k}-{w}" for w in range(int(rnd.paretovariate(0.8) * 5) % 5000)), source()) for k in range(400)]
    return rows + [(900, None, "a"), (901, "  ", "a"), (902, "x", "one word"), (903, None, "no words"), (7, "again", "a"), (7, "again", "a")]


def test_mix(spark, documents):
    df = spark.createDataFrame(documents, "doc_id bigint, text string, source string").repartition(6)
    packed = pack(df, (3, 1, 2), 1.5)
    plain = packed.collect()
    assert len(plain) == len(documents)
    texts = {(r.source, r.first_word): r for r in plain if r["size"]}
    assert len(texts) == sum(1 for r in plain if r["size"]), "documents of a source have places of their own"
    rows = mix(packed, block_words=50, shard_slots=40).collect()
    by_source, by_document, slots = Counter(), Counter(), defaultdict(list)
    for r in rows:
        words = texts[r.source, r.first_word].text.split()
        assert r.text == " ".join(words[r.word:r.word + r.n_words])
        by_source[r.source] += r.n_words
        by_document[r.source, r.first_word] += r.n_words
        slots[r.shard, r.slot].append((r["at"], r.n_words, r.source))
    for r in plain:
        assert by_source[r.source] == int(r.target + 0.5) and r.target <= 2 * r.source_size
    for key, n in by_document.items():
        size, whole = texts[key]["size"], texts[key].target // texts[key].source_size
        assert size * whole <= n <= 2 * size
    shards = defaultdict(set)
    for (shard, slot), pieces in slots.items():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))], "pieces follow each other"
        assert len({p[2] for p in pieces}) == 1 and sum(p[1] for p in pieces) <= 50
        shards[shard].add(slot)
    assert all(slots == set(range(len(slots))) for slots in shards.values())
    again = mix(pack(df.repartition(2), (3, 1, 2), 1.5), block_words=50, shard_slots=40).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string, size string")
    assert mix(pack(empty)).count() == 0
    nothing = spark.createDataFrame([(1, None, "a", "s"), (2, "", None, None)], empty.schema)
    assert [r["size"] for r in pack(nothing).collect()] == [0, 0] and mix(pack(nothing)).count() == 0
