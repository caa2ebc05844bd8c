"""Benchmark hits against a plain search of every window."""

import random
import re

from tidepool.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        b = words(t)
        n = min(13, len(b))
        wanted = {tuple(b[k:k + n]) for k in range(len(b) - n + 1)} if n else set()
        for k in range(len(w) - n + 1 if n else 0):
            if tuple(w[k:k + n]) in wanted:
                hit |= set(range(k, k + n))
                found.add(str(item))
    return len(w), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(w)


def test_equals_plain_search(spark):
    rnd = random.Random(9)
    say = lambda n: " ".join(rnd.choices(["red", "Blue", "É", "four4", "up"], k=n))
    items = [(k, say(rnd.randint(13, 40))) for k in range(20)]  # made-up benchmark questions
    items += [(30, "short item only"), (31, "Blue, É up red up red up"), (32, None), (33, "?!"), (30, "twice the same id")]
    docs = []
    for k in range(300):
        parts = [say(rnd.randint(0, 60))]
        for _ in range(rnd.randint(0, 2)):
            b = words(rnd.choice(items)[1])
            a = rnd.randint(0, 8)
            parts += [", ".join(b[a:a + rnd.randint(5, 30)]).upper().replace("É", "É"), say(rnd.randint(0, 50))]
        docs.append((k, "\n".join(parts)))
    docs += [(None, None), (None, "short item only"), (400, ""), (400, "a short ITEM only b"), (401, docs[3][1]), (3, docs[3][1])]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    out = find_contamination(df, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    got = [(r.doc_id, r.text, r.n_words, r.n_hit, r["items"], r.contaminated) for r in out]
    assert sorted(map(str, got)) == sorted(str((i, t, *plain(t, items))) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id bigint, text string, items string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    row = find_contamination(docs, none).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
    assert find_contamination(docs.limit(0), none).count() == 0
