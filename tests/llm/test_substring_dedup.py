"""Repeated passages against a plain search over all windows."""

import random
import re

from tidepool.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, n):
    first = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for k in range(len(w) - n + 1):
            key = tuple(w[k:k + n])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for k in range(len(w) - n + 1):
            if first[tuple(w[k:k + n])] < i:
                gone |= set(range(k, k + n))
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out)


def test_equals_plain_search(spark):
    rnd = random.Random(5)
    shared = [" ".join(rnd.choices("abcdefgh", k=rnd.randint(10, 60))) for _ in range(6)]
    rows = []
    for i in range(400):  # made-up texts that share passages
        parts = [rnd.choice(shared) if rnd.random() < .4 else "\n".join(f"w{rnd.randint(0, 999)}é" for _ in range(rnd.randint(0, 40)))
                 for _ in range(rnd.randint(0, 6))]
        rows.append((i * 3, "\t ".join(parts)))
    rows += [(5000, None), (5001, ""), (5002, "  \n "), (5003, rows[7][1]), (5003, rows[9][1]), (5004, "x " * 70_000), (5005, "x " * 300)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    got = sorted((r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in remove_repeats(df).collect())
    assert got == plain(rows, 13)


def test_empty_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id bigint, text string, part string, n_words int")
    row = remove_repeats(df).first()
    assert (row.part, row.n_words, row.kept_text) == ("x", 2, "a b")
    assert remove_repeats(df.limit(0)).count() == 0


def test_filtered_result_cuts_each_text_once(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id bigint, text string")
    kept = remove_repeats(df).where("n_removed < n_words")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in kept.collect()] == [1]
