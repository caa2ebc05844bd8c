"""Near-duplicate classes against the similarity of all pairs."""

import random

from tidepool.llm import near_duplicates
from tidepool.llm.near_duplicates import least_matches, near_duplicate_classes


def grams(text):
    w = (text or "").split()
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def plain(rows):
    sets = [(i, grams(t)) for i, t in rows]
    root = {i: i for i, _ in rows}
    links = [(i, j) for k, (i, a) in enumerate(sets) for j, b in sets[:k] if a and b and len(a & b) >= .8 * len(a | b)]
    for _ in rows:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_equals_all_pairs(spark):
    rnd = random.Random(2)
    say = lambda k: [f"w{rnd.randint(0, 400)}" for _ in range(k)]
    rows, base = [], [say(rnd.randint(30, 200)) for _ in range(60)]
    for i in range(500):  # made-up near copies: some words of a base text replaced
        words = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 4, 9])):
            words[rnd.randrange(len(words))] = say(1)[0]
        rows.append((i * 2 + 10, " ".join(words)))
    rows += [(1, ""), (2, ""), (3, None), (4, "two words"), (5, "two  words"), (6, "one"), (7, "\n ")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = near_duplicate_classes(df).collect()
    want = plain(rows)
    assert {r.id: r.class_id for r in got} == want
    assert all(r.kept == (r.id == r.class_id) for r in got)
    assert all((r.n_links > 0) == (sum(c == r.class_id for c in want.values()) > 1) for r in got)


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", 40)  # several blocks for a class
    rnd = random.Random(5)
    rows = []
    for group, size in enumerate((150, 20, 3, 2)):
        base = [f"g{group}w{k}" for k in range(120)]
        for _ in range(size):  # made-up near copies: up to three words of the group's text replaced
            words = list(base)
            for _ in range(rnd.randint(0, 3)):
                words[rnd.randrange(120)] = f"x{rnd.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    sets = [grams(t) for _, t in rows]
    want = {i: sum(len(a & b) >= .8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.id: r.n_links for r in got} == want


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id bigint, text string")
    got = sorted(map(tuple, near_duplicate_classes(df).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, None, 0, True)]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_posterior_bound_grows():
    bound = list(least_matches(.8, 1e-6).values())
    assert bound == sorted(bound) and 0 < bound[0] < 20 and bound[-1] < 120
