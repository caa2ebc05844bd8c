"""Links and components against all pairs in double precision."""

import numpy as np

from tidepool.llm import embedding_dedup
from tidepool.llm.components import connected_components
from tidepool.llm.embedding_dedup import link_near_vectors


def plain(rows, threshold):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in good])
    near = x @ x.T >= threshold
    root = np.arange(len(good))
    for _ in good:
        root = np.where(near, root[None, :], len(good)).min(1)
    ids = [i for i, _ in good]
    low = {r: min(ids[k] for k in np.flatnonzero(root == r)) for r in set(root)}
    out = {i: (0, i, True) for i, _ in rows}
    return out | {i: (int(near[k].sum()) - 1, low[root[k]], low[root[k]] == i) for k, i in enumerate(ids)}


def test_equals_all_pairs(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(60, 40))
    rows = [(int(i) + 10, (centres[rnd.integers(60)] + rnd.normal(size=40) * rnd.choice([0, .1, .2, .3])).astype(np.float32).tolist())
            for i in rnd.permutation(900)]
    rows += [(1, None), (2, [0.0] * 40), (3, [float("nan")] * 40), (4, [None] + [1.0] * 39), (5, [float("inf")] * 40),
             (6, [1.0] * 40), (7, [2.0] * 40), (8, []), (9, [1.0] * 40)]
    others = [(2000, [1.0, 2.0, 3.0]), (2001, [2.0, 4.0, 6.0]), (2002, [3.0, 2.0, 1.0]), (2003, [1.0])]  # of other lengths
    df = spark.createDataFrame(rows + others, "vec_id bigint, embedding array<float>").repartition(6)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(df, tile_rows=100).collect()}
    assert got == plain(rows, .95) | plain(others[:3], .95) | plain(others[3:], .95)


def test_empty(spark):
    df = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id bigint, embedding array<float>")
    assert sorted(map(str, link_near_vectors(df).select("n_links", "kept").collect())) == ["Row(n_links=0, kept=False)", "Row(n_links=0, kept=True)"]
    assert link_near_vectors(df.limit(0)).count() == 0


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(k, 1000) for k in range(1001, 1200)] + [(5000, 5000), (None, 3), (7000, 6999)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {k: 1 for k in range(1, 61)} | {k: 1000 for k in range(1000, 1200)} | {6999: 6999, 7000: 6999}


def test_comparisons_shuffle_no_vectors(spark, monkeypatch):
    plans, store = {}, embedding_dedup.materialize

    def seen(df, path):
        plans[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, path)

    monkeypatch.setattr(embedding_dedup, "materialize", seen)
    df = spark.createDataFrame([(k, [1.0, k % 7 / 9]) for k in range(60)], "vec_id bigint, embedding array<double>")
    assert link_near_vectors(df, tile_rows=2).count() == 60
    assert "Exchange" not in plans["vector-links"]
