"""Usage segments: near the best of several plain k-means runs, and stable at their borders."""

from __future__ import annotations

import numpy as np

from tidepool.operators.segments import segment_rows
from tidepool.plans import subscriber_jobs


def plain_cost(x: np.ndarray, seed: int) -> float:
    centres = x[np.random.default_rng(seed).choice(len(x), 4, replace=False)]
    for _ in range(100):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[near == k].mean(0) if (near == k).any() else centres[k] for k in range(4)])
    return ((x[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_usage_segments(spark, sf0001):
    rows = subscriber_jobs.usage_segments(spark, sf0001).toPandas()
    assert rows["customer_id"].is_unique and set(rows["segment"]) == {1, 2, 3, 4}
    x = rows[["mean_voice", "mean_data", "mean_sms"]].to_numpy()
    x = x / x.std(0)
    own = rows["segment"].to_numpy()
    centres = np.array([x[own == k].mean(0) for k in (1, 2, 3, 4)])
    away = ((x[:, None] - centres) ** 2).sum(2)
    assert (away.argmin(1) + 1 != own).mean() <= 0.01
    assert away[np.arange(len(x)), own - 1].sum() <= 1.05 * min(plain_cost(x, seed) for seed in range(10))
    assert rows.groupby("segment")["mean_data"].mean().is_monotonic_increasing


def test_rows_without_a_number_have_no_segment(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("b", float("nan"), 2.0), ("c", None, 1.0), ("d", 5.0, float("inf"))], "id string, x double, y double")
    assert {r["id"]: r["segment"] for r in segment_rows(rows, ["x", "y"], "x").collect()} == {"a": 1, "b": None, "c": None, "d": None}
    assert segment_rows(rows.limit(0), ["x", "y"], "x").count() == 0
