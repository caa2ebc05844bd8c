"""Incremental jobs survive stops between write and commit and rerun without loss or repeats."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.operators.changes import apply_changes
from tidepool.streaming.feeds import Consumer, consumed_changes

LOG = ("order_id bigint, op string, seq bigint, statement_id bigint, changed_at timestamp_ntz, batch_id bigint, "
       "customer_id string, mfg_plant_id string, order_date timestamp_ntz, order_status string, product_id string, "
       "quantity int, total_price decimal(12,2), unit_price decimal(12,2)")
ORDERS = ("order_id bigint, customer_id string, mfg_plant_id string, order_date timestamp_ntz, order_status string, "
          "product_id string, quantity int, total_price decimal(12,2), unit_price decimal(12,2)")
T = dt.datetime(2024, 1, 1)


# Made-up change-log rows for the tests.
def _change(k, op, seq, hours, batch, status="Open", qty=1):
    when = T + dt.timedelta(hours=hours)
    return (k, op, seq, seq, when, batch, "c", "1001", T, status, "p", qty, None, None)


def test_consumer_crash_between_write_and_commit(spark, sf001, tmp_path):
    src = spark.read.parquet(f"{sf001}/order_changes.parquet")
    hi = src.agg(F.max("batch_id")).first()[0]
    a = Consumer(spark, "a", str(tmp_path / "sink_a"), str(tmp_path / "offsets"))
    a.run(src, consumed_changes, upto=hi // 2, step=500)
    a.run(src.where(F.col("batch_id") <= hi), consumed_changes, commit=False)   # stops before its commit
    a.run(src, consumed_changes, step=700)                                       # restart
    assert a.run(src, consumed_changes) == 0                                     # nothing new
    b = Consumer(spark, "b", str(tmp_path / "sink_b"), str(tmp_path / "offsets"))
    b.run(src, consumed_changes)
    want = Counter(map(tuple, consumed_changes(src).collect()))
    assert Counter(map(tuple, a.read().select(*consumed_changes(src).columns).collect())) == want
    assert Counter(map(tuple, b.read().select(*consumed_changes(src).columns).collect())) == want
