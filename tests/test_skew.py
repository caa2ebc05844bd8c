"""Jobs on tables where one key holds a third of all rows, checked against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import random

from oracle import assert_matches
from plain_marts import assert_marts
from tidepool.plans import change_jobs, mart_jobs, marts

T = dt.datetime(2024, 1, 1)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_hot_customer_marts(spark, tmp_path):
    # Made-up customers, orders and lines; customer 0 and order 3 are the hot keys.
    rnd = random.Random(7)
    folder = str(tmp_path)
    _write(spark, folder, "customer", [(k, f"c{k}", k % 5, 100.0 + k, ["BUILDING", "MACHINERY", None][k % 3])
                                       for k in range(30)],
           "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    orders = []
    for o in range(600):
        cust = 0 if o % 3 == 0 else rnd.randrange(1, 40)          # customer 0 places a third of all orders
        when = None if o == 5 else T + dt.timedelta(days=rnd.randrange(0, 400))
        orders.append((o, cust, "O", round(rnd.uniform(1, 9000), 2), when, "1-URGENT"))
    _write(spark, folder, "orders", orders, "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
                                            "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string")
    lines = []
    for i in range(2400):
        o = 3 if i % 3 == 0 else rnd.randrange(0, 700)               # order 3 holds a third of all lines
        lines.append((o, rnd.randrange(1, 50), rnd.randrange(1, 20), i % 7, float(rnd.randrange(1, 50)),
                      round(rnd.uniform(1, 5000), 2), rnd.choice([0.0, 0.05, 0.1, None]), 0.02,
                      rnd.choice(["R", "A", "N"]), "O", T + dt.timedelta(days=rnd.randrange(0, 400))))
    _write(spark, folder, "lineitem", lines,
           "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
           "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
           "l_shipdate timestamp_ntz")
    assert_marts(spark, folder)


def test_hot_order_change_log(spark, tmp_path):
    rnd = random.Random(11)
    folder = str(tmp_path)
    cols = ("customer_id string, mfg_plant_id string, order_date timestamp_ntz, order_status string, "
            "product_id string, quantity int, total_price decimal(12,2), unit_price decimal(12,2)")
    _write(spark, folder, "plant_orders", [(k, "c", "1001", T, "New", "p", k, None, None) for k in range(50)],
           "order_id bigint, " + cols)
    changes, seq = [], 0
    for i in range(3000):
        k = 7 if i % 3 == 0 else rnd.randrange(0, 80)
        seq += 1
        op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        payload = (None,) * 8 if op == "DELETE" else ("c", "1001", T, f"s{i}", "p", i, None, None)
        row = (k, op, seq, seq // 3, T + dt.timedelta(minutes=rnd.randrange(0, 500)), rnd.randrange(0, 90), *payload)
        changes.append(row)
        if i % 50 == 0:
            changes.append(row)                                    # delivered twice
    _write(spark, folder, "order_changes", changes,
           "order_id bigint, op string, seq bigint, statement_id bigint, changed_at timestamp_ntz, batch_id bigint, "
           + cols)
    assert_matches(change_jobs.order_upsert(spark, folder), folder, change_jobs.ORDER_UPSERT_SQL)
    assert_matches(change_jobs.order_history_as_of(spark, folder, T + dt.timedelta(minutes=250)), folder,
                   change_jobs._state_sql("changed_at <= TIMESTAMP '2024-01-01 04:10:00'"))
