"""Marts on handmade rows: customers without orders, repeated header prices, segment thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plain_marts import assert_marts
from tidepool.plans import marts

# Small made-up order tables for the tests.
CUST = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
ORD = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
       "o_orderpriority string")
LINE = ("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz")
D = dt.datetime(1996, 3, 5)


def _frames(spark):
    customers = spark.createDataFrame([
        (1, "one", 0, 10.0, "BUILDING"), (2, "two", 1, 20.0, "MACHINERY"), (3, "three", 2, 30.0, "AUTOMOBILE"),
        (4, "four", 3, 40.0, "HOUSEHOLD")], CUST)
    orders = spark.createDataFrame([
        (10, 1, "O", 100000.0, D, "1-URGENT"),
        (11, 2, "F", 200000.0, D, "2-HIGH"),
        (12, 3, "F", 500000.0, dt.datetime(1996, 4, 1), "3-MEDIUM")], ORD)
    lines = spark.createDataFrame([
        (10, 5, 7, 1, 2.0, 100.0, 0.1, 0.05, "R", "O", D),
        (10, 6, 8, 2, 3.0, 200.0, 0.0, 0.0, "N", "O", D)], LINE)
    return marts.stg_customer(customers), marts.stg_orders(orders), marts.stg_lineitem(lines)


def test_customer_mart_edge_rows(spark):
    c, o, l = _frames(spark)
    rows = {r["customer_key"]: r for r in marts.customer_insights(c, o, l).collect()}
    assert rows[4]["total_orders"] == 0 and rows[4]["customer_segment"] == "No Orders"
    assert rows[4]["returned_items"] == 0 and rows[4]["return_rate_percent"] is None
    assert rows[4]["lifetime_value"] is None
    # the two-line order counts its header price once per line
    assert rows[1]["lifetime_value"] == Decimal("200000.00")
    assert rows[1]["customer_segment"] == "Medium Value"
    assert rows[1]["total_line_items"] == 2 and rows[1]["returned_items"] == 1
    assert rows[1]["return_rate_percent"] == 50.0
    assert rows[2]["customer_segment"] == "Medium Value" and rows[2]["total_line_items"] == 0
    assert rows[3]["customer_segment"] == "High Value"


def test_header_grain_counts_each_order_once(spark):
    c, o, l = _frames(spark)
    rows = {r["customer_key"]: r for r in marts.customer_insights(c, o, l, header_grain=True).collect()}
    assert rows[1]["lifetime_value"] == Decimal("100000.00")
    assert rows[1]["customer_segment"] == "Low Value"


def test_monthly_mart_month_without_lines(spark):
    c, o, l = _frames(spark)
    rows = marts.monthly_performance(o, l, c).collect()
    assert [r["order_month"] for r in rows] == [dt.date(1996, 3, 1), dt.date(1996, 4, 1)]
    april = rows[1]
    assert april["total_line_items"] == 0 and april["return_rate_percent"] is None
    assert april["on_time_delivery_percent"] is None and april["gross_revenue"] == Decimal("500000.00")
    march = rows[0]
    assert march["total_orders"] == 2 and march["unique_customers"] == 2
    assert march["building_revenue"] > 0 and march["machinery_revenue"] == 0


def test_shared_order_figures_give_the_same_marts(spark, sf001):
    from tidepool.plans import mart_jobs
    s = mart_jobs.staging(spark, sf001)
    figures = marts.order_figures(s["stg_orders"], s["stg_lineitem"])
    a = marts.customer_insights(s["stg_customer"], s["stg_orders"], s["stg_lineitem"])
    b = marts.customer_insights(s["stg_customer"], None, None, order_figures=figures)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = marts.monthly_performance(s["stg_orders"], s["stg_lineitem"], s["stg_customer"])
    d = marts.monthly_performance(None, None, s["stg_customer"], order_figures=figures)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
    report = mart_jobs.build_marts(spark, sf001).collect()
    assert len(report) == len(mart_jobs.MART_TESTS)


def test_marts_equal_plain_computation(spark, sf0001):
    assert_marts(spark, sf0001)
