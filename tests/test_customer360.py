"""Subscriber scoring on handmade rows: both sides of each threshold, empty lists, ties, constants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from tidepool.operators import customer360 as c360

AS_OF = dt.date(2024, 7, 31)
SCHEMA = ("customer_id string, first_name string, last_name string, tenure_months int, satisfaction_score "
          "decimal(3,2), support_tickets_6m int, overdue_amount decimal(8,2), last_payment_date date, nps_score int, "
          "plan_type string, data_gb_30d decimal(8,2), products_owned string, monthly_revenue decimal(8,2)")


# Made-up subscriber rows for the tests.
def _row(cid, tenure=60, sat="4.5", tickets=0, overdue="0", days=10, nps=5, plan="Basic", data="1",
         owned="Mobile Service", revenue="50"):
    return (cid, "First", "Last", tenure, Decimal(sat) if sat is not None else None, tickets,
            Decimal(overdue) if overdue is not None else None, AS_OF - dt.timedelta(days=days), nps, plan,
            Decimal(data), owned, Decimal(revenue))


def test_churn_points_on_both_sides_of_thresholds(spark):
    rows = [_row("a", tenure=5), _row("b", tenure=6), _row("c", tenure=11), _row("d", tenure=12),
            _row("e", tenure=24), _row("f", sat="1.99"), _row("g", sat="2.00"), _row("h", sat="3.99"),
            _row("i", sat="4.00"), _row("j", tickets=4), _row("k", tickets=3), _row("l", tickets=1),
            _row("m", overdue="0.01"), _row("n", days=46), _row("o", days=45), _row("p", sat=None, overdue=None),
            _row("q", tenure=5, sat="1.5", tickets=5, overdue="10", days=50)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["customer_id"]: (r["churn_score"], r["churn_risk"]) for r in c360.churn_risk(df, AS_OF).collect()}
    assert got["a"] == (30, "Medium") and got["b"] == (20, "Low") and got["c"] == (20, "Low")
    assert got["d"][0] == 10 and got["e"][0] == 0
    assert got["f"][0] == 40 and got["g"][0] == 25 and got["h"][0] == 10 and got["i"][0] == 0
    assert got["j"][0] == 25 and got["k"][0] == 15 and got["l"][0] == 0
    assert got["m"][0] == 30 and got["n"][0] == 20 and got["o"][0] == 0 and got["p"][0] == 0
    assert got["q"] == (145, "High")


def test_flags_offers_and_empty_lists(spark):
    rows = [_row("a", tenure=3, sat="2", tickets=3, overdue="5", nps=-1, plan="Premium", data="20",
                 owned="Mobile Service, Internet,"),
            _row("b", plan="Enterprise", owned="Mobile Service,Unlimited Data,International Roaming,Internet,"
                                               "TV Service,Home Security"),
            _row("c", owned="")]
    df = spark.createDataFrame(rows, SCHEMA)
    flags = {r["customer_id"]: r["risk_factors"] for r in c360.risk_factors(df).collect()}
    assert flags["a"] == ["new_customer", "low_satisfaction", "high_support_activity", "overdue_payment",
                          "negative_nps"]
    assert flags["b"] == []
    owned = {r["customer_id"]: r["o"] for r in df.select("customer_id", c360.owned_products_col().alias("o")).collect()}
    offers = {r["customer_id"]: r["recommended"] for r in c360.product_recommendations(df).collect()}
    assert owned["a"] == ["Mobile Service", "Internet"] and owned["c"] == []
    assert offers["a"] == ["Unlimited Data Plan", "International Package", "Device Upgrade"]
    assert offers["b"] == ["Device Upgrade"]
    assert offers["c"] == ["International Package", "Device Upgrade", "Home Internet"]


def test_box_summary_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 10.0, 2.5, 2.5, 0.0]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", 5.0), ("x", None)], "g string, v double")
    rows = {r["g"]: r for r in c360.box_summary(df, "g", "v").collect()}
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    x = rows["x"]
    assert (x["q1"], x["median"], x["q3"]) == (q1, med, q3) and x["n"] == len(values)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert x["outliers"] == sum(1 for v in values if v < lo or v > hi)
    assert x["upper_whisker"] == max(v for v in values if v <= hi)
    assert rows["y"]["q1"] == rows["y"]["q3"] == 5.0 and rows["y"]["outliers"] == 0


def test_histogram_constant_and_max_in_last_bin(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    rows = c360.histograms(df, {"a": (2, None), "b": (3, None)}).collect()
    a = {r["bin"]: r["count"] for r in rows if r["column_name"] == "a"}
    b = {r["bin"]: r["count"] for r in rows if r["column_name"] == "b"}
    assert a == {1: 1, 2: 2} and b == {1: 3, 2: 0, 3: 0}


def test_corr_constant_column_is_null(spark):
    rows = [_row(str(i), tenure=10 + i, tickets=2, sat=str(1 + i % 4)) for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in c360.risk_corr_matrix(df, AS_OF).collect()}
    assert got[("support_tickets_6m", "support_tickets_6m")] is None
    assert got[("tenure_months", "support_tickets_6m")] is None
    assert got[("tenure_months", "tenure_months")] == 1.0
    assert got[("tenure_months", "satisfaction_score")] == got[("satisfaction_score", "tenure_months")]
    assert len(got) == 25


def test_worklist_positions_are_contiguous(spark):
    rows = [_row(f"c{i:03d}", tenure=1, sat="1", revenue=str(10 + i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = c360.high_risk_worklist(df, AS_OF).collect()
    assert [r["position"] for r in got] == list(range(1, 51))
    keys = [(-float(r["monthly_revenue"]), r["customer_id"]) for r in got]
    assert keys == sorted(keys)
