"""Both marts computed row by row in plain Python, from the meaning of their columns."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tidepool.plans import mart_jobs

CENT = Decimal("0.01")


def _money(value):
    return None if value is None else Decimal(repr(value)).quantize(CENT)


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _mean(values):
    known = [v for v in values if v is not None]
    return float(sum(known)) / len(known) if known else None


def _percent(part, whole):
    return 100.0 * float(part) / float(whole) if whole else None


class Line:
    def __init__(self, r):
        self.quantity, self.price, self.discount, tax = (_money(r[f"l_{c}"]) for c in ("quantity", "extendedprice", "discount", "tax"))
        known = None not in (self.price, self.discount)
        self.net = self.price * (1 - self.discount) if known else None
        self.gross = self.net * (1 + tax) if known and tax is not None else None
        self.returned = r["l_returnflag"] == "R"
        self.shipped = r["l_shipdate"] is not None
        self.late = 30 - (r["l_orderkey"] + r["l_linenumber"]) % 61 if self.shipped else None
        self.delivery = 1 + r["l_partkey"] % 30 if self.shipped and r["l_partkey"] is not None else None


def _tables(folder):
    return (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("customer", "orders", "lineitem"))


def plain_marts(folder):
    """(customer mart by key, monthly mart by month). An order's price counts once for each of its lines."""
    customers, orders, lines = _tables(folder)
    of_order, of_customer, of_month = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in lines:
        of_order[r["l_orderkey"]].append(Line(r))
    segment = {c["c_custkey"]: c["c_mktsegment"] for c in customers}
    for o in orders:
        day = o["o_orderdate"] and o["o_orderdate"].date()
        entry = (o["o_orderkey"], o["o_custkey"], day, _money(o["o_totalprice"]), of_order[o["o_orderkey"]])
        of_customer[o["o_custkey"]].append(entry)
        of_month[day and day.replace(day=1)].append(entry)

    def common(entries):
        own = [x for e in entries for x in e[4]]
        prices = [e[3] for e in entries for _ in range(max(1, len(e[4])))]
        returned = sum(x.returned for x in own)
        return own, prices, {"total_orders": len(entries), "total_line_items": len(own), "avg_order_value": _mean(prices),
                             "avg_discount_rate": _mean(x.discount for x in own), "returned_items": returned,
                             "return_rate_percent": _percent(returned, len(own))}

    insights = {}
    for c in customers:
        own, prices, row = common(of_customer[c["c_custkey"]] if c["c_custkey"] is not None else [])
        value, days = _total(prices), [e[2] for e in of_customer[c["c_custkey"]] if e[2]]
        level = "No Orders" if not value or value <= 0 else "Low Value" if value < 200000 else "Medium Value" if value < 500000 else "High Value"
        insights[c["c_custkey"]] = row | {
            "lifetime_value": value, "first_order_date": min(days, default=None), "last_order_date": max(days, default=None),
            "total_quantity_ordered": _total(x.quantity for x in own), "total_revenue_with_tax": _total(x.gross for x in own),
            "customer_segment": level}
    months = {}
    for month, entries in of_month.items():
        own, prices, row = common(entries)
        by_segment = {s: sum(x.gross or 0 for e in entries if segment.get(e[1]) == s for x in e[4]) for s in ("BUILDING", "AUTOMOBILE", "MACHINERY")}
        months[month] = row | {
            "unique_customers": len({e[1] for e in entries} - {None}), "total_quantity_sold": _total(x.quantity for x in own),
            "gross_revenue": _total(prices), "net_revenue": _total(x.net for x in own), "revenue_with_tax": _total(x.gross for x in own),
            "discount_impact_percent": _percent(sum(x.price * x.discount for x in own if x.net is not None), _total(x.price for x in own)),
            "avg_delivery_days": _mean(x.delivery for x in own), "late_shipments": sum(x.shipped and x.late > 0 for x in own),
            "on_time_delivery_percent": _percent(sum(x.shipped and x.late <= 0 for x in own), sum(x.shipped for x in own)),
            **{f"{s.lower()}_revenue": v for s, v in by_segment.items()}}
    return insights, months


def assert_marts(spark, folder):
    insights, months = plain_marts(folder)
    for job, key, want in ((mart_jobs.build_customer_insights, "customer_key", insights), (mart_jobs.build_monthly_performance, "order_month", months)):
        rows = job(spark, folder).collect()
        assert len(rows) == len(want)
        for r in rows:
            for name, value in want[r[key]].items():
                if name.endswith("percent") and value is not None:  # rounded to two places
                    assert r[name] == pytest.approx(value, abs=0.00501), (r[key], name)
                elif isinstance(value, float):
                    assert r[name] == pytest.approx(value, rel=1e-9), (r[key], name)
                else:
                    assert r[name] == value, (r[key], name)
