"""Staging models and the two reporting marts over the order tables.

The staging models rename and type the raw customer, order and line tables
(money to ``decimal(12,2)``, time stamps to dates) and add a load stamp. The
marts join them and aggregate:

* ``customer_insights``: one row per customer with order, line and return
  figures and a value segment.
* ``monthly_performance``: one row per order month with volume, revenue,
  discount, return, shipping and segment figures.

Both marts keep the established figures of the original model: an order's
header price is counted once per line item, because the model sums the header
price after joining the lines. ``header_grain=True`` gives per-order figures.

Scale: line items are first reduced to one row per order (map-side partial
aggregation, one shuffle on the order key); that small per-order frame is
joined to orders on the same key and then grouped by customer or month. The
line table is never joined row by row to a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import exact_mean, run_clock, safe_percent

MONEY = "decimal(12,2)"


def stg_customer(raw: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Raw customers renamed; address, phone and comment are absent and null."""
    return raw.select(
        F.col("c_custkey").cast("bigint").alias("customer_key"),
        F.col("c_name").alias("customer_name"),
        F.lit(None).cast("string").alias("customer_address"),
        F.col("c_nationkey").cast("int").alias("nation_key"),
        F.lit(None).cast("string").alias("phone_number"),
        F.col("c_acctbal").cast(MONEY).alias("account_balance"),
        F.col("c_mktsegment").alias("market_segment"),
        F.lit(None).cast("string").alias("customer_comment"),
        run_clock(clock).alias("loaded_at"),
    )


def stg_orders(raw: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Raw orders renamed, with order month and year as first days."""
    order_date = F.col("o_orderdate").cast("date")
    return raw.select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("o_custkey").cast("bigint").alias("customer_key"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_totalprice").cast(MONEY).alias("total_price"),
        order_date.alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"),
        F.lit(None).cast("string").alias("order_clerk"),
        F.lit(0).cast("int").alias("ship_priority"),
        F.lit(None).cast("string").alias("order_comment"),
        F.trunc(order_date, "month").alias("order_month"),
        F.trunc(order_date, "year").alias("order_year"),
        run_clock(clock).alias("loaded_at"),
    )


def stg_lineitem(raw: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Raw line items renamed, with prices after discount and tax and lateness.

    The source has no commit or receipt dates; they are derived from the ship
    date and the keys so that the lateness figures have inputs.
    """
    ship = F.col("l_shipdate").cast("date")
    commit = F.date_add(ship, (F.pmod(F.col("l_orderkey") + F.col("l_linenumber"), F.lit(61)) - 30).cast("int"))
    receipt = F.date_add(ship, (F.lit(1) + F.pmod(F.col("l_partkey"), F.lit(30))).cast("int"))
    price = F.col("l_extendedprice").cast(MONEY)
    discount = F.col("l_discount").cast(MONEY)
    tax = F.col("l_tax").cast(MONEY)
    discounted = price * (F.lit(1) - discount)
    final = discounted * (F.lit(1) + tax)
    return raw.select(
        F.col("l_orderkey").cast("bigint").alias("order_key"),
        F.col("l_partkey").cast("bigint").alias("part_key"),
        F.col("l_suppkey").cast("bigint").alias("supplier_key"),
        F.col("l_linenumber").cast("int").alias("line_number"),
        F.col("l_quantity").cast(MONEY).alias("quantity"),
        price.alias("extended_price"),
        discount.alias("discount"),
        tax.alias("tax"),
        F.col("l_returnflag").alias("return_flag"),
        F.col("l_linestatus").alias("line_status"),
        ship.alias("ship_date"),
        commit.alias("commit_date"),
        receipt.alias("receipt_date"),
        F.lit(None).cast("string").alias("ship_instructions"),
        F.lit(None).cast("string").alias("ship_mode"),
        F.lit(None).cast("string").alias("line_comment"),
        discounted.cast("decimal(38,6)").alias("discounted_price"),
        final.cast("decimal(38,6)").alias("final_price"),
        F.trunc(ship, "month").alias("ship_month"),
        F.trunc(ship, "year").alias("ship_year"),
        F.datediff(ship, commit).alias("days_late_early"),
        F.datediff(receipt, ship).alias("delivery_days"),
        run_clock(clock).alias("loaded_at"),
    )


def _lines_per_order(lines: DataFrame) -> DataFrame:
    """Reduce staged line items to one row of partial figures per order key."""
    return lines.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("line_number").alias("n_line_numbers"),
        F.sum("quantity").alias("sum_quantity"),
        F.sum("final_price").alias("sum_final"),
        F.sum("discounted_price").alias("sum_discounted"),
        F.sum("extended_price").alias("sum_extended"),
        F.sum(F.col("extended_price") * F.col("discount")).alias("sum_ext_disc"),
        F.sum("discount").alias("sum_discount"),
        F.count("discount").alias("n_discount"),
        F.count_if(F.col("return_flag") == "R").alias("n_returned"),
        F.sum("delivery_days").alias("sum_delivery"),
        F.count("delivery_days").alias("n_delivery"),
        F.count_if(F.col("days_late_early") > 0).alias("n_late"),
        F.count_if(F.col("days_late_early") <= 0).alias("n_on_time"),
        F.count("ship_date").alias("n_shipped"),
    )


def order_figures(orders: DataFrame, lines: DataFrame, header_grain: bool = False) -> DataFrame:
    """Orders with their per-order line figures, shared by both marts (see ``_orders_with_lines``)."""
    return _orders_with_lines(orders, lines, header_grain)


def _orders_with_lines(orders: DataFrame, lines: DataFrame, header_grain: bool) -> DataFrame:
    """Orders left-joined to their per-order line figures.

    ``weight`` is the number of joined rows the order stands for in a
    row-by-row left join (its line count, or 1 without lines). With
    ``header_grain`` every order counts once.
    """
    per_order = _lines_per_order(lines)
    joined = orders.drop("loaded_at").join(per_order, "order_key", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    weight = F.lit(1) if header_grain else F.greatest(n_rows, F.lit(1))
    return joined.withColumn("weight", weight.cast("bigint"))


def _price_figures() -> tuple[Column, Column]:
    """Sum and mean of the header price over the weighted joined rows."""
    weight = F.col("weight")
    total = F.sum(F.col("total_price") * weight)
    counted = F.sum(F.when(F.col("total_price").isNotNull(), weight))
    return total, exact_mean(total, counted)


def customer_insights(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                      header_grain: bool = False, order_figures: DataFrame | None = None) -> DataFrame:
    """One row per customer: orders, lines, returns and a value segment.

    Order figures are aggregated per customer key first (partial aggregation
    absorbs a customer with a very large share of orders), then joined one to
    one to the customers, so the customer join never meets a skewed key.
    """
    ow = order_figures if order_figures is not None else _orders_with_lines(orders, lines, header_grain)
    lifetime, avg_order = _price_figures()
    per_customer = ow.groupBy("customer_key").agg(
        F.count("order_key").alias("total_orders"),
        lifetime.alias("_lifetime"),
        avg_order.alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("n_line_numbers").alias("_lines"),
        F.sum("sum_quantity").alias("_quantity"),
        F.sum("sum_final").alias("_final"),
        exact_mean(F.sum("sum_discount"), F.sum("n_discount")).alias("avg_discount_rate"),
        F.sum("n_returned").alias("_returned"),
    )
    joined = customers.select("customer_key", "customer_name", "market_segment", "account_balance").join(
        per_customer, "customer_key", "left")
    out = joined.select(
        "customer_key", "customer_name", "market_segment", "account_balance",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("_lifetime").cast("decimal(22,2)").alias("lifetime_value"),
        "avg_order_value", "first_order_date", "last_order_date",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("total_line_items"),
        F.col("_quantity").cast("decimal(22,2)").alias("total_quantity_ordered"),
        F.col("_final").cast("decimal(38,6)").alias("total_revenue_with_tax"),
        "avg_discount_rate",
        F.coalesce(F.col("_returned"), F.lit(0)).cast("bigint").alias("returned_items"),
    )
    value = F.col("lifetime_value")
    return out.withColumn(
        "return_rate_percent", safe_percent(F.col("returned_items"), F.col("total_line_items"))
    ).withColumn(
        "customer_segment",
        F.when(value >= 500000, "High Value").when(value >= 200000, "Medium Value")
         .when(value > 0, "Low Value").otherwise("No Orders"),
    )


def monthly_performance(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                        header_grain: bool = False, order_figures: DataFrame | None = None) -> DataFrame:
    """One row per order month, ascending: volume, revenue, returns, shipping, segments.

    Figures are first summed per (month, customer), which also yields the
    distinct customer count without a distinct aggregate; only that reduced
    frame is joined to the customers for their segment, then summed per month.
    """
    ow = order_figures if order_figures is not None else _orders_with_lines(orders, lines, header_grain)
    weight = F.col("weight")
    per_cust = ow.groupBy("order_month", "customer_key").agg(
        F.count("order_key").alias("orders"),
        F.sum("n_line_numbers").alias("line_items"),
        F.sum("sum_quantity").alias("quantity"),
        F.sum(F.col("total_price") * weight).alias("gross"),
        F.sum(F.when(F.col("total_price").isNotNull(), weight)).alias("priced_rows"),
        F.sum("sum_discounted").alias("net"),
        F.sum("sum_final").alias("final"),
        F.sum("sum_discount").alias("discount"),
        F.sum("n_discount").alias("n_discount"),
        F.sum("sum_ext_disc").alias("ext_disc"),
        F.sum("sum_extended").alias("extended"),
        F.sum("n_returned").alias("returned"),
        F.sum("sum_delivery").alias("delivery"),
        F.sum("n_delivery").alias("n_delivery"),
        F.sum("n_late").alias("late"),
        F.sum("n_on_time").alias("on_time"),
        F.sum("n_shipped").alias("shipped"),
    )
    joined = per_cust.join(customers.select("customer_key", "market_segment"), "customer_key", "left")
    line_items = F.coalesce(F.sum("line_items"), F.lit(0))
    returned = F.coalesce(F.sum("returned"), F.lit(0))

    def segment_revenue(name: str) -> Column:
        return F.sum(F.when(F.col("market_segment") == name, F.col("final")).otherwise(F.lit(0))
                     ).cast("decimal(38,6)")

    agg = joined.groupBy("order_month").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count("customer_key").alias("unique_customers"),
        line_items.cast("bigint").alias("total_line_items"),
        F.sum("quantity").cast("decimal(22,2)").alias("total_quantity_sold"),
        F.sum("gross").cast("decimal(22,2)").alias("gross_revenue"),
        F.sum("net").cast("decimal(38,4)").alias("net_revenue"),
        F.sum("final").cast("decimal(38,6)").alias("revenue_with_tax"),
        exact_mean(F.sum("gross"), F.sum("priced_rows")).alias("avg_order_value"),
        exact_mean(F.sum("discount"), F.sum("n_discount")).alias("avg_discount_rate"),
        safe_percent(F.sum("ext_disc"), F.sum("extended")).alias("discount_impact_percent"),
        returned.cast("bigint").alias("returned_items"),
        safe_percent(returned, line_items).alias("return_rate_percent"),
        exact_mean(F.sum("delivery"), F.sum("n_delivery")).alias("avg_delivery_days"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_shipments"),
        safe_percent(F.sum("on_time"), F.sum("shipped")).alias("on_time_delivery_percent"),
        segment_revenue("BUILDING").alias("building_revenue"),
        segment_revenue("AUTOMOBILE").alias("automobile_revenue"),
        segment_revenue("MACHINERY").alias("machinery_revenue"),
    )
    return agg.orderBy("order_month")
