"""Jobs that build the staging models and marts from a data folder.

Each job takes a session and the folder holding the raw Parquet tables, writes
its tables under the shared work folder and returns the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.quality import DataTest, run_tests, test_report
from tidepool.plans import marts
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_table

# The project's declared data tests over staging models and marts.
MART_TESTS = [
    DataTest("unique", "stg_customer", "customer_key"),
    DataTest("not_null", "stg_customer", "customer_key"),
    DataTest("not_null", "stg_customer", "customer_name"),
    DataTest("not_null", "stg_customer", "account_balance"),
    DataTest("unique", "stg_orders", "order_key"),
    DataTest("not_null", "stg_orders", "order_key"),
    DataTest("not_null", "stg_orders", "customer_key"),
    DataTest("not_null", "stg_orders", "total_price"),
    DataTest("not_null", "stg_orders", "order_date"),
    DataTest("accepted_values", "stg_orders", "order_status", ["O", "F", "P"]),
    DataTest("relationships", "stg_orders", "customer_key",
             parent_model="stg_customer", parent_column="customer_key"),
    DataTest("not_null", "stg_lineitem", "order_key"),
    DataTest("not_null", "stg_lineitem", "line_number"),
    DataTest("not_null", "stg_lineitem", "quantity"),
    DataTest("not_null", "stg_lineitem", "extended_price"),
    DataTest("accepted_values", "stg_lineitem", "return_flag", ["R", "A", "N"]),
    DataTest("accepted_values", "stg_lineitem", "line_status", ["O", "F"]),
    DataTest("relationships", "stg_lineitem", "order_key",
             parent_model="stg_orders", parent_column="order_key"),
    DataTest("unique", "customer_insights", "customer_key"),
    DataTest("not_null", "customer_insights", "customer_key"),
    DataTest("not_null", "monthly_performance", "order_month"),
]


def staging(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The three staging models as lazy views over the raw tables."""
    return {
        "stg_customer": marts.stg_customer(read_table(spark, data_dir, "customer"), clock),
        "stg_orders": marts.stg_orders(read_table(spark, data_dir, "orders"), clock),
        "stg_lineitem": marts.stg_lineitem(read_table(spark, data_dir, "lineitem"), clock),
    }


def stg_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir)["stg_customer"]


def stg_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir)["stg_orders"]


def stg_lineitem_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir)["stg_lineitem"]


def _mart_tests(table: str) -> list[DataTest]:
    return [t for t in MART_TESTS if t.model == table]


def build_customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer mart, run its data tests, return the stored mart."""
    s = staging(spark, data_dir)
    mart = marts.customer_insights(s["stg_customer"], s["stg_orders"], s["stg_lineitem"])
    out = new_work_dir(spark, "customer_insights")
    stored = materialize(mart, f"{out}/mart")
    tests = _mart_tests("customer_insights")
    report = test_report(run_tests({"customer_insights": stored}, tests), tests)
    report.write.mode("overwrite").parquet(f"{out}/test_report")
    return stored


def build_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly mart, run its data tests, return the stored mart by month."""
    s = staging(spark, data_dir)
    mart = marts.monthly_performance(s["stg_orders"], s["stg_lineitem"], s["stg_customer"])
    out = new_work_dir(spark, "monthly_performance")
    stored = materialize(mart, f"{out}/mart")
    tests = _mart_tests("monthly_performance")
    report = test_report(run_tests({"monthly_performance": stored}, tests), tests)
    report.write.mode("overwrite").parquet(f"{out}/test_report")
    return stored.orderBy("order_month")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build of both marts from one pass over the line items; returns the test report.

    The per-order line figures are written once and both marts are derived
    from the stored copy, so the line table is scanned and shuffled once.
    """
    s = staging(spark, data_dir)
    out = new_work_dir(spark, "marts")
    figures = materialize(marts.order_figures(s["stg_orders"], s["stg_lineitem"]), f"{out}/order_figures")
    ci = materialize(marts.customer_insights(s["stg_customer"], None, None, order_figures=figures),
                     f"{out}/customer_insights")
    mp = materialize(marts.monthly_performance(None, None, s["stg_customer"], order_figures=figures),
                     f"{out}/monthly_performance")
    models = dict(s, customer_insights=ci, monthly_performance=mp)
    report = test_report(run_tests(models, MART_TESTS), MART_TESTS)
    return materialize(report, f"{out}/test_report")


def _all_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staging(spark, data_dir)
    models = dict(s)
    models["customer_insights"] = marts.customer_insights(s["stg_customer"], s["stg_orders"], s["stg_lineitem"])
    models["monthly_performance"] = marts.monthly_performance(s["stg_orders"], s["stg_lineitem"], s["stg_customer"])
    return run_tests(models, MART_TESTS)


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the declared data tests; the violations and a pass/fail report are written."""
    out = new_work_dir(spark, "mart_tests")
    violations = materialize(_all_violations(spark, data_dir), f"{out}/violations")
    test_report(violations, MART_TESTS).write.mode("overwrite").parquet(f"{out}/report")
    return violations


def mart_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per declared test."""
    return test_report(_all_violations(spark, data_dir), MART_TESTS)



def _data_tests_sql() -> str:
    """DuckDB statement stating the violations of MART_TESTS over the raw tables."""
    staged = """
WITH stg_customer AS (SELECT c_custkey AS customer_key, c_name AS customer_name,
                             CAST(c_acctbal AS DECIMAL(12,2)) AS account_balance FROM customer),
stg_orders AS (SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
                      CAST(o_totalprice AS DECIMAL(12,2)) AS total_price, CAST(o_orderdate AS DATE) AS order_date
               FROM orders),
stg_lineitem AS (SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_quantity AS quantity,
                        l_extendedprice AS extended_price, l_returnflag AS return_flag, l_linestatus AS line_status
                 FROM lineitem),
customer_insights AS (SELECT customer_key FROM stg_customer),
monthly_performance AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM stg_orders)
"""
    parts = []
    for t in MART_TESTS:
        head = f"SELECT '{t.kind}' AS test_name, '{t.model}' AS model, '{t.column}' AS column_name"
        if t.kind == "unique":
            parts.append(f"{head}, CAST({t.column} AS VARCHAR) AS value, count(*) AS failures FROM {t.model} "
                         f"WHERE {t.column} IS NOT NULL GROUP BY {t.column} HAVING count(*) > 1")
        elif t.kind == "not_null":
            parts.append(f"{head}, NULL AS value, 1 AS failures FROM {t.model} WHERE {t.column} IS NULL")
        elif t.kind == "accepted_values":
            values = ", ".join(f"'{v}'" for v in t.values)
            parts.append(f"{head}, CAST({t.column} AS VARCHAR) AS value, count(*) AS failures FROM {t.model} "
                         f"WHERE {t.column} IS NOT NULL AND {t.column} NOT IN ({values}) GROUP BY {t.column}")
        else:
            parts.append(f"{head}, CAST(c.{t.column} AS VARCHAR) AS value, count(*) AS failures "
                         f"FROM {t.model} c WHERE c.{t.column} IS NOT NULL AND c.{t.column} NOT IN "
                         f"(SELECT {t.parent_column} FROM {t.parent_model} WHERE {t.parent_column} IS NOT NULL) "
                         f"GROUP BY c.{t.column}")
    return staged + "\nUNION ALL\n".join(parts)


MART_DATA_TESTS_SQL = _data_tests_sql()
