"""Loading customers and the invoices that know them only by email.

Both tables number their rows. A run that was stopped is started again: a table that already has rows is left as it is,
and each table is written in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changes import resolve_keys
from tidepool.plans.change_jobs import insert_with_identity
from tidepool.sources.tables import read_if_written

CUSTOMERS = "customer_key bigint, email string, first_name string, last_name string"
INVOICES = "invoice_key bigint, customer_key bigint, month string, amount decimal(10,2)"


def _load_once(spark: SparkSession, path: str, schema: str, key: str, rows: DataFrame) -> DataFrame:
    """Insert ``rows`` with identity keys, unless the table has rows."""
    table = read_if_written(spark, path)
    if table is None:
        spark.createDataFrame([], schema).write.parquet(path)
    elif not table.isEmpty():
        return table
    return insert_with_identity(path, rows, key, {})


def load_customers(spark: SparkSession, people: DataFrame, root: str) -> DataFrame:
    """One customer per email of ``people``; of several with one email, that with the least ``customer_id``."""
    found = people.where("email IS NOT NULL").groupBy("email").agg(F.min(F.struct("customer_id", "first_name", "last_name")).alias("p"))
    return _load_once(spark, f"{root}/customers", CUSTOMERS, "customer_key", found.select("email", "p.first_name", "p.last_name"))


def load_invoices(spark: SparkSession, invoices: DataFrame, root: str) -> DataFrame:
    """Insert ``invoices`` (email, month, amount) with the key of the customer who has the email.

    Others are written to the quarantine table. The customers must be loaded already.
    """
    customers = spark.read.parquet(f"{root}/customers")
    written = read_if_written(spark, f"{root}/invoices")
    if written is None or written.isEmpty():
        invoices.join(customers, "email", "left_anti").write.mode("overwrite").parquet(f"{root}/rejected_invoices")
    return _load_once(spark, f"{root}/invoices", INVOICES, "invoice_key", resolve_keys(invoices, customers, "email", "customer_key"))


def load_by_email(spark: SparkSession, people: DataFrame, invoices: DataFrame, root: str) -> DataFrame:
    """Load the customers and then their invoices; the invoices with their customers' names."""
    customers = load_customers(spark, people, root)
    return load_invoices(spark, invoices, root).join(customers, "customer_key").select(
        "invoice_key", "customer_key", "email", "first_name", "last_name", "month", "amount")
