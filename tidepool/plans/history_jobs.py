"""Jobs over the past states of the plant orders: versions, month-end books, and a feed read in two goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import parse_mail_time
from tidepool.operators.history import states_at, stay_times, stays, validity_periods
from tidepool.plans.change_jobs import KEY
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_table
from tidepool.streaming.feeds import Consumer

# The first moment after each month, as the order system's clock in UTC+3 writes it.
MONTH_ENDS = ["THU, 01 FEB 2024 00:00:00 +0300", "FRI, 01 MAR 2024 00:00:00 +0300", "MON, 01 APR 2024 00:00:00 +0300",
              "WED, 01 MAY 2024 00:00:00 +0300", "SAT, 01 JUN 2024 00:00:00 +0300", "MON, 01 JUL 2024 00:00:00 +0300"]


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state that each order ever had, with its period of validity."""
    versions = validity_periods(read_table(spark, data_dir, "plant_orders"), read_table(spark, data_dir, "order_changes"), KEY)
    return materialize(versions, f"{new_work_dir(spark, 'order_versions')}/versions")


def order_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status at each plant; shows where they get stuck."""
    orders = read_table(spark, data_dir, "plant_orders").select(KEY, "mfg_plant_id", "order_status")
    versions = validity_periods(orders, read_table(spark, data_dir, "order_changes"), KEY, keep_range=True)
    versions = versions.withColumn("status", F.upper(F.trim("order_status")))
    return stay_times(stays(versions, KEY, ["mfg_plant_id", "status"]), ["mfg_plant_id", "status"])


def order_book_month_ends(spark: SparkSession, data_dir: str, month_ends: list[str] = MONTH_ENDS) -> DataFrame:
    """Orders, value and quantity per plant and status at each month end, from one pass over the change log."""
    clocks = [parse_mail_time(F.lit(x)) for x in month_ends]
    columns = ["order_id", "mfg_plant_id", "order_status", "total_price", "quantity"]
    books = states_at(read_table(spark, data_dir, "plant_orders").select(*columns), read_table(spark, data_dir, "order_changes"), KEY,
                      [utc for utc, _ in clocks])
    month = F.coalesce(*[F.when(F.col("cut_off") == utc, F.date_format(local - F.make_dt_interval(secs=F.lit(1)), "yyyy-MM"))
                         for utc, local in clocks])
    return books.groupBy("cut_off", "mfg_plant_id", F.upper(F.trim("order_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(22,2)").alias("order_value"),
        F.sum("quantity").cast("bigint").alias("quantity")).select(
        "cut_off", month.alias("month"), "mfg_plant_id", "status", "orders", "order_value", "quantity")


def order_change_feed_from_offset(spark: SparkSession, data_dir: str, offset: int = 2184) -> DataFrame:
    """Read the change log in two goes: up to arrival ``offset``, which is stored, and then everything since.

    ``read_number`` tells which read a row came with.
    """
    root, changes = new_work_dir(spark, "change_feed"), read_table(spark, data_dir, "order_changes")
    consumer = Consumer(spark, "two_reads", f"{root}/rows", f"{root}/offsets")
    consumer.run(changes, lambda rows: rows.withColumn("read_number", F.lit(1)), upto=offset)
    consumer.run(changes, lambda rows: rows.withColumn("read_number", F.lit(2)))
    read = consumer.read()
    return (changes.limit(0).withColumn("read_number", F.lit(1)) if read is None else read).select("read_number", *changes.columns)


def _books_sql() -> str:
    ends = ", ".join(f"(TIMESTAMP '2024-{m:02}-{d} 21:00:00', '2024-{m:02}')" for m, d in ((1, 31), (2, 29), (3, 31), (4, 30), (5, 31), (6, 30)))
    return f"""
WITH ends(cut_off, month) AS (VALUES {ends}),
last AS (SELECT cut_off, month, c.*, row_number() OVER (PARTITION BY cut_off, order_id ORDER BY changed_at DESC, seq DESC) AS rn
         FROM ends JOIN order_changes c ON changed_at <= cut_off),
book AS (
  SELECT cut_off, month, mfg_plant_id, order_status, total_price, quantity FROM last WHERE rn = 1 AND op <> 'DELETE'
  UNION ALL
  SELECT cut_off, month, mfg_plant_id, order_status, total_price, quantity FROM ends, plant_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = o.order_id AND c.changed_at <= cut_off))
SELECT cut_off, month, mfg_plant_id, upper(trim(order_status)) AS status, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS order_value, CAST(sum(quantity) AS BIGINT) AS quantity
FROM book GROUP BY ALL
"""


ORDER_BOOK_MONTH_ENDS_SQL = _books_sql()

ORDER_VERSIONS_SQL = """
WITH counted AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, changed_at ORDER BY seq DESC) AS rn FROM order_changes) WHERE rn = 1),
states AS (
  SELECT order_id, customer_id, mfg_plant_id, order_date, order_status, product_id, quantity, total_price, unit_price,
         NULL::TIMESTAMP AS valid_from, 'BASE' AS op FROM plant_orders
  UNION ALL
  SELECT order_id, customer_id, mfg_plant_id, order_date, order_status, product_id, quantity, total_price, unit_price, changed_at, op FROM counted),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM states)
SELECT * EXCLUDE (op), valid_to IS NULL AS is_current FROM ended WHERE op <> 'DELETE'
"""

ORDER_CHANGE_FEED_FROM_OFFSET_SQL = "SELECT CASE WHEN batch_id <= 2184 THEN 1 ELSE 2 END AS read_number, * FROM order_changes"

ORDER_STATUS_TIMES_SQL = f"""
WITH versions AS ({ORDER_VERSIONS_SQL}),
named AS (SELECT order_id, mfg_plant_id, upper(trim(order_status, ' ')) AS status, valid_from, valid_to FROM versions),
marked AS (
  SELECT *, coalesce(lag(valid_to) OVER o = valid_from AND lag(mfg_plant_id) OVER o IS NOT DISTINCT FROM mfg_plant_id
                     AND lag(status) OVER o IS NOT DISTINCT FROM status, false) AS goes_on
  FROM named WINDOW o AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS stay FROM marked),
runs AS (
  SELECT order_id, stay, mfg_plant_id, status, bool_or(valid_from IS NULL) AS old, min(valid_from) AS began, bool_or(valid_to IS NULL) AS lasts, max(valid_to) AS ended
  FROM numbered GROUP BY ALL),
timed AS (SELECT *, CASE WHEN NOT old AND NOT lasts THEN epoch_us(ended - began) / 3.6e9 END AS hours FROM runs)
SELECT mfg_plant_id, status, count(*) AS stays, count(*) FILTER (lasts) AS open_stays, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM timed GROUP BY ALL
"""
