"""Jobs over the plant orders table and its change log.

``plant_orders`` is the state before all changes; ``order_changes`` is the
change log (insert, update, delete; ordered by changed_at then seq; arrival in
``batch_id``). Jobs write their tables under the shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import ntz_literal
from tidepool.operators import changes as ch
from tidepool.operators.ranking import global_position
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize, read_if_written, read_table

KEY = "order_id"
ORDER_COLUMNS = ["order_id", "customer_id", "mfg_plant_id", "order_date", "order_status", "product_id",
                 "quantity", "total_price", "unit_price"]
AS_OF = dt.datetime(2024, 4, 1)
STATEMENT = 100


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_orders")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant orders with the whole change log applied."""
    return ch.apply_changes(_orders(spark, data_dir), _changes(spark, data_dir), KEY)


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and write the new orders table in place of the old one."""
    out = new_work_dir(spark, "plant_orders")
    return materialize(current_orders(spark, data_dir), f"{out}/current")


def _record(table: DataFrame, affected: DataFrame, op: str, history_path: str) -> None:
    """Append change-log rows for one statement to the table's history."""
    spark = table.sparkSession
    written = read_if_written(spark, history_path)
    last = (0, 0) if written is None else written.agg(F.max("seq"), F.max("statement_id")).first()
    seq0, stmt = (last[0] or 0) + 1, (last[1] or 0) + 1
    ch.change_records(affected, KEY, op, stmt, seq0).write.mode("append").parquet(history_path)


def update_where_job(spark: SparkSession, data_dir: str, predicate=None, assignments=None) -> DataFrame:
    """Set order_status to 'Delivered' on shipped orders dated before 2023-07-01, with history."""
    predicate = predicate if predicate is not None else (
        (F.col("order_status") == "Shipped") & (F.col("order_date") < ntz_literal(dt.datetime(2023, 7, 1))))
    assignments = assignments or {"order_status": F.lit("Delivered")}
    out = new_work_dir(spark, "plant_orders_update")
    table = materialize(_orders(spark, data_dir), f"{out}/table_v0")
    updated = materialize(ch.update_where(table, predicate, assignments), f"{out}/table_v1")
    changed = ch.update_where(ch.matching(table, predicate), predicate, assignments)
    _record(table, changed, "UPDATE", f"{out}/history")
    return updated


def delete_where_job(spark: SparkSession, data_dir: str, predicate=None) -> DataFrame:
    """Remove cancelled orders (status trimmed and upper-cased), with history."""
    predicate = predicate if predicate is not None else (F.upper(F.trim(F.col("order_status"))) == "CANCELLED")
    out = new_work_dir(spark, "plant_orders_delete")
    table = materialize(_orders(spark, data_dir), f"{out}/table_v0")
    remaining = materialize(ch.delete_where(table, predicate), f"{out}/table_v1")
    _record(table, ch.matching(table, predicate), "DELETE", f"{out}/history")
    return remaining


def truncate_reload(table_path: str, new_rows: DataFrame, staging_path: str) -> DataFrame:
    """Empty a table and insert new rows, keeping its column names, order and types.

    The caller names the table to replace; its old files are replaced. The
    new rows are staged first (under ``staging_path``), since they may be
    computed from the table being replaced.
    """
    spark = new_rows.sparkSession
    schema = spark.read.parquet(table_path).schema
    staged = materialize(new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]), staging_path)
    staged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def orders_truncate_reload(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Reload the orders table with the current orders from the change log."""
    out = new_work_dir(spark, "plant_orders_reload")
    _orders(spark, data_dir).write.mode("overwrite").parquet(f"{out}/table")
    result = None
    for run in range(runs):
        table = spark.read.parquet(f"{out}/table")
        result = truncate_reload(f"{out}/table", ch.apply_changes(table, _changes(spark, data_dir), KEY),
                                 f"{out}/staging_{run}")
    return result


def order_history_as_of(spark: SparkSession, data_dir: str, ts: dt.datetime = AS_OF) -> DataFrame:
    """Plant orders as they stood at ``ts`` (a change exactly at ``ts`` counts)."""
    return ch.state_as_of(_orders(spark, data_dir), _changes(spark, data_dir), KEY, ts)


def order_history_seconds_ago(spark: SparkSession, data_dir: str, seconds: int,
                              clock: dt.datetime) -> DataFrame:
    """Plant orders as they stood ``seconds`` before ``clock``."""
    return order_history_as_of(spark, data_dir, clock - dt.timedelta(seconds=seconds))


def order_history_before_statement(spark: SparkSession, data_dir: str, statement_id: int = STATEMENT) -> DataFrame:
    """Plant orders just before a statement ran."""
    return ch.state_before_statement(_orders(spark, data_dir), _changes(spark, data_dir), KEY, statement_id)


def order_history_restore(spark: SparkSession, data_dir: str, ts: dt.datetime = AS_OF) -> DataFrame:
    """Write the orders as of ``ts`` into a new, independent table."""
    out = new_work_dir(spark, "plant_orders_restored")
    return materialize(order_history_as_of(spark, data_dir, ts), f"{out}/restored")


def order_branch_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the current orders, change original and copy differently, show both tagged by origin."""
    out = new_work_dir(spark, "plant_orders_branches")
    base = materialize(current_orders(spark, data_dir), f"{out}/original_v0")
    original = ch.delete_where(base, F.col("quantity") < 10)
    copy = ch.update_where(base, F.col("order_date") < ntz_literal(dt.datetime(2023, 7, 1)),
                           {"order_status": F.lit("ARCHIVED")})
    return (original.select(F.lit("original").alias("origin"), *ORDER_COLUMNS)
            .unionByName(copy.select(F.lit("copy").alias("origin"), *ORDER_COLUMNS)))


def change_feed(changes: DataFrame, offset: int | None, committed: int | None = None) -> DataFrame:
    """Rows appended after ``offset`` up to the committed batch; None starts with all rows.

    Reading does not move the offset; the committed batch defaults to the
    greatest batch (a scalar subquery, evaluated in the plan).
    """
    upper = F.lit(committed) if committed is not None else changes.select(F.max("batch_id")).scalar()
    cond = F.col("batch_id") <= upper
    if offset is not None:
        cond = cond & (F.col("batch_id") > F.lit(offset))
    return changes.where(cond)


def order_change_feed(spark: SparkSession, data_dir: str, offset: int | None = None,
                      committed: int | None = None) -> DataFrame:
    return change_feed(_changes(spark, data_dir), offset, committed)


def lookup_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose composite key equals a listed key; each row once."""
    return table.join(keys.select(*on), on, "left_semi").select(*table.columns)


def seed_if_empty(target_path: str, seed: DataFrame) -> DataFrame:
    """Append the seed rows only when the target holds no rows; return the target."""
    spark = seed.sparkSession
    target = spark.read.parquet(target_path)
    if target.isEmpty():
        seed.select(*[F.col(f.name).cast(f.dataType) for f in target.schema]).write.mode("append").parquet(
            target_path)
    return spark.read.parquet(target_path)


def insert_with_identity(target_path: str, rows: DataFrame, id_column: str,
                         defaults: dict, order: list | None = None) -> DataFrame:
    """Append rows, numbering ``id_column`` on from the table's current maximum.

    Ids are contiguous: each partition of the batch gets an offset from the
    row counts of earlier partitions. They follow ``order`` if one is given.
    Omitted columns take ``defaults``.
    """
    spark = rows.sparkSession
    target = spark.read.parquet(target_path)
    start = target.agg(F.max(id_column)).first()[0] or 0
    numbered = global_position(rows, order, "_pos")
    filled = numbered.withColumn(id_column, F.col("_pos") + F.lit(start))
    for name, expr in defaults.items():
        if name not in rows.columns:
            filled = filled.withColumn(name, expr)
    filled.select(*[F.col(f.name).cast(f.dataType) for f in target.schema]).write.mode("append").parquet(
        target_path)
    return spark.read.parquet(target_path)


def land_with_record(df: DataFrame, upper_keys: bool = True) -> DataFrame:
    """Typed columns plus ``record``: the row as a semi-structured object without null fields.

    Keys are the column names (upper-cased); time stamps become ISO text and
    decimals stay numbers.
    """
    fields = [F.col(c).alias(c.upper() if upper_keys else c) for c in df.columns]
    record = F.parse_json(F.to_json(F.struct(*fields), {
        "ignoreNullFields": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))
    return df.select(*df.columns, record.alias("record"))


def jdbc_ingest(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read an operational table over JDBC in parallel key ranges and add the record column.

    The key bounds come from one small ``min``/``max`` query; Spark then issues
    ``partitions`` range queries in parallel.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    src = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                          numPartitions=partitions, properties=props)
    return land_with_record(src)


def plant_orders_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the operational orders table typed and as one record per row.

    Here the source is the orders table's Parquet export; ``jdbc_ingest`` reads
    the same table from the operational database in parallel key ranges.
    """
    out = new_work_dir(spark, "plant_orders_landed")
    return materialize(land_with_record(_orders(spark, data_dir).select(*ORDER_COLUMNS)), f"{out}/landed")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw tables.

def _state_sql(change_filter: str) -> str:
    cols = ", ".join(ORDER_COLUMNS[1:])
    return f"""
WITH c AS (SELECT * FROM order_changes WHERE {change_filter}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, seq DESC) rn
                          FROM c) WHERE rn = 1)
SELECT order_id, {cols} FROM plant_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL
SELECT order_id, {cols} FROM latest WHERE op IN ('INSERT', 'UPDATE')
"""


ORDER_UPSERT_SQL = _state_sql("true")
ORDER_HISTORY_AS_OF_SQL = _state_sql("changed_at <= TIMESTAMP '2024-04-01 00:00:00'")
ORDER_HISTORY_RESTORE_SQL = ORDER_HISTORY_AS_OF_SQL
ORDERS_TRUNCATE_RELOAD_SQL = ORDER_UPSERT_SQL
ORDER_HISTORY_BEFORE_STATEMENT_SQL = "SELECT * FROM (" + _state_sql(
    f"(changed_at, seq) < (SELECT min((changed_at, seq)) FROM order_changes WHERE statement_id = {STATEMENT})"
) + f") WHERE EXISTS (SELECT 1 FROM order_changes WHERE statement_id = {STATEMENT})"

ORDER_UPDATE_WHERE_SQL = """
SELECT order_id, customer_id, mfg_plant_id, order_date,
       CASE WHEN order_status = 'Shipped' AND order_date < TIMESTAMP '2023-07-01' THEN 'Delivered'
            ELSE order_status END AS order_status,
       product_id, quantity, total_price, unit_price
FROM plant_orders
"""

ORDER_DELETE_WHERE_SQL = """
SELECT * FROM plant_orders WHERE NOT coalesce(upper(trim(order_status)) = 'CANCELLED', false)
"""

ORDER_BRANCH_COMPARE_SQL = """
WITH base AS (""" + ORDER_UPSERT_SQL + """)
SELECT 'original' AS origin, * FROM base WHERE NOT coalesce(quantity < 10, false)
UNION ALL
SELECT 'copy', order_id, customer_id, mfg_plant_id, order_date,
       CASE WHEN order_date < TIMESTAMP '2023-07-01' THEN 'ARCHIVED' ELSE order_status END,
       product_id, quantity, total_price, unit_price FROM base
"""

ORDER_CHANGE_FEED_SQL = "SELECT * FROM order_changes WHERE batch_id <= (SELECT max(batch_id) FROM order_changes)"
