"""Layout and lookup jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import layout, search
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

LOOKUP_IDS = [7, 42, -1]
SEARCH_TERM = "data"


def _changes_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/order_changes.parquet"


ROWS_PER_FILE = 2_000_000


def layout_sorted_write(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Rewrite the change log sorted by order id (then change time) into range-disjoint files.

    Without ``files``, the file count follows the row count (about two million
    rows per file; the count comes from Parquet footers).
    """
    changes = read_table(spark, data_dir, "order_changes")
    n = files or max(1, -(-changes.count() // ROWS_PER_FILE))
    path = f"{new_work_dir(spark, 'order_changes_sorted')}/table"
    return layout.sorted_rewrite(changes, path, ["order_id", "changed_at", "seq"], n)


def layout_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.key_report(read_table(spark, data_dir, "order_changes"), ["order_id", "changed_at", "mfg_plant_id"])


def layout_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.clustering_depth(read_table(spark, data_dir, "order_changes"), "order_id")


def lookup_equality(spark: SparkSession, data_dir: str, ids: list[int] = LOOKUP_IDS) -> DataFrame:
    """Build and store the order-id lookup table, then fetch the listed ids through it."""
    changes = read_table(spark, data_dir, "order_changes")
    index = layout.build_value_index(changes, "order_id", f"{new_work_dir(spark, 'order_id_index')}/index")
    return layout.lookup_values(_changes_path(data_dir), index, "order_id", ids)


def lookup_substring(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    """Build and store a trigram table over result contents, then search it for ``term``."""
    flat = search.flatten_results(read_table(spark, data_dir, "search_results")).select(
        "request_id", "position", "url", "content")
    index = layout.build_trigram_index(flat, ["request_id", "position"], "content",
                                       f"{new_work_dir(spark, 'content_trigrams')}/index")
    return layout.substring_search(flat, index, ["request_id", "position"], "content", term)


def lookup_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "order_changes")
    requests = read_table(spark, data_dir, "search_results")
    return layout.size_estimate(changes, "order_changes", ["order_id", "customer_id", "product_id"]).unionByName(
        layout.size_estimate(requests, "search_results", ["search_query"]))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw tables.

LOOKUP_EQUALITY_SQL = "SELECT * FROM order_changes WHERE order_id IN (7, 42, -1)"

LOOKUP_SUBSTRING_SQL = """
SELECT request_id, position::INTEGER AS position, r.url, r.content FROM (
  SELECT request_id, generate_subscripts(results, 1) AS position, unnest(results) AS r
  FROM search_results WHERE results IS NOT NULL)
WHERE contains(r.content, 'data')
"""

LOOKUP_SIZE_ESTIMATE_SQL = """
SELECT 'order_changes' AS table_name, c AS column_name, (SELECT count(*) FROM order_changes) AS table_rows,
       nn AS non_null, dv AS distinct_values, kb::BIGINT AS key_bytes FROM (
  SELECT 'order_id' AS c, count(order_id) AS nn, count(DISTINCT order_id) AS dv,
         (SELECT sum(octet_length(CAST(v AS VARCHAR)::BLOB)) FROM (SELECT DISTINCT order_id AS v FROM order_changes
          WHERE order_id IS NOT NULL)) AS kb FROM order_changes
  UNION ALL
  SELECT 'customer_id', count(customer_id), count(DISTINCT customer_id),
         (SELECT sum(octet_length(v::BLOB)) FROM (SELECT DISTINCT customer_id AS v FROM order_changes
          WHERE customer_id IS NOT NULL)) FROM order_changes
  UNION ALL
  SELECT 'product_id', count(product_id), count(DISTINCT product_id),
         (SELECT sum(octet_length(v::BLOB)) FROM (SELECT DISTINCT product_id AS v FROM order_changes
          WHERE product_id IS NOT NULL)) FROM order_changes)
UNION ALL
SELECT 'search_results', 'search_query', count(*), count(search_query), count(DISTINCT search_query),
       (SELECT sum(octet_length(v::BLOB)) FROM (SELECT DISTINCT search_query AS v FROM search_results
        WHERE search_query IS NOT NULL))::BIGINT
FROM search_results
"""
