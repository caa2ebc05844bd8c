"""Jobs over the stored web-search requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import search
from tidepool.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_results")


def search_results_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.flatten_results(_requests(spark, data_dir))


def search_domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.filter_domains(_requests(spark, data_dir))


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.top_results(_requests(spark, data_dir))


def search_size_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.fit_budget(_requests(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw tables.

_FLAT_SQL = """
WITH f AS (
  SELECT request_id, search_query, include_domains, exclude_domains, max_results,
         generate_subscripts(results, 1) AS position, unnest(results) AS r
  FROM search_results WHERE results IS NOT NULL AND len(results) > 0)
"""

SEARCH_RESULTS_FLATTEN_SQL = _FLAT_SQL + """
SELECT request_id, search_query, position::INTEGER AS position, r.title, r.url, r.content, r.score FROM f
"""

SEARCH_DOMAIN_FILTER_SQL = _FLAT_SQL + """, d AS (
  SELECT *, lower(regexp_extract(r.url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#@]*@)?([^/:?#]*)', 2)) AS host,
         list_filter(list_transform(string_split(include_domains, ','), lambda x: lower(trim(x))),
                     lambda x: length(x) > 0) AS inc,
         list_filter(list_transform(string_split(exclude_domains, ','), lambda x: lower(trim(x))),
                     lambda x: length(x) > 0) AS exc
  FROM f)
SELECT request_id, search_query, position::INTEGER AS position, r.title, r.url, r.content, r.score FROM d
WHERE (len(inc) = 0 OR coalesce(len(list_filter(inc, lambda x: host <> '' AND (host = x OR host LIKE '%.' || x))) > 0, false))
  AND NOT coalesce(len(list_filter(exc, lambda x: host <> '' AND (host = x OR host LIKE '%.' || x))) > 0, false)
"""

SEARCH_TOP_K_SQL = _FLAT_SQL + """
SELECT request_id, rank::INTEGER AS rank, position::INTEGER AS position, title, url, content, score FROM (
  SELECT request_id, position, r.title, r.url, r.content, r.score, least(coalesce(max_results, 5), 10) AS lim,
         row_number() OVER (PARTITION BY request_id ORDER BY r.score DESC NULLS LAST, position) AS rank
  FROM f)
WHERE rank <= lim
"""
