"""Shaping stored web-search responses.

Each request row holds its whole response as an array of results, so
flattening, per-request ranking and the size budget are per-row array
expressions: no shuffle, and a request with many results stays in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import split_list

RESULT_FIELDS = ["title", "url", "content", "score"]
DEFAULT_K = 5
MAX_K = 10
BUDGET = 16384
TITLE_CUT = 200
CONTENT_CUT = 1000


def _with_positions(results: Column) -> Column:
    return F.transform(results, lambda r, i: F.struct(*[r[f].alias(f) for f in RESULT_FIELDS],
                                                      (i + 1).cast("int").alias("position")))


def flatten_results(requests: DataFrame) -> DataFrame:
    """One row per returned result with its request's id and query; position from 1."""
    rows = requests.select("request_id", "search_query", F.explode(_with_positions(F.col("results"))).alias("r"))
    return rows.select("request_id", "search_query", F.col("r.position").alias("position"),
                       *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS])


def host_of(url: Column) -> Column:
    """What stands between the scheme (and any user) and the port or path, in lower case; null without a host."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def domain_lists(text: Column) -> Column:
    return F.transform(split_list(text), lambda d: F.lower(d))


def _matches_any(host: Column, domains: Column) -> Column:
    hit = F.exists(domains, lambda d: (host == d) | host.endswith(F.concat(F.lit("."), d)))
    return F.coalesce(hit, F.lit(False))


def filter_domains(requests: DataFrame) -> DataFrame:
    """Flattened results kept by each request's include list (empty: all) and exclude list (wins)."""
    inc, exc = domain_lists(F.col("include_domains")), domain_lists(F.col("exclude_domains"))
    rows = requests.select("request_id", "search_query", inc.alias("_inc"), exc.alias("_exc"),
                           F.explode(_with_positions(F.col("results"))).alias("r"))
    host = host_of(F.col("r.url"))
    keep = ((F.size("_inc") == 0) | _matches_any(host, F.col("_inc"))) & ~_matches_any(host, F.col("_exc"))
    return rows.where(keep).select("request_id", "search_query", F.col("r.position").alias("position"),
                                   *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS])


def top_results(requests: DataFrame, default_k: int = DEFAULT_K, max_k: int = MAX_K) -> DataFrame:
    """Per request the best min(k, max_k) results by score (nulls last, ties by position)."""
    limit = F.least(F.coalesce(F.col("max_results"), F.lit(default_k)), F.lit(max_k))
    keyed = F.transform(_with_positions(F.col("results")), lambda r: F.struct(
        r["score"].isNull().alias("_no_score"), (-r["score"]).alias("_neg"), r["position"].alias("_pos"),
        *[r[f].alias(f) for f in RESULT_FIELDS], r["position"].alias("position")))
    ranked = F.slice(F.sort_array(keyed), 1, F.greatest(limit, F.lit(0)))
    rows = requests.select("request_id", F.posexplode(ranked).alias("_rank", "r"))
    return rows.select("request_id", (F.col("_rank") + 1).cast("int").alias("rank"),
                       F.col("r.position").alias("position"), *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS])


def _item_size(title: Column, url: Column, content: Column, score: Column) -> Column:
    """Characters of the compact JSON object {title, url, content, score}; null text as "" and score as 0."""
    text = F.to_json(F.struct(F.coalesce(title, F.lit("")).alias("title"), F.coalesce(url, F.lit("")).alias("url"),
                              F.coalesce(content, F.lit("")).alias("content")))
    score_text = F.when(score.isNull(), F.lit("0")).otherwise(
        F.regexp_extract(F.to_json(F.struct(score.alias("s"))), r':(.*)\}$', 1))
    return F.length(text) - 1 + F.length(F.lit(',"score":')) + F.length(score_text) + 1


def fit_budget(requests: DataFrame, budget: int = BUDGET, title_cut: int = TITLE_CUT,
               content_cut: int = CONTENT_CUT) -> DataFrame:
    """Fit oversized responses into ``budget`` characters: shorten items, keep the prefix that fits."""
    items = _with_positions(F.col("results"))
    sizes = F.transform(items, lambda r: _item_size(r["title"], r["url"], r["content"], r["score"]))
    cut = F.transform(items, lambda r: F.struct(
        F.substring(r["title"], 1, title_cut).alias("title"), r["url"].alias("url"),
        F.substring(r["content"], 1, content_cut).alias("content"), r["score"].alias("score"),
        r["position"].alias("position")))
    base = requests.where(F.col("results").isNotNull()).select(
        "request_id", items.alias("_items"), sizes.alias("_sizes"), cut.alias("_cut"))
    total = F.aggregate(F.col("_sizes"), F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    base = base.withColumn("original_size", total).withColumn("original_count", F.size("_items").cast("int"))
    cut_sizes = F.transform(F.col("_cut"), lambda r: _item_size(r["title"], r["url"], r["content"], r["score"]))
    running = F.transform(cut_sizes, lambda s, i: F.aggregate(F.slice(cut_sizes, 1, i + 1), F.lit(0).cast("bigint"),
                                                              lambda acc, x: acc + x))
    fits = F.size(F.filter(running, lambda c: c < budget))
    kept = F.when(F.col("original_size") > budget, F.slice(F.col("_cut"), 1, fits)).otherwise(F.col("_items"))
    rows = base.select("request_id", "original_size", "original_count", F.explode(kept).alias("r"))
    return rows.select("request_id", F.col("r.position").alias("position"),
                       *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS], "original_size", "original_count")
