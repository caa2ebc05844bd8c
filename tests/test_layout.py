"""Layout jobs: the sorted rewrite's laws, reports against brute force, lookups equal to scans."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidepool.operators import layout
from tidepool.plans import layout_jobs


def test_sorted_write_laws(spark, sf001):
    out = layout_jobs.layout_sorted_write(spark, sf001, files=6)
    src = spark.read.parquet(f"{sf001}/order_changes.parquet")
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, src.select(*out.columns).collect()))
    ranges = layout.file_ranges(out, "order_id").orderBy("lo", "hi").collect()
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] <= b["lo"]
    for f in out.select(F.col("_metadata.file_path").alias("f")).distinct().collect():
        rows = [(r["order_id"], r["changed_at"]) for r in spark.read.parquet(f["f"]).collect()]
        assert rows == sorted(rows)


def _brute(ranges):
    overlaps, depth = [], []
    for f in ranges:
        overlaps.append(sum(1 for g in ranges if g is not f and g[0] <= f[1] and g[1] >= f[0]))
        depth.append(sum(1 for g in ranges if g[0] <= f[0] <= g[1]))
    return sum(overlaps) / len(overlaps), sum(depth) / len(depth)


def test_reports_match_brute_force(spark, sf001, tmp_path):
    src = spark.read.parquet(f"{sf001}/order_changes.parquet")
    src.repartition(7).write.parquet(str(tmp_path / "t"))
    t = spark.read.parquet(str(tmp_path / "t"))
    ranges = [(r["lo"], r["hi"]) for r in layout.file_ranges(t, "order_id").collect()]
    want_overlap, want_depth = _brute(ranges)
    rep = layout.key_report(t, ["order_id"]).first()
    assert rep["total_files"] == len(ranges) and abs(rep["average_overlaps"] - want_overlap) < 1e-9
    dep = layout.clustering_depth(t, "order_id").first()
    assert dep["files"] == len(ranges) and abs(dep["average_depth"] - want_depth) < 1e-9


def test_single_file_has_no_overlaps(spark, sf001):
    rep = {r["column_name"]: r for r in layout_jobs.layout_key_report(spark, sf001).collect()}
    assert rep["order_id"]["average_overlaps"] == 0.0


def test_substring_index_equals_scan(spark, sf001):
    for term in ("data", "ab", "é", "the data", "zzzqqq"):
        idx = layout_jobs.lookup_substring(spark, sf001, term)
        flat = layout_jobs.search.flatten_results(spark.read.parquet(f"{sf001}/search_results.parquet"))
        scan = flat.where(F.col("content").contains(term)).select("request_id", "position", "url", "content")
        assert sorted(map(tuple, idx.collect())) == sorted(map(tuple, scan.collect()))


def test_a_frequent_gram_is_spread_over_files(spark, tmp_path):
    rows = spark.range(3000).select("id", F.lit("aaaa").alias("content"))
    index = layout.build_trigram_index(rows, ["id"], "content", str(tmp_path / "index"))
    assert index.count() == 3000 and len(index.inputFiles()) > 1
    assert layout.substring_search(rows, index, ["id"], "content", "aaa").count() == 3000


def test_pairs_are_compared_only_where_keys_repeat(spark):
    rows = spark.createDataFrame([(1, "abcabc"), (2, "bcd"), (3, None), (None, "abc"), (4, "")], "id int, content string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    pairs = layout.trigram_pairs(rows, ["id"], "content")
    assert "Aggregate" not in plan(pairs) and plan(pairs).count("Exchange") == 1 and "rangepartitioning" not in plan(pairs)
    assert pairs.count() == pairs.distinct().count() == 5
    # Texts that share a key, a null one included, have each gram of the key once.
    repeated = layout.trigram_pairs(rows.union(rows).union(spark.createDataFrame([(2, "abcd")], rows.schema)), ["id"], "content")
    assert "Aggregate" in plan(repeated) and plan(repeated).count("Exchange") == 1
    assert repeated.count() == repeated.distinct().count() == 6
    assert layout.trigram_pairs(rows.limit(0), ["id"], "content").count() == 0


def test_files_hold_ranges_of_grams(spark, tmp_path):
    # Long texts of made-up letters, so that no gram is frequent.
    rows = spark.range(40).select("id", F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.md5((F.col("id") * 99 + k).cast("string")))).alias("content"))
    index = layout.build_trigram_index(rows, ["id"], "content", str(tmp_path / "index"))
    ranges = sorted((r["lo"], r["hi"]) for r in layout.file_ranges(index, "gram").collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    want = {(r["id"], r["content"][k:k + 3]) for r in rows.collect() for k in range(len(r["content"]) - 2)}
    assert index.count() == len(want)
