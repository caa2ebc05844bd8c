"""File layout jobs on Parquet tables: sorted rewrites, clustering reports and lookup tables.

Per-file statistics come from ``_metadata.file_path`` and min/max per file,
which is one row per file: metadata-sized. Overlap and depth figures count
endpoints with a running sum over that per-file summary instead of joining
every file with every other file.
"""

from __future__ import annotations

from urllib.parse import unquote

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FILE_GRAMS = 2_000_000  # at most about so many rows of the trigram table in a file


def sorted_rewrite(df: DataFrame, path: str, keys: list[str], files: int,
                   bloom: list[str] | None = None) -> DataFrame:
    """Rewrite so each file covers a narrow, non-overlapping key range; rows sorted inside files.

    Range partitioning on all ``keys`` lets one hot value of the first key
    spread over several files; neighbouring files can share only a boundary
    value. Parquet bloom filters are written for the ``bloom`` columns (the
    first key by default), so point lookups skip row groups inside a file too.
    """
    writer = (df.repartitionByRange(files, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
              .write.mode("overwrite"))
    for c in (bloom if bloom is not None else keys[:1]):
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per stored file: least and greatest non-null value of ``column`` (files with only nulls skipped)."""
    return (df.select(F.col("_metadata.file_path").alias("file"), F.col(column).alias("v"))
            .where(F.col("v").isNotNull()).groupBy("file").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))


def _count_before(points: DataFrame, marks: DataFrame, strict: bool) -> DataFrame:
    """For each point (file, x): how many marks m satisfy m <= x (or m < x when strict)."""
    ev = points.select("file", F.col("x").alias("v"), F.lit(0).alias("is_mark")).unionByName(
        marks.select(F.lit(None).cast("string").alias("file"), F.col("m").alias("v"), F.lit(1).alias("is_mark")))
    # At equal values marks sort first when they count (<=), after the point when strict (<).
    tie = F.when(F.col("is_mark") == 1, F.lit(1 if strict else 0)).otherwise(F.lit(0 if strict else 1))
    w = Window.orderBy("v", tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ev.withColumn("n", F.sum("is_mark").over(w))
    return counted.where(F.col("is_mark") == 0).select("file", "n")


def overlap_report(ranges: DataFrame) -> DataFrame:
    """Files, single-value files and mean number of other files whose range meets each file's range."""
    le = _count_before(ranges.select("file", F.col("hi").alias("x")), ranges.select(F.col("lo").alias("m")), False)
    lt = _count_before(ranges.select("file", F.col("lo").alias("x")), ranges.select(F.col("hi").alias("m")), True)
    per_file = ranges.join(le.withColumnRenamed("n", "starts"), "file").join(lt.withColumnRenamed("n", "ends"), "file")
    overlaps = F.col("starts") - F.col("ends") - 1
    return per_file.agg(F.count(F.lit(1)).alias("total_files"),
                        F.count_if(F.col("lo") == F.col("hi")).alias("constant_files"),
                        F.coalesce(F.avg(overlaps), F.lit(0.0)).alias("average_overlaps"))


def depth_report(ranges: DataFrame) -> DataFrame:
    """Mean number of file ranges that contain each file's least value."""
    starts = _count_before(ranges.select("file", F.col("lo").alias("x")), ranges.select(F.col("lo").alias("m")), False)
    ends = _count_before(ranges.select("file", F.col("lo").alias("x")), ranges.select(F.col("hi").alias("m")), True)
    per_file = starts.withColumnRenamed("n", "s").join(ends.withColumnRenamed("n", "e"), "file")
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.avg(F.col("s") - F.col("e")).alias("average_depth"))


def key_report(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = [overlap_report(file_ranges(df, c)).select(F.lit(c).alias("column_name"), "*") for c in columns]
    return reduce(DataFrame.unionByName, parts)


def clustering_depth(df: DataFrame, column: str) -> DataFrame:
    return depth_report(file_ranges(df, column)).select(F.lit(column).alias("column_name"), "files", "average_depth")


# --- lookup tables ----------------------------------------------------------

def build_value_index(df: DataFrame, column: str, path: str) -> DataFrame:
    """Value-to-file table: each distinct (value, file) pair, stored sorted by value.

    On a table rewritten by ``sorted_rewrite`` each value lives in one or a few
    files, so the table stays small and a lookup opens only those files.
    """
    index = df.select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file")).distinct()
    index.repartitionByRange("value").sortWithinPartitions("value").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup_values(table_path: str, index: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` is in ``values``, reading only the files the index names."""
    spark = index.sparkSession
    files = [unquote(r["file"]) for r in index.where(F.col("value").isin(values)).select("file").distinct().collect()]
    if not files:
        return spark.read.parquet(table_path).limit(0)
    return spark.read.parquet(*files).where(F.col(column).isin(values))


def trigram_rows(df: DataFrame, key: list[str], text: str) -> DataFrame:
    """(gram, key...) for every 3-character window of each text of at least three characters.

    The gram is stored as a 64-bit hash of the three characters: smaller to
    store and compare; a hash collision can only add candidates, which the
    exact recheck of the search removes.
    """
    # A zero-width lookahead yields every overlapping window in one native regex pass.
    windows = F.array_distinct(F.regexp_extract_all(F.col(text), F.lit("(?s)(?=(.{3}))"), 1))
    rows = df.where(F.length(F.col(text)) >= 3).select(*key, F.explode(windows).alias("_g"))
    return rows.select(F.xxhash64(F.col("_g")).alias("gram"), *key)


def build_trigram_index(df: DataFrame, key: list[str], text: str, path: str) -> DataFrame:
    """Store the distinct (gram, key) pairs, clustered by gram so lookups skip most row groups.

    A file's share of the pairs is bounded, and a frequent gram is cut by key into several files.
    """
    trigram_pairs(df, key, text).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def trigram_pairs(df: DataFrame, key: list[str], text: str) -> DataFrame:
    """The distinct (gram, key) pairs, dealt out and sorted as the files hold them.

    Hashes are spread evenly, so each file's range of grams is known beforehand, and texts are not cut a second time to
    find the ranges. A gram has a row per text at most. Where that is much of a file, keys are dealt into slices, each with
    files of its own.

    A text's own grams are distinct already, so pairs are only compared if several texts share a key.
    """
    per_key = df.groupBy(*key).agg(F.count(text).alias("texts"), F.sum(F.length(text)).alias("characters"))
    repeats, texts, characters = (n or 0 for n in per_key.agg(F.max("texts"), F.sum("texts"), F.sum("characters")).first())
    files = max(df.sparkSession.sparkContext.defaultParallelism, -(-characters // _FILE_GRAMS))
    slices = min(files, 1 + 8 * texts * files // max(1, characters))
    ranges = -(-files // slices)
    # The upper 31 bits of a gram, counted from 0, tell its range.
    place = F.shiftright((F.shiftright("gram", 33) + F.lit(1 << 30)) * F.lit(ranges), 31)
    file = (F.pmod(F.xxhash64(*key), F.lit(slices)) * ranges + place).cast("int")
    pairs = trigram_rows(df, key, text)
    if repeats > 1:  # with the file as a column, pairs are compared where they are
        pairs = pairs.withColumn("_file", file).repartitionById(slices * ranges, F.col("_file")).dropDuplicates(["_file", "gram", *key]).drop("_file")
    else:
        pairs = pairs.repartitionById(slices * ranges, file)
    return pairs.sortWithinPartitions("gram")


def _gram_hashes(spark, term: str) -> list[int]:
    grams = sorted({term[i:i + 3] for i in range(len(term) - 2)})
    hashed = spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g"))
    return sorted({r[0] for r in hashed.collect()})


def substring_search(df: DataFrame, index: DataFrame, key: list[str], text: str, term: str) -> DataFrame:
    """Rows whose text contains ``term``: candidates hold all its trigrams, then an exact recheck.

    Terms under three characters fall back to the plain scan.
    """
    if len(term) < 3:
        return df.where(F.col(text).contains(term))
    hashes = _gram_hashes(df.sparkSession, term)
    cands = (index.where(F.col("gram").isin(hashes)).groupBy(*key).agg(F.count_distinct("gram").alias("_n"))
             .where(F.col("_n") == len(hashes)).select(*key))
    return df.join(cands, key, "left_semi").where(F.col(text).contains(term))


def size_estimate(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column: table rows, non-null values, distinct values and bytes of the distinct keys."""
    totals = df.agg(F.count(F.lit(1)).alias("table_rows"),
                    *[F.count(c).alias(f"nn_{c}") for c in columns])
    long = reduce(DataFrame.unionByName, [
        df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in columns]).distinct()
    per_col = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"),
                                              F.sum(F.octet_length("v")).alias("key_bytes"))
    tot = totals.select("table_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null")) for c in columns])).alias("c"))
    tot = tot.select("table_rows", "c.column_name", "c.non_null")
    return tot.join(per_col, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", "table_rows", "non_null",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("key_bytes", F.lit(0)).cast("bigint").alias("key_bytes"))
