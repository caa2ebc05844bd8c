"""Find benchmark passages in documents by winnowing.

Words are runs of letters and digits in lower case. Of each text's k-word
hashes, only the smallest in every ``window - k + 1`` consecutive ones is a
fingerprint; two texts that share ``window`` words always share one. Documents
with a benchmark fingerprint are then compared window by window.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.governance import sized_broadcast

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words after lower-casing A-Z; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _NO_WORD), "")


def _once(value: Column, use) -> Column:
    """use(value) with the value computed once, however often, or in whatever inner function, it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sliding(values: Column, n: int, join) -> Column:
    """``join`` of each n neighbours. Joined pieces double in length and may overlap, so a few passes over the array do."""
    def wider(step: int):
        return lambda a: F.zip_with(a, F.slice(a, step + 1, F.size(a)), join)

    def slide(whole: Column) -> Column:
        out, length = whole, 1
        while length < n:
            step = min(length, n - length)
            out, length = _once(out, wider(step)), length + step
        return F.slice(out, 1, F.greatest(F.size(whole) - n + 1, F.lit(0)))

    return _once(values, slide)


def run_hashes(words: Column, n: int) -> Column:
    """One hash for each run of n words, in order; none if there are fewer words."""
    return _sliding(F.transform(words, lambda w: F.xxhash64(w)), n, lambda a, b: F.xxhash64(a, b))


def fingerprints(words: Column, k: int, window: int) -> Column:
    """Distinct winnowed hashes: the smallest of each ``window - k + 1`` consecutive k-word hashes."""
    return F.array_distinct(_sliding(run_hashes(words, k), window - k + 1, lambda a, b: F.least(a, b)))


def _tagged(hashes: Column, n: int, name: str) -> Column:
    """Each hash with the length of its run and its place in the array."""
    return F.transform(hashes, lambda h, i: F.struct(F.lit(n).alias("n"), h.alias(name), i.alias("first")))


def _covered(spans: Column) -> Column:
    """Number of words in at least one of the (first, end) spans, which are sorted."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", window: int = 13, k: int = 7, share: float = 0.05) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window), ``items`` (their ids as sorted
    strings) and ``contaminated``: at least ``share`` of the words are hit.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer, but not none. A document
    or item without words hits nothing. Columns of ``docs`` that have the name of a new column are replaced.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
             .where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window))))
    lengths = sorted(r[0] for r in items.select("n").distinct().collect())  # as many as a window has words at most
    # Items that are shorter than a window are found by all hashes of their length.
    plans = [(n, min(k, n), n) if n == window else (n, n, n) for n in lengths]
    marks = [_tagged(fingerprints(F.col("words"), size, width), n, "mark") for n, size, width in plans]
    text_hash = F.xxhash64(text_col)
    tokens = docs.select(F.col(id_col).alias("_id"), text_hash.alias("_hash"), words_of(F.col(text_col)).alias("words"))
    nothing = F.array().cast("array<struct<n:int,mark:bigint,first:int>>")
    exploded = tokens.select("_id", "_hash", F.inline(F.concat(nothing, *marks))).drop("first")
    own = lambda found, none: F.inline(F.concat(none, *[F.when(F.col("n") == n, x).otherwise(none) for n, x in zip(lengths, found)]))
    item_marks = items.select(own(marks, nothing)).drop("first").distinct()
    suspects = exploded.join(sized_broadcast(item_marks), ["n", "mark"], "left_semi").select("_id", "_hash").distinct()

    match = lambda a, b: a["_id"].eqNullSafe(b["_id"]) & (a["_hash"] == b["_hash"])
    rows = docs.withColumns({"_id": F.col(id_col), "_hash": text_hash})
    close = rows.select("_id", "_hash", text_col).distinct().alias("r").join(suspects.alias("s"), match(
        {c: F.col(f"r.{c}") for c in ("_id", "_hash")}, {c: F.col(f"s.{c}") for c in ("_id", "_hash")}), "left_semi")
    runs = [_tagged(run_hashes(F.col("words"), n), n, "run") for n in lengths]
    no_run = F.array().cast("array<struct<n:int,run:bigint,first:int>>")
    item_windows = sized_broadcast(items.select("item", own(runs, no_run)).drop("first").distinct())
    found = (close.select("_id", "_hash", words_of(F.col(text_col)).alias("words"))
             .select("_id", "_hash", F.inline(F.concat(no_run, *runs)))
             .join(item_windows, ["n", "run"])
             .groupBy("_id", "_hash").agg(
                 F.sort_array(F.collect_set(F.struct("first", (F.col("first") + F.col("n")).alias("end")))).alias("_spans"),
                 F.sort_array(F.collect_set("item")).alias("_items"))
             .select(F.col("_id").alias("_hit_id"), F.col("_hash").alias("_hit_hash"), _covered(F.col("_spans")).alias("_n"), "_items"))
    out = rows.join(found, F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_hash") == F.col("_hit_hash")), "left")
    out = out.withColumns({"n_words": F.size(words_of(F.col(text_col))).cast("bigint"),
                           "n_hit": F.coalesce("_n", F.lit(0)).cast("bigint"),
                           "items": F.coalesce("_items", F.array().cast("array<string>"))})
    return (out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share)))
            .drop("_id", "_hash", "_hit_id", "_hit_hash", "_n", "_items"))
