"""A training mix in which each source has its share of the words.

The words of a source's documents, one document after the other, are packed into blocks of fixed length. Each output
shard draws how many of its slots go to each source from a multinomial distribution over the slots that the sources
still have to fill. The slots of a source are numbered through all shards; a pseudorandom permutation of the source's
blocks turns the number into a block, and each further pass over the source has a permutation of its own. Slots and
blocks are then joined by source and block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
_GROUP_ROWS = 1 << 13
_ROUNDS = 32


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_times: float) -> list[float]:
    """Words wanted of each source: ``share`` of all sizes by weight, none above ``most_times`` its size.

    What a source can't give goes to the others by weight, again until none is above.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = min(share, most_times) * sum(sizes)
    while open_:
        whole = sum(weights[k] for k in open_)
        for k in open_:
            targets[k] = left * weights[k] / whole
        full = [k for k in open_ if targets[k] > most_times * sizes[k]]
        if not full:
            break
        for k in full:
            targets[k] = float(most_times * sizes[k])
            left -= targets[k]
        open_ = [k for k in open_ if k not in full]
    return targets


def pack(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most_times: int = 2, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add each document's place among its source's words, and what the mix wants of the source.

    ``size`` is the number of words between white space (0 for a null text), ``first_word`` the number of words that the
    source has before it, ``source_size`` the source's words and ``target`` how many of them the mix takes, repeats
    counted. ``weights`` go to the sources by code point, a null source last, and start again when they run out; ``share``
    is the size of the mix as a part of all words. Columns with the name of a new one are replaced. The place depends on
    the rows alone; rows equal in source, id and text are interchangeable. One row for each source goes to the driver.
    """
    spark, names = docs.sparkSession, ["size", "first_word", "source_size", "target"]
    rows = docs.drop(*names).withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint"))
    # Rows of a source are counted in groups by id hash, so that no task holds a whole source.
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(id_col), F.lit(1 + docs.count() // _GROUP_ROWS)))
    starts = materialize(rows.groupBy(F.col(source_col).alias("_source"), F.col("_group").alias("_of")).agg(F.sum("size").alias("_size")),
                         new_work_dir(spark, "source-groups"))
    counts = starts.groupBy("_source").agg(F.sum("_size").alias("size")).collect()
    counts = sorted(counts, key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["size"] for r in counts]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, most_times)
    wanted = spark.createDataFrame([(r["_source"], r["size"], t) for r, t in zip(counts, targets)],
                                   "_source string, source_size bigint, target double")
    starts = starts.withColumn("_start", F.sum("_size").over(Window.partitionBy("_source").orderBy("_of")) - F.col("_size"))
    starts = starts.join(wanted.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name", "_size")
    before = F.sum("size").over(Window.partitionBy(source_col, "_group").orderBy(id_col, F.xxhash64(text_col))
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (rows.withColumn("_before", before).join(starts, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of")))
            .withColumn("first_word", F.col("_start") + F.col("_before")).drop("_group", "_of", "_source", "_start", "_before"))


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """The place of ``number`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects.

    In each round a number may change places with its mirror image about a random point; a hash of the pair decides.
    """
    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(turn, F.greatest(at, mirror), *key) % 2 == 0, at).otherwise(mirror)

    return F.when(size > 1, F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number, swap)).otherwise(number)


def draw_counts(slots: Sequence[int], shard_slots: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard. Sources that have filled their slots drop out of the draw."""
    rng, left, shards = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.sum() > shard_slots:
        drawn = np.zeros_like(left)
        while missing := shard_slots - drawn.sum():
            free = left - drawn
            drawn += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        shards.append(drawn)
        left = left - drawn
    return np.stack([*shards, left])


def mix(packed: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = 512,
        shard_slots: int = 1 << 16, seed: int = 0) -> DataFrame:
    """The mix of ``packed`` documents: one row for each piece of a document in a slot.

    ``shard`` and ``slot`` tell where the block goes and ``at`` where the piece begins in it. ``first_word`` names the
    document in its source, ``word`` and ``n_words`` the part taken. ``text`` is that part, words joined by one space,
    where ``packed`` has texts. Each source gives its target, rounded to whole words: all its blocks once before any
    comes again, and the last slot is cut. A source's last block may be shorter; it comes last in each pass. The driver
    holds one number for each source and shard of ``shard_slots`` blocks.
    """
    spark = packed.sparkSession
    sources = packed.groupBy(F.col(source_col).alias("source")).agg(F.max("source_size").alias("size"), F.max("target").alias("target")).collect()
    sources = sorted((r for r in sources if r["size"]), key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = [int(r["target"] + 0.5) for r in sources]
    blocks = [-(-r["size"] // block_words) for r in sources]
    slots = [w // r["size"] * n + -(-(w % r["size"]) // block_words) for w, r, n in zip(wanted, sources, blocks)]
    counts = draw_counts(slots, shard_slots, seed)
    number, place = np.cumsum(counts, 0) - counts, np.cumsum(counts, 1) - counts
    drawn = [(r["source"], r["size"], wanted[k], shard, int(counts[shard].sum()), int(number[shard, k]), int(place[shard, k]), int(counts[shard, k]))
             for k, r in enumerate(sources) for shard in range(len(counts)) if counts[shard, k]]
    c, width = F.col, F.lit(block_words).cast("bigint")
    slot = (spark.createDataFrame(drawn, "_source string, _size bigint, _wanted bigint, shard int, _slots bigint, _number bigint, _place bigint, _count bigint")
            .repartition(c("_source"), c("shard")).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), c("_count") - 1)).alias("_k")))
    slot = slot.withColumns({"slot": permuted(c("_place") + c("_k"), c("_slots"), F.lit(seed), c("shard")), "_k": c("_number") + c("_k")})
    full, of_pass = F.floor(c("_size") / width), F.ceil(c("_size") / width)
    slot = slot.withColumns({"_pass": F.floor(c("_k") / of_pass), "_k": c("_k") % of_pass})
    slot = slot.select("_source", "shard", "slot", (c("_wanted") - c("_pass") * c("_size") - c("_k") * width).alias("_left"),
                       F.when(c("_k") < full, permuted(c("_k"), full, F.lit(seed), c("_source"), c("_pass"))).otherwise(c("_k")).alias("_block"))

    first, end = c("first_word"), c("first_word") + c("size")
    has_text = text_col in packed.columns
    # The words are bound once by a list of one element, so that they aren't found again for each piece.
    words = F.array(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))) if has_text else F.array(F.lit(None).cast("array<string>"))

    def piece(block: Column, found: Column) -> Column:
        start = F.greatest(first, block * width)
        n = F.least(end, (block + 1) * width) - start
        text = [F.slice(found, (start - first + 1).cast("int"), n.cast("int")).alias("words")] if has_text else []
        return F.struct(block.alias("block"), (start - block * width).alias("at"), (start - first).alias("word"), n.alias("n_words"), *text)

    numbers = F.sequence(F.floor(first / width), F.floor((end - 1) / width))
    pieces = packed.where("size > 0").select(source_col, id_col, "first_word", F.explode(F.flatten(F.transform(
        words, lambda found: F.transform(numbers, lambda block: piece(block, found))))).alias("_piece")).select("*", "_piece.*").drop("_piece")
    taken = F.least(c("n_words"), c("_left") - c("at"))
    text = [F.array_join(F.slice("words", F.lit(1), taken.cast("int")), " ").alias("text")] if has_text else []
    return (pieces.join(slot, c(source_col).eqNullSafe(c("_source")) & (c("block") == c("_block"))).where(taken > 0)
            .select("shard", "slot", "at", source_col, id_col, "first_word", "word", taken.alias("n_words"), *text))
