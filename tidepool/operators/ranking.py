"""Global positions without pulling a whole table into one task.

``row_number()`` over a window with no partition moves every row to a single
task. ``global_position`` instead range-partitions the rows on the order keys,
numbers rows inside each sorted partition and adds the row counts of all
earlier partitions. Only those counts (one number per partition) reach the
driver, which turns them into offsets joined back as a broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def sorted_ranges(df: DataFrame, order: list[Column], name: str = "_range") -> DataFrame:
    """The rows dealt into ranges of ``order``, with the number of their range.

    A window over the range and a key sees a key's rows in order, and a key with very many rows is in several ranges.
    The result is checkpointed, so that a row never changes its range.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()).checkpoint()


def neighbour(ranged: DataFrame, key: str, order: str, fields: list[str], name: str, after: bool = True) -> DataFrame:
    """Add the ``fields`` of the next row of the same key (or of the one before) as a struct; null if there is none.

    ``ranged`` comes from ``sorted_ranges`` by key and order, nulls first, or is a part of it. A range's last row takes its
    neighbour from the next range that has rows, so that no task holds all rows of a key. One row per range is broadcast.
    """
    row = F.struct(key, order, *[f for f in fields if f != order])
    edge, shift = (F.min, F.lead) if after else (F.max, F.lag)
    edges = ranged.groupBy("_range").agg(edge(row).alias("_edge"))
    edges = edges.select(F.col("_range").alias("_of"), shift("_edge").over(Window.orderBy("_range")).alias("_beyond"))
    inside = shift(F.struct(*fields)).over(Window.partitionBy("_range", key).orderBy(F.asc_nulls_first(order)))
    beyond = F.when(F.col("_beyond")[key] == F.col(key), F.struct(*[F.col("_beyond")[f].alias(f) for f in fields]))
    return (ranged.withColumn("_inside", inside).join(F.broadcast(edges), F.col("_range") == F.col("_of"))
            .withColumn(name, F.coalesce("_inside", beyond)).drop("_inside", "_of", "_beyond"))


def medians(rows: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of ``value`` per group; of an even number of values the mean of the middle two. Nulls don't count.

    Values are sorted into ranges, and a row's rank is its place in the range behind what the group has in earlier ones,
    so that a large group is spread over tasks.
    """
    ranged = sorted_ranges(rows.where(F.col(value).isNotNull()).select(F.struct(*groups).alias("_g"), value), [F.col("_g"), F.col(value)])
    counts = ranged.groupBy("_range", "_g").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_g")
    counts = counts.select(F.col("_range").alias("_r"), F.col("_g").alias("_h"), F.sum("_n").over(group).alias("_all"),
                           (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_range", "_g").orderBy(value)) + F.col("_before")
    placed = ranged.join(counts, (F.col("_range") == F.col("_r")) & F.col("_g").eqNullSafe(F.col("_h"))).withColumn("_rank", rank)
    middle = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return placed.where(F.col("_rank").between(*middle)).groupBy("_g").agg(F.avg(value).alias(name)).select("_g.*", name)


def global_position(df: DataFrame, order: list[Column] | None, name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``; the order must be total (break ties).

    Without an order the rows are numbered where they are, and none of them moves.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    ids = placed.withColumn("_mid", F.monotonically_increasing_id())
    # Checkpointed so the counts and the numbered rows come from one and the same partitioning.
    checkpoint_root(df.sparkSession)
    ids = ids.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).checkpoint()
    counts = sorted((r[0], r[1]) for r in ids.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    running, rows = 0, []
    for pid, n in counts:
        rows.append((pid, running))
        running += n
    offsets = df.sparkSession.createDataFrame(rows, "_pid bigint, _offset bigint")
    out = ids.join(F.broadcast(offsets), "_pid")  # one row per partition
    pos = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return out.withColumn(name, pos.cast("bigint")).drop("_mid", "_pid", "_offset")
