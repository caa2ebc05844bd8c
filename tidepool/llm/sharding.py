"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by (hash of the text, id), so that equal texts lie side by
side. The job counts the exact bytes and rows between candidate boundaries, puts
new boundaries only into the ranges that are still too heavy, and repeats this
until every range is within the tolerance. Splitters between shards are chosen
among those boundaries, and the documents move once, each to its final place.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

_LOWEST = -(1 << 63)
_PROBE_BITS = 6  # a range that is too heavy gets 2**6 new boundaries at most
_ROW_BITS = (1 << 33) - 1


def _lookup(values: list[int], at: Column) -> Column:
    """values[at]; the list becomes one constant of the plan."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), at.cast("int"))


def _first_cells(rows: DataFrame, bits: int) -> DataFrame:
    """Equal ranges of the hash values, numbered in order."""
    return rows.withColumn("_cell", F.shiftright("_hash", 64 - bits) + F.lit(1 << (bits - 1)))


def _finer_cells(rows: DataFrame, probes: list[list[int]]) -> DataFrame:
    """Number the rows' ranges anew after new boundaries were put into some of them."""
    start, by_id, shift, low = (_lookup(x, F.col("_cell")) for x in probes)
    rows = rows.withColumns({"_start": start, "_by_id": by_id, "_shift": shift.cast("int"), "_low": low})
    value = F.when(F.col("_by_id") == 1, F.col("_id")).otherwise(F.col("_hash"))
    above = F.call_function("shiftright", value, F.col("_shift")) - F.col("_low")
    return (rows.withColumn("_cell", F.col("_start") + F.when(F.col("_shift") < 0, F.lit(0)).otherwise(above))
            .drop("_start", "_by_id", "_shift", "_low"))


def _probe(found: list, heavy: list[bool]) -> list[list[int]]:
    """New boundaries for the heavy ranges: by hash value, or by id where a range has one hash value only."""
    size = found[-1][0] + 1
    start, by_id, shift, low = [0] * size, [0] * size, [-1] * size, [0] * size
    free = 0
    for row, split in zip(found, heavy):
        k = row[0]
        start[k] = free
        free += 1
        if split:
            by_id[k] = int(row[3] == row[4])
            least, most = row[5:7] if by_id[k] else row[3:5]
            shift[k] = max(0, (most - least).bit_length() - _PROBE_BITS)
            low[k] = least >> shift[k]
            free += (most >> shift[k]) - low[k]
    return [start, by_id, shift, low]


def _histogram(keys: DataFrame, tolerance: int, bits: int) -> tuple[list, list]:
    """Boundaries of all passes, and (number, bytes, rows) of each range with rows, in key order.

    A range holds at most ``tolerance`` bytes unless it is a single key.
    """
    cells, passes = _first_cells(keys, bits), []
    while True:
        found = sorted(tuple(r) for r in cells.groupBy("_cell").agg(
            F.sum("_size"), F.count(F.lit(1)), F.min("_hash"), F.max("_hash"), F.min("_id"), F.max("_id")).collect())
        heavy = [r[1] > tolerance and (r[3] < r[4] or r[5] < r[6]) for r in found]
        if not any(heavy):
            return passes, [r[:3] for r in found]
        passes.append(_probe(found, heavy))
        cells = _finer_cells(cells, passes[-1])


def _splitters(sizes: list[int], parts: int) -> list[int]:
    """Positions among the ranges that come nearest to equal sums, from 0 to len(sizes)."""
    sums = [0, *accumulate(sizes)]
    cuts = [0]
    for k in range(1, parts):
        goal = sums[-1] * k / parts
        at = bisect_left(sums, goal)
        cuts.append(max(cuts[-1], at - (at > 0 and goal - sums[at - 1] < sums[at] - goal)))
    return [*cuts, len(sizes)]


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.004) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``, the place in the shard from 0.

    Shards differ from their equal share by about ``tolerance`` of it, or by one document where documents are
    larger than that. Equal texts share a shard unless a splitter has to fall among them. A null text has no bytes;
    a null id comes first. Rows equal in text and id are one key and stay together.
    """
    spark = docs.sparkSession
    rows = docs.withColumns({
        "_hash": F.xxhash64(text_col), "_id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LOWEST)),
        "_size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1})
    keys = materialize(rows.select("_hash", "_id", "_size"), new_work_dir(spark, "shard-keys"))
    total = keys.agg(F.sum("_size")).first()[0]
    if total is None:
        return (docs.withColumns({"size": F.lit(0).cast("bigint"), "shard": F.lit(0), "slot": F.lit(0).cast("bigint")}))
    # Each shard moves as several pieces, so that the exchange has as many tasks as others in this session.
    pieces = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    passes, found = _histogram(keys, max(1, int(total * min(tolerance / shards, 0.1 / (shards * pieces)))),
                               max(14, (8 * shards * pieces).bit_length()))
    edges = _splitters([r[1] for r in found], shards)
    piece_of, slot_of = [0] * (found[-1][0] + 1), []
    for shard in range(shards):
        own, slot = found[edges[shard]:edges[shard + 1]], 0
        cuts = _splitters([r[1] for r in own], pieces)
        for k in range(pieces):
            slot_of.append(slot)
            for cell, _, count in own[cuts[k]:cuts[k + 1]]:
                piece_of[cell] = shard * pieces + k
                slot += count
    placed = _first_cells(rows, max(14, (8 * shards * pieces).bit_length()))
    for probes in passes:
        placed = _finer_cells(placed, probes)
    placed = (placed.withColumn("_piece", _lookup(piece_of, F.col("_cell")).cast("int")).drop("_cell")
              .repartitionById(shards * pieces, F.col("_piece")).sortWithinPartitions("_hash", "_id")
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    return (placed.withColumns({"size": F.col("_size"), "shard": F.floor(F.col("_piece") / pieces).cast("int"),
                                "slot": _lookup(slot_of, F.col("_piece")) + F.col("_row")})
            .drop("_hash", "_id", "_size", "_piece", "_row"))
