"""Keeping a current-state table up to date from a change stream, without rewriting it for each batch.

The table is a base, written once, and the batches of changes that came since. Each batch is reduced to the last change
per key and appended. Readers merge: of a key's row in the base and its changes the latest counts (by changed_at, then
seq; initial rows have no version and lose to any change). Now and then a compaction writes the merged state as a new
base. Deleted keys stay in it as tombstones, so that a late, older change can't bring them back.

A commit log names the base and the batches that count. Folders that it doesn't name are invisible, and no step changes
a folder that it names, so that a stop at any point loses nothing. A batch that comes again changes nothing. One process
writes the table at a time.
Compaction leaves the old base in place for readers that have begun; removing it later is the caller's decision.

A derived table of daily revenue moves by differences: for the keys of a batch, what they counted for before is taken
out and what they count for now is added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import materialize, read_if_written

_COMMIT = "number bigint, kind string, folder string"
_DAY = ["mfg_plant_id", "order_day"]
_SUMS = ["orders", "value", "priced", "quantity", "counted"]


class CurrentTable:
    """A current-state table of ``key`` under ``path``. ``payload`` names the other columns.

    ``with_daily`` keeps the daily revenue table in step. After ``compact_after`` batches the base is written anew.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, payload: list[str], with_daily: bool = False, compact_after: int = 32):
        self.spark, self.path, self.key, self.payload = spark, path, key, payload
        self.with_daily, self.compact_after = with_daily, compact_after

    def _state(self) -> tuple[str | None, list[str]]:
        """Folders of the base and of the batches since; batches are numbered from 1, and a base includes those before it."""
        log = read_if_written(self.spark, f"{self.path}/commits")
        if log is None:
            return None, []
        base = log.where("kind = 'base'").agg(F.max(F.struct("number", "folder")).alias("b")).select("b.*").first()
        since = log.where((F.col("kind") == "batch") & (F.col("number") > base["number"])).orderBy("number").select("folder").distinct()
        return base["folder"], sorted(r["folder"] for r in since.collect())

    def _commit(self, number: int, kind: str, folder: str) -> None:
        self.spark.createDataFrame([(number, kind, folder)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _last_number(self) -> int:
        return self.spark.read.parquet(f"{self.path}/commits").agg(F.max("number")).first()[0]

    def initialize(self, base: DataFrame) -> None:
        """Store the initial rows, unversioned; a table that has a base already is left as it is."""
        if self._state()[0] is not None:
            return
        rows = base.select(self.key, *self.payload, F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
                           F.lit(None).cast("bigint").alias("_seq"), F.lit("BASE").alias("_op"))
        rows.write.mode("overwrite").parquet(f"{self.path}/base-0")
        if self.with_daily:
            self._daily_sums(self.spark.read.parquet(f"{self.path}/base-0"), 1).write.mode("overwrite").parquet(f"{self.path}/daily/base-0")
        self._commit(0, "base", "base-0")

    def _latest(self, rows: DataFrame, payload: list[str] | None = None) -> DataFrame:
        """The last version of each key. Rows meet in one aggregation, so that a key with many changes is reduced early."""
        payload = payload or self.payload
        version = F.struct(F.col("_changed_at").isNotNull().alias("_v"), "_changed_at", "_seq", "_op", *payload)
        return rows.groupBy(self.key).agg(F.max(version).alias("_w")).select(
            self.key, *[F.col(f"_w.{c}").alias(c) for c in (*payload, "_changed_at", "_seq", "_op")])

    def _stored(self) -> DataFrame:
        base, batches = self._state()
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in (base, *batches)])

    def merge(self, changes: DataFrame) -> None:
        """Add one batch of changes."""
        number = self._last_number() + 1
        folder = f"batch-{number}-{uuid.uuid4().hex[:8]}"
        latest = self._latest(changes.select(self.key, *self.payload, F.col("changed_at").alias("_changed_at"),
                                             F.col("seq").alias("_seq"), F.col("op").alias("_op")))
        latest = materialize(latest, f"{self.path}/{folder}")
        if self.with_daily:
            counted = ["mfg_plant_id", "order_date", "total_price", "quantity"]
            before = self._latest(self._stored().join(latest.select(self.key), self.key, "left_semi"), counted)
            after = self._latest(before.unionByName(latest.select(*before.columns)), counted)
            self._daily_sums(before, -1).unionByName(self._daily_sums(after, 1)).write.mode("overwrite").parquet(f"{self.path}/daily/{folder}")
        self._commit(number, "batch", folder)
        if len(self._state()[1]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the merged state as the new base. Batches committed so far are part of it."""
        number = self._last_number()
        folder = f"base-{number}-{uuid.uuid4().hex[:8]}"
        self._latest(self._stored()).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        if self.with_daily:
            self._add_up(self._daily_parts()).write.mode("overwrite").parquet(f"{self.path}/daily/{folder}")
        self._commit(number, "base", folder)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._latest(self._stored()).where("_op <> 'DELETE'").select(self.key, *self.payload)

    def _daily_sums(self, rows: DataFrame, sign: int) -> DataFrame:
        n = lambda c: F.count(c) * sign
        return rows.where("_op <> 'DELETE'").groupBy("mfg_plant_id", F.col("order_date").cast("date").alias("order_day")).agg(
            n(F.lit(1)).alias("orders"), (F.sum("total_price") * sign).cast("decimal(30,2)").alias("value"), n("total_price").alias("priced"),
            (F.sum("quantity") * sign).alias("quantity"), n("quantity").alias("counted"))

    def _daily_parts(self) -> DataFrame:
        base, batches = self._state()
        return self.spark.read.parquet(*[f"{self.path}/daily/{folder}" for folder in (base, *batches)])

    def _add_up(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_DAY).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in _SUMS]).where("orders > 0")

    def daily(self) -> DataFrame:
        """Orders, value and quantity per plant and order day over the current orders."""
        return self._add_up(self._daily_parts()).select(
            *_DAY, "orders", F.when(F.col("priced") > 0, F.col("value")).cast("decimal(22,2)").alias("order_value"),
            F.when(F.col("counted") > 0, F.col("quantity")).alias("quantity"))


def daily_revenue(current: DataFrame) -> DataFrame:
    """Orders, value and quantity per plant and order day over the current orders."""
    return current.groupBy("mfg_plant_id", F.col("order_date").cast("date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(22,2)").alias("order_value"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def change_stream_refresh(spark: SparkSession, source: str, schema, table: CurrentTable, checkpoint: str,
                          processing_time: str | None = None):
    """Merge change files landing under ``source`` into the current table, batch by batch.

    With ``processing_time`` (for example "60 seconds") the query keeps the
    table within that lag; without it, it processes what has landed and stops.
    """
    writer = (spark.readStream.schema(schema).parquet(source).writeStream.foreachBatch(lambda batch, _: table.merge(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query
