"""Consumers of append-only tables with stored offsets, and the bronze-to-silver job.

An append-only source carries an arrival column (``batch_id``). A consumer
stores the last arrival it committed. Each run reads arrivals after the
offset up to the source's current maximum, writes them into the sink
partition named by that upper bound (dynamic partition overwrite, so a replay
of the same range rewrites the same partition), and only then appends the new
offset. Readers keep only partitions whose bound is a committed offset, so an
uncommitted write is never seen and a rerun after a crash neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_if_written

class Consumer:
    """A named consumer of an append-only table, its sink and its offset log."""

    def __init__(self, spark: SparkSession, name: str, sink: str, offsets: str, arrival: str = "batch_id"):
        self.spark, self.name, self.sink, self.offsets, self.arrival = spark, name, sink, offsets, arrival

    def offset(self) -> int | None:
        stored = read_if_written(self.spark, self.offsets)
        return None if stored is None else stored.where(F.col("consumer") == self.name).agg(F.max("offset")).first()[0]

    def pending(self, source: DataFrame, upto: int | None = None) -> tuple[DataFrame, int | None]:
        """Rows after the stored offset, up to ``upto`` (default: the greatest arrival now)."""
        start = self.offset()
        if upto is None:
            upto = source.agg(F.max(self.arrival)).first()[0]
        cond = F.col(self.arrival) <= F.lit(upto)
        if start is not None:
            cond = cond & (F.col(self.arrival) > F.lit(start))
        return source.where(cond), upto

    @staticmethod
    def _name(after: int | None, upto: int) -> str:
        """A run's name: both its bounds, so that a restart with other bounds can't make a stopped run's rows visible."""
        return f"after {after} to {int(upto)}"

    def write(self, rows: DataFrame, upto: int, after: int | None) -> None:
        """Write one run's rows into its partition, replacing an earlier attempt of the same run."""
        (rows.withColumn("_run", F.lit(self._name(after, upto))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_run").parquet(self.sink))

    def commit(self, upto: int, after: int | None) -> None:
        self.spark.createDataFrame([(self.name, int(upto), self._name(after, upto))], "consumer string, offset bigint, run string").withColumn(
            "committed_at", F.current_timestamp()).write.mode("append").parquet(self.offsets)

    def read(self) -> DataFrame | None:
        """Sink rows of committed runs only."""
        sink, stored = read_if_written(self.spark, self.sink), read_if_written(self.spark, self.offsets)
        if sink is None or stored is None:
            return None
        runs = stored.where(F.col("consumer") == self.name).select(F.col("run").alias("_run")).distinct()
        return sink.join(runs, "_run", "left_semi").drop("_run")

    def run(self, source: DataFrame, transform, upto: int | None = None, commit: bool = True,
            step: int | None = None) -> int:
        """Consume pending arrivals in ascending order, ``step`` arrival ids per micro-batch.

        Each micro-batch is written and then committed before the next starts,
        so a stop loses at most the uncommitted micro-batch, which the next run
        rewrites. Returns the number of micro-batches that wrote rows.
        """
        start = self.offset()
        if upto is None:
            upto = source.agg(F.max(self.arrival)).first()[0]
        if upto is None or (start is not None and start >= upto):
            return 0
        first = source.agg(F.min(self.arrival)).first()[0] - 1 if start is None else start
        bounds = list(range(first + step, upto, step)) + [upto] if step else [upto]
        written, lo = 0, start
        for hi in bounds:
            cond = F.col(self.arrival) <= F.lit(hi)
            if lo is not None:
                cond = cond & (F.col(self.arrival) > F.lit(lo))
            out = transform(source.where(cond))
            if not out.isEmpty():
                self.write(out, hi, lo)
                written += 1
            if commit:
                self.commit(hi, lo)
            lo = hi
        return written


def consumed_changes(rows: DataFrame) -> DataFrame:
    """The typed sink shape of the order change log (status trimmed and upper-cased)."""
    return rows.select("order_id", "op", "seq", "changed_at",
                       F.upper(F.trim(F.col("order_status"))).alias("order_status"),
                       "quantity", "total_price", "batch_id")


SILVER_TYPES = {
    "accessible_balance": "decimal(8,2)", "account_balance": "decimal(8,2)",
    "account_status_code": "decimal(1,0)", "account_uid": "string",
    "cdic_hold_status_code": "decimal(1,0)", "currency_code": "decimal(1,0)",
}


def to_silver(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows typed to the six silver columns, and rejects whose values do not fit."""
    typed = {c: F.col(c).try_cast(t) for c, t in SILVER_TYPES.items()}
    fits = None
    for c in SILVER_TYPES:
        ok = F.col(c).isNull() | typed[c].isNotNull()
        fits = ok if fits is None else fits & ok
    marked = bronze.withColumn("_fits", fits)
    silver = marked.where("_fits").select(*[typed[c].alias(c) for c in SILVER_TYPES], "_batch")
    rejects = marked.where(~F.col("_fits")).drop("_fits")
    return silver, rejects
