"""Load ledger: which file versions a target table has already taken in.

A file version loaded once is skipped by later loads (only for ``retention_days``
when that is set, as load metadata that expires). Each load writes its rows
into the target partition ``_batch=<id>``, where the
id is derived from the set of file versions in the load, and only then appends
those versions to the ledger. Readers keep rows of committed batches only. A
load that fails before its ledger entry leaves an uncommitted partition that
readers ignore; rerunning the same files rewrites that same partition, so no
row is lost or repeated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.staged import FILE_KEY
from tidepool.sources.tables import read_if_written

LEDGER_SCHEMA = "file_name string, file_modified_at timestamp_ntz, batch_id string, loaded_at timestamp"


class LoadLedger:
    """A target table folder and its ledger folder."""

    def __init__(self, spark: SparkSession, target_path: str, ledger_path: str, retention_days: int | None = None):
        self.spark = spark
        self.target_path = target_path
        self.ledger_path = ledger_path
        self.retention_days = retention_days

    def entries(self) -> DataFrame:
        written = read_if_written(self.spark, self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if written is None else written

    def pending(self, files: DataFrame) -> DataFrame:
        """File versions not yet in the ledger (or loaded longer ago than the retention, when set)."""
        seen = self.entries()
        if self.retention_days is not None:
            seen = seen.where(F.col("loaded_at") >= F.current_timestamp() - F.make_interval(
                days=F.lit(self.retention_days)))
        return files.join(seen.select(*FILE_KEY), FILE_KEY, "left_anti")

    @staticmethod
    def batch_id(files: DataFrame) -> tuple[str, int]:
        """A stable id for a set of file versions and their count, from one distributed aggregate."""
        row = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64(*FILE_KEY).cast("decimal(38,0)")).alias("h")).first()
        n = int(row["n"])
        # The letter prefix keeps partition discovery from reading the id as a number.
        digest = "b" + hashlib.sha1(f"{n}:{row['h']}".encode("utf-8")).hexdigest()[:16]
        return digest, n

    def write_batch(self, rows: DataFrame, batch_id: str) -> None:
        """Write one batch's rows into its own partition, replacing a failed earlier attempt."""
        (rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self.target_path))

    def commit(self, files: DataFrame, batch_id: str) -> None:
        files.select(*FILE_KEY, F.lit(batch_id).alias("batch_id"),
                     F.current_timestamp().alias("loaded_at")).write.mode("append").parquet(self.ledger_path)

    def committed(self, batch_id: str) -> DataFrame:
        """The file versions that one load took in."""
        return self.entries().where(F.col("batch_id") == batch_id).select(*FILE_KEY)

    def read(self, keep_batch: bool = False) -> DataFrame:
        """Rows of committed batches (with their ``_batch`` id when asked)."""
        data = read_if_written(self.spark, self.target_path, mergeSchema="true")
        if data is None:
            return None
        done = self.entries().select(F.col("batch_id").alias("_batch")).distinct()
        rows = data.join(done, "_batch", "left_semi")
        return rows if keep_batch else rows.drop("_batch")


def load_files(ledger: LoadLedger, files: DataFrame, parse, after_commit=None) -> tuple[DataFrame, int]:
    """Load pending file versions with ``parse(files) -> rows`` and commit them.

    ``after_commit(versions)``, if given, gets the versions that were just committed, for example to remove the files.
    Only a count and a hash of the pending file versions reach the driver.
    Returns the committed table (empty if no file gave a row yet) and the number of file versions loaded now.
    """
    pending = ledger.pending(files)
    batch, n = LoadLedger.batch_id(pending)
    if n:
        ledger.write_batch(parse(pending), batch)
        ledger.commit(pending, batch)
        if after_commit:
            after_commit(ledger.committed(batch))
    table = ledger.read()
    return parse(files.limit(0)) if table is None else table, n
