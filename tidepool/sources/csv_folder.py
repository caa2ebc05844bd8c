"""Typed loading of a folder of CSV files, however large each file is.

Spark's CSV reader splits files between tasks at line ends, so records must not hold line breaks. A record with a wrong
number of fields, or with a value that its column's type can't hold, is kept as it is written in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidepool.sources.ledger import LoadLedger
from tidepool.sources.staged import FILE_KEY
from tidepool.sources.tables import materialize, read_if_written

_REJECTED = "_rejected_line"
_EMPTY = "\0empty\0"  # what the reader gives for "", which it would else not tell from a null
# Text keeps its outer spaces, and a quote inside is doubled; "" is an empty text, and nothing at all a null.
_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _REJECTED, "enforceSchema": "true",
            "maxCharsPerColumn": "-1", "emptyValue": _EMPTY, "nullValue": ""}


def folder_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Name, time and full path of the files in ``folder``; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        F.substring_index("path", "/", -1).alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("file_modified_at"), "path")


def read_csv_records(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Records of the files with their ``file_name``; the line as written in ``_rejected_line`` if it doesn't fit."""
    read = spark.read.schema(StructType([*schema.fields]).add(_REJECTED, StringType())).options(**_OPTIONS).csv(paths)
    texts = {f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)) for f in schema.fields if f.dataType == StringType()}
    return read.withColumns(texts).select("*", F.url_decode(F.replace(F.substring_index("_metadata.file_path", "/", -1), F.lit("+"), F.lit("%2B"))).alias("file_name"))


def load_csv_folder(spark: SparkSession, folder: str, schema: StructType, root: str, pattern: str = "*.csv",
                    after_commit=None) -> tuple[DataFrame, DataFrame]:
    """Load the files of ``folder`` that are new into the table under ``root``; returns (table, quarantine).

    Both hold committed loads only: a stopped load is repeated whole and adds nothing twice. The paths of the new files
    go to the driver, which needs them to plan the scan. ``after_commit``, if given, gets the committed file versions,
    for example to remove them; this library removes no files itself.
    """
    ledger = LoadLedger(spark, f"{root}/rows", f"{root}/loads")
    pending = ledger.pending(folder_files(spark, folder, pattern))
    batch, n = LoadLedger.batch_id(pending)
    names = [f.name for f in schema.fields]
    if n:
        paths = [r["path"] for r in pending.select("path").collect()]
        parsed = materialize(read_csv_records(spark, paths, schema), f"{root}/parsed/{batch}")
        (parsed.where(F.col(_REJECTED).isNotNull()).select("file_name", F.col(_REJECTED).alias("line"), F.lit(batch).alias("_batch")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(f"{root}/quarantine"))
        ledger.write_batch(parsed.where(F.col(_REJECTED).isNull()).select(*names, "file_name"), batch)
        ledger.commit(pending.select(*FILE_KEY), batch)
        if after_commit:
            after_commit(ledger.committed(batch))
    done = ledger.entries().select(F.col("batch_id").alias("_batch")).distinct()
    rejected = read_if_written(spark, f"{root}/quarantine")
    rejected = (spark.createDataFrame([], "file_name string, line string") if rejected is None
                else rejected.join(done, "_batch", "left_semi").select("file_name", "line"))
    rows = ledger.read()
    if rows is None:
        rows = spark.createDataFrame([], StructType([*schema.fields]).add("file_name", StringType()))
    return rows.select(*names, "file_name"), rejected
