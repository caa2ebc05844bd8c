"""Staged files: a table of files with their content, and selection by stage and pattern.

A stage is a folder of landed files. Here a stage is read as a table
``(path, stage, modified_at, size, content)``, either given directly (as the
``staged_files`` table is) or read from a folder with ``binaryFile``. A file
version is identified by ``(path, modified_at)``; a re-upload is a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_KEY = ["file_name", "file_modified_at"]


def stage_from_folder(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Read every file under ``folder`` into the staged-file shape, one row per file.

    Files are read whole as UTF-8 text; compressed files (``.gz`` and the other
    Hadoop codecs) are decompressed on read. Size and time come from the file.
    """
    files = (spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
             .select("value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"))
    prefix = folder.rstrip("/") + "/"
    return files.select(
        F.substring_index(F.col("file_path"), prefix, -1).alias("path"),
        F.lit(stage).alias("stage"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("file_size").alias("size"),
        F.col("value").alias("content"))


def binary_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The files under ``folder`` whose name matches ``pattern``, with their bytes as they are.

    ``path`` is relative to the folder. The content is read only where a query uses it. Spark leaves out empty files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.substring_index("path", folder.split(":", 1)[-1].rstrip("/") + "/", -1).alias("path"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified_at"), "content")


def full_match(column: Column, pattern: str) -> Column:
    """True when the whole value matches the regex (the pattern is anchored at both ends)."""
    return column.rlike(f"^(?:{pattern})$")


def select_files(staged: DataFrame, stage: str, pattern: str | None = None) -> DataFrame:
    """Files of one stage whose whole path matches ``pattern``, with lineage column names."""
    files = staged.where(F.col("stage") == stage)
    if pattern is not None:
        files = files.where(full_match(F.col("path"), pattern))
    return files.select(F.col("path").alias("file_name"), F.col("modified_at").alias("file_modified_at"),
                        F.col("size").alias("file_size"), "content")


def file_inventory(staged: DataFrame) -> DataFrame:
    """One row per staged file version: stage, path, name, size, time and MD5 of the content."""
    return staged.select(
        "stage", "path", F.substring_index(F.col("path"), "/", -1).alias("name"), "size", "modified_at",
        F.md5(F.encode(F.col("content"), "UTF-8")).alias("md5"))


def lines_of(files: DataFrame) -> DataFrame:
    """One row per line of each file: ``line_number`` from 1, carriage returns removed."""
    lines = files.select(*FILE_KEY, F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "line"))
    return lines.select(*FILE_KEY, (F.col("pos") + 1).cast("bigint").alias("line_number"),
                        F.regexp_replace(F.col("line"), "\r$", "").alias("line"))
