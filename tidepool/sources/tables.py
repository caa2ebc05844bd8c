"""Reading the source tables of a data folder and writing result tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other failure to read it is raised."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without data files
            return None
        raise


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    The read-back frame has no lineage to the inputs, so a lost executor
    re-reads the written files instead of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
