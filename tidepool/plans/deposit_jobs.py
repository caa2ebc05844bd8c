"""What depositors hold: positions per insurance category and currency over the latest state of every account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.governance import sized_broadcast
from tidepool.plans.ingest_jobs import accounts, depositors
from tidepool.sources.staged import FILE_KEY
from tidepool.sources.tables import read_table

ROW = [*FILE_KEY, "file_row_number"]


def latest_rows(rows: DataFrame, uploads: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """The latest row per ``key``: by the time its path was first uploaded, then path, version and place in the file.

    So an unchanged file that is uploaded again changes nothing. Rows without a key stay, each for itself.
    """
    alone = [F.when(F.col(key).isNull(), F.col(c)).alias(f"_{c}") for c in ROW]
    place: list[str | Column] = ["_first_upload", "file_name", "file_modified_at", "file_row_number"]
    return rows.join(uploads, "file_name").groupBy(key, *alone).agg(F.max(F.struct(*place, *payload)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def first_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each path was first uploaded: one row per file."""
    return sized_broadcast(read_table(spark, data_dir, "staged_files").groupBy(F.col("path").alias("file_name")).agg(
        F.min("modified_at").alias("_first_upload")))


def depositor_insurance_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, balance and held amount per depositor, insurance category and currency.

    Accounts of unknown depositors count too, without names.
    """
    uploads = first_uploads(spark, data_dir)
    category = "insurance_determination_category_type_code"
    held = latest_rows(accounts(spark, data_dir), uploads, "account_uid",
                       ["depositor_id", category, "currency_code", "account_balance", "current_cdic_hold_amount"])
    positions = held.groupBy("depositor_id", F.col(category).alias("insurance_category"), "currency_code").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("account_balance").cast("decimal(28,2)").alias("total_balance"),
        F.sum("current_cdic_hold_amount").cast("decimal(28,2)").alias("total_hold"))
    people = latest_rows(depositors(spark, data_dir).where("depositor_id IS NOT NULL"), uploads, "depositor_id",
                         ["depositor_uid", "first_name", "last_name"])
    return positions.join(people, "depositor_id", "left").select(
        "depositor_id", "insurance_category", "currency_code", "depositor_uid", F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"), "accounts", "total_balance", "total_hold")
