"""Comparing the CSV extracts with the JSON feed of the same accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.ranking import sorted_ranges
from tidepool.plans.deposit_jobs import ROW, first_uploads
from tidepool.plans.ingest_jobs import account_csv_records, accounts
from tidepool.sources.csv_files import ACCOUNT_CSV_COLUMNS
from tidepool.sources.json_files import ACCOUNT_COLUMNS

FIELDS = [c for c in ACCOUNT_CSV_COLUMNS if c != "account_uid"]
TYPES = {c.name: c.data_type for c in ACCOUNT_COLUMNS}


def latest_state_before(states: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_state``, the greatest state of their key up to their time ``_at``; null if there is none.

    ``states`` has the key, ``_at`` and ``_state``; ``rows`` the key, ``_at`` and ``_row``. Both are sorted into ranges by
    key and time. A row takes the greatest state so far in its range, or in the ranges before it, so that a key with very
    many rows is spread over tasks, and no pairs are made.
    """
    merged = states.select(key, "_at", F.lit(0).alias("_kind"), "_state", F.lit(None).cast(rows.schema["_row"].dataType).alias("_row")).unionByName(
        rows.select(key, "_at", F.lit(1).alias("_kind"), F.lit(None).cast(states.schema["_state"].dataType).alias("_state"), "_row"))
    ranged = sorted_ranges(merged, [F.col(key), F.col("_at"), F.col("_kind")])
    own = ranged.groupBy("_range", key).agg(F.max("_state").alias("_best"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumn("_before", F.max("_best").over(before)).where("_before IS NOT NULL").select(
        F.col("_range").alias("_r"), F.col(key).alias("_k"), "_before")  # only keys that lie in several ranges
    inside = F.max("_state").over(Window.partitionBy("_range", key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    found = ranged.withColumn("_inside", inside).where("_kind = 1").join(own, (F.col("_range") == F.col("_r")) & (F.col(key) == F.col("_k")), "left")
    return found.select(key, "_row", F.greatest("_inside", "_before").alias("_state"))


def _agrees(field: str, text: Column, value: Column) -> Column:
    """Whether a loaded text says the same as a typed value. Null agrees with null only."""
    kind = TYPES[field]
    if kind == "string":
        return text.eqNullSafe(value)
    if kind == "boolean":
        same = F.lower(text) == value.cast("string")
    else:
        same = text.try_cast("decimal(38,18)") == value.cast("decimal(38,18)")
    return F.when(text.isNull() | value.isNull(), text.isNull() & value.isNull()).otherwise(F.coalesce(same, F.lit(False)))


def account_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field in which a CSV row differs from its account's JSON state when the file was uploaded.

    The state is the account's latest JSON row of the files there by then. A row without an account, or whose account has
    no state yet, gives one difference in ``account_uid``.
    """
    states = accounts(spark, data_dir).where("account_uid IS NOT NULL").join(first_uploads(spark, data_dir), "file_name").select(
        "account_uid", F.col("file_modified_at").alias("_at"), F.struct("_first_upload", *ROW, *FIELDS).alias("_state"))
    rows = account_csv_records(spark, data_dir).where("NOT rejected").select(
        "account_uid", F.col("file_modified_at").alias("_at"), F.struct(*ROW, *FIELDS).alias("_row"))
    nobody = rows.where("account_uid IS NULL").select("account_uid", "_row", F.lit(None).cast(states.schema["_state"].dataType).alias("_state"))
    found = latest_state_before(states, rows.where("account_uid IS NOT NULL"), "account_uid").unionByName(nobody)
    difference = lambda field, text, value: F.struct(F.lit(field).alias("field"), text.alias("csv_value"), value.cast("string").alias("json_value"))
    row, state = F.col("_row"), F.col("_state")
    fields = F.filter(F.array(*[F.when(~_agrees(c, row[c], state[c]), difference(c, row[c], state[c])) for c in FIELDS]), lambda d: d.isNotNull())
    unknown = F.array(difference("account_uid", F.col("account_uid"), F.lit(None)))
    return found.withColumn("_d", F.explode(F.when(state.isNull(), unknown).otherwise(fields))).select(
        *[row[c].alias(c) for c in ROW], "account_uid", "_d.field", "_d.csv_value", "_d.json_value")
