"""Loading jobs over the staged files: typed and whole-record loads, inference, audits, export.

Stages: ``accounts`` (JSON arrays of account records), ``depositors`` (JSON
arrays of depositor records) and ``accounts_csv`` (positional CSV extracts).
Loads keep a ledger of file versions so a rerun adds nothing; rows carry
their file name, modified time and position in the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import hash_fraction, run_clock
from tidepool.operators import governance as gov
from tidepool.session import new_work_dir
from tidepool.sources import csv_files, json_files
from tidepool.sources.evolving import EvolvingTable
from tidepool.sources.ledger import LoadLedger, load_files
from tidepool.sources.staged import FILE_KEY, file_inventory, select_files
from tidepool.sources.tables import read_if_written, read_table

JSON_PATTERN = r".*\.json"
ACCOUNT_COLUMN_NAMES = [c.name for c in json_files.ACCOUNT_COLUMNS]


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_files")


def account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_files(_staged(spark, data_dir), "accounts", JSON_PATTERN)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All account rows the JSON load takes from the accounts stage (every file version)."""
    return json_files.load_typed(account_files(spark, data_dir), json_files.ACCOUNT_COLUMNS)


def _fields_present(files: DataFrame, keys: dict[str, str]) -> list[str]:
    """Columns whose JSON key (any case) occurs in some file of the batch, from one scan of the text."""
    text = F.lower(F.col("content"))
    seen = files.agg(*[F.max(text.contains(f'"{key.lower()}"')).alias(col) for col, key in keys.items()]).first()
    return [c for c in keys if seen and seen[c]]


def _with_all_columns(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])


def load_accounts(spark: SparkSession, staged: DataFrame, target: str, ledger_path: str,
                  on_error: str = "skip_file", after_commit=None) -> tuple[DataFrame, int]:
    """Append new account file versions to the accounts table; returns (table, files loaded).

    ``after_commit`` gets the versions just committed, so that a caller can remove their files.
    """
    json_files.ensure_json_conf(spark)
    files = select_files(staged, "accounts", JSON_PATTERN)
    ledger = LoadLedger(spark, target, ledger_path)

    optional = {"account_change_date": "ACCOUNT_CHANGE_DATE",
                "registered_plan_type_description": "REGISTERED_PLAN_TYPE_DESCRIPTION"}

    def parse(pending: DataFrame) -> DataFrame:
        # New fields add columns: optional columns are written only once some file carries them.
        present = _fields_present(pending, optional)
        rows = json_files.load_typed(pending, json_files.ACCOUNT_COLUMNS, on_error)
        return rows.drop(*[c for c in optional if c not in present])

    table, n = load_files(ledger, files, parse, after_commit)
    types = {c.name: c.data_type for c in json_files.ACCOUNT_COLUMNS}
    if table is None:
        table = spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in types.items())
                                      + ", file_name string, file_modified_at timestamp_ntz, file_row_number bigint")
    return _with_all_columns(table, ACCOUNT_COLUMN_NAMES + FILE_KEY + ["file_row_number"], types), n


def account_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts stage twice into a fresh table; the second run adds nothing."""
    out = new_work_dir(spark, "accounts_load")
    staged = _staged(spark, data_dir)
    load_accounts(spark, staged, f"{out}/accounts", f"{out}/ledger")
    table, _ = load_accounts(spark, staged, f"{out}/accounts", f"{out}/ledger")
    return table


def load_evolving_stages(spark: SparkSession, staged: DataFrame, root: str, after_commit=None) -> dict[str, EvolvingTable]:
    """Load the new JSON files of each stage into the stage's table, which gets a column for every new field."""
    tables = {stage: EvolvingTable(spark, f"{root}/{stage}") for stage in ("accounts", "depositors")}
    for stage, table in tables.items():
        table.load(select_files(staged, stage, JSON_PATTERN), after_commit)
    return tables


def stage_json_evolving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged JSON files, and again, which adds nothing; every value of both tables, with its column's age."""
    root = new_work_dir(spark, "evolving_stages")
    for _ in range(2):
        tables = load_evolving_stages(spark, _staged(spark, data_dir), root)
    return gov.union_roles([table.values().select(F.lit(stage).alias("stage"), "*") for stage, table in tables.items()]).select(
        "stage", *FILE_KEY, "file_row_number", "column_name", "value", "column_since")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file audit of one JSON account load: parsed, loaded, rejected, status."""
    files = account_files(spark, data_dir)
    report = json_files.parse_report(files, accounts(spark, data_dir))
    return report.select("file_name", "file_modified_at", "file_size", "rows_parsed", "rows_loaded",
                         "rows_rejected", "status", "first_error")


def account_variant_landing(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Land every account record whole as a variant with its load time and lineage."""
    json_files.ensure_json_conf(spark)
    landed = json_files.land_variants(account_files(spark, data_dir), run_clock(clock))
    out = new_work_dir(spark, "accounts_landing")
    landed.write.mode("append").parquet(f"{out}/landing")
    return spark.read.parquet(f"{out}/landing")


def account_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the accounts table's columns from the staged files and create it empty."""
    json_files.ensure_json_conf(spark)
    inferred = json_files.infer_schema(account_files(spark, data_dir))
    out = new_work_dir(spark, "accounts_inferred")
    stored = inferred.orderBy("ordinal")
    stored.write.mode("overwrite").parquet(f"{out}/schema")
    cols = spark.read.parquet(f"{out}/schema").orderBy("ordinal").collect()
    ddl = ", ".join(f"`{r['column_name']}` {json_files.spark_type(r['type'])}" for r in cols)
    spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{out}/accounts")
    return spark.read.parquet(f"{out}/schema")


def depositor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_files(_staged(spark, data_dir), "depositors", JSON_PATTERN)


def depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_files.load_text_fields(depositor_files(spark, data_dir), json_files.DEPOSITOR_KEYS)


def depositor_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the depositor files to a fourteen-column text table."""
    out = new_work_dir(spark, "depositors")
    ledger = LoadLedger(spark, f"{out}/depositors", f"{out}/ledger")
    table, _ = load_files(ledger, depositor_files(spark, data_dir),
                          lambda f: json_files.load_text_fields(f, json_files.DEPOSITOR_KEYS))
    return table.select(*[k.lower() for k in json_files.DEPOSITOR_KEYS], "file_name", "file_row_number")


def sample_rows(df: DataFrame, n: int, key: list[str], seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, each at most once, repeatable for a seed (distributed top-k by hash)."""
    return df.orderBy(hash_fraction(*[F.col(c) for c in key], seed=seed), *key).limit(n)


def depositor_sample_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    sample = sample_rows(depositors(spark, data_dir), n, ["file_name", "file_row_number"], seed)
    return sample.select("depositor_id", "first_name", "last_name", "email", "city", "country",
                         "file_name", "file_row_number")


def sample_percent(df: DataFrame, percent: float, key: list[str], seed: int = 42) -> DataFrame:
    """Keep each row with probability ``percent``/100, decided by a hash of its key and the seed."""
    return df.where(hash_fraction(*[F.col(c) for c in key], seed=seed) < F.lit(percent / 100.0))


def sales_sample_percent(spark: SparkSession, data_dir: str, percent: float = 10, seed: int = 42) -> DataFrame:
    return sample_percent(read_table(spark, data_dir, "country_sales"), percent, ["id"], seed)


def stage_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_inventory(_staged(spark, data_dir))


def csv_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_files(_staged(spark, data_dir), "accounts_csv")


def account_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.load_csv(csv_account_files(spark, data_dir), csv_files.ACCOUNT_CSV_COLUMNS)


def load_csv_accounts(spark: SparkSession, staged: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Append good CSV rows to the raw accounts table and rejects to a quarantine table.

    Returns (raw table, quarantine), both holding committed batches only.
    File versions already in the ledger are skipped.
    """
    files = select_files(staged, "accounts_csv")
    ledger = LoadLedger(spark, f"{out}/raw_accounts", f"{out}/ledger")
    pending = ledger.pending(files)
    batch, n = LoadLedger.batch_id(pending)
    if n:
        recs = csv_files.load_csv(pending, csv_files.ACCOUNT_CSV_COLUMNS)
        batch_dir = f"{out}/staging/{batch}"
        recs.write.mode("overwrite").parquet(batch_dir)
        staged_recs = spark.read.parquet(batch_dir)
        staged_recs.where("rejected").write.mode("overwrite").parquet(f"{out}/quarantine/_batch={batch}")
        ledger.write_batch(staged_recs.where(~F.col("rejected")).drop("rejected", "raw_line"), batch)
        ledger.commit(pending, batch)
    done = ledger.entries().select(F.col("batch_id").alias("_batch")).distinct()
    quarantine = read_if_written(spark, f"{out}/quarantine")
    if quarantine is not None:
        quarantine = quarantine.join(done, "_batch", "left_semi").drop("_batch")
    raw = ledger.read()
    if raw is None:  # no good row yet
        raw = csv_files.load_csv(files.limit(0), csv_files.ACCOUNT_CSV_COLUMNS).drop("rejected", "raw_line")
    return raw, quarantine


def account_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts (twice; the rerun skips loaded versions); good rows and rejects."""
    out = new_work_dir(spark, "accounts_csv")
    staged = _staged(spark, data_dir)
    load_csv_accounts(spark, staged, out)
    raw, quarantine = load_csv_accounts(spark, staged, out)
    good = raw.select(*csv_files.ACCOUNT_CSV_COLUMNS, *FILE_KEY, "file_row_number",
                      F.lit(False).alias("rejected"), F.lit(None).cast("string").alias("raw_line"))
    if quarantine is None:
        return good
    return good.unionByName(quarantine.select(*good.columns))


# Texts keep their outer spaces, and a quote inside is doubled.
CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def unload_csv(df: DataFrame, target: str) -> DataFrame:
    """Export as gzip-compressed CSV (fields quoted when needed) into ``target``, replacing its files.

    Returns a manifest of the files written: name, rows and bytes.
    """
    df.write.mode("overwrite").option("compression", "gzip").option("header", "false").options(**CSV_TEXT).csv(target)
    back = df.sparkSession.read.schema(df.schema).option("multiLine", "true").options(**CSV_TEXT).csv(target)
    return back.groupBy(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))


def read_unloaded(spark: SparkSession, target: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "true").options(**CSV_TEXT).csv(target)


def export_account_status(spark: SparkSession, data_dir: str, mapping: DataFrame) -> tuple[str, DataFrame]:
    """Export balances with the status description of a code mapping; returns (folder, stored manifest)."""
    raw = account_csv_records(spark, data_dir).where(~F.col("rejected"))
    joined = raw.join(gov.sized_broadcast(mapping), "account_status_code", "inner").select(
        "accessible_balance", "account_balance", "account_status_description")
    target = f"{new_work_dir(spark, 'accounts_unload')}/export"
    unload_csv(joined, target).write.mode("overwrite").parquet(target + "_manifest")
    return target, spark.read.parquet(target + "_manifest")


def account_status_unload(spark: SparkSession, data_dir: str, mapping: DataFrame) -> DataFrame:
    """The exported rows, read back from the gzipped CSV files."""
    target, _ = export_account_status(spark, data_dir, mapping)
    return read_unloaded(spark, target, "accessible_balance string, account_balance string, "
                                        "account_status_description string")


def account_export_manifest(spark: SparkSession, data_dir: str, mapping: DataFrame) -> DataFrame:
    """The files the export wrote, with rows and bytes per file."""
    return export_account_status(spark, data_dir, mapping)[1]


# --- contract test over loaded accounts -------------------------------------

def contract_violations(df: DataFrame) -> DataFrame:
    """Rows breaking the silver contract: not-null and length of the id, precision of amounts
    and codes, and id uniqueness (every row of a repeated id)."""
    lineage = [*FILE_KEY, "file_row_number"]

    def rule(cond: Column, name: str, column: str) -> DataFrame:
        return df.where(cond).select(*lineage, F.lit(name).alias("rule"), F.lit(column).alias("column_name"),
                                     "account_uid")
    parts = [rule(F.col("account_uid").isNull(), "not_null", "account_uid"),
             rule(F.length("account_uid") > 34, "length", "account_uid")]
    for c in ("account_balance", "accessible_balance"):
        parts.append(rule(F.abs(F.col(c)) >= 1000000, "precision", c))
    for c in ("account_status_code", "cdic_hold_status_code", "currency_code"):
        parts.append(rule((F.col(c) < -9) | (F.col(c) > 9), "precision", c))
    dup_ids = (df.where(F.col("account_uid").isNotNull()).groupBy("account_uid")
               .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("account_uid"))
    parts.append(df.join(dup_ids, "account_uid", "left_semi").select(
        *lineage, F.lit("unique").alias("rule"), F.lit("account_uid").alias("column_name"), "account_uid"))
    return gov.union_roles(parts)


def account_contract_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_violations(accounts(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw tables.

STAGE_FILE_INVENTORY_SQL = """
SELECT stage, path, regexp_extract(path, '[^/]*$') AS name, size, modified_at, md5(content) AS md5
FROM staged_files
"""
