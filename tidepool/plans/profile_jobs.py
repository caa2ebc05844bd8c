"""Reports over the columns of all source tables, whatever they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.sources.tables import read_table

SOURCE_TABLES = ("staged_files", "subscribers", "usage_months", "plant_orders", "order_changes", "search_results", "grants", "entitlements",
                 "country_sales", "customer", "supplier", "part", "orders", "lineitem", "nation", "region")

# An address has a character on both sides of the @ and of a later dot. Matching single characters at the outer ends finds
# the same texts as matching whole words there, and takes time in proportion to the text.
EMAIL = r"[^ @]@[^ @]+[.][^ @]"
PHONE = r"[0-9]{3}-[0-9]{3,4}-[0-9]{4}"
_COUNTS = ["null_count", "distinct_count", "duplicate_count", "blank_count", "email_count", "phone_count"]


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: nulls, distinct and repeated values, and for text how many are blank or hold an address or number.

    Each column is read and grouped by itself, so that no row is copied for every column and only the column's values
    move. Long texts are compared by their SHA-256, so that they don't move.
    """
    reports = []
    for field in table.schema.fields:
        c, text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
        value = F.when(F.octet_length(c) >= 64, F.sha2(c.cast("binary"), 256)).otherwise(c) if text else c
        tests = [F.trim(c) == "", c.rlike(EMAIL), c.rlike(PHONE)] if text else [F.lit(False)] * 3
        values = table.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"), F.count(c).alias("_filled"),
                                                          *[F.count_if(t).alias(n) for t, n in zip(tests, _COUNTS[3:])])
        total = lambda name: F.coalesce(F.sum(name), F.lit(0))
        totals = values.agg(total("_rows").alias("row_count"), total("_filled").alias("_filled"), F.count("_value").alias("distinct_count"),
                            *[total(n).alias(n) for n in _COUNTS[3:]])
        reports.append(totals.withColumns({"null_count": F.col("row_count") - F.col("_filled"), "duplicate_count": F.col("_filled") - F.col("distinct_count")})
                       .select(F.lit(field.name).alias("column_name"), "row_count", *_COUNTS))
    return reduce(DataFrame.unionByName, reports)


def column_quality_report(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Missing, blank and repeated values in every column of the source tables, and where personal data is kept."""
    reports = [profile_columns(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, reports)
