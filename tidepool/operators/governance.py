"""Governed views of tables for a stated principal: masks, row policies, release limits.

A principal (role or account) is an argument; policies are DataFrame
transforms applied in a fixed order: row policy, then masks, then the user's
own filter, then projection or aggregation limits. Mapping tables are joined
(semi joins), broadcast only after their row count is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN_ROLES = ("SYSADMIN", "ACCOUNTADMIN")
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows; otherwise join it normally."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def is_admin(role: str) -> bool:
    return role.upper() in ADMIN_ROLES


def mask_columns(df: DataFrame, role: str, columns: list[str]) -> DataFrame:
    """Admins see the values; every other role sees a zero of the column's type (nulls too)."""
    if is_admin(role):
        return df
    return df.withColumns({c: F.lit(0).cast(df.schema[c].dataType) for c in columns})


def row_policy_by_role(df: DataFrame, role: str, mapping: DataFrame, column: str) -> DataFrame:
    """Admins see every row; others rows whose ``column`` (as text) is mapped to their role.

    Roles compare case-insensitively; null values and null codes never match;
    duplicate mapping rows change nothing; an unknown role sees nothing.
    """
    if is_admin(role):
        return df
    allowed = (mapping.where((F.upper(F.col("principal")) == role.upper()) & F.col("value").isNotNull())
               .select(F.col("value").alias("_v")).distinct())
    return df.join(sized_broadcast(allowed), F.col(column).cast("string") == F.col("_v"), "left_semi")


def _norm(c: Column) -> Column:
    return F.upper(F.trim(c))


def country_grants(mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-account country grants: (accounts with '*', (account, country) pairs of the others)."""
    m = mapping.where(F.col("value").isNotNull()).select(F.col("principal").alias("account"),
                                                         _norm(F.col("value")).alias("value"))
    star = m.where(F.col("value") == "*").select("account").distinct()
    specific = m.where(F.col("value") != "*").join(star, "account", "left_anti").distinct()
    return star, specific


def rows_for_accounts(df: DataFrame, mapping: DataFrame, column: str,
                      accounts: list[str] | None = None) -> DataFrame:
    """Rows visible to each account, tagged with it: '*' gives all rows, else mapped values.

    An account with '*' is served by one join on a constant key against the
    (checked, broadcast) list of such accounts; the others by an equi-join on
    the normalized value. The two parts are disjoint, so no de-duplication.
    """
    star, specific = country_grants(mapping)
    if accounts is not None:
        star = star.where(F.col("account").isin(accounts))
        specific = specific.where(F.col("account").isin(accounts))
    all_rows = df.withColumn("_all", F.lit("*")).join(
        sized_broadcast(star.withColumn("_star", F.lit("*"))), F.col("_all") == F.col("_star"), "inner")
    by_value = df.join(sized_broadcast(specific), _norm(F.col(column)) == F.col("value"), "inner")
    cols = ["account", *df.columns]
    return all_rows.select(*cols).unionByName(by_value.select(*cols))


def register_mask_function(spark, name: str = "mask_amount") -> str:
    """A named SQL function for the amount mask, reusable across columns and queries.

    The role is an argument, since Spark has no notion of a current role.
    """
    admins = ", ".join(f"'{r}'" for r in ADMIN_ROLES)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(role STRING, amount DECIMAL(18,2)) "
              f"RETURNS DECIMAL(18,2) RETURN CASE WHEN upper(role) IN ({admins}) THEN amount ELSE 0 END")
    return name


class ReleaseError(PermissionError):
    """A request that would release a protected column."""


def release(df: DataFrame, role: str, columns: list[str], protected: list[str],
            where: Column | None = None) -> DataFrame:
    """Requested columns for a role; non-admins may not project a protected column.

    Filters and counts may still use every column. ``row_count`` is the total
    number of released rows, from a scalar subquery.
    """
    if not is_admin(role):
        refused = [c for c in columns if c in protected]
        if refused:
            raise ReleaseError(f"role {role} may not output {', '.join(refused)}")
    rows = df.where(where) if where is not None else df
    total = rows.select(F.count(F.lit(1))).scalar()
    return rows.select(*columns, total.alias("row_count"))


def min_group_aggregate(df: DataFrame, role: str, by: str, k: int) -> DataFrame:
    """Row counts per group; non-admins only see groups of at least ``k`` rows."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("accounts"))
    return counts if is_admin(role) else counts.where(F.col("accounts") >= k)


def union_roles(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
