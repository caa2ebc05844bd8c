"""Table changes as DataFrame-to-DataFrame jobs, and point-in-time reads.

Tables are plain Parquet; a change is a new version of the rows. History is
an ordinary change-log table ``(key, op, seq, statement_id, changed_at, ...,
payload columns)``; a state at any cut-off is the base table with the latest
change per key applied.

The latest change per key is found with ``max(struct(changed_at, seq, ...))``
grouped by key. That aggregate combines partially on the map side, so a key
that receives a large share of all changes (a hot order) is reduced before the
shuffle instead of landing whole in one task, as a window would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import ntz_literal, run_clock
from tidepool.operators.ranking import global_position

UPSERT_OPS = ("INSERT", "UPDATE")


def apply_changes(base: DataFrame, changes: DataFrame, key: str,
                  order: tuple[str, ...] = ("changed_at", "seq")) -> DataFrame:
    """The base table after its change log: the latest change per key decides.

    INSERT and UPDATE give the change's values, whether or not the key
    existed; DELETE removes the key; keys without changes keep their row.
    Base rows and changes go through one aggregation per key: base rows carry
    no version and lose to any change, so no join is needed and a hot key is
    combined before the shuffle.
    """
    payload = [c for c in base.columns if c != key]
    types = {c: base.schema[c].dataType for c in payload}
    versions = [changes.schema[c].dataType for c in order]
    base_rows = base.select(key, F.lit(False).alias("_v"), *[F.lit(None).cast(t).alias(c) for c, t in
                                                             zip(order, versions)],
                            F.lit("BASE").alias("op"), *[F.col(c) for c in payload])
    change_rows = changes.select(key, F.lit(True).alias("_v"), *order, "op",
                                 *[F.col(c).cast(types[c]).alias(c) for c in payload])
    latest = base_rows.unionByName(change_rows).groupBy(key).agg(
        F.max(F.struct("_v", *order, "op", *payload)).alias("_last"))
    return latest.where(F.col("_last.op") != "DELETE").select(key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where the predicate is true; false or null keeps the row as is."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def matching(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(F.coalesce(predicate, F.lit(False)))


def change_records(rows: DataFrame, key: str, op: str, statement_id: int, first_seq: int,
                   clock: dt.datetime | None = None) -> DataFrame:
    """Change-log rows for a statement: one per affected row, numbered from ``first_seq``.

    DELETE records carry a null payload, as in the change log.
    """
    numbered = global_position(rows, [F.col(key).asc()], "_pos")
    payload = [c for c in rows.columns if c != key]
    cols = [F.lit(None).cast(rows.schema[c].dataType).alias(c) if op == "DELETE" else F.col(c) for c in payload]
    return numbered.select(
        F.col(key), F.lit(op).alias("op"), (F.col("_pos") + F.lit(first_seq - 1)).alias("seq"),
        F.lit(statement_id).cast("bigint").alias("statement_id"),
        run_clock(clock).cast("timestamp_ntz").alias("changed_at"), *cols)


def state_as_of(base: DataFrame, changes: DataFrame, key: str, ts: dt.datetime) -> DataFrame:
    """The table as it stood at ``ts``: changes at or before it applied to the base."""
    return apply_changes(base, changes.where(F.col("changed_at") <= ntz_literal(ts)), key)


def state_before_statement(base: DataFrame, changes: DataFrame, key: str, statement_id: int) -> DataFrame:
    """The table just before a statement's first change; nothing for an unknown statement.

    The statement's first (changed_at, seq) is a scalar subquery, so the
    cut-off is evaluated inside the plan and never collected to the driver.
    """
    first = changes.where(F.col("statement_id") == statement_id).select(
        F.min(F.struct("changed_at", "seq"))).scalar()
    before = changes.where(F.struct("changed_at", "seq") < first)
    return apply_changes(base, before, key).where(first.isNotNull())


def resolve_keys(children: DataFrame, parents: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Children with the parent's surrogate key looked up by a natural key, in one join for the batch.

    Children whose natural key has no parent drop out (they cannot be inserted
    without their parent); the natural key is replaced by the surrogate key.
    """
    keys = parents.select(natural_key, surrogate_key).where(F.col(natural_key).isNotNull())
    return children.join(keys, natural_key, "inner").drop(natural_key)
