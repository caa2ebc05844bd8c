"""Declarative data tests that return their violations.

Each test is a DataFrame of offending values with the columns
``test_name, model, column_name, value, failures``; an empty result is a pass.
All are single aggregations or one anti join, so they scale with the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _shape(df: DataFrame, test: str, model: str, column: str) -> DataFrame:
    return df.select(F.lit(test).alias("test_name"), F.lit(model).alias("model"),
                     F.lit(column).alias("column_name"),
                     F.col("value").cast("string").alias("value"),
                     F.col("failures").cast("bigint").alias("failures"))


def test_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Each non-null value that occurs more than once, with its count."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
           .agg(F.count(F.lit(1)).alias("failures")).where("failures > 1"))
    return _shape(dup, "unique", model, column)


def test_not_null(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row per row where the column is null."""
    nulls = df.where(F.col(column).isNull()).select(
        F.lit(None).cast("string").alias("value"), F.lit(1).alias("failures"))
    return _shape(nulls, "not_null", model, column)


def test_accepted_values(df: DataFrame, model: str, column: str, values: list[str]) -> DataFrame:
    """Each distinct non-null value outside the list, with its row count."""
    bad = (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
           .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("failures")))
    return _shape(bad, "accepted_values", model, column)


def test_relationships(child: DataFrame, model: str, column: str,
                       parent: DataFrame, parent_column: str) -> DataFrame:
    """Each distinct non-null child key without a parent, with its row count."""
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = (child.where(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("_k"), "left_anti")
               .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("failures")))
    return _shape(orphans, "relationships", model, column)


@dataclass
class DataTest:
    """One declared test: kind, model name, column and its options."""
    kind: str
    model: str
    column: str
    values: list[str] = field(default_factory=list)
    parent_model: str | None = None
    parent_column: str | None = None


def not_null_many(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """not_null for several columns of one model in a single scan: one row per null cell."""
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    nulls = df.select(F.explode(flagged).alias("column_name"))
    return nulls.select(F.lit("not_null").alias("test_name"), F.lit(model).alias("model"), "column_name",
                        F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("failures"))


def accepted_values_many(df: DataFrame, model: str, tests: list[DataTest]) -> DataFrame:
    """accepted_values for several columns of one model in a single scan and one aggregation."""
    cells = F.array(*[F.struct(F.lit(t.column).alias("column_name"), F.col(t.column).cast("string").alias("value"),
                               (F.col(t.column).isNotNull() & ~F.col(t.column).isin(t.values)).alias("bad"))
                      for t in tests])
    bad = df.select(F.explode(cells).alias("c")).where("c.bad").select("c.column_name", "c.value")
    counts = bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("failures"))
    return counts.select(F.lit("accepted_values").alias("test_name"), F.lit(model).alias("model"),
                         "column_name", "value", "failures")


def run_tests(models: dict[str, DataFrame], tests: list[DataTest]) -> DataFrame:
    """Run every test over the named models; the union of all violations.

    Null and accepted-value tests of one model share one scan of it.
    """
    parts = []
    for model in dict.fromkeys(t.model for t in tests):
        df = models[model]
        mine = [t for t in tests if t.model == model]
        nn = [t.column for t in mine if t.kind == "not_null"]
        if nn:
            parts.append(not_null_many(df, model, nn))
        av = [t for t in mine if t.kind == "accepted_values"]
        if av:
            parts.append(accepted_values_many(df, model, av))
        for t in mine:
            if t.kind == "unique":
                parts.append(test_unique(df, model, t.column))
            elif t.kind == "relationships":
                parts.append(test_relationships(df, model, t.column, models[t.parent_model], t.parent_column))
            elif t.kind not in ("not_null", "accepted_values"):
                raise ValueError(f"unknown test kind {t.kind}")
    return reduce(DataFrame.unionAll, parts)


def test_report(violations: DataFrame, tests: list[DataTest]) -> DataFrame:
    """Pass or fail per declared test, from the violations frame."""
    spark = violations.sparkSession
    declared = spark.createDataFrame([(t.kind, t.model, t.column) for t in tests],
                                     "test_name string, model string, column_name string")
    counts = violations.groupBy("test_name", "model", "column_name").agg(
        F.sum("failures").alias("failures"))
    return (declared.join(counts, ["test_name", "model", "column_name"], "left")
            .select("test_name", "model", "column_name",
                    F.coalesce("failures", F.lit(0)).alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))
