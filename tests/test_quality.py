"""Data tests on handmade models: each returns its violations, and a passing test returns none."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import quality
from tidepool.operators.quality import DataTest, run_tests


def test_example_model_fails_not_null_and_its_view_passes(spark):
    first = spark.createDataFrame([(1,), (None,)], "id int")
    second = first.where(F.col("id") == 1)
    tests = [DataTest("unique", "first", "id"), DataTest("not_null", "first", "id"),
             DataTest("unique", "second", "id"), DataTest("not_null", "second", "id")]
    violations = run_tests({"first": first, "second": second}, tests)
    assert [tuple(r) for r in violations.collect()] == [("not_null", "first", "id", None, 1)]
    report = {(r["model"], r["test_name"]): r["status"] for r in quality.test_report(violations, tests).collect()}
    assert report == {("first", "unique"): "pass", ("first", "not_null"): "fail",
                      ("second", "unique"): "pass", ("second", "not_null"): "pass"}


def test_each_kind_reports_its_offending_values(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1, "O", 1), (1, "X", 3), (None, "x", 3), (3, None, 4), (3, "F", 4)],
                                  "k int, status string, p int")
    tests = [DataTest("unique", "child", "k"), DataTest("not_null", "child", "k"),
             DataTest("not_null", "child", "status"),
             DataTest("accepted_values", "child", "status", ["O", "F"]),
             DataTest("relationships", "child", "p", parent_model="parent", parent_column="k")]
    got = sorted((r["test_name"], r["column_name"], r["value"], r["failures"])
                 for r in run_tests({"child": child, "parent": parent}, tests).collect())
    assert got == sorted([("unique", "k", "1", 2), ("unique", "k", "3", 2), ("not_null", "k", None, 1),
                          ("not_null", "status", None, 1), ("accepted_values", "status", "X", 1),
                          ("accepted_values", "status", "x", 1), ("relationships", "p", "3", 2),
                          ("relationships", "p", "4", 2)])
