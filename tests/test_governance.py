"""Governed views: forbidden rows and columns are absent, unknown principals get nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.operators import governance as gov

MAP = "policy string, principal string, value string"


def test_row_policy_by_role(spark):
    # Made-up rows and policy mapping.
    rows = spark.createDataFrame([(i, 1 + i % 5) for i in range(20)] + [(99, None)], "id int, product_code int")
    mapping = spark.createDataFrame([("product_code", "ANALYST", "1"), ("product_code", "ANALYST", "1"),
                                     ("product_code", "analyst", "5"), ("product_code", "OTHER", None)], MAP)
    seen = {r["product_code"] for r in gov.row_policy_by_role(rows, "Analyst", mapping, "product_code").collect()}
    assert seen == {1, 5}
    assert gov.row_policy_by_role(rows, "analyst", mapping, "product_code").count() == 8
    assert gov.row_policy_by_role(rows, "NOBODY", mapping, "product_code").count() == 0
    assert gov.row_policy_by_role(rows, "OTHER", mapping, "product_code").count() == 0
    assert gov.row_policy_by_role(rows, "sysadmin", mapping, "product_code").count() == 21


def test_masks_apply_before_user_filters(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None)], "id int, bal double").withColumn("bal", F.col("bal").cast(
        "decimal(18,2)"))
    masked = gov.mask_columns(df, "ANALYST", ["bal"])
    assert {r["bal"] for r in masked.collect()} == {0}
    assert masked.where("bal > 1").count() == 0
    assert gov.mask_columns(df, "AccountAdmin", ["bal"]).where("bal > 1").count() == 1


def test_min_group_size(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (None,)], "g int")
    got = {r["g"]: r["accounts"] for r in gov.min_group_aggregate(df, "ANALYST", "g", 3).collect()}
    assert got == {1: 3}
    assert len(gov.min_group_aggregate(df, "SYSADMIN", "g", 3).collect()) == 3


def test_country_slices(spark):
    sales = spark.createDataFrame([(1, "US"), (2, "us "), (3, "NL"), (4, None), (5, "DE")], "id int, country_id string")
    mapping = spark.createDataFrame([("country", "p", "*"), ("country", "a", "US"), ("country", "a", "us"),
                                     ("country", "b", None), ("country", "c", "nl"), ("country", "p", "US")], MAP)
    got = {}
    for r in gov.rows_for_accounts(sales, mapping, "country_id").collect():
        got.setdefault(r["account"], []).append(r["id"])
    assert {k: sorted(v) for k, v in got.items()} == {"p": [1, 2, 3, 4, 5], "a": [1, 2], "c": [3]}
    assert gov.rows_for_accounts(sales, mapping, "country_id", ["zzz"]).count() == 0
