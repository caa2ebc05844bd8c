"""Long texts, malformed documents, deep role chains and failed reads, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tidepool.operators.search import host_of
from tidepool.sources.json_files import elements_text, strip_null_fields
from tidepool.sources.tables import read_if_written


def test_only_whole_json_documents(spark):
    texts = ['[{"a":1}]', ' {"a":1}\n', "[]", '[{"a":1}] x', '[{"a":1}][{"a":2}]', "[{'a':1}]", '[{"a":1}', "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r[1] for r in df.select("k", elements_text(F.col("t"))).orderBy("k").collect()]
    assert got == [['{"a":1}'], [' {"a":1}\n'], [], None, None, None, None, None, None]


def test_failed_reads_are_raised(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    os.makedirs(tmp_path / "bad")
    (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad")).count()


def test_hosts(spark):
    urls = {"https://a_b.example.com/x y|z": "a_b.example.com", "HTTP://u:p@Ex.org:80?q": "ex.org", "no url": None, None: None}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r[0]: r[1] for r in df.select("u", host_of(F.col("u"))).collect()} == urls
