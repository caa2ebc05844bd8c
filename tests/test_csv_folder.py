"""Typed loads of CSV folders: exact values, rejects, large files in several tasks, repeated and stopped loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidepool.sources import csv_folder
from tidepool.sources.csv_folder import load_csv_folder, read_csv_records
from tidepool.sources.ledger import LoadLedger

COLUMNS = "id bigint, note string, at timestamp_ntz, n int, price decimal(12,2)"
# Made-up lines: quoted commas and quotes, outer spaces, empty text and null, and lines that don't fit.
GOOD = ['1,"a, ""b"" ",2024-01-02 03:04:05.000006,5,1.50', '2,"",,,', '3,,2024-01-02 00:00:00,-1,-0.05', '4," \\ é",,,', '4," \\ é",,,']
BAD = ["bad,row", '5,"x",,,1.50,more', '6,"x",,12.5,', '7,"x",yesterday,,', '8,"x",,,99999999999.00', '9,"x",,3000000000,']


@pytest.fixture
def schema(spark):
    return spark.createDataFrame([], COLUMNS).schema


def test_values_and_rejects(spark, schema, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one+ 2%.csv").write_text("\n".join(GOOD[:3] + BAD + GOOD[3:]) + "\n")
    (folder / "notes.txt").write_text("1,x")
    for _ in range(2):
        rows, rejected = load_csv_folder(spark, str(folder), schema, str(tmp_path / "out"))
        moment = dt.datetime(2024, 1, 2)
        assert sorted(map(tuple, rows.collect()), key=str) == [
            (1, 'a, "b" ', dt.datetime(2024, 1, 2, 3, 4, 5, 6), 5, Decimal("1.50"), "one+ 2%.csv"), (2, "", None, None, None, "one+ 2%.csv"),
            (3, None, moment, -1, Decimal("-0.05"), "one+ 2%.csv"), (4, " \\ é", None, None, None, "one+ 2%.csv"),
            (4, " \\ é", None, None, None, "one+ 2%.csv")]
        assert sorted(r.line for r in rejected.collect()) == sorted(BAD)
    (folder / "later.csv").write_text(GOOD[0])
    assert load_csv_folder(spark, str(folder), schema, str(tmp_path / "out"))[0].count() == 6


def test_large_file_is_read_by_several_tasks(spark, schema, tmp_path):
    (tmp_path / "large.csv").write_text("\n".join(f'{k},"{"x" * 50}",,,' for k in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        read = read_csv_records(spark, [str(tmp_path / "large.csv")], schema)
        assert read.rdd.getNumPartitions() > 4 and read.agg({"id": "sum"}).first()[0] == sum(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_stop_before_the_commit(spark, schema, tmp_path, monkeypatch):
    folder, removed = tmp_path / "in", []
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([*GOOD, "bad,row"]))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(csv_folder.LoadLedger, "commit", stop)
        with pytest.raises(RuntimeError):
            load_csv_folder(spark, str(folder), schema, str(tmp_path / "out"), after_commit=removed.append)
    assert not removed and LoadLedger(spark, str(tmp_path / "out/rows"), str(tmp_path / "out/loads")).read().count() == 0
    rows, rejected = load_csv_folder(spark, str(folder), schema, str(tmp_path / "out"),
                                     after_commit=lambda done: removed.extend(r.file_name for r in done.collect()))
    assert (rows.count(), rejected.count(), removed) == (5, 1, ["a.csv"])
