"""Tables that grow with their files: values, columns, repeated and stopped loads, and removal of loaded files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest

from tidepool.plans import ingest_jobs
from tidepool.sources.evolving import EvolvingTable, read_records

STAGED = "file_name string, file_modified_at timestamp_ntz, content string"
T = dt.datetime(2024, 1, 1)


def files(spark, *contents, first=0):
    return spark.createDataFrame([(f"f{first + k}.json", T + dt.timedelta(hours=first + k), c) for k, c in enumerate(contents)], STAGED)


def test_values_are_exact():
    # Made-up records with the defects that files have.
    assert read_records('[{"a": 1000000.50, "B": "1.50", "c": true, "d": null, "b": "last"}, {}]') == [
        {"A": "1000000.5", "B": "last", "C": "true"}, {}]
    assert read_records('[{"a": 1, "A": 2, "a": 3, "n": 12345678901234567890123456789012345678901234567890.10, "e": 1e3, "z": -0.0, "s": 2E-3}]') == [
        {"A": "3", "N": "12345678901234567890123456789012345678901234567890.1", "E": "1000", "Z": "0", "S": "0.002"}]
    assert read_records('[{"a": 1, "A": null}]') == [{}]
    assert read_records('[{"x": {"y": [1, 2.5, null]}, "t": "a \\" b"}]') == [{"X": '{"Y":[1,2.5,null]}', "T": 'a " b'}]
    assert read_records("[]") == []
    for bad in ("", None, "{}", "[1]", '[{"a": 1}', '[{"a": 1}] x', '[{"a": NaN}]', "[{'a': 1}]", "[" * 100_000):
        assert read_records(bad) is None


def rows(table):
    return sorted(tuple(r) for r in table.values().select("file_name", "file_row_number", "column_name", "value", "column_since").collect())


def test_columns_grow(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path / "t"))
    assert rows(table) == [] and table.load(files(spark, "[broken")) == 1 and rows(table) == []
    assert table.load(files(spark, '[{"a": 1}, {"A": null}]', '[{"a": 2, "_file": "x", "we`ird, name": "y"}]', first=1)) == 2
    assert table.load(files(spark, '[{"b": "new"}]', first=3)) == 1
    at = lambda h: T + dt.timedelta(hours=h)
    expected = [("f1.json", 1, "A", "1", at(1)), ("f2.json", 1, "A", "2", at(1)), ("f2.json", 1, "WE`IRD, NAME", "y", at(2)),
                ("f2.json", 1, "_FILE", "x", at(2)), ("f3.json", 1, "B", "new", at(3))]
    assert rows(table) == expected and len(table.read().columns) == 5
    again = files(spark, '[{"a": 1}, {"A": null}]', first=1)
    assert table.load(again) == 0 and rows(table) == expected


def test_stopped_load_leaves_nothing(spark, tmp_path, monkeypatch):
    table, new = EvolvingTable(spark, str(tmp_path / "t")), files(spark, '[{"a": 1, "b": 2}]')

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(table.ledger, "commit", stop)
        with pytest.raises(RuntimeError):
            table.load(new)
    assert rows(table) == [] and table.columns() == []
    assert table.load(new) == 1 and len(rows(table)) == 2


def test_loaded_files_are_removed_only_if_asked(spark, tmp_path):
    for name in ("f0.json", "f1.json"):
        (tmp_path / name).write_text("[]")
    table = EvolvingTable(spark, str(tmp_path / "t"))
    table.load(files(spark, "[]"))
    assert (tmp_path / "f0.json").exists()
    table.load(files(spark, "[]", "[]"), after_commit=lambda done: [os.remove(tmp_path / r.file_name) for r in done.collect()])
    assert (tmp_path / "f0.json").exists() and not (tmp_path / "f1.json").exists()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages_against_plain_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, since = set(), {}
    staged = spark.read.parquet(f"{data_dir}/staged_files.parquet").where("stage <> 'accounts_csv'").distinct().collect()
    for f in sorted(staged, key=lambda f: (f.modified_at, f.path)):
        if not re.fullmatch(r".*\.json", f.path):
            continue
        try:
            records = json.loads(f.content, parse_float=lambda x: Decimal(x).normalize(), object_pairs_hook=list)
        except ValueError:
            continue
        for n, record in enumerate(records, 1):
            last = {k.upper(): v for k, v in record}
            for k, v in last.items():
                if v is not None:
                    text = v if isinstance(v, str) else str(v).lower() if isinstance(v, bool) else format(v, "f" if isinstance(v, Decimal) else "d")
                    at = since.setdefault((f.stage, k), f.modified_at)
                    expected.add((f.stage, f.path, f.modified_at, n, k, text, at))
    found = [tuple(r) for r in ingest_jobs.stage_json_evolving_load(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
