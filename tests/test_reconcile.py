"""CSV extracts against the JSON feed, and the column report, by plain computation over the loaded rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from oracle import duck_rows
from tidepool.plans import ingest_jobs, profile_jobs, reconcile_jobs


def number(text):
    try:
        return Decimal(text.strip())
    except InvalidOperation:
        return None


def agrees(kind, text, value):
    if text is None or value is None:
        return text is None and value is None
    if kind == "string":
        return text == value
    if kind == "boolean":
        return text.lower() == str(value).lower()
    return number(text) == value


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reconcile(spark, request, folder):
    data_dir, first, states = request.getfixturevalue(folder), {}, {}
    for r in spark.read.parquet(f"{data_dir}/staged_files.parquet").collect():
        first[r.path] = min(r.modified_at, first.get(r.path, r.modified_at))
    for r in ingest_jobs.accounts(spark, data_dir).collect():
        states.setdefault(r.account_uid, []).append(((first[r.file_name], r.file_name, r.file_modified_at, r.file_row_number), r))
    expected = Counter()
    for r in ingest_jobs.account_csv_records(spark, data_dir).where("NOT rejected").collect():
        there = [s for s in states.get(r.account_uid, []) if r.account_uid is not None and s[1].file_modified_at <= r.file_modified_at]
        row = (r.file_name, r.file_modified_at, r.file_row_number, r.account_uid)
        if not there:
            expected[*row, "account_uid", r.account_uid, None] += 1
            continue
        state = max(there, key=lambda s: s[0])[1]
        for c in reconcile_jobs.FIELDS:
            if not agrees(reconcile_jobs.TYPES[c], r[c], state[c]):
                text = None if state[c] is None else str(state[c]).lower() if isinstance(state[c], bool) else str(state[c])
                expected[*row, c, r[c], text] += 1
    assert Counter(tuple(r) for r in reconcile_jobs.account_extract_reconcile(spark, data_dir).collect()) == expected


def test_column_report(spark, odd):
    tables = ("subscribers", "search_results", "usage_months", "staged_files")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_jobs.column_quality_report(spark, odd, tables).collect()}
    expected = {}
    for t in tables:
        for f in spark.read.parquet(f"{odd}/{t}.parquet").schema.fields:
            c, text = f'"{f.name}"', f.dataType.simpleString() == "string"
            tests = (f"trim({c}, ' ') = ''", f"regexp_matches({c}, '[^ @]+@[^ @]+[.][^ @]+')", f"regexp_matches({c}, '[0-9]{{3}}-[0-9]{{3,4}}-[0-9]{{4}}')")
            counts = ", ".join(f"count(*) FILTER ({x})" if text else "0" for x in tests)
            _, [(rows, filled, distinct, *rest)] = duck_rows(odd, f"SELECT count(*), count({c}), count(DISTINCT {c}), {counts} FROM {t}")
            expected[t, f.name] = (rows, rows - filled, distinct, filled - distinct, *rest)
    assert found == expected


def test_column_report_copies_no_row_for_each_column(spark):
    rows = [(1, "a", None), (1, "b", float("nan")), (None, " ", float("nan")), (2, "b", -0.0), (2, None, 0.0)]
    found = profile_jobs.profile_columns(spark.createDataFrame(rows, "n int, `t.x` string, d double"))
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r)[:6] for r in found.collect()] == [("n", 5, 1, 2, 2, 0), ("t.x", 5, 1, 3, 1, 1), ("d", 5, 1, 2, 2, 0)]
