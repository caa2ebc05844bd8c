"""Depositor positions and the masking audit against plain Python over the loaded rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tidepool.plans import deposit_jobs, ingest_jobs


def latest(rows, first, key):
    found = {}
    for r in sorted(rows, key=lambda r: (first[r.file_name], r.file_name, r.file_modified_at, r.file_row_number)):
        found[r[key] if r[key] is not None else (r.file_name, r.file_modified_at, r.file_row_number)] = r
    return list(found.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_positions(spark, request, folder):
    data_dir, first = request.getfixturevalue(folder), {}
    for r in spark.read.parquet(f"{data_dir}/staged_files.parquet").collect():
        first[r.path] = min(r.modified_at, first.get(r.path, r.modified_at))
    people = {r.depositor_id: r for r in latest(ingest_jobs.depositors(spark, data_dir).collect(), first, "depositor_id") if r.depositor_id is not None}
    groups = defaultdict(list)
    for r in latest(ingest_jobs.accounts(spark, data_dir).collect(), first, "account_uid"):
        groups[r.depositor_id, r.insurance_determination_category_type_code, r.currency_code].append(r)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    expected = set()
    for (who, *kind), rows in groups.items():
        p = people.get(who)
        names = (p.depositor_uid, p.first_name and p.first_name.strip(" "), p.last_name and p.last_name.strip(" ")) if p else (None,) * 3
        expected.add((who, *kind, *names, len(rows), total([r.account_balance for r in rows]), total([r.current_cdic_hold_amount for r in rows])))
    found = [tuple(r) for r in deposit_jobs.depositor_insurance_positions(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
