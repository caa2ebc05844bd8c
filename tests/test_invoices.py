"""Invoices that know their customer by email: keys, rejects, and runs that start again."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tidepool.plans import invoice_jobs

# Made-up people: a shared address, none at all, and addresses that differ by case only.
PEOPLE = [("C2", "b", "x", "a@x"), ("C1", "a", "x", "a@x"), ("C3", "c", None, "A@x"), ("C4", "d", "x", None)]
BILLS = [("a@x", "2024-01", Decimal("1.50")), ("a@x", "2024-02", None), ("A@x", "2024-01", Decimal("2.00")),
         (None, "2024-01", Decimal("3.00")), ("who@x", "2024-01", Decimal("4.00"))]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(PEOPLE, "customer_id string, first_name string, last_name string, email string"),
            spark.createDataFrame(BILLS * 1, "email string, month string, amount decimal(10,2)").repartition(3))


def check(spark, rows, root):
    found = rows.collect()
    assert sorted(r.invoice_key for r in found) == [1, 2, 3]
    assert {r.email: r.first_name for r in found} == {"a@x": "a", "A@x": "c"}
    assert len({(r.email, r.customer_key) for r in found}) == 2 and {r.customer_key for r in found} == {1, 2}
    assert sorted(r.amount for r in spark.read.parquet(f"{root}/rejected_invoices").collect()) == [3, 4]


def test_keys_and_second_run(spark, tables, tmp_path):
    for _ in range(2):
        check(spark, invoice_jobs.load_by_email(spark, *tables, str(tmp_path)), tmp_path)


def test_start_again_after_a_stop(spark, tables, tmp_path, monkeypatch):
    people, bills = tables

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(invoice_jobs, "resolve_keys", stop)
        with pytest.raises(RuntimeError):
            invoice_jobs.load_by_email(spark, people, bills, str(tmp_path))
    check(spark, invoice_jobs.load_by_email(spark, people, bills, str(tmp_path)), tmp_path)
