"""Plan checks: filters reach the scans, aggregations combine before shuffles, no Python in plain jobs."""

from __future__ import annotations

import pytest

from tidepool.plans import change_jobs, ingest_jobs, mart_jobs, marts, search_jobs, subscriber_jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_change_is_combined_before_the_shuffle(spark, sf001):
    plan = _plan(change_jobs.current_orders(spark, sf001))
    assert "partial_max" in plan and "Window" not in plan


def test_marts_reduce_lines_per_order_first(spark, sf001):
    s = mart_jobs.staging(spark, sf001)
    plan = _plan(marts.customer_insights(s["stg_customer"], s["stg_orders"], s["stg_lineitem"]))
    assert "partial_sum" in plan and "Window" not in plan
    read = [c for c in plan.split("ReadSchema: ")[1:] if "l_orderkey" in c]
    assert read and "l_shipdate" not in read[0].split("]")[0]


@pytest.mark.parametrize("job", [subscriber_jobs.customer_profile, subscriber_jobs.usage_trend,
                                 subscriber_jobs.risk_corr_matrix, change_jobs.current_orders,
                                 ingest_jobs.accounts, ingest_jobs.account_csv_records,
                                 search_jobs.search_size_budget, search_jobs.search_domain_filter])
def test_no_python_in_plain_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job", [ingest_jobs.accounts, ingest_jobs.account_csv_records, search_jobs.search_top_k,
                                 search_jobs.search_size_budget, search_jobs.search_results_flatten])
def test_per_row_parsing_and_shaping_need_no_shuffle(spark, sf001, job):
    assert "Exchange" not in _plan(job(spark, sf001))
