"""Validity periods and month-end books: handmade rows, the laws between the jobs, and DuckDB over the tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tidepool.functions.columns import parse_mail_time
from tidepool.operators import history
from tidepool.operators.history import states_at, stay_times, stays, validity_periods
from tidepool.plans import change_jobs, history_jobs

LOG = "k bigint, op string, seq bigint, changed_at timestamp_ntz, v string"
T = dt.datetime(2024, 1, 1)

CASES = [(history_jobs.order_versions, history_jobs.ORDER_VERSIONS_SQL),
         (history_jobs.order_book_month_ends, history_jobs.ORDER_BOOK_MONTH_ENDS_SQL),
         (history_jobs.order_change_feed_from_offset, history_jobs.ORDER_CHANGE_FEED_FROM_OFFSET_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def plain_periods(base, log):
    rows = []
    for k in {r[0] for r in base} | {r[0] for r in log}:
        last = {}
        for _, op, seq, at, v in sorted((r for r in log if r[0] == k), key=lambda r: (r[3], r[2])):
            last[at] = (op, v)
        states = [(None, "BASE", v) for b, v in base if b == k] + [(at, *x) for at, x in last.items()]
        for n, (at, op, v) in enumerate(states):
            if op != "DELETE":
                rows.append((k, v, at, states[n + 1][0] if n + 1 < len(states) else None))
    return sorted(rows, key=str)


def test_hot_key_in_many_ranges(spark):
    rnd = random.Random(8)
    base = [(k, f"base {k}") for k in range(0, 40, 2)]
    log = [(7 if rnd.random() < 0.7 else rnd.randrange(40), rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), seq,
            T + dt.timedelta(hours=rnd.randrange(600)), rnd.choice(["x", "y", None])) for seq in range(3000)]
    log += log[:50]  # delivered twice
    found = validity_periods(spark.createDataFrame(base, "k bigint, v string"), spark.createDataFrame(log, LOG), "k")
    assert sorted(((r.k, r.v, r.valid_from, r.valid_to) for r in found.collect()), key=str) == plain_periods(base, log)
    assert found.where("is_current <> (valid_to IS NULL)").count() == 0


def test_stays_use_the_ranges_of_the_versions(spark, monkeypatch):
    rnd = random.Random(9)
    base = [(k, rnd.choice(["x", None])) for k in range(0, 40, 2)]
    log = [(7 if rnd.random() < 0.7 else rnd.randrange(40), rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), seq,
            T + dt.timedelta(hours=rnd.randrange(600)), rnd.choice(["x", "y", None])) for seq in range(3000)]
    tables = spark.createDataFrame(base, "k bigint, v string"), spark.createDataFrame(log + log[:50], LOG)
    want = []
    for k, v, begin, end in sorted(plain_periods(base, log), key=lambda r: (r[0], r[2] or dt.datetime.min)):
        if want and want[-1][:2] == [k, v] and want[-1][3] == begin:
            want[-1][3] = end
        else:
            want.append([k, v, begin, end])
    rows = lambda df: sorted(str([r.k, r.v, r.began, r.ended]) for r in df.collect())
    assert rows(stays(validity_periods(*tables, "k"), "k", ["v"])) == sorted(map(str, want))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges stay apart
    try:
        versions = validity_periods(*tables, "k", keep_range=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert versions.select("_range").distinct().count() > 1
    monkeypatch.setattr(history, "sorted_ranges", None)  # they aren't sorted again
    found = stays(versions, "k", ["v"])
    assert rows(found) == sorted(map(str, want))
    monkeypatch.undo()
    times = {r.v: r for r in stay_times(found, ["v"]).collect()}
    for v in ("x", "y", None):
        own = [(b, e) for _, w, b, e in want if w == v]
        hours = [(e - b).total_seconds() / 3600 for b, e in own if b and e]
        assert (times[v].stays, times[v].open_stays) == (len(own), sum(e is None for _, e in own))
        assert times[v].mean_hours == pytest.approx(sum(hours) / len(hours)) and times[v].median_hours == pytest.approx(statistics.median(hours))


def test_versions_hold_every_past_state(spark, sf001):
    versions, columns = history_jobs.order_versions(spark, sf001), change_jobs.ORDER_COLUMNS
    at = F.lit(change_jobs.AS_OF.isoformat(" ")).cast("timestamp_ntz")
    then = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert rows(then) == rows(change_jobs.order_history_as_of(spark, sf001))
    assert rows(versions.where("is_current")) == rows(change_jobs.order_upsert(spark, sf001))


def test_many_cut_offs_read_the_log_once(spark, sf001):
    base, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("plant_orders", "order_changes"))
    books = states_at(base, log, "order_id", [F.lit(f"2024-0{m}-01").cast("timestamp_ntz") for m in range(1, 7)])
    assert books._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2


def test_mail_time(spark):
    texts = ["THU, 01 FEB 2024 00:00:00 +0300", "Mon, 1 Feb 2024 00:00:00 +0300", "01 FEB 2024 00:00:00 -0130", "01 FEB 2024", "31 FEB 2024 00:00:00 +0000", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc, local = parse_mail_time(F.col("value"))
        rows = spark.createDataFrame(texts, "string").select(utc.alias("utc"), local.alias("local")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    first = dt.datetime(2024, 2, 1)
    assert [r.utc for r in rows] == [dt.datetime(2024, 1, 31, 21)] * 2 + [dt.datetime(2024, 2, 1, 1, 30), None, None, None]
    assert [r.local for r in rows] == [first] * 3 + [None] * 3


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_status_times(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(history_jobs.order_status_times(spark, data_dir), data_dir, history_jobs.ORDER_STATUS_TIMES_SQL)
