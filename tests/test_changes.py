"""Change-log semantics on handmade rows: last change wins, deletes, re-inserts, late rows, cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import changes as ch
from tidepool.plans import change_jobs

BASE = "k bigint, v string"
LOG = "k bigint, op string, seq bigint, statement_id bigint, changed_at timestamp_ntz, batch_id bigint, v string"
T = dt.datetime(2024, 1, 1)


def _t(h):
    return T + dt.timedelta(hours=h)


def _setup(spark):
    # A made-up table and change log covering the awkward cases.
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], BASE)
    log = spark.createDataFrame([
        (1, "UPDATE", 1, 1, _t(1), 1, "a1"), (1, "UPDATE", 2, 1, _t(1), 1, "a2"),    # two changes, same time
        (2, "DELETE", 3, 2, _t(2), 2, None), (2, "INSERT", 4, 3, _t(3), 3, "b2"),    # delete then re-insert
        (3, "DELETE", 5, 4, _t(4), 9, None), (3, "UPDATE", 6, 5, _t(2), 9, "late"),  # late, older update
        (4, "DELETE", 7, 6, _t(5), 5, None),                                          # unknown key
        (5, "INSERT", 8, 7, _t(6), 6, "e"), (5, "INSERT", 8, 7, _t(6), 6, "e"),     # delivered twice
    ], LOG)
    return base, log


def _state(df):
    return dict((r["k"], r["v"]) for r in df.collect())


def test_apply_changes(spark):
    base, log = _setup(spark)
    assert _state(ch.apply_changes(base, log, "k")) == {1: "a2", 2: "b2", 5: "e"}


def test_as_of_cut_off_is_inclusive(spark):
    base, log = _setup(spark)
    assert _state(ch.state_as_of(base, log, "k", _t(0))) == {1: "a", 2: "b", 3: "c"}
    assert _state(ch.state_as_of(base, log, "k", _t(2))) == {1: "a2", 3: "late"}
    assert _state(ch.state_as_of(base, log, "k", _t(3))) == {1: "a2", 2: "b2", 3: "late"}


def test_before_statement(spark):
    base, log = _setup(spark)
    assert _state(ch.state_before_statement(base, log, "k", 3)) == {1: "a2", 3: "late"}
    assert _state(ch.state_before_statement(base, log, "k", 1)) == {1: "a", 2: "b", 3: "c"}
    assert ch.state_before_statement(base, log, "k", 99).count() == 0


def test_update_and_delete_with_null_predicate(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], BASE)
    upd = _state(ch.update_where(df, F.col("v") == "x", {"v": F.lit("z")}))
    assert upd == {1: "z", 2: None, 3: "y"}
    assert _state(ch.delete_where(df, F.col("v") == "y")) == {1: "x", 2: None}


def test_change_feed_offsets(spark):
    _, log = _setup(spark)
    assert change_jobs.change_feed(log, None).count() == 9
    assert change_jobs.change_feed(log, 5).count() == 4
    assert change_jobs.change_feed(log, 5, 6).count() == 2


def test_identity_insert_is_contiguous(spark, tmp_path):
    target = str(tmp_path / "users")
    spark.createDataFrame([], "row_id bigint, user_name string, insert_date date").write.parquet(target)
    b1 = spark.createDataFrame([(f"n{i}",) for i in range(7)], "user_name string")
    b2 = spark.createDataFrame([(f"m{i}",) for i in range(5)], "user_name string")
    change_jobs.insert_with_identity(target, b1, "row_id", {"insert_date": F.current_date()})
    out = change_jobs.insert_with_identity(target, b2, "row_id", {"insert_date": F.current_date()}).collect()
    ids = {r["user_name"]: r["row_id"] for r in out}
    assert sorted(ids.values()) == list(range(1, 13))
    assert min(v for k, v in ids.items() if k.startswith("m")) > max(v for k, v in ids.items() if k.startswith("n"))


def test_seed_if_empty_runs_once(spark, tmp_path):
    target = str(tmp_path / "t")
    seed = spark.createDataFrame([(1, "a"), (2, "b")], BASE)
    seed.limit(0).write.parquet(target)
    change_jobs.seed_if_empty(target, seed)
    assert change_jobs.seed_if_empty(target, seed).count() == 2


def test_truncate_reload_keeps_schema(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], BASE).write.parquet(target)
    new = spark.createDataFrame([("b", 2)], "v string, k int")
    out = change_jobs.truncate_reload(target, new, str(tmp_path / "s"))
    assert out.dtypes == [("k", "bigint"), ("v", "string")] and _state(out) == {2: "b"}


def test_landed_record_omits_nulls(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 2, 3, 4, 5))], "order_id bigint, s string, "
                                                                             "ts timestamp_ntz")
    rec = change_jobs.land_with_record(df).select(F.to_json("record")).first()[0]
    assert rec == '{"ORDER_ID":1,"TS":"2024-01-02T03:04:05.000000"}'


def test_seconds_before_a_clock_equals_the_instant(spark, sf001):
    clock = dt.datetime(2024, 4, 1, 0, 10)
    a = change_jobs.order_history_seconds_ago(spark, sf001, 600, clock)
    b = change_jobs.order_history_as_of(spark, sf001, dt.datetime(2024, 4, 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resolve_keys_by_natural_key(spark):
    # Made-up parents keyed by e-mail and children naming them.
    parents = spark.createDataFrame([(1, "a@x.test"), (2, "b@x.test")], "customer_id bigint, email string")
    kids = spark.createDataFrame([("a@x.test", 10.0), ("b@x.test", 5.0), ("zz@x.test", 1.0), (None, 2.0)],
                                 "email string, amount double")
    got = sorted(map(tuple, ch.resolve_keys(kids, parents, "email", "customer_id").collect()))
    assert got == [(5.0, 2), (10.0, 1)]
