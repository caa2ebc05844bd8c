"""Staged-file loads on handmade files and against a plain-Python reading of the staged JSON."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.plans import ingest_jobs
from tidepool.sources import json_files
from tidepool.sources.ledger import LoadLedger, load_files
from tidepool.sources.staged import select_files

STAGED = "path string, stage string, modified_at timestamp_ntz, size bigint, content string"
T0 = dt.datetime(2024, 1, 1)


def _staged(spark, files):
    rows = [(p, stage, T0 + dt.timedelta(hours=i), len(c.encode()), c) for i, (p, stage, c) in enumerate(files)]
    return spark.createDataFrame(rows, STAGED)


# Made-up account records with the usual defects: repeated and mixed-case keys, numbers as text,
# a truncated file, an empty array, a value that does not fit its column.
GOOD = '[{"ACCOUNT_UID": "A1", "PRODUCT_CODE": 1, "ACCOUNT_BALANCE": 10.5, "account_balance": 11.25},' \
       ' {"Account_Uid": "A2", "PRODUCT_CODE": "2", "REGISTERED_ACCOUNT_FLAG": true, "ACCOUNT_BALANCE": null,' \
       ' "ACCOUNT_CHANGE_DATE": "2024-01-05T10:00:00"}]'
BAD_VALUE = '[{"ACCOUNT_UID": "B1", "PRODUCT_CODE": "abc"}, {"ACCOUNT_UID": "B2"}]'
TRUNCATED = '[{"ACCOUNT_UID": "C1"}, {"ACCOUNT_UID": '
SINGLE = '{"ACCOUNT_UID": "D1", "PRODUCT_CODE": 3, "PRODUCT_CODE": 4}'


def test_json_load_rules(spark):
    staged = _staged(spark, [("accounts/a.json", "accounts", GOOD), ("accounts/b.json", "accounts", BAD_VALUE),
                             ("accounts/c.json", "accounts", TRUNCATED), ("accounts/d.json", "accounts", SINGLE),
                             ("accounts/e.json", "accounts", "[]"), ("accounts/f.txt", "accounts", GOOD),
                             ("accounts/a.json.gz.bak", "accounts", GOOD)])
    files = select_files(staged, "accounts", ingest_jobs.JSON_PATTERN)
    rows = json_files.load_typed(files, json_files.ACCOUNT_COLUMNS).orderBy("file_name", "file_row_number").collect()
    got = [(r["file_name"], r["file_row_number"], r["account_uid"], r["product_code"], r["account_balance"],
            r["registered_account_flag"], r["account_change_date"]) for r in rows]
    assert got == [("accounts/a.json", 1, "A1", 1, Decimal("11.25"), None, None),
                   ("accounts/a.json", 2, "A2", 2, None, True, dt.datetime(2024, 1, 5, 10)),
                   ("accounts/d.json", 1, "D1", 4, None, None, None)]
    report = {r["file_name"]: r for r in json_files.parse_report(files, json_files.load_typed(
        files, json_files.ACCOUNT_COLUMNS)).collect()}
    assert report["accounts/a.json"]["rows_loaded"] == 2
    assert (report["accounts/b.json"]["rows_parsed"], report["accounts/b.json"]["rows_rejected"]) == (2, 2)
    assert report["accounts/c.json"]["rows_parsed"] == 0 and report["accounts/c.json"]["status"] == "LOAD_FAILED"
    assert report["accounts/e.json"]["status"] == "LOADED"


def test_ledger_rerun_adds_nothing_and_reupload_loads_again(spark, tmp_path):
    files = _staged(spark, [("accounts/a.json", "accounts", GOOD)])
    ledger = LoadLedger(spark, str(tmp_path / "t"), str(tmp_path / "l"))
    sel = select_files(files, "accounts", ingest_jobs.JSON_PATTERN)
    parse = lambda f: json_files.load_typed(f, json_files.ACCOUNT_COLUMNS)
    table, n1 = load_files(ledger, sel, parse)
    _, n2 = load_files(ledger, sel, parse)
    again = select_files(files.withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 1 DAY")),
                         "accounts", ingest_jobs.JSON_PATTERN)
    table, n3 = load_files(ledger, sel.unionByName(again), parse)
    assert (n1, n2, n3) == (1, 0, 1) and table.count() == 4


def test_variant_landing_strips_nulls_and_skips_bad_files(spark):
    doc = '[{"B": null, "a": {"x": null, "y": [1, null]}, "A": 1, "A": 2}, 5]'
    staged = _staged(spark, [("accounts/a.json", "accounts", doc), ("accounts/c.json", "accounts", TRUNCATED)])
    json_files.ensure_json_conf(spark)
    out = json_files.land_variants(select_files(staged, "accounts", ".*"), F.current_timestamp())
    rows = out.select("file_name", "file_row_number", F.to_json("payload").alias("j")).orderBy(
        "file_row_number").collect()
    assert [(r["file_name"], r["file_row_number"], r["j"]) for r in rows] == [
        ("accounts/a.json", 1, '{"A":2,"a":{"y":[1,null]}}'), ("accounts/a.json", 2, "5")]


def test_schema_inference(spark):
    docs = [('[{"FLAG": true, "AMT": 1.50, "TS": "2024-01-01T00:00:00", "MIX": 1, "TXT": "12"}]'),
            ('[{"flag": false, "AMT": 123.4, "TS": "2024-02-01 10:00:00", "MIX": "x", "NEW": null}]')]
    staged = _staged(spark, [(f"accounts/{i}.json", "accounts", d) for i, d in enumerate(docs)])
    json_files.ensure_json_conf(spark)
    rows = {r["column_name"]: r for r in json_files.infer_schema(select_files(staged, "accounts", ".*")).collect()}
    assert rows["FLAG"]["type"] == "BOOLEAN" and not rows["FLAG"]["nullable"]
    assert rows["AMT"]["type"] == "NUMBER(4,2)"
    assert rows["TS"]["type"] == "TIMESTAMP_NTZ" and rows["MIX"]["type"] == "TEXT" and rows["TXT"]["type"] == "TEXT"
    assert rows["TXT"]["nullable"]
    assert [c for c, _ in sorted(((k, v["ordinal"]) for k, v in rows.items()), key=lambda kv: kv[1])] == [
        "FLAG", "AMT", "TS", "MIX", "TXT"], "a key that is always null gives no column"


def test_schema_digits_are_the_keys_own(spark):
    doc = '[{"A": 1.5, "IN": {"A": 123456.789, "B": 12345}, "B": 7, "L": [{"B": 99.25}], "T": "\\"A\\": 5555.5555"}]'
    staged = _staged(spark, [("accounts/a.json", "accounts", doc)])
    rows = {r["column_name"]: r["type"] for r in json_files.infer_schema(select_files(staged, "accounts", ".*")).collect()}
    assert (rows["A"], rows["B"]) == ("NUMBER(2,1)", "NUMBER(1,0)")


def test_null_members_leave_texts_alone(spark):
    # Made-up texts that look like the end of one member and the start of the next.
    cases = {'["x,",":null,y"]': '["x,",":null,y"]', '{"a":null,"b":null}': "{}", '{"a":null,"b":1,"c":null,"d":null,"e":2,"f":null}': '{"b":1,"e":2}',
             '{"a":["{,",",}",",,",null],"b":{"c":null}}': '{"a":["{,",",}",",,",null],"b":{}}', '{"\\"":null,"k":"\\":null,"}': '{"k":"\\":null,"}',
             '[null,null]': "[null,null]", '"a":null': "", "null": "null"}
    found = spark.createDataFrame(list(cases), "string").select("value", json_files.strip_null_fields(F.col("value"))).collect()
    assert {r[0]: r[1] for r in found} == cases


def _spark_bool(text):
    t = text.strip().lower()
    if t in ("t", "true", "y", "yes", "1"):
        return True
    if t in ("f", "false", "n", "no", "0"):
        return False
    raise ValueError(text)


def _cast(value, data_type):
    if value is None:
        return None
    if isinstance(value, (dict, list)):
        value = json.dumps(value, separators=(",", ":"))
    if data_type == "string":
        return value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, bool):
        value = "true" if value else "false"
    text = str(value).strip()
    if data_type in ("int", "bigint"):
        d = Decimal(text)
        if d != d.to_integral_value():
            raise ValueError(text)
        return int(d)
    if data_type.startswith("decimal"):
        return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if data_type == "boolean":
        return _spark_bool(text)
    if data_type == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    raise AssertionError(data_type)


def _expected_accounts(staged_rows):
    out = []
    for f in staged_rows:
        if f["stage"] != "accounts" or not re.fullmatch(r".*\.json", f["path"]):
            continue
        try:
            doc = json.loads(f["content"], object_pairs_hook=lambda pairs: ("obj", pairs))
        except ValueError:
            continue
        elems = doc if isinstance(doc, list) else [doc]
        rows, ok = [], True
        for i, e in enumerate(elems):
            if not (isinstance(e, tuple) and e[0] == "obj"):
                ok = False
                break
            d = {}
            for k, v in e[1]:
                d[k.upper()] = v[1] if isinstance(v, tuple) else v
            try:
                rows.append((f["path"], i + 1, _cast(d.get("ACCOUNT_UID"), "string"),
                             _cast(d.get("PRODUCT_CODE"), "int"), _cast(d.get("ACCOUNT_BALANCE"), "decimal(18,2)"),
                             *[_cast(d.get(c.key), c.data_type) for c in json_files.ACCOUNT_COLUMNS[3:]]))
            except (ValueError, ArithmeticError):
                ok = False
                break
        if ok:
            out.extend(rows)
    return out


def test_account_load_matches_plain_python(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_files.parquet")
    expected = sorted((r[0], r[1], r[2], r[3], r[4]) for r in _expected_accounts(staged.collect()))
    got = sorted((r["file_name"], r["file_row_number"], r["account_uid"], r["product_code"], r["account_balance"])
                 for r in ingest_jobs.accounts(spark, sf001).collect())
    assert got == expected and len(got) > 0


def test_account_json_load_job_twice_equals_once(spark, sf001):
    assert ingest_jobs.account_json_load(spark, sf001).count() == ingest_jobs.accounts(spark, sf001).count()


def test_depositor_sample_is_repeatable(spark, sf001):
    a = ingest_jobs.depositor_sample_rows(spark, sf001).collect()
    b = ingest_jobs.depositor_sample_rows(spark, sf001).collect()
    keys = [(r["file_name"], r["file_row_number"]) for r in a]
    assert sorted(keys) == sorted((r["file_name"], r["file_row_number"]) for r in b)
    assert len(keys) == len(set(keys)) == min(100, ingest_jobs.depositors(spark, sf001).count())


def test_sample_percent_within_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/country_sales.parquet").count()
    k = ingest_jobs.sales_sample_percent(spark, sf001, 10).count()
    q = 0.1
    assert abs(k - q * n) <= 4 * (n * q * (1 - q)) ** 0.5 + 1
    assert ingest_jobs.sales_sample_percent(spark, sf001, 100).count() == n


def test_unload_round_trip(spark, sf001, tmp_path):
    raw = ingest_jobs.account_csv_records(spark, sf001).where("NOT rejected").select(
        "accessible_balance", "account_balance", "account_uid")
    manifest = ingest_jobs.unload_csv(raw, str(tmp_path / "out"))
    back = ingest_jobs.read_unloaded(spark, str(tmp_path / "out"), "a string, b string, c string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    assert manifest.agg(F.sum("rows")).first()[0] == raw.count()


def _strip_nulls(v):
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variant_landing_matches_plain_python(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    staged = spark.read.parquet(f"{sf001}/staged_files.parquet")
    want = []
    for f in staged.collect():
        if f["stage"] != "accounts" or not re.fullmatch(r".*\.json", f["path"]):
            continue
        try:
            doc = json.loads(f["content"], parse_float=Decimal)
        except ValueError:
            continue
        for i, e in enumerate(doc if isinstance(doc, list) else [doc]):
            text = json.dumps(_strip_nulls(e), sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                              default=lambda d: float(d))
            want.append((f["path"], i + 1, json.loads(text, parse_float=Decimal)))
    got = [(r["file_name"], r["file_row_number"], json.loads(r["j"], parse_float=Decimal)) for r in
           ingest_jobs.account_variant_landing(spark, sf001).select(
               "file_name", "file_row_number", F.to_json("payload").alias("j")).collect()]
    assert sorted(got, key=lambda t: t[:2]) == sorted(want, key=lambda t: t[:2])


def _infer_plain(staged_rows):
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
    files = sorted((f for f in staged_rows if f["stage"] == "accounts" and re.fullmatch(r".*\.json", f["path"])),
                   key=lambda f: (f["modified_at"], f["path"]))
    info, n_records = {}, 0
    for f in files:
        try:
            doc = json.loads(f["content"], parse_int=lambda s: ("num", s), parse_float=lambda s: ("num", s),
                             object_pairs_hook=lambda pairs: ("obj", pairs))
        except ValueError:
            continue
        for pos, e in enumerate(doc if isinstance(doc, list) else [doc]):
            n_records += 1
            if not (isinstance(e, tuple) and e[0] == "obj"):
                continue
            last = {}
            for idx, (k, v) in enumerate(e[1]):
                key = k.upper()
                d = info.setdefault(key, {"first": (f["modified_at"], f["path"], pos, idx), "kinds": set(),
                                          "p": 0, "s": 0, "present": set()})
                last[key] = v
            for key, v in last.items():
                d = info[key]
                if v is None:
                    continue
                d["present"].add((f["path"], f["modified_at"], pos))
                if isinstance(v, bool):
                    d["kinds"].add("BOOLEAN")
                elif isinstance(v, tuple) and v[0] == "num":
                    text = v[1].lstrip("-").split("e")[0].split("E")[0]
                    d["kinds"].add("NUMBER")
                    d["p"] = max(d["p"], len(text.replace(".", "")))
                    d["s"] = max(d["s"], len(text.split(".")[1]) if "." in text else 0)
                elif isinstance(v, str) and iso.match(v):
                    d["kinds"].add("TIMESTAMP_NTZ")
                else:
                    d["kinds"].add("TEXT")
    out = {}
    for key, d in info.items():
        kinds = d["kinds"]
        if kinds == {"NUMBER"}:
            t = f"NUMBER({max(d['p'], d['s'] + 1)},{d['s']})"
        elif len(kinds) == 1 and kinds != {"TEXT"}:
            t = next(iter(kinds))
        else:
            t = "TEXT"
        out[key] = (t, len(d["present"]) < n_records, d["first"])
    order = sorted(out, key=lambda k: (out[k][2], k))
    return {k: (out[k][0], out[k][1], order.index(k) + 1) for k in out}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_inference_matches_plain_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want = _infer_plain(spark.read.parquet(f"{data}/staged_files.parquet").collect())
    got = {r["column_name"]: (r["type"], r["nullable"], r["ordinal"])
           for r in ingest_jobs.account_schema_infer(spark, data).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_load_matches_plain_python_elsewhere(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    staged = spark.read.parquet(f"{data}/staged_files.parquet")
    expected = sorted((r[0], r[1], r[2], r[3], r[4]) for r in _expected_accounts(staged.collect()))
    got = sorted((r["file_name"], r["file_row_number"], r["account_uid"], r["product_code"], r["account_balance"])
                 for r in ingest_jobs.accounts(spark, data).collect())
    assert got == expected


def _split_csv(line):
    """Fields outside quotes split on commas; quoted fields may hold commas and doubled quotes."""
    fields, cur, quoted, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '""'
                i += 1
            elif ch == '"':
                quoted = False
                cur += ch
            else:
                cur += ch
        elif ch == '"' and cur.strip() == "":
            quoted = True
            cur += ch
        elif ch == ",":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    out = []
    for f in fields:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"')
        out.append(t if t else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_history_matches_plain_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    staged = spark.read.parquet(f"{data}/staged_files.parquet").collect()
    loaded = Counter(r[0] for r in _expected_accounts(staged))
    want = {}
    for f in staged:
        if f["stage"] != "accounts" or not re.fullmatch(r".*\.json", f["path"]):
            continue
        try:
            doc = json.loads(f["content"])
            elems = doc if isinstance(doc, list) else [doc]
            parsed = sum(1 for e in elems if isinstance(e, dict))
            empty = isinstance(doc, list) and not doc
        except ValueError:
            parsed, empty = 0, False
        n = loaded.get(f["path"], 0) if parsed else 0
        want[(f["path"], f["modified_at"])] = (parsed, n, parsed - n, "LOADED" if n > 0 or empty else "LOAD_FAILED")
    got = {(r["file_name"], r["file_modified_at"]): (r["rows_parsed"], r["rows_loaded"], r["rows_rejected"],
                                                      r["status"])
           for r in ingest_jobs.load_history(spark, data).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contract_violations_match_plain_python(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    rows = ingest_jobs.accounts(spark, sf001).collect()
    want = set()
    ids = Counter(r["account_uid"] for r in rows if r["account_uid"] is not None)
    for r in rows:
        key = (r["file_name"], r["file_modified_at"], r["file_row_number"])
        if r["account_uid"] is None:
            want.add((*key, "not_null", "account_uid"))
        elif len(r["account_uid"]) > 34:
            want.add((*key, "length", "account_uid"))
        if r["account_uid"] is not None and ids[r["account_uid"]] > 1:
            want.add((*key, "unique", "account_uid"))
        for c in ("account_balance", "accessible_balance"):
            if r[c] is not None and abs(r[c]) >= 1000000:
                want.add((*key, "precision", c))
        for c in ("account_status_code", "cdic_hold_status_code", "currency_code"):
            if r[c] is not None and not -9 <= r[c] <= 9:
                want.add((*key, "precision", c))
    got = [(r["file_name"], r["file_modified_at"], r["file_row_number"], r["rule"], r["column_name"])
           for r in ingest_jobs.account_contract_test(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_depositor_load_matches_plain_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    staged = spark.read.parquet(f"{data}/staged_files.parquet").where("stage = 'depositors'").collect()
    want = []
    for f in staged:
        if not re.fullmatch(r".*\.json", f["path"]):
            continue
        try:
            doc = json.loads(f["content"])
        except ValueError:
            continue
        for i, e in enumerate(doc if isinstance(doc, list) else [doc]):
            e = e if isinstance(e, dict) else {}
            vals = []
            for k in json_files.DEPOSITOR_KEYS:
                v = e.get(k)
                vals.append(None if v is None else v if isinstance(v, str) else json.dumps(v))
            want.append((f["path"], i + 1, *vals))
    got = [(r["file_name"], r["file_row_number"], *[r[k.lower()] for k in json_files.DEPOSITOR_KEYS])
           for r in ingest_jobs.depositors(spark, data).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_continue_policy_keeps_good_elements(spark):
    staged = _staged(spark, [("accounts/b.json", "accounts", BAD_VALUE), ("accounts/c.json", "accounts", TRUNCATED)])
    files = select_files(staged, "accounts", ingest_jobs.JSON_PATTERN)
    rows = json_files.load_typed(files, json_files.ACCOUNT_COLUMNS, on_error="continue").collect()
    assert [(r["file_name"], r["file_row_number"], r["account_uid"]) for r in rows] == [("accounts/b.json", 2, "B2")]


def test_ledger_retention_lets_old_loads_expire(spark, tmp_path):
    files = _staged(spark, [("accounts/a.json", "accounts", GOOD)])
    sel = select_files(files, "accounts", ingest_jobs.JSON_PATTERN)
    parse = lambda f: json_files.load_typed(f, json_files.ACCOUNT_COLUMNS)
    kept = LoadLedger(spark, str(tmp_path / "t"), str(tmp_path / "l"), retention_days=64)
    _, n1 = load_files(kept, sel, parse)
    _, n2 = load_files(kept, sel, parse)
    expired = LoadLedger(spark, str(tmp_path / "t"), str(tmp_path / "l"), retention_days=-1)
    _, n3 = load_files(expired, sel, parse)
    assert (n1, n2, n3) == (1, 0, 1)


def test_single_object_documents_with_leading_whitespace(spark):
    staged = _staged(spark, [("accounts/s.json", "accounts", '\n  {"ACCOUNT_UID": "S1", "PRODUCT_CODE": 2}\n')])
    rows = json_files.load_typed(select_files(staged, "accounts", ".*"), json_files.ACCOUNT_COLUMNS).collect()
    assert [(r["account_uid"], r["product_code"], r["file_row_number"]) for r in rows] == [("S1", 2, 1)]
