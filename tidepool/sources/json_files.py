"""Loading JSON-array files: typed loads matched by name, whole-record landing, schema inference.

Each staged file row holds a whole file, so all parsing is per row, for loads with
built-in JSON and variant functions; nothing is shuffled until the result is
written. A file's validity is decided from its own elements (``forall`` over
the parsed array), so skipping a bad file needs no join or window.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.staged import FILE_KEY

JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true", "spark.sql.mapKeyDedupPolicy": "LAST_WIN"}


def ensure_json_conf(spark: SparkSession) -> None:
    """Repeated keys in a JSON object keep their last value instead of failing the parse or the map."""
    for key, value in JSON_CONF.items():
        spark.conf.set(key, value)


def whole_document(content: Column) -> Column:
    """The text of the one JSON value that ``content`` is; null if it is malformed or more follows the value."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<string>", strict)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def elements_text(content: Column) -> Column:
    """The outer array's elements as JSON text; a single object is one element; null if unparseable."""
    content = F.when(whole_document(content).isNotNull(), content)
    arr = F.from_json(content, "array<string>")
    first_char = F.regexp_extract(content, r"^\s*(\S)", 1)
    single = F.when((first_char == "{") & F.from_json(content, "map<string,string>").isNotNull(), F.array(content))
    return F.coalesce(arr, single)


def element_map(element: Column, fold_case: bool = True) -> Column:
    """An element object as key -> value text; repeated keys keep their last value; null if not an object.

    Rebuilding the map from its entries (upper-cased keys when folding case)
    lets the last-wins key policy keep the last occurrence of each key.
    """
    m = F.from_json(element, "map<string,string>")
    entries = F.map_entries(m)
    if fold_case:
        entries = F.transform(entries, lambda e: F.struct(F.upper(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(entries)


def cast_text(value: Column, data_type: str) -> Column:
    """Cast JSON value text to a column type; numbers given as text cast like numbers."""
    if data_type in ("int", "bigint", "smallint"):
        as_dec = value.try_cast("decimal(38,9)")
        return F.coalesce(value.try_cast(data_type),
                          F.when(as_dec == F.floor(as_dec), as_dec.try_cast(data_type)))
    return value.try_cast(data_type)


@dataclass
class FieldSpec:
    name: str
    key: str
    data_type: str


ACCOUNT_COLUMNS = [
    FieldSpec("account_uid", "ACCOUNT_UID", "string"),
    FieldSpec("depositor_id", "DEPOSITOR_ID", "string"),
    FieldSpec("product_code", "PRODUCT_CODE", "int"),
    FieldSpec("registered_plan_type_code", "REGISTERED_PLAN_TYPE_CODE", "int"),
    FieldSpec("registered_plan_number", "REGISTERED_PLAN_NUMBER", "bigint"),
    FieldSpec("currency_code", "CURRENCY_CODE", "int"),
    FieldSpec("insurance_determination_category_type_code", "INSURANCE_DETERMINATION_CATEGORY_TYPE_CODE", "int"),
    FieldSpec("account_balance", "ACCOUNT_BALANCE", "decimal(18,2)"),
    FieldSpec("accessible_balance", "ACCESSIBLE_BALANCE", "decimal(18,2)"),
    FieldSpec("current_cdic_hold_amount", "CURRENT_CDIC_HOLD_AMOUNT", "decimal(18,2)"),
    FieldSpec("account_status_code", "ACCOUNT_STATUS_CODE", "int"),
    FieldSpec("cdic_hold_status_code", "CDIC_HOLD_STATUS_CODE", "int"),
    FieldSpec("registered_account_flag", "REGISTERED_ACCOUNT_FLAG", "boolean"),
    FieldSpec("account_change_date", "ACCOUNT_CHANGE_DATE", "timestamp_ntz"),
    FieldSpec("registered_plan_type_description", "REGISTERED_PLAN_TYPE_DESCRIPTION", "string"),
]

DEPOSITOR_KEYS = ["ADDRESS", "BIRTH_DATE", "CITY", "COUNTRY", "DEPOSITOR_BRANCH", "DEPOSITOR_ID",
                  "DEPOSITOR_TYPE_CODE", "DEPOSITOR_UID", "EMAIL", "FIRST_NAME", "LAST_NAME", "PHONE",
                  "POSTAL_CODE", "STATE"]


def load_typed(files: DataFrame, columns: list[FieldSpec], on_error: str = "skip_file") -> DataFrame:
    """Typed rows from JSON-array files, fields matched to columns ignoring key case.

    With ``on_error="skip_file"`` a file yields nothing when it does not
    parse, or when any element is not an object or holds a value that does not
    cast to its column; with ``"continue"`` only such elements are passed
    over. Rows carry the file name, its modified time and the 1-based element
    position.
    """
    if on_error not in ("skip_file", "continue"):
        raise ValueError(f"unknown error policy {on_error}")
    ensure_json_conf(files.sparkSession)

    def count_present(values: list[Column]) -> Column:
        total = F.lit(0)
        for v in values:
            total = total + F.when(v.isNotNull(), 1).otherwise(0)
        return total

    def typed(m: Column) -> Column:
        return F.when(m.isNotNull(), F.struct(*[cast_text(m[c.key], c.data_type).alias(c.name) for c in columns],
                                              count_present([m[c.key] for c in columns]).alias("_raw")))

    def good(t: Column) -> Column:
        return t.isNotNull() & (t["_raw"] == count_present([t[c.name] for c in columns]))

    maps = F.transform(elements_text(F.col("content")), lambda e: element_map(e, fold_case=True))
    parsed_rows = F.transform(maps, typed)
    # Bind the parsed rows once (a one-element transform) so the validity test and the
    # result share one evaluation; a filter on a separate column would be re-evaluated.
    if on_error == "skip_file":
        kept = F.element_at(F.transform(F.array(parsed_rows), lambda a: F.when(F.forall(a, good), a)), 1)
    else:
        kept = F.transform(parsed_rows, lambda t: F.when(good(t), t))
    valid = files.select(*FILE_KEY, kept.alias("_rows"))
    rows = valid.select(*FILE_KEY, F.posexplode("_rows").alias("_pos", "_row")).where(F.col("_row").isNotNull())
    return rows.select(*[F.col(f"_row.{c.name}").alias(c.name) for c in columns], *FILE_KEY,
                       (F.col("_pos") + 1).cast("bigint").alias("file_row_number"))


def parse_report(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file version: elements parsed, rows loaded and rejected, and a status."""
    ensure_json_conf(files.sparkSession)
    maps = F.transform(elements_text(F.col("content")), lambda e: element_map(e, fold_case=True))
    parsed = files.select(*FILE_KEY, "file_size", maps.alias("_maps"))
    counts = parsed.select(
        *FILE_KEY, "file_size",
        F.coalesce(F.size(F.filter("_maps", lambda m: m.isNotNull())), F.lit(0)).cast("bigint").alias("rows_parsed"),
        (F.col("_maps").isNotNull() & (F.size("_maps") == 0)).alias("_empty"),
        F.when(F.col("_maps").isNull(), F.lit("document does not parse as JSON"))
         .when(F.exists("_maps", lambda m: m.isNull()), F.lit("element is not an object")).alias("_err"))
    per_file = loaded.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("rows_loaded"))
    out = counts.join(per_file, FILE_KEY, "left").withColumn(
        "rows_loaded", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint"))
    return out.select(
        *FILE_KEY, "file_size", "rows_parsed", "rows_loaded",
        (F.col("rows_parsed") - F.col("rows_loaded")).alias("rows_rejected"),
        F.when((F.col("rows_loaded") > 0) | F.col("_empty"), "LOADED").otherwise("LOAD_FAILED").alias("status"),
        F.when(F.col("rows_loaded") == 0,
               F.coalesce(F.col("_err"), F.lit("value does not cast to its column"))).alias("first_error"))


def load_text_fields(files: DataFrame, keys: list[str]) -> DataFrame:
    """One row per element: each upper-case key's value as text, exactly as stored."""
    ensure_json_conf(files.sparkSession)
    maps = F.transform(elements_text(F.col("content")), lambda e: element_map(e, fold_case=False))
    rows = files.select(*FILE_KEY, F.posexplode(maps).alias("_pos", "_m"))
    return rows.select(*[F.col("_m")[k].alias(k.lower()) for k in keys], *FILE_KEY,
                       (F.col("_pos") + 1).cast("bigint").alias("file_row_number"))


_KEY = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def strip_null_fields(json_text: Column) -> Column:
    """Remove ``"key":null`` members at any depth from compact JSON text."""
    # Both patterns take every text whole and put it back, so that they never begin or end inside one.
    s = F.regexp_replace(json_text, f"{_KEY}:null|({_KEY})", "$1")
    return F.regexp_replace(s, rf"({_KEY})|(?<=\{{),+|,+(?=[,}}])", "$1")


def land_variants(files: DataFrame, load_time: Column) -> DataFrame:
    """Every element whole as a variant without null-valued keys, with load time and lineage.

    A file that does not parse yields no rows; a non-array document is one element.
    """
    doc = F.when(whole_document(F.col("content")).isNotNull(), F.try_parse_json(F.col("content")))
    is_array = F.schema_of_variant(doc).startswith("ARRAY")
    elems = F.when(is_array, doc.try_cast("array<variant>")).otherwise(F.array(doc))
    parsed = files.where(doc.isNotNull()).select(*FILE_KEY, F.posexplode(elems).alias("_pos", "_v"))
    payload = F.parse_json(strip_null_fields(F.to_json(F.col("_v"))))
    return parsed.select(payload.alias("payload"), load_time.alias("load_time"), *FILE_KEY,
                         (F.col("_pos") + 1).cast("bigint").alias("file_row_number"))


_ISO_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?")


class _Pairs(list):
    """An object's members in the order of the file."""


def refuse_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def describe_keys(content: str | None) -> list[dict]:
    """For each upper-case key of a file's records: where it comes first, in how many records it has a value, and what
    its values are; ``records`` is the number of records. Nothing for text that isn't JSON.

    ``digits`` and ``decimals`` are the most that one of the key's numbers is written with.
    """
    try:
        records = json.loads(content or "", parse_float=Decimal, parse_int=Decimal, parse_constant=refuse_constant, object_pairs_hook=_Pairs)
    except (ValueError, RecursionError):
        return []
    records = [records] if isinstance(records, _Pairs) or not isinstance(records, list) else records
    keys = {None: {"key": None, "records": len(records)}}
    for n, record in enumerate(records):
        last = {}
        for k, (name, value) in enumerate(record if isinstance(record, _Pairs) else []):
            last[name.upper()] = value
            keys.setdefault(name.upper(), {"key": name.upper(), "record": n, "place": k, "filled": 0, "digits": 1, "decimals": 0,
                                           "truth": True, "number": True, "time": True})
        for name, value in last.items():
            if value is None:
                continue
            key, number = keys[name], isinstance(value, Decimal)
            key["filled"] += 1
            key["truth"] &= isinstance(value, bool)
            key["number"] &= number
            key["time"] &= isinstance(value, str) and bool(_ISO_TIME.fullmatch(value))
            if number:
                _, digits, exponent = value.as_tuple()
                key["digits"], key["decimals"] = max(key["digits"], len(digits)), max(key["decimals"], -exponent)
    return list(keys.values())


def infer_schema(files: DataFrame) -> DataFrame:
    """Column names, types and nullability from the records of parseable JSON files.

    A key's type is the narrowest that holds all its values; a key that is null everywhere gives no column. Each file
    is reduced to one row per key before rows move.
    """
    kinds = {"key": "string", "records": "bigint", "record": "bigint", "place": "bigint", "filled": "bigint", "digits": "int",
             "decimals": "int", "truth": "boolean", "number": "boolean", "time": "boolean"}

    def described(content: pd.Series) -> pd.Series:
        return content.map(lambda text: [{c: key.get(c) for c in kinds} for key in describe_keys(text)])

    udf = F.pandas_udf(described, "array<struct<" + ", ".join(f"{c}: {t}" for c, t in kinds.items()) + ">>")
    keys = files.select(*FILE_KEY, F.inline(udf("content")))
    found = keys.groupBy("key").agg(
        F.sum("records").alias("all"), F.sum("filled").alias("filled"), F.max("digits").alias("p"), F.max("decimals").alias("s"),
        *[F.bool_and(F.when(F.col("filled") > 0, F.col(c))).alias(c) for c in ("truth", "number", "time")],
        F.min(F.struct("file_modified_at", "file_name", "record", "place")).alias("first"))
    n_records = found.where("key IS NULL").select("all").scalar()
    type_ = (F.when(F.col("truth"), "BOOLEAN").when(F.col("number"), F.format_string("NUMBER(%d,%d)", F.greatest("p", F.col("s") + 1), "s"))
             .when(F.col("time"), "TIMESTAMP_NTZ").otherwise("TEXT"))
    return found.where("filled > 0").select(
        F.col("key").alias("column_name"), type_.alias("type"), (F.col("filled") < n_records).alias("nullable"),
        F.row_number().over(Window.orderBy("first", "key")).cast("int").alias("ordinal"))  # one row per column


def spark_type(inferred: str) -> str:
    """The Spark type for an inferred type name (decimals kept as written)."""
    if inferred == "BOOLEAN":
        return "boolean"
    if inferred == "TIMESTAMP_NTZ":
        return "timestamp_ntz"
    if inferred.startswith("NUMBER("):
        p, s = inferred[7:-1].split(",")
        return f"decimal({min(int(p), 38)},{s})"
    return "string"
