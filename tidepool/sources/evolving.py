"""Tables whose columns grow with the fields that JSON files bring.

A registry beside the table lists its columns and since when each exists. A load adds the fields that the registry
lacks, writes the records with one text column per field, and commits the file versions last. Rows and registry entries
carry their load's id, and readers see committed loads only, so that a stopped load leaves nothing behind and its
repetition replaces what it wrote.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from tidepool.sources.json_files import refuse_constant
from tidepool.sources.ledger import LoadLedger
from tidepool.sources.staged import FILE_KEY
from tidepool.sources.tables import materialize, read_if_written

_LONGEST_NUMBER = 400


def _plain_number(number: Decimal) -> str:
    """A number's digits without exponent or trailing zeros; one with very many keeps its exponent."""
    if not number.is_finite() or abs(number.adjusted()) > _LONGEST_NUMBER:
        return str(number)
    text = format(number, "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _value_text(value) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Decimal):
        return _plain_number(value)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=lambda d: int(d) if d == d.to_integral_value() else float(d))


def _fields(pairs: list) -> dict:
    """A record's values by upper-case name; the last of a repeated name counts, also if it is null."""
    found = {}
    for name, value in pairs:
        found[name.upper()] = value
    return found


def read_records(content: str | None) -> list[dict[str, str]] | None:
    """The non-null values of each record of a JSON array of objects, as text; None for any other content."""
    try:
        records = json.loads(content or "", parse_float=Decimal, parse_int=Decimal, parse_constant=refuse_constant,
                             object_pairs_hook=_fields)
    except (ValueError, RecursionError):
        return None
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return None
    return [{name: _value_text(v) for name, v in r.items() if v is not None} for r in records]


@F.arrow_udf(ArrayType(MapType(StringType(), StringType())))
def _records(content: pa.Array) -> pa.Array:
    rows = [read_records(x.as_py()) for x in content]
    return pa.array([None if r is None else [list(x.items()) for x in r] for r in rows], pa.list_(pa.map_(pa.string(), pa.string())))


def _column(name: str) -> str:
    """The column that holds a field. Names with a leading underscore get another, so that none is a column of the load."""
    return f"_{name}" if name.startswith("_") else name


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


class EvolvingTable:
    """A table of JSON records under ``path``, one text column per field, with its column registry and load ledger."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.ledger = LoadLedger(spark, f"{path}/rows", f"{path}/loads")

    def columns(self) -> list[tuple[str, object]]:
        """(field, time of the file that brought it) for every column, oldest first."""
        found = read_if_written(self.spark, f"{self.path}/columns")
        if found is None:
            return []
        done = self.ledger.entries().select(F.col("batch_id").alias("_batch")).distinct()
        return [tuple(r) for r in found.join(done, "_batch", "left_semi").orderBy("since", "name").select("name", "since").collect()]

    def load(self, files: DataFrame, after_commit=None) -> int:
        """Load the file versions that are new, and return their number.

        A file that isn't a JSON array of objects loads nothing. ``after_commit``, if given, gets the committed versions;
        this library removes no files itself.
        """
        pending = self.ledger.pending(files)
        batch, n = LoadLedger.batch_id(pending)
        if not n:
            return 0
        parsed = pending.select(*FILE_KEY, F.posexplode(_records("content")).alias("_row", "_fields"))
        parsed = materialize(parsed, f"{self.path}/parsed/{batch}")
        known = {name for name, _ in self.columns()}
        since = parsed.select(*FILE_KEY, F.explode(F.map_keys("_fields")).alias("name")).groupBy("name").agg(F.min("file_modified_at").alias("since"))
        new = [tuple(r) for r in since.collect() if r["name"] not in known]  # one row per column of the table
        if new:
            (self.spark.createDataFrame(new, "name string, since timestamp_ntz").withColumn("_batch", F.lit(batch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(f"{self.path}/columns"))
        names = sorted(known | {name for name, _ in new})
        lineage = F.struct(*FILE_KEY, (F.col("_row") + 1).cast("bigint").alias("file_row_number")).alias("_file")
        self.ledger.write_batch(parsed.select(lineage, *[F.col("_fields")[name].alias(_column(name)) for name in names]), batch)
        self.ledger.commit(pending, batch)
        if after_commit:
            after_commit(self.ledger.committed(batch))
        return n

    def read(self) -> DataFrame | None:
        """The records with ``_file``, their place in the files; None before the first load with records."""
        return self.ledger.read()

    def values(self) -> DataFrame:
        """One row per record and value that isn't null, with the time since when its column exists."""
        rows, columns = self.read(), self.columns()
        if rows is None or not columns:
            return self.spark.createDataFrame([], "file_name string, file_modified_at timestamp_ntz, file_row_number bigint, "
                                                  "column_name string, value string, column_since timestamp_ntz")
        cells = F.array(*[F.struct(F.lit(name).alias("column_name"), _quoted(_column(name)).alias("value"),
                                   F.lit(since.isoformat(" ")).cast("timestamp_ntz").alias("column_since")) for name, since in columns])
        return rows.select("_file.*", F.inline(cells)).where("value IS NOT NULL")
