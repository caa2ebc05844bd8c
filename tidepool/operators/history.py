"""Every past state of a table from its change log: validity periods, and states at many cut-offs at once.

Changes count in the order of ``changed_at``, then ``seq``. Of several changes of a key at one time only the last counts,
and a change delivered twice counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ranking import medians, neighbour, sorted_ranges
from tidepool.session import checkpoint_root


def validity_periods(base: DataFrame, changes: DataFrame, key: str, keep_range: bool = False) -> DataFrame:
    """One row per state that a key ever had, with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows of ``base`` are valid from before the log (null). A state ends when the key's next change comes, a DELETE
    included; the last one has no end (null).

    Changes are sorted into ranges by key and time. Within a range a change ends at the next one of its key; the last
    one of a range ends at the first change of the next range, if that has the same key. So no task holds all changes
    of a key. With ``keep_range``, rows have the number of their range in ``_range``, and ``stays`` needn't sort them again.
    """
    payload = [c for c in base.columns if c != key]
    types = {c: base.schema[c].dataType for c in payload}
    last = changes.groupBy(key, "changed_at").agg(F.max(F.struct("seq", "op", *payload)).alias("_c"))
    states = base.select(key, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("BASE").alias("_op"), *payload).unionByName(
        last.select(key, F.col("changed_at").alias("valid_from"), F.col("_c.op").alias("_op"),
                    *[F.col(f"_c.{c}").cast(types[c]).alias(c) for c in payload]))
    states = sorted_ranges(states, [F.col(key), F.asc_nulls_first("valid_from")])
    found = neighbour(states, key, "valid_from", ["valid_from"], "_next").withColumn("valid_to", F.col("_next.valid_from"))
    return found.where("_op <> 'DELETE'").select(key, *payload, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                                                 *["_range"] * keep_range)


def stays(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Longest runs of versions of a key that follow each other without a gap and agree in ``columns``.

    Each has its ``columns``, ``began`` and ``ended``; ``began`` is null for what was there before the log, ``ended`` for
    what still lasts. Nulls in ``columns`` agree with each other. Versions with a ``_range`` of ``validity_periods`` stay in it.
    """
    fields = ["valid_from", "valid_to", *columns]
    if "_range" in versions.columns:
        rows = versions.select(key, *fields, "_range")
    else:
        rows = sorted_ranges(versions.select(key, *fields), [F.col(key), F.asc_nulls_first("valid_from")])
    rows = neighbour(neighbour(rows, key, "valid_from", fields, "_next"), key, "valid_from", fields, "_last", after=False)
    same = lambda other: [F.col(other)[c].eqNullSafe(F.col(c)) for c in columns]
    goes_on = reduce(lambda a, b: a & b, same("_next"), F.col("_next.valid_from") == F.col("valid_to"))
    went_on = reduce(lambda a, b: a & b, same("_last"), F.col("_last.valid_to") == F.col("valid_from"))
    no = F.lit(False)
    ends = rows.withColumns({"_first": ~F.coalesce(went_on, no), "_final": ~F.coalesce(goes_on, no)}).drop("_next", "_last").where("_first OR _final")
    # Only the first and the final version of each run are left, so the final one is next to the first.
    ends = neighbour(ends, key, "valid_from", ["valid_to"], "_end").where("_first")
    return ends.select(key, *columns, F.col("valid_from").alias("began"),
                       F.when(F.col("_final"), F.col("valid_to")).otherwise(F.col("_end.valid_to")).alias("ended"))


def stay_times(found: DataFrame, columns: list[str]) -> DataFrame:
    """Number of stays per group, those that still last, and the mean and median hours of those with a known length.

    The stays are checkpointed, since the counts and the medians both read them.
    """
    checkpoint_root(found.sparkSession)
    seconds = (F.col("ended") - F.col("began")).cast("interval second").cast("decimal(18,6)")
    timed = found.select(*columns, F.col("ended").isNull().alias("_open"), (seconds / 3600).cast("double").alias("_hours")).checkpoint()
    out = timed.groupBy(*columns).agg(F.count(F.lit(1)).alias("stays"), F.count_if("_open").alias("open_stays"),
                                      F.avg("_hours").alias("mean_hours"))
    middle = medians(timed, columns, "_hours", "median_hours").select(F.struct(*columns).alias("_g"), "median_hours")
    return out.join(middle, F.struct(*columns).eqNullSafe(F.col("_g")), "left").drop("_g")


def states_at(base: DataFrame, changes: DataFrame, key: str, cut_offs: list[Column]) -> DataFrame:
    """The table as it stood at each of several times, from one pass over the log: its rows with ``cut_off``.

    A change at the cut-off itself counts. Each key is reduced to its last state at every cut-off before rows move.
    """
    payload = [c for c in base.columns if c != key]
    types = {c: base.schema[c].dataType for c in payload}
    state = lambda at, seq, op, row: row.select(key, F.struct(at.alias("at"), seq.alias("seq"), op.alias("op"), *[
        F.col(c).cast(types[c]).alias(c) for c in payload]).alias("_s"))
    rows = state(F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint"), F.lit("BASE"), base).unionByName(
        state(F.col("changed_at"), F.col("seq"), F.col("op"), changes))
    seen = [F.max(F.when(F.col("_s.at").isNull() | (F.col("_s.at") <= t), F.col("_s"))).alias(f"_{k}") for k, t in enumerate(cut_offs)]
    found = rows.groupBy(key).agg(*seen).select(key, F.explode(F.array(*[
        F.struct(t.alias("cut_off"), F.col(f"_{k}").alias("s")) for k, t in enumerate(cut_offs)])).alias("_x"))
    return found.where("_x.s.op <> 'DELETE'").select("_x.cut_off", key, *[F.col(f"_x.s.{c}").alias(c) for c in payload])
