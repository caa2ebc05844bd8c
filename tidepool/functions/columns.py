"""Column expressions shared by several jobs, built only from Spark built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_clock(clock: dt.datetime | None = None) -> Column:
    """The run's time stamp: a fixed value when given, else the query's current time."""
    return F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()


def safe_percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """round(numerator * 100 / denominator, places), half up; null for a zero or null divisor."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(100.0),
                         F.nullif(denominator, F.lit(0)).cast("double"))
    return F.round(ratio, places)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as double from an exact sum and a count; null when the count is 0."""
    return F.try_divide(total.cast("double"), F.nullif(count, F.lit(0)).cast("double"))


def split_list(text: Column, sep: str = ",") -> Column:
    """A comma list as an array of trimmed, non-empty items, order kept."""
    items = F.transform(F.split(text, sep), lambda s: F.trim(s))
    return F.filter(items, lambda s: F.length(s) > 0)


def hash_fraction(*cols: Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) from column values and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def ntz_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the given wall-clock value, independent of the session zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def digits_prefix(column: Column, prefix: str, max_digits: int = 19) -> Column:
    """Integer keys whose decimal text starts with ``prefix``, as ranges a Parquet scan can use.

    For prefix p of length n, a non-negative integer's text starts with p exactly
    when it lies in [p * 10^d, (p + 1) * 10^d) for some d >= 0 (no leading zeros).
    The exact text test is kept as well, so the result does not depend on the ranges.
    """
    if not prefix.isdigit() or prefix.startswith("0"):
        return column.cast("string").startswith(prefix)
    p = int(prefix)
    ranges = None
    for d in range(0, max_digits - len(prefix) + 1):
        lo, hi = p * 10 ** d, (p + 1) * 10 ** d
        if lo > 2 ** 63 - 1:
            break
        cond = (column >= F.lit(lo)) & (column <= F.lit(min(hi - 1, 2 ** 63 - 1)))
        ranges = cond if ranges is None else ranges | cond
    return ranges & column.cast("string").startswith(prefix)


def parse_mail_time(text: Column) -> tuple[Column, Column]:
    """A time such as ``THU, 01 FEB 2024 00:00:00 +0300``, as (UTC time, time on the writer's clock), both without zone.

    The weekday is ignored, even a wrong one; text of another form gives null. Neither depends on the session's zone.
    """
    parts = lambda k: F.regexp_extract(text, r"^\s*(?:[A-Za-z]+,\s*)?(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\s*$", k)
    local = F.try_to_timestamp(F.concat(F.nullif(parts(1), F.lit("")), F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss xx"))
    seconds = F.unix_seconds(local)
    offset = F.when(parts(2) == "-", -1).otherwise(1) * (parts(3).try_cast("int") * 3600 + parts(4).try_cast("int") * 60)
    clock = lambda s: F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=s.cast("decimal(18,6)"))
    return clock(seconds - offset), clock(seconds)
