"""Column-level building blocks, all built-in Spark expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_number(code: Column, authorisation: Column) -> Column:
    """Order number of a line: the order code, or the authorisation number
    when the code is null or exactly empty.  A lone blank is a value."""
    return F.when(code.isNull() | (code == F.lit("")), authorisation).otherwise(code)


def ledger_patient(payer: Column, holder: Column, category: Column) -> Column:
    """Ledger patient code ``payer-holder-category``; null if any part is null."""
    return F.concat(payer, F.lit("-"), holder, F.lit("-"), category)


def year_ranges(years: Iterable[int]) -> list[tuple[int, int]]:
    """Merge a list of calendar years into half-open ``[first, end)`` runs."""
    ys = sorted(set(int(y) for y in years))
    if not ys:
        raise ValueError("the list of years is empty")
    runs: list[tuple[int, int]] = []
    start = prev = ys[0]
    for y in ys[1:]:
        if y != prev + 1:
            runs.append((start, prev + 1))
            start = y
        prev = y
    runs.append((start, prev + 1))
    return runs


def in_years(c: Column, years: Iterable[int], timestamp: bool = False) -> Column:
    """``year(c) IN years`` written as date ranges, so Parquet can push it down.
    A null value is excluded."""
    cond = None
    for first, end in year_ranges(years):
        if timestamp:
            lo, hi = ntz(dt.datetime(first, 1, 1)), ntz(dt.datetime(end, 1, 1))
        else:
            lo, hi = F.lit(dt.date(first, 1, 1)), F.lit(dt.date(end, 1, 1))
        part = (c >= lo) & (c < hi)
        cond = part if cond is None else (cond | part)
    return cond


def ntz(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def all_not_null(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sorted_ids(c: Column) -> Column:
    """Distinct values of an id column gathered into an ascending array."""
    return F.array_sort(F.collect_set(c))


def sql_in_years(column: str, years: Iterable[int], timestamp: bool = False) -> str:
    """SQL text of ``year(column) IN years`` as half-open date ranges."""
    kind = "TIMESTAMP_NTZ" if timestamp else "DATE"
    suffix = " 00:00:00" if timestamp else ""
    parts = [
        f"({column} >= {kind} '{first:04d}-01-01{suffix}' AND {column} < {kind} '{end:04d}-01-01{suffix}')"
        for first, end in year_ranges(years)
    ]
    return "(" + " OR ".join(parts) + ")"


def sql_in_window(column: str, start: dt.datetime, end: dt.datetime) -> str:
    """SQL text of a half-open timestamp window."""
    fmt = "%Y-%m-%d %H:%M:%S"
    return f"({column} >= TIMESTAMP_NTZ '{start.strftime(fmt)}' AND {column} < TIMESTAMP_NTZ '{end.strftime(fmt)}')"


def sql_in(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(str(int(v)) for v in values)})"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
