"""Helpers shared by the tests: small hand-built tables and bag comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rebill.sources.tables import SCHEMAS, TABLE_NAMES, Tables

D = decimal.Decimal


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Tables built from row dicts; tables not given are empty."""
    return Tables(**{name: table(spark, name, rows.get(name, [])) for name in TABLE_NAMES})


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(D("0.01"))
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def assert_same_bag(df: DataFrame, columns: list[str], rows: list[tuple]) -> None:
    assert df.columns == columns
    got, want = bag(df.collect()), bag(rows)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
