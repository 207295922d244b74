"""Snapshot loads, drops and counts; CSV reports and their consolidation."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rebill.model import CORE
from rebill.operators import reports
from rebill.plans import jobs
from rebill.sources import csv_reports
from tests.helpers import bag


def test_report_csv_round_trip_keeps_codes_as_text(spark, scratch):
    # Made-up report rows with leading zeros and a padded code.
    rows = [("00012-000000001-00", "10.50", "0007", "00100000001", 2), ("20001-1-00 ", "3.00", "S1", "2010", 3)]
    df = spark.createDataFrame(rows, "codigo_afiliado string, monto string, nro_solben string, ruc_proveedor string, count bigint")
    df = df.withColumn("monto", F.col("monto").cast("decimal(18,2)"))
    csv_reports.write_csv_report(df, f"{scratch}/r")
    csv_reports.write_csv_report(df.limit(1), f"{scratch}/r")
    back = csv_reports.read_csv_parts(spark, f"{scratch}/r", jobs.REPORT_SCHEMA)
    assert bag(back.collect()) == bag(df.limit(1).collect())


def test_consolidation_reads_parts_by_header(spark, scratch):
    # Three made-up parts: plain, with an extra column, and reordered without count.
    a = spark.createDataFrame([("0001", "1.00", "01", "009", 2)], "codigo_afiliado string, monto string, nro_solben string, ruc_proveedor string, count bigint")
    a.write.option("header", True).csv(f"{scratch}/parts/a")
    a.withColumn("nota", F.lit("x")).write.option("header", True).csv(f"{scratch}/parts/b")
    a.select("ruc_proveedor", "nro_solben", "monto", "codigo_afiliado").write.option("header", True).csv(f"{scratch}/parts/c")
    out = csv_reports.consolidate_csv_parts(spark, f"{scratch}/parts", jobs.REPORT_SCHEMA, f"{scratch}/out")
    got = bag((r.codigo_afiliado, str(r.monto), r.nro_solben, r.ruc_proveedor, r["count"]) for r in out.collect())
    assert got == bag([("0001", "1.00", "01", "009", 2), ("0001", "1.00", "01", "009", 2), ("0001", "1.00", "01", "009", None)])


def test_report_counts_batch_and_history_rows(spark):
    key = "codigo_afiliado string, monto decimal(18,2), nro_solben string, ruc_proveedor string"
    history = spark.createDataFrame([("p", 1, "o", "r"), ("q", 1, "o", "r")], "codigo_afiliado string, monto int, nro_solben string, ruc_proveedor string").selectExpr("codigo_afiliado", "CAST(monto AS decimal(18,2)) monto", "nro_solben", "ruc_proveedor")
    batch = spark.createDataFrame([("p", 1, "o", "r"), ("s", 1, "o", "r"), ("s", 1, "o", "r"), ("t", 1, "o", "r"), (None, 1, "o", "r"), (None, 1, "o", "r"), ("q", 1, "o", "r ")], "codigo_afiliado string, monto int, nro_solben string, ruc_proveedor string").selectExpr("codigo_afiliado", "CAST(monto AS decimal(18,2)) monto", "nro_solben", "ruc_proveedor")
    got = {(r.codigo_afiliado, r.ruc_proveedor): r["count"] for r in reports.duplicate_report(batch, history).collect()}
    assert got == {("p", "r"): 2, ("s", "r"): 2}


def test_csv_reports_keep_awkward_values(spark, scratch):
    values = [" a ", "a", " ", "", None, 'say "hi"', '"', "two\nlines", "a\r\nb", "back\\slash", "ends\\", "a,b", "001", "null"]
    schema = StructType([StructField("id", LongType()), StructField("code", StringType()), StructField("other", StringType())])
    df = spark.createDataFrame([(i, v, values[-i]) for i, v in enumerate(values)], schema)
    csv_reports.write_csv_report(df, f"{scratch}/report")
    assert bag(csv_reports.read_csv_parts(spark, f"{scratch}/report", schema).collect()) == bag(df.collect())


def snapshot_rows(spark, rows):
    """Made-up claim lines (invoice, year), all else alike."""
    df = spark.createDataFrame(rows, "factura_id bigint, snapshot_year int")
    text = ["codigo_iafa", "ruc_proveedor", "nro_factu", "codigo_afiliado", "nro_solben"]
    df = df.select("*", *[F.lit("x").alias(c) for c in text], F.lit(None).cast("string").alias("tipo_impuesto"))
    return df.withColumn("fch_atencion", F.lit("2020-01-01").cast("date")).withColumn("monto", F.lit(1).cast("decimal(18,2)"))


def files_of(spark, s, year):
    rows = spark.read.parquet(s._years(CORE)[year]).select("_metadata.file_path").distinct().collect()
    return sorted(r.file_path for r in rows)
