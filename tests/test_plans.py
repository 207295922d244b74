"""Physical-plan checks: no Python in the hot path, no cartesian products,
date filters pushed to the Parquet scans."""

import re
from collections import Counter

import pytest

from rebill.model import Settings
from rebill.plans import jobs, validation


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    ["all_step_hits", "history_self_audit", "cross_source_matches", "key_groups", "export_duplicate_report", "mark_unique"],
)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_history_filters_reach_the_scans(spark, data_dir):
    text = plan_text(jobs.ledger_extract(spark, f"{data_dir}/sf0.001"))
    for pushed in ("EqualTo(frecuencia,0)", "GreaterThanOrEqual(proceso,2019-01-01)", "LessThan(proceso,2026-01-01)"):
        assert pushed in text
    text = plan_text(jobs.live_history_line(spark, f"{data_dir}/sf0.001"))
    for pushed in ("GreaterThanOrEqual(created_at,2025-01-01T00:00)", "LessThan(created_at,2027-01-01T00:00)", "In(id_estado,"):
        assert pushed in text


def test_extract_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.ledger_extract(spark, f"{data_dir}/sf0.001").select("factura_id"))
    assert "ReadSchema: struct<core_factura_id:bigint,proceso:date,frecuencia:int>" in text


@pytest.mark.parametrize("name", ["all_step_hits", "cross_source_matches"])
def test_each_table_is_scanned_once_without_broadcasts(spark, data_dir, name):
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    try:
        hits = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
        hits.collect()  # equal exchanges are found while the query runs
        final = plan_text(hits).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset(key)
    scans = Counter(re.findall(r"FileScan parquet.*?/(\w+)\.parquet", final))
    assert scans["liquidacion"] == scans["factura"] == scans["liqtempo_solben"] == 1
    # A request's history lines are written first, and the written ones are read.
    assert scans["liqtempo"] == (1 if name == "cross_source_matches" else 0)


def before_the_first_shuffle(plan: str, table: str) -> list[str]:
    """Operators between the scan of ``table`` and the first shuffle above it."""
    lines = plan.split("== Initial Plan ==")[0].splitlines()
    at = next(i for i, line in enumerate(lines) if f"/{table}.parquet" in line)
    found, depth = [], lines[at].index("FileScan")
    for line in reversed(lines[:at]):
        start = re.search(r"[A-Za-z*(]", line)
        if start and start.start() < depth:
            depth = start.start()
            if "Exchange hashpartitioning" in line:
                break
            found.append(line)
    return found


@pytest.mark.parametrize("table", ["liqtempo_solben", "factura", "factura_proveedor"])
def test_small_requests_shuffle_only_rows_of_their_history(spark, data_dir, table):
    t = jobs.tables(spark, f"{data_dir}/sf0.01")
    ids = t.factura.orderBy("id").limit(10).select("id").withColumnRenamed("id", "factura_id")
    hits = validation.detect_invoices(spark, t, ids, Settings()).hits
    hits.collect()
    assert any("LeftSemi" in line for line in before_the_first_shuffle(plan_text(hits), table))
