"""Streaming jobs: micro-batches, restarts and replays give the batch result."""

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from rebill.model import BASE_KEY, Settings
from rebill.operators import claims, reports
from rebill.plans import jobs, validation
from rebill.plans.history_store import HistoryStore
from rebill.plans.reference_sql import reference_sql
from rebill.sources.tables import Tables
from rebill.streaming import reports as report_stream
from rebill.streaming import requests as request_stream
from rebill.streaming import screening as screening_stream
from rebill.streaming.levels import LeveledTable
from tests.helpers import D, bag, duckdb_rows, make_tables, ts

NOW = dt.datetime(2026, 3, 31, 12, 0, 0)


def split_files(df, folder, column, parts):
    """Write ``df`` as one Parquet file per range of ``column``, in order;
    returns the file paths."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = max(1, (hi - lo) // parts + 1)
    out = []
    for i in range(parts):
        a, b = lo + i * step, lo + (i + 1) * step
        df.where((F.col(column) >= a) & (F.col(column) < b)).coalesce(1).write.parquet(f"{folder}/{i:03d}")
        out.append(glob.glob(f"{folder}/{i:03d}/*.parquet")[0])
    return out


def deliver(path, source, name):
    """Copy one file into the stream's source folder, as a new arrival."""
    os.makedirs(source, exist_ok=True)
    shutil.copy(path, f"{source}/{name}.parquet")
    time.sleep(0.05)


class Closed(Tables):
    """Base tables that may not be read."""

    def __init__(self):
        super().__init__(lambda name: pytest.fail(f"{name} is read again"))


def test_base_tables_are_read_once(spark, data_dir, scratch, monkeypatch):
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    parts = split_files(t.solicitudes_validacion, f"{scratch}/queue", "request_id", 3)
    source, root = f"{scratch}/incoming", f"{scratch}/stream"
    deliver(parts[0], source, "a")
    paths = request_stream.run_request_stream(spark, t, source, root, Settings(), NOW)
    for i, p in enumerate(parts[1:]):
        deliver(p, source, f"b{i}")
    request_stream.run_request_stream(spark, Closed(), source, root, Settings(), NOW, max_files_per_trigger=1)
    assert request_stream.last_commit(spark, paths) == 2
    # A reset of invoices, and a second validation of them, look for no hits.
    monkeypatch.setattr(HistoryStore, "detect_invoices", lambda *_: pytest.fail("hits are looked for again"))
    known = t.solicitudes_validacion.where("operation = 'validate'")
    for i, operation in enumerate(("reset", "validate")):
        again = known.withColumn("operation", F.lit(operation)).withColumn("request_id", F.lit(10**6 + i).cast("bigint"))
        deliver(split_files(again, f"{scratch}/{operation}", "request_id", 1)[0], source, operation)
    before = bag(request_stream.latest_state(spark, paths).select("id", "tipo_validacion_factura_id").collect())
    request_stream.run_request_stream(spark, Closed(), source, root, Settings(), NOW, max_files_per_trigger=1)
    after = request_stream.latest_state(spark, paths)
    assert request_stream.last_commit(spark, paths) == 4
    winners = validation.detect_invoices(spark, t, claims.request_ids(known, "validate"), Settings()).verdicts
    assert after.join(winners, "factura_id").where("tipo_validacion_factura_id <> 3").count() == 0
    assert len(before) == after.count()


def test_history_is_joined_where_it_lies(spark, data_dir, scratch):
    """Neither stored table is shuffled, even if no side can be broadcast."""
    t = jobs.tables(spark, f"{data_dir}/sf0.001")
    store = HistoryStore(spark, f"{scratch}/history")
    assert not store.is_built
    store.build(t, Settings(), buckets=4)
    ids = claims.requested_ids(t)
    want = validation.detect_invoices(spark, t, ids, Settings())
    again = HistoryStore(spark, f"{scratch}/history")
    for name in [n.name for n in spark.catalog.listTables() if n.name.startswith("rebill_")]:
        spark.sql(f"DROP TABLE {name}")  # as in a new session; the files stay
    got = again.detect_invoices(ids, t.factura_validaciones, Settings())
    assert bag(got.winners.collect()) == bag(want.winners.collect())
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        history = again._read(again._version(), "history")
        keys = history.select(*BASE_KEY).distinct().repartition(3)
        plan = history.join(keys, list(BASE_KEY), "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    to_scan, scan = plan[plan.index("SortMergeJoin") :].split("FileScan")[:2]
    assert "Exchange" not in to_scan and "Bucketed: true" in scan


def test_merged_runs_hold_the_newest_rows_in_few_files(spark, scratch):
    def newest(rows):
        return rows.groupBy("factura_id").agg(F.max("batch").alias("batch"))

    table = LeveledTable(spark, f"{scratch}/levels", "factura_id bigint, batch bigint", newest)
    assert table.read(-1).count() == 0
    for batch in range(70):
        table.put(spark.createDataFrame([(0, batch), (batch, batch)], table.schema).coalesce(1), batch)
        table.compact(batch)
    assert len(table.runs(69)) == 1 + 6 and len(table.runs(62)) == 7 + 7
    assert bag(table.read(69).collect()) == bag([(0, 69), *[(i, i) for i in range(1, 70)]])
    assert bag(table.read(9, spark.createDataFrame([(0,), (5,), (50,)], "factura_id bigint")).collect()) == bag([(0, 9), (5, 5)])
    # A run without its mark, as after a stop, isn't read.
    os.rename(f"{scratch}/levels/000000000-000000063/_COMPLETE", f"{scratch}/mark")
    assert len(table.runs(69)) == 8 + 6


def test_report_stream_equals_batch_report(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    t = jobs.tables(spark, folder)
    history = claims.ledger_extract(t.liquidacion, range(2019, 2026))
    batch = t.atenciones_lote.withColumn("_n", F.monotonically_increasing_id())
    parts = split_files(batch, f"{scratch}/batch", "_n", 5)
    source = f"{scratch}/incoming"
    for i, p in enumerate(parts[:2]):
        deliver(p, source, f"f{i}")
    root = f"{scratch}/report"
    report_stream.run_report_stream(spark, source, history, root, max_files_per_trigger=1)
    for i, p in enumerate(parts[2:]):
        deliver(p, source, f"g{i}")
    before = bag(report_stream.current_report(spark, root).collect())
    report_stream.run_report_stream(spark, source, history, root, max_files_per_trigger=1)
    got = report_stream.current_report(spark, root)
    want = reports.duplicate_report(t.atenciones_lote, history)
    assert bag(got.collect()) == bag(want.collect())
    # A micro-batch writes the keys that it changes, and none is seen before its marker exists.
    last = spark.read.parquet(f"{root}/report/batch_id=4")
    assert last.count() <= spark.read.parquet(parts[4]).count()
    for n in (2, 3, 4):
        os.rename(f"{root}/commits/{n}", f"{scratch}/marker-{n}")
    assert bag(report_stream.current_report(spark, root).collect()) == before


def test_screening_does_not_depend_on_the_order_of_arrival(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    t = jobs.tables(spark, folder)
    parts = split_files(t.factura, f"{scratch}/invoices", "id", 2)
    source, root = f"{scratch}/incoming", f"{scratch}/screening"
    deliver(parts[1], source, "a")
    screening_stream.run_screening_stream(spark, t, source, root)
    before = bag(screening_stream.current_flags(spark, root).collect())
    # The earlier invoices come last, together with a file sent a second time.
    for name, part in (("b", parts[1]), ("c", parts[0])):
        deliver(part, source, name)
    screening_stream.run_screening_stream(spark, t, source, root)
    _, want = duckdb_rows(folder, reference_sql("screen_new_invoices"))
    assert before and before != bag(want) == bag(screening_stream.current_flags(spark, root).collect())
    # A batch without its marker, as after a stop in its midst, is invisible and can be repeated.
    os.rename(f"{root}/commits/1", f"{scratch}/marker")
    assert bag(screening_stream.current_flags(spark, root).collect()) == before
    screening_stream.ScreeningProcessor(spark, t, root)(t.factura, 1)
    assert bag(screening_stream.current_flags(spark, root).collect()) == bag(want)


def test_screening_counts_each_earlier_invoice_once(spark, scratch):
    """Invoices 1 to 6 share one service; 4, 5 and 7 share another."""
    def line(i, invoice, patient):
        return {"id": i, "factura_id": invoice, "codigo_iafa": "A", "codigo_afiliado": patient, "fecha": dt.date(2026, 1, 5)}

    created = {1: "2026-02-03", 2: "2026-02-01", 3: "2026-02-01", 4: "2026-02-02", 5: "2026-02-04", 6: "2026-02-02", 7: "2026-01-31"}
    lines = [line(i, i, "P") for i in range(1, 7)] + [line(10 + i, i, "Q") for i in (4, 5, 7)] + [line(20, 2, "P")]
    t = make_tables(
        spark,
        factura=[{"id": i, "id_estado": 9, "monto": D(5), "created_at": ts(day)} for i, day in created.items()],
        liqtempo=lines,
        liqtempo_solben=[{"liqtempo_id": row["id"], "code_solben": "S"} for row in lines],
        factura_proveedor=[{"factura_id": i, "ruc_proveedor": "R", "nro_factura_std": "F"} for i in created],
    )
    process = screening_stream.ScreeningProcessor(spark, t, f"{scratch}/screening")
    process(t.factura.limit(0), 0)
    assert screening_stream.current_flags(spark, f"{scratch}/screening").count() == 0
    process(t.factura, 1)
    got = {tuple(r) for r in screening_stream.current_flags(spark, f"{scratch}/screening").collect()}
    assert got == {(3, 2, 1), (4, 7, 3), (6, 2, 3), (1, 2, 4), (5, 7, 6)}
