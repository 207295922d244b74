"""Validation-state transitions, links and whole validation runs.

Every invoice and code here is made up for the tests."""

import datetime as dt

import pytest

from rebill.model import Settings
from rebill.plans import validation
from rebill.sources.tables import TABLE_NAMES, Tables, read_table
from tests.helpers import bag, make_tables
from tests.world import claim, request, vrow, world

NOW = dt.datetime(2026, 3, 31, 12, 0, 0)


def ids_of(spark, *fids):
    return spark.createDataFrame([(f,) for f in fids], "factura_id bigint")


def rows_by_id(df):
    return {r.id: r.asDict() for r in df.collect()}


def run(spark, t, scratch, *fids, now=NOW):
    return validation.run_validation(spark, t, ids_of(spark, *fids), Settings(), scratch, now)


def test_duplicate_unique_and_untouched_rows(spark, scratch):
    w = world(
        [claim(1), claim(2), claim(3, patient="20001-999999999-00"), claim(4, patient="20001-888888888-00")],
        validation=[vrow(11, 1), vrow(12, 2, est=2, tipo=2, obs="Factura unica"), vrow(13, 3), vrow(14, 4, marker=None)],
    )
    t = make_tables(spark, **w)
    r = run(spark, t, scratch, 1, 2, 3, 4)
    s = rows_by_id(r.state)
    assert (s[11]["estado_validacion_factura_id"], s[11]["tipo_validacion_factura_id"]) == (2, 3)
    assert s[11]["observacion"].startswith("Duplicidad Caso 4") and s[11]["flag_core"] == 1
    assert s[11]["spark_process"] is True
    # An earlier unique verdict is overwritten by a hit, without a marker.
    assert (s[12]["estado_validacion_factura_id"], s[12]["tipo_validacion_factura_id"], s[12]["spark_process"]) == (2, 3, False)
    assert (s[13]["estado_validacion_factura_id"], s[13]["tipo_validacion_factura_id"]) == (2, 2)
    assert s[13]["observacion"] == "Factura unica" and s[13]["spark_process"] is True
    # A null marker stays null.
    assert s[14]["spark_process"] is None and s[14]["tipo_validacion_factura_id"] == 2
    assert all(row["updated_at"] == NOW for row in s.values())
    links = {(r.factura_id, r.factura_validacion_id) for r in r.links.collect()}
    assert links == {(2, 11), (1, 12)}


def test_duplicates_stay_duplicates_and_unrequested_rows_stay(spark, scratch):
    old = dt.datetime(2025, 5, 5)
    w = world(
        [claim(1), claim(2, patient="20001-777777777-00")],
        validation=[vrow(11, 1, est=2, tipo=3, obs="antes", fc=1, updated=old), vrow(12, 2, updated=old)],
    )
    r = run(spark, make_tables(spark, **w), scratch, 1)
    s = rows_by_id(r.state)
    assert (s[11]["tipo_validacion_factura_id"], s[11]["observacion"], s[11]["updated_at"]) == (3, "antes", old)
    assert (s[12]["tipo_validacion_factura_id"], s[12]["updated_at"]) == (1, old)


def test_invoice_without_lines_becomes_unique(spark, scratch):
    w = world([claim(1)])
    w["liqtempo"] = []
    s = rows_by_id(run(spark, make_tables(spark, **w), scratch, 1).state)
    assert s[1001]["tipo_validacion_factura_id"] == 2


def test_two_validation_rows_both_change_links_go_to_the_lower(spark, scratch):
    w = world([claim(1), claim(2)], validation=[vrow(21, 1), vrow(20, 1), vrow(30, 2)])
    r = run(spark, make_tables(spark, **w), scratch, 1)
    s = rows_by_id(r.state)
    assert s[20]["tipo_validacion_factura_id"] == 3 and s[21]["tipo_validacion_factura_id"] == 3
    assert {(x.factura_id, x.factura_validacion_id) for x in r.links.collect()} == {(2, 20)}


def test_stored_links_are_not_added_again(spark, scratch):
    stored = [dict(factura_id=2, factura_validacion_id=1001, created_at=NOW, updated_at=NOW)] * 2
    w = world([claim(1), claim(2), claim(3)], links=stored)
    r = run(spark, make_tables(spark, **w), scratch, 1)
    assert {(x.factura_id, x.factura_validacion_id) for x in r.links.collect()} == {(3, 1001)}


def test_empty_request_is_rejected(spark, scratch):
    t = make_tables(spark, **world([claim(1)]))
    with pytest.raises(ValueError):
        validation.run_validation(spark, t, ids_of(spark), Settings(), scratch, NOW)


def test_settings_reject_empty_years_and_unknown_sources():
    from rebill.model import Pass, check_source

    with pytest.raises(ValueError):
        Settings(years=())
    with pytest.raises(ValueError):
        Settings(passes=(Pass(9, "live", "elsewhere"),))
    with pytest.raises(ValueError):
        check_source("elsewhere")


def test_runs_into_one_folder_add_each_link_once(spark, scratch):
    stored = [dict(factura_id=9, factura_validacion_id=1001, created_at=NOW, updated_at=NOW)]
    t = make_tables(spark, **world([claim(1), claim(2)], links=stored))
    for _ in range(2):
        run(spark, t, scratch, 1, 2)
    table = spark.read.parquet(f"{scratch}/links").select("factura_validacion_id", "factura_id")
    assert sorted(map(tuple, table.collect())) == [(1001, 2), (1001, 9), (1002, 1)]
    marked = spark.read.parquet(f"{scratch}/in_process")
    assert marked.where("spark_process and tipo_validacion_factura_id = 1").count() == 2


def test_a_missing_ledger_is_a_skipped_pass(spark, data_dir, scratch):
    given = make_tables(spark, **world([claim(1), claim(2)]))
    frames = {name: getattr(given, name) for name in TABLE_NAMES if name != "liquidacion"}
    t = Tables(lambda name: read_table(spark, f"{data_dir}/nowhere", name), **frames)
    r = run(spark, t, scratch, 1, 2)
    assert r.skipped_passes == (3,) and r.hits.count() > 0


def test_hits_do_not_depend_on_broadcast_joins(spark):
    t = make_tables(spark, **world([claim(1), claim(2), claim(3, patient="20001-555555555-00")]))
    hits = []
    key = "spark.sql.autoBroadcastJoinThreshold"
    for threshold in ("10MB", "-1"):
        spark.conf.set(key, threshold)
        try:
            hits.append(bag(validation.detect_invoices(spark, t, ids_of(spark, 1, 2, 3), Settings()).hits.collect()))
        finally:
            spark.conf.unset(key)
    assert hits[0] == hits[1] and hits[0]
