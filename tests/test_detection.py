"""Hand-built detection cases: the rules, the passes and their quirks.

Every invoice, code and amount here is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebill.model import ATTENTION_RULE, AMOUNT_RULE, Settings
from rebill.operators import claims
from rebill.plans import validation
from tests.helpers import make_tables
from tests.world import D, OLD, auth, claim, ledger, request, vrow, world

SETTINGS = Settings()


def ids_of(spark, *fids):
    return spark.createDataFrame([(f,) for f in fids], "factura_id bigint")


def rule2(spark, t, *fids):
    df = validation.rule_hits(spark, t, ids_of(spark, *fids), ATTENTION_RULE, SETTINGS)
    return {r.factura_id: (r.n, list(r.counterparts)) for r in df.collect()}


def detection(spark, t, *fids, settings=SETTINGS):
    return validation.detect_invoices(spark, t, ids_of(spark, *fids), settings)


def test_two_copies_flag_once_with_counterpart(spark):
    t = make_tables(spark, **world([claim(1), claim(2)]))
    assert rule2(spark, t, 1) == {1: (2, [2])}


def test_a_single_row_is_no_duplicate(spark):
    t = make_tables(spark, **world([claim(1)]))
    assert rule2(spark, t, 1) == {}


def test_three_copies_flag_once_with_both_counterparts(spark):
    t = make_tables(spark, **world([claim(1), claim(2), claim(3)]))
    assert rule2(spark, t, 1) == {1: (3, [2, 3])}


def test_passes_are_never_pooled(spark):
    # Candidate 1 is outside live history; each pass holds one matching row.
    w = world(
        [claim(1, created=OLD, line_created=OLD), claim(2), claim(3, state=16, created=OLD, line_created=OLD, sent=dt.date(2024, 3, 1))],
        ledger_rows=[ledger(4)],
    )
    det = detection(spark, make_tables(spark, **w), 1)
    assert det.hits.count() == 0


def test_history_of_another_invoice_pair_is_a_duplicate(spark):
    w = world([claim(1, created=OLD, line_created=OLD), claim(2), claim(3)])
    winners = {r.factura_id: list(r.counterparts) for r in detection(spark, make_tables(spark, **w), 1).winners.collect()}
    assert winners == {1: [2, 3]}


def test_rows_are_counted_not_invoices(spark):
    # One line with two identical authorisation rows: rules 1-3 see two rows
    # of the same invoice, rule 4 (no authorisation join) sees one.
    w = world([claim(1)], extra_auth=[auth(10)])
    hits = detection(spark, make_tables(spark, **w), 1, settings=Settings(passes=SETTINGS.passes[:1])).hits_with_counterparts
    got = {(r.rule, r.n, tuple(r.counterparts)) for r in hits.collect()}
    assert got == {(1, 2, ()), (2, 2, ()), (3, 2, ())}


def test_null_ids_and_null_keys_never_count(spark):
    w = world(
        [claim(1, created=OLD, line_created=OLD)],
        ledger_rows=[ledger(2), ledger(None), ledger(3, holder=None), ledger(5, holder=None)],
    )
    det = detection(spark, make_tables(spark, **w), 1, settings=Settings(passes=SETTINGS.passes[2:]))
    assert det.hits.count() == 0


def test_last_hit_wins_and_links_come_from_all_hits(spark):
    # Pass 1: invoice 2 repeats the amount and tax type under another order
    # (rule 4 only).  Pass 3: the ledger holds invoice 1's service twice under
    # invoice 7 with other invoice numbers (rules 2 to 4 hit, rule 1 not).
    w = world(
        [claim(1), claim(2, code="S999")],
        ledger_rows=[ledger(7, number="X-1"), ledger(7, number="X-2")],
    )
    det = detection(spark, make_tables(spark, **w), 1)
    steps = {(r.pass_, r.rule) for r in det.hits.withColumnRenamed("pass", "pass_").collect()}
    assert (1, 4) in steps and (3, 2) in steps
    (w1,) = det.winners.collect()
    assert (w1["pass"], w1.rule, w1.flag_core, w1.flag_ledger) == (3, 4, 0, 1)
    assert list(w1.counterparts) == [2, 7]


def test_amounts_compare_as_decimals_and_tax_codes_exactly(spark):
    w = world([claim(1, monto="100.5"), claim(2, monto="100.50"), claim(3, tax="IGV", created=OLD, line_created=OLD)])
    hits = detection(spark, make_tables(spark, **w), 1, 3, settings=Settings(passes=SETTINGS.passes[:1])).hits
    got = {(r.factura_id, r.rule) for r in hits.collect()}
    assert (1, 2) in got and (1, 4) in got
    assert not any(f == 3 for f, _ in got)
    t = make_tables(spark, **w)
    assert {"01", "1"} != {r.tipo_impuesto for r in claims.core_claim_lines(t, False).collect()}


def test_order_number_fallback_only_on_null_or_empty(spark):
    w = world(
        [claim(1, code=None, number="A1"), claim(2, code="", number="A2"), claim(3, code=" ", number="A3")]
    )
    lines = claims.core_claim_lines(make_tables(spark, **w), True)
    got = {r.factura_id: r.nro_solben for r in lines.collect()}
    assert got == {1: "A1", 2: "A2", 3: " "}


def test_live_window_is_two_calendar_years(spark):
    created = [
        dt.datetime(1999, 12, 31, 23, 59, 59),
        dt.datetime(2000, 1, 1),
        dt.datetime(2001, 12, 31, 23, 59, 59),
        dt.datetime(2002, 1, 1),
    ]
    w = world([claim(i + 1, created=c, line_created=c) for i, c in enumerate(created)])
    lines = claims.core_claim_lines(make_tables(spark, **w), True)
    live = claims.live_history(lines, ATTENTION_RULE, Settings(as_of=dt.date(2001, 8, 1)))
    assert sorted(r.factura_id for r in live.collect()) == [2, 3]


def test_requesting_an_id_twice_equals_once(spark):
    t = make_tables(spark, **world([claim(1), claim(2)]))
    once = detection(spark, t, 1).hits.collect()
    twice = detection(spark, t, 1, 1).hits.collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_ineligible_candidates_never_hit_but_count_in_history(spark):
    w = world([claim(1, state=2), claim(2), claim(3)])
    t = make_tables(spark, **w)
    assert rule2(spark, t, 1) == {}
    # Live history of rule 2 filters on the line state, not the header's.
    assert rule2(spark, t, 2) == {2: (3, [1, 3])}


def test_invoices_without_a_validation_row_are_not_candidates(spark):
    w = world([claim(1), claim(2)], validation=[vrow(1002, 2)])
    t = make_tables(spark, **w)
    assert rule2(spark, t, 1, 2) == {2: (2, [1])}


def test_messages_print_key_values_source_and_provider(spark):
    w = world([claim(1, monto="1234.5"), claim(2, monto="1234.5")])
    hits = detection(spark, make_tables(spark, **w), 1, settings=Settings(passes=SETTINGS.passes[:1])).hits
    messages = {r.rule: r.message for r in hits.collect()}
    assert messages[1] == (
        "Duplicidad Caso 1: Misma IAFAS 20001, IPRESS 20100000001, Nro. factura F001-1, "
        "paciente 20001-123456789-00, fecha de atención 2025-12-05, Nro. orden S100, importe 1234.50. "
        "Registrado en core, clínica 20100000001"
    )
    assert messages[3] == (
        "Duplicidad Caso 3: Misma IAFAS 20001, IPRESS 20100000001, paciente 20001-123456789-00, "
        "fecha de atención 2025-12-05, Nro. orden S100, mismo tipo de impuesto 1, "
        "Registrado en core, clínica 20100000001"
    )
    assert messages[4] == (
        "Duplicidad Caso 4: Misma IAFAS 20001, IPRESS 20100000001, paciente 20001-123456789-00, "
        "fecha de atención 2025-12-05, importe 1234.50, mismo tipo de impuesto 1, "
        "Registrado en core, clínica 20100000001"
    )
