"""Jobs over one small set of tables, with rows worked out by hand.

Everything in the tables is made up.  Invoice 2 repeats invoice 1.  Invoice 3
repeats only itself, through a second authorisation row.  Invoice 4 is settled
twice in the ledger.  Invoice 5 is billed late and has a second payer on a line
with a placeholder date.  Invoice 6 has a header only, and one line belongs to
no invoice.
"""

import datetime as dt
import decimal

import pytest

from rebill.plans import jobs
from rebill.sources.tables import TABLE_NAMES
from tests.helpers import bag, table
from tests.world import auth, claim, invoice, ledger, line, provider, request, vrow, world

PROVIDER, NUMBER = "20100000001", "F001-1"
FIRST, THIRD, FOURTH, FIFTH, STRAY = (f"20001-{n * 9}-00" for n in "13459")
HUNDRED = decimal.Decimal("100.00")
SINCE = dt.datetime(2025, 7, 1)
PLACEHOLDER = dt.date(1900, 1, 1)


def link(invoice_id, row_id):
    return dict(factura_id=invoice_id, factura_validacion_id=row_id, created_at=SINCE, updated_at=SINCE)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = world(
        [
            claim(1, patient=FIRST),
            claim(2, patient=FIRST),
            claim(3, patient=THIRD),
            claim(4, patient=FOURTH),
            claim(5, patient=FIFTH, date=dt.date(2025, 1, 5)),
        ],
        extra_auth=[auth(30)],
        ledger_rows=[
            *(ledger(core_id, holder="4" * 9) for core_id in (40, 41, None)),
            ledger(42, holder="4" * 9, frequency=1),
        ],
        validation=[
            vrow(1001, 1),
            vrow(1002, 2, marker=True, updated=SINCE),
            vrow(1003, 3),
            vrow(1004, 4, est=2, tipo=2, obs="Factura unica"),
        ],
        links=[link(2, 1001), link(2, 1001), link(7, 1001), link(1, 1001), link(1, 9999)],
        requests=[*(request(1, n) for n in (1, 1, 3, 4, 99)), request(2, 5, op="reset")],
    )
    rows["factura"].append(invoice(6))
    rows["factura_proveedor"].append(provider(5, ruc=None, number="F001-2"))
    rows["liqtempo"] += [
        line(51, 5, payer="20002", patient=None, date=PLACEHOLDER, tax="01"),
        line(980, 98, payer=None, patient=STRAY),
    ]
    rows["atenciones_lote"] = [dict(ruc_proveedor=PROVIDER, nro_factu=n) for n in (NUMBER, NUMBER, "F009-9", None)]
    path = tmp_path_factory.mktemp("tables")
    for name in TABLE_NAMES:
        table(spark, name, rows.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return str(path)


EXPECTED = {
    "requested_ids": (
        "factura_id known has_validation_row",
        [(1, True, True), (3, True, True), (4, True, True), (99, False, False)],
    ),
    "key_groups": ("codigo_afiliado n factura_ids", [(FIRST, 2, [1, 2]), (THIRD, 2, [3]), (FOURTH, 1, [4])]),
    "self_duplicate_hits": ("factura_id pass rule hits", [(3, 1, 3, 3)]),
    "step_hit_counts": (
        "pass rule invoices",
        [(1, 1, 2), (1, 2, 2), (1, 3, 2), (1, 4, 1), *((2, r, 0) for r in (1, 2, 3, 4)), *((3, r, 1) for r in (1, 2, 3, 4))],
    ),
    "winning_step_counts": ("pass rule invoices amount", [(1, 3, 1, HUNDRED), (1, 4, 1, HUNDRED), (3, 4, 1, HUNDRED)]),
    "final_state_counts": (
        "estado_validacion_factura_id tipo_validacion_factura_id rows in_process",
        [(1, 1, 1, 1), (2, 3, 3, 2)],
    ),
    "link_pair_counts": ("found new", [(3, 2)]),
    "provider_duplicate_summary": ("ruc_proveedor duplicate_invoices amount", [(PROVIDER, 3, 3 * HUNDRED)]),
    "request_outcome_summary": (
        "request_id operation first_requested_at n_ids n_with_row n_hit",
        [(1, "validate", dt.datetime(2026, 3, 1), 4, 3, 3), (2, "reset", dt.datetime(2026, 3, 1), 1, 0, None)],
    ),
    "history_self_audit": (
        "factura_id rule n counterparts",
        [*((1, r, 2, [2]) for r in (1, 2, 3, 4)), *((2, r, 2, [1]) for r in (1, 2, 3, 4)), *((3, r, 2, []) for r in (1, 2, 3))],
    ),
    "cross_source_matches": ("factura_id rule n counterparts", [(4, r, 2, [40, 41]) for r in (1, 2, 3, 4)]),
    "ledger_self_audit": ("codigo_afiliado n factura_ids", [(FOURTH, 2, [40, 41])]),
    "largest_key_groups": (
        "rank codigo_afiliado n invoices",
        [(1, FIRST, 2, 2), (2, THIRD, 2, 1), (3, FOURTH, 1, 1), (4, FIFTH, 1, 1)],
    ),
    "group_size_histogram": ("n groups rows", [(1, 2, 2), (2, 2, 4)]),
    "line_integrity_check": (
        "check rows",
        [
            ("line_without_invoice", 1),
            ("invoice_without_lines", 1),
            ("invoice_without_provider", 1),
            ("invoice_with_several_provider_rows", 1),
            ("line_without_authorisation", 2),
            ("line_with_several_authorisations", 1),
            ("invoice_without_validation_row", 2),
            ("invoice_with_several_validation_rows", 0),
            ("line_with_null_base_key", 2),
            ("ledger_row_without_core_id", 1),
            ("ledger_row_with_unknown_core_id", 3),
        ],
    ),
    "link_integrity_check": (
        "check rows",
        [("link_to_unknown_validation_row", 1), ("link_to_unknown_invoice", 1), ("repeated_link_rows", 1), ("self_link", 1)],
    ),
    "pending_backlog": ("month rows invoices in_process", [(dt.date(2026, 1, 1), 3, 3, 1)]),
    "stale_in_process_markers": ("id factura_id updated_at", [(1002, 2, SINCE)]),
    "invoice_number_report": ("ruc_proveedor nro_factu count", [(PROVIDER, NUMBER, 3)]),
    "core_invoice_number_collisions": (
        "ruc_proveedor nro_factu invoices factura_ids",
        [(PROVIDER, NUMBER, 5, [1, 2, 3, 4, 5])],
    ),
    "late_billing_report": (
        "ruc_proveedor codigo_iafa late_invoices amount max_delay_days",
        [(PROVIDER, "20001", 1, HUNDRED, 370), (PROVIDER, "20002", 1, HUNDRED, 370)],
    ),
    "tax_code_variants": ("source code form rows", [("core", "1", "1", 6), ("core", "1", "01", 1)]),
    "hot_patient_codes": (
        "codigo_afiliado lines invoices payers providers share",
        [(FIRST, 2, 2, 1, 1, 2 / 7), *((code, 1, 1, 1, 1, 1 / 7) for code in (THIRD, FOURTH, FIFTH)), (STRAY, 1, 1, 0, 0, 1 / 7)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, folder, name):
    columns, rows = EXPECTED[name]
    assert bag(getattr(jobs, name)(spark, folder).select(*columns.split()).collect()) == bag(rows)
