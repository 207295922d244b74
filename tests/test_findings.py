"""Findings for claims reviewers on one small set of made-up claims."""

import pytest

from rebill.operators import findings
from rebill.plans import jobs, validation
from tests.helpers import D, make_tables
from tests.world import OLD, auth, claim, vrow, world


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    alone = dict(patient="20001-222222222-00")
    claims = [
        claim(1),
        claim(2),  # repeats 1
        claim(3, created=OLD, line_created=OLD, **alone),  # too old to be history itself
        claim(4, **alone),  # the single history row that 3 repeats
        claim(5, patient="20001-a-00", tax="01"),
        claim(6, patient="20001-A-00 ", tax="1"),  # 5, written in another way
        claim(7, payer="20007", patient="20007-333333333-00"),  # repeats only itself
    ]
    verdicts = [vrow(101, 1, est=2, tipo=2), vrow(103, 3, est=2, tipo=3)]
    pending = [vrow(100 + f, f) for f in (2, 4, 5, 6, 7)]
    t = make_tables(spark, **world(claims, extra_auth=[auth(70)], validation=verdicts + pending))
    root = str(tmp_path_factory.mktemp("claims"))
    for name in ("factura", "liqtempo", "liqtempo_solben", "factura_proveedor", "liquidacion", "factura_validaciones", "solicitudes_validacion"):
        getattr(t, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_missed_repeats(spark, folder):
    found = {(r.factura_id, r.rule): (list(r.counterparts), r.exact) for r in jobs.missed_repeats(spark, folder).collect()}
    single = {(3, rule): ([4], True) for rule in (1, 2, 3, 4)}
    # Rules 1 and 2 leave out the tax type, but the patient is written in two ways as well.
    spelling = {(a, rule): ([b], False) for a, b in ((5, 6), (6, 5)) for rule in (1, 2, 3, 4)}
    assert found == single | spelling


def test_many_missed_lines_are_copied_in_tasks_sized_by_rows(spark, folder, monkeypatch):
    usual = sorted(map(tuple, jobs.missed_repeats(spark, folder).collect()))
    compare, tasks = findings.repeats_in_plain_spelling, []

    def seen(candidates, history):
        tasks.append(candidates.rdd.getNumPartitions())
        return compare(candidates, history)

    monkeypatch.setattr(findings, "repeats_in_plain_spelling", seen)
    monkeypatch.setattr(validation, "LARGE_REQUEST", 1)
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 1)
    assert sorted(map(tuple, jobs.missed_repeats(spark, folder).collect())) == usual
    assert tasks == [5]  # the lines of invoices 3 to 6, and one more


def test_rebilling_cases(spark, folder):
    assert [tuple(r) for r in jobs.rebilling_cases(spark, folder).collect()] == [(1, 2, 1, 1, D("200.00"), D("100.00"))]


def test_verdict_drift(spark, folder):
    rows = {r.id: (r.factura_id, r.stored_type, r["pass"], r.rule) for r in jobs.verdict_drift_audit(spark, folder).collect()}
    assert rows == {101: (1, 2, 1, 4), 103: (3, 3, None, None)}


def test_placeholder_patients_tell_self_repeats_apart(spark, folder):
    # With so few lines every patient holds more than 1% of them.
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.placeholder_patient_hits(spark, folder).collect()}
    shared = {("20001", 1, rule): (2, 2) for rule in (1, 2, 3, 4)}
    assert rows == shared | {("20007", 1, rule): (1, 0) for rule in (1, 2, 3)}
