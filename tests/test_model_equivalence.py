"""The set-based plan equals a plain sequential reading of the rules on small
random worlds with many collisions, nulls and repeats.

All rows are made up for the test."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rebill.model import ELIGIBLE_STATES, RULES, Settings
from rebill.operators.detect import MATCH_KEY
from rebill.plans import validation
from rebill.session import materialize
from tests.helpers import make_tables
from tests.world import claim, ledger, world

D = decimal.Decimal
S = Settings()
START, END = S.live_window()

payers = st.sampled_from(["20001", "20002", None])
patients = st.sampled_from(["20001-1-00", "20001-2-00", None])
dates = st.sampled_from([dt.date(2025, 3, 1), dt.date(2025, 3, 2), None])
codes = st.sampled_from(["S1", "S2", "", " ", None])
amounts = st.sampled_from([D("10.00"), D("10.50"), None])
taxes = st.sampled_from(["1", "01", None])
states = st.sampled_from([9, 16, 17, 2, None])
created = st.sampled_from([dt.datetime(2025, 6, 1), dt.datetime(2021, 6, 1), None])
sent = st.sampled_from([dt.date(2024, 2, 1), dt.date(2018, 2, 1), None])
rucs = st.sampled_from(["R1", "R2", None])
numbers = st.sampled_from(["F1", "F2", None])


@st.composite
def worlds(draw):
    n = draw(st.integers(2, 7))
    factura, lines, auths, provs, vals = [], [], [], [], []
    lid = 0
    for fid in range(1, n + 1):
        factura.append(dict(id=fid, id_estado=draw(states), monto=draw(amounts), created_at=draw(created), fecha_envio_iafa=draw(sent)))
        for _ in range(draw(st.integers(0, 2))):
            provs.append(dict(factura_id=fid, ruc_proveedor=draw(rucs), nro_factura_std=draw(numbers)))
        for _ in range(draw(st.integers(0, 3))):
            lid += 1
            lines.append(dict(id=lid, factura_id=fid, codigo_iafa=draw(payers), codigo_afiliado=draw(patients),
                              fecha=draw(dates), tipo_impuesto_id=draw(taxes), id_estado=draw(states), created_at=draw(created)))
            for _ in range(draw(st.integers(0, 2))):
                auths.append(dict(liqtempo_id=lid, code_solben=draw(codes), nro_autoriza=draw(codes)))
        if draw(st.booleans()) or fid == 1:
            vals.append(dict(id=100 + fid, factura_id=fid, observacion="", estado_validacion_factura_id=1,
                             tipo_validacion_factura_id=1, flag_core=0, flag_ledger=0, spark_process=False,
                             updated_at=dt.datetime(2026, 1, 1)))
    ledger = []
    for _ in range(draw(st.integers(0, 5))):
        ledger.append(dict(core_factura_id=draw(st.sampled_from([1, 2, 3, None])), cliente=draw(payers), ruc=draw(rucs),
                           nro_factu=draw(numbers), cod_titula=draw(st.sampled_from(["1", "2", None])), categoria="00",
                           fch_atencion=draw(dates), nro_soli=draw(codes), tot_clini=draw(amounts), tipo_impuesto=draw(taxes),
                           proceso=draw(sent), frecuencia=draw(st.sampled_from([0, 1, None]))))
    requested = sorted(set(draw(st.lists(st.integers(1, n), min_size=1, max_size=n))))
    return dict(factura=factura, liqtempo=lines, liqtempo_solben=auths, factura_proveedor=provs,
                factura_validaciones=vals, liquidacion=ledger), requested


def sequential_hits(w, requested):
    """(factura_id, pass, rule) -> (n, counterparts) by reading the rules row by row."""
    head = {f["id"]: f for f in w["factura"]}
    out = {}

    def claim_lines(with_auth):
        rows = []
        for ln in w["liqtempo"]:
            f = head.get(ln["factura_id"])
            if f is None:
                continue
            orders = [a for a in w["liqtempo_solben"] if a["liqtempo_id"] == ln["id"]]
            for p in [p for p in w["factura_proveedor"] if p["factura_id"] == f["id"]]:
                base = dict(factura_id=f["id"], id_estado=f["id_estado"], created_at=f["created_at"],
                            sent=f["fecha_envio_iafa"], line_estado=ln["id_estado"], line_created_at=ln["created_at"],
                            codigo_iafa=ln["codigo_iafa"], ruc_proveedor=p["ruc_proveedor"], nro_factu=p["nro_factura_std"],
                            codigo_afiliado=ln["codigo_afiliado"], fch_atencion=ln["fecha"], monto=f["monto"],
                            tipo_impuesto=ln["tipo_impuesto_id"])
                if not with_auth:
                    rows.append(base)
                    continue
                for a in orders:
                    code = a["code_solben"]
                    rows.append(dict(base, nro_solben=a["nro_autoriza"] if code is None or code == "" else code))
        return rows

    auth, no_auth = claim_lines(True), claim_lines(False)
    in_window = lambda t: t is not None and START <= t < END
    in_years = lambda d: d is not None and 2019 <= d.year <= 2025
    ledger = [
        dict(factura_id=r["core_factura_id"], codigo_iafa=r["cliente"], ruc_proveedor=r["ruc"], nro_factu=r["nro_factu"],
             codigo_afiliado=None if None in (r["cliente"], r["cod_titula"], r["categoria"]) else f"{r['cliente']}-{r['cod_titula']}-{r['categoria']}",
             fch_atencion=r["fch_atencion"], nro_solben=r["nro_soli"], monto=r["tot_clini"], tipo_impuesto=r["tipo_impuesto"])
        for r in w["liquidacion"] if r["frecuencia"] == 0 and in_years(r["proceso"])
    ]
    with_row = {v["factura_id"] for v in w["factura_validaciones"]}
    for rule in RULES:
        cands = [c for c in (auth if rule.uses_authorisation else no_auth)
                 if c["factura_id"] in requested and c["factura_id"] in with_row and c["id_estado"] in ELIGIBLE_STATES]
        live_src = auth if rule.uses_authorisation else no_auth
        if rule.live_filter == "header":
            live = [r for r in live_src if r["id_estado"] in ELIGIBLE_STATES and in_window(r["created_at"])]
        else:
            live = [r for r in live_src if r["line_estado"] in ELIGIBLE_STATES and in_window(r["line_created_at"])]
        core = [r for r in auth if r["id_estado"] in (16, 17) and in_years(r["sent"])]
        for pass_no, history in ((1, live), (2, core), (3, ledger)):
            for c in cands:
                key = tuple(c[k] for k in rule.key)
                if None in key:
                    continue
                group = [h for h in history if tuple(h[k] for k in rule.key) == key and h["factura_id"] is not None]
                if len(group) > 1:
                    n, others = out.get((c["factura_id"], pass_no, rule.number), (0, set()))
                    ids = {h["factura_id"] for h in group} - {c["factura_id"]}
                    out[(c["factura_id"], pass_no, rule.number)] = (max(n, len(group)), others | ids)
    return {k: (n, sorted(o)) for k, (n, o) in out.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(worlds())
def test_plan_equals_sequential_reading(spark, case):
    w, requested = case
    t = make_tables(spark, **w)
    ids = spark.createDataFrame([(i,) for i in requested], "factura_id bigint")
    det = validation.detect_invoices(spark, t, ids, S)
    got = {(r.factura_id, r["pass"], r.rule): (r.n, list(r.counterparts)) for r in det.hits_with_counterparts.collect()}
    assert got == sequential_hits(w, set(requested))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from rebill.operators import claims
    from rebill.plans import jobs
    from tests.helpers import bag

    t = jobs.tables(spark, f"{data_dir}/odd")
    shuffled = t.replace(
        **{
            name: getattr(t, name).repartition(7).orderBy(F.rand(3))
            for name in ("factura", "liqtempo", "liqtempo_solben", "factura_proveedor", "liquidacion")
        }
    )
    ids = claims.requested_ids(t)
    a = validation.detect_invoices(spark, t, ids, S).winners
    b = validation.detect_invoices(spark, shuffled, ids, S).winners
    assert bag(a.collect()) == bag(b.collect())


def test_large_requests_write_each_source_without_single_rows(spark, monkeypatch):
    claims = [claim(1), claim(2), claim(3, patient="20001-000000001-00"), claim(4, state=16, sent=dt.date(2025, 6, 1))]
    w = world(claims, ledger_rows=[ledger(1), ledger(2), ledger(5, holder="000000001")])
    t = make_tables(spark, **w)
    parts = []

    def keep(frame, job):
        out = materialize(frame, job)
        if job == "history-index":
            parts.append(out)
        return out

    monkeypatch.setattr(validation, "materialize", keep)
    monkeypatch.setattr(validation, "LARGE_REQUEST", 1)
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 1)
    ids = spark.createDataFrame([(i,) for i in range(1, 5)], "factura_id bigint")
    det = validation.detect_invoices(spark, t, ids, S)
    got = {(r.factura_id, r["pass"], r.rule): (r.n, list(r.counterparts)) for r in det.hits_with_counterparts.collect()}
    assert got and got == sequential_hits(w, {1, 2, 3, 4})
    passes = [{r["pass"] for r in p.select("pass").distinct().collect()} for p in parts]
    assert len(parts) == 2 and all(passes) and not passes[0] & passes[1]
    assert all(p.groupBy(*MATCH_KEY).agg(F.sum("rows").alias("n")).where("n < 2").isEmpty() for p in parts)


def test_claim_lines_of_large_tables_are_joined_in_tasks_sized_by_rows(spark, monkeypatch):
    t = make_tables(spark, **world([claim(i) for i in range(1, 12)]))
    ids = spark.createDataFrame([(i,) for i in range(1, 12)], "factura_id bigint")
    monkeypatch.setattr(validation, "LARGE_TABLE", 11)
    monkeypatch.setattr(validation, "LINES_PER_TASK", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = validation.candidate_lines(t, ids)
        assert lines.rdd.getNumPartitions() == 12
        assert sorted(r.factura_id for r in lines.collect()) == list(range(1, 12))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
