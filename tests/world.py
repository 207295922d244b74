"""Builders of small hand-made claim worlds for detection tests.

All ids, codes and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

D = decimal.Decimal
IN_WINDOW = dt.datetime(2026, 1, 10, 10, 0, 0)
OLD = dt.datetime(2021, 1, 10, 10, 0, 0)
SERVICE = dt.date(2025, 12, 5)


def invoice(fid, state=9, monto="100.00", created=IN_WINDOW, sent=None):
    return dict(id=fid, id_estado=state, monto=None if monto is None else D(monto), created_at=created, fecha_envio_iafa=sent)


def line(lid, fid, payer="20001", patient="20001-123456789-00", date=SERVICE, tax="1", state=9, created=IN_WINDOW):
    return dict(
        id=lid,
        factura_id=fid,
        codigo_iafa=payer,
        codigo_afiliado=patient,
        fecha=date,
        tipo_impuesto_id=tax,
        id_estado=state,
        created_at=created,
    )


def auth(lid, code="S100", number=None):
    return dict(liqtempo_id=lid, code_solben=code, nro_autoriza=number)


def provider(fid, ruc="20100000001", number="F001-1"):
    return dict(factura_id=fid, ruc_proveedor=ruc, nro_factura_std=number)


def vrow(vid, fid, est=1, tipo=1, obs="", fc=0, fl=0, marker=False, updated=dt.datetime(2026, 1, 1)):
    return dict(
        id=vid,
        factura_id=fid,
        observacion=obs,
        estado_validacion_factura_id=est,
        tipo_validacion_factura_id=tipo,
        flag_core=fc,
        flag_ledger=fl,
        spark_process=marker,
        updated_at=updated,
    )


def request(rid, fid, op="validate", at=dt.datetime(2026, 3, 1)):
    return dict(request_id=rid, factura_id=fid, operation=op, requested_at=at)


def ledger(fid, payer="20001", ruc="20100000001", number="F001-1", holder="123456789", category="00",
           date=SERVICE, order="S100", amount="100.00", tax="1", processed=dt.date(2024, 6, 1), frequency=0):
    return dict(
        core_factura_id=fid,
        cliente=payer,
        ruc=ruc,
        nro_factu=number,
        cod_titula=holder,
        categoria=category,
        fch_atencion=date,
        nro_soli=order,
        tot_clini=None if amount is None else D(amount),
        tipo_impuesto=tax,
        proceso=processed,
        frecuencia=frequency,
    )


def claim(fid, lid=None, **kw):
    """One invoice with one line, one authorisation and one provider row;
    keyword arguments go to the builder that takes them."""
    lid = lid or fid * 10
    inv = invoice(fid, **{k: kw[k] for k in ("state", "monto", "created", "sent") if k in kw})
    ln = line(lid, fid, **{k: kw[k] for k in ("payer", "patient", "date", "tax") if k in kw},
              **({"state": kw["line_state"]} if "line_state" in kw else {}),
              **({"created": kw["line_created"]} if "line_created" in kw else {}))
    au = auth(lid, **{k: kw[k] for k in ("code", "number") if k in kw})
    pr = provider(fid, **{k: kw[k] for k in ("ruc",) if k in kw}, **({"number": kw["invoice_no"]} if "invoice_no" in kw else {}))
    return inv, ln, au, pr


def world(claims=(), extra_auth=(), ledger_rows=(), validation=None, links=(), requests=None):
    """Row dicts of every table for a list of ``claim`` tuples.  Each invoice
    gets a pending validation row and a validate request unless given."""
    fids = [c[0]["id"] for c in claims]
    return dict(
        factura=[c[0] for c in claims],
        liqtempo=[c[1] for c in claims if c[1] is not None],
        liqtempo_solben=[c[2] for c in claims if c[2] is not None] + list(extra_auth),
        factura_proveedor=[c[3] for c in claims if c[3] is not None],
        liquidacion=list(ledger_rows),
        factura_validaciones=validation if validation is not None else [vrow(1000 + f, f) for f in fids],
        factura_validacion_duplicados=list(links),
        solicitudes_validacion=requests if requests is not None else [request(1, f) for f in fids],
    )
