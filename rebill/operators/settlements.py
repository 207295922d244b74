"""Compare core invoices with their settlements in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_not_null, ledger_patient
from ..model import INVOICE_RULE, SNAPSHOT_STATES
from ..sources.tables import Tables
from .claims import core_claim_lines
from .findings import plain_spelling


def reconcile(t: Tables) -> DataFrame:
    """One row per invoice that was sent to a payer or has a first-time
    settlement: the amount billed, its settlements, those with another amount,
    and a status.  Each settlement repeats the invoice total, so amounts are
    compared one by one."""
    settled = t.liquidacion.where("frecuencia = 0 and core_factura_id is not null")
    amounts = settled.groupBy(F.col("core_factura_id").alias("factura_id"), "tot_clini").agg(F.count(F.lit(1)).alias("n"))
    sent = F.coalesce(F.col("id_estado").isin(*SNAPSHOT_STATES), F.lit(False))
    invoices = t.factura.select(F.col("id").alias("factura_id"), F.col("monto").alias("billed"), sent.alias("sent"))
    same = F.coalesce(F.col("tot_clini") == F.col("billed"), F.lit(False))
    per_invoice = (
        invoices.join(amounts, "factura_id", "full")
        .where("sent or n is not null")
        .groupBy("factura_id")
        .agg(
            F.max("billed").alias("billed"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("settlements"),
            F.coalesce(F.sum(F.when(~same, F.col("n"))), F.lit(0)).alias("deviating"),
            F.coalesce(F.max("sent"), F.lit(False)).alias("sent"),
        )
    )
    status = (
        F.when(~F.col("sent"), "not_sent")
        .when(F.col("settlements") == 0, "unsettled")
        .when(F.col("deviating") > 0, "amount_differs")
        .otherwise("settled")
    )
    return per_invoice.select("factura_id", "billed", "settlements", "deviating", status.alias("status"))


def recover_ids(t: Tables) -> DataFrame:
    """The ledger with missing or unknown core invoice ids filled in from what the
    settlement bills, and ``recovered`` where that succeeded.

    A settlement belongs to an invoice if it agrees with its claim lines in every
    part of the invoice rule's key, blanks at the ends and A-Z against a-z aside,
    and with those of no other invoice.
    """
    key = list(INVOICE_RULE.key)

    def plain(columns: dict) -> list:
        return [plain_spelling(name, column).alias(f"_{name}") for name, column in columns.items()]

    lines = core_claim_lines(t, True)
    owners = lines.select("factura_id", *plain({c: F.col(c) for c in key})).dropna()
    single = owners.groupBy(*[f"_{c}" for c in key]).agg(F.min("factura_id").alias("_found"), F.max("factura_id").alias("_last"))
    single = single.where("_found = _last").drop("_last")

    ledger, columns = t.liquidacion, t.liquidacion.columns
    known = t.factura.select(F.col("id").alias("core_factura_id"))
    # Rows without an id or a whole key stay out of the joins, where they would meet in one task.
    with_id = ledger.where("core_factura_id is not null")
    in_need = ledger.where("core_factura_id is null").unionByName(with_id.join(known, "core_factura_id", "left_anti"))
    own_key = {
        "codigo_iafa": F.col("cliente"),
        "ruc_proveedor": F.col("ruc"),
        "codigo_afiliado": ledger_patient(F.col("cliente"), F.col("cod_titula"), F.col("categoria")),
        "fch_atencion": F.col("fch_atencion"),
        "nro_factu": F.col("nro_factu"),
        "nro_solben": F.col("nro_soli"),
        "monto": F.col("tot_clini"),
    }
    keyed = in_need.select(*columns, *plain(own_key))
    whole = all_not_null([f"_{c}" for c in key])
    matched = keyed.where(whole).join(single, [f"_{c}" for c in key], "left")
    filled = F.coalesce("_found", "core_factura_id").alias("core_factura_id")
    return (
        with_id.join(known, "core_factura_id", "left_semi").select(*columns, F.lit(False).alias("recovered"))
        .unionByName(keyed.where(~whole).select(*columns, F.lit(False).alias("recovered")))
        .unionByName(matched.select(filled, *columns[1:], F.col("_found").isNotNull().alias("recovered")))
    )
