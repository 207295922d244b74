"""Duplicate reports over an incoming ledger batch and invoice-number checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_not_null, sorted_ids

# Key of the batch duplicate report: patient, amount, order number, provider.
REPORT_KEY = ("codigo_afiliado", "monto", "nro_solben", "ruc_proveedor")
# Key of the invoice-number report.
INVOICE_NUMBER_KEY = ("ruc_proveedor", "nro_factu")


def duplicate_report(batch: DataFrame, history: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Keys of ``batch`` (no null part) whose rows in history plus batch
    number more than one.  Every row counts: repeats, null ids, any state.

    History and batch keys are unioned and counted in one aggregation, so
    the plan is a single shuffle with map-side partial counts; a hot key
    folds to one row per task before the exchange.
    """
    key = list(key)
    tagged = history.select(*key, F.lit(0).alias("_in_batch")).unionByName(
        batch.select(*key, F.lit(1).alias("_in_batch"))
    )
    return (
        tagged.where(all_not_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("count"), F.max("_in_batch").alias("_seen"))
        .where((F.col("_seen") == 1) & (F.col("count") > 1))
        .select(*key, "count")
    )


def key_counts(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per key with no null part."""
    key = list(key)
    return frame.where(all_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("count"))


def invoice_number_report(batch: DataFrame, history: DataFrame, key: Sequence[str] = INVOICE_NUMBER_KEY) -> DataFrame:
    """Batch keys held by more than one history row, with the history count."""
    key = list(key)
    batch_keys = batch.where(all_not_null(key)).select(*key).distinct()
    return key_counts(history, key).where(F.col("count") > 1).join(batch_keys, key, "left_semi")


def invoice_number_collisions(providers: DataFrame) -> DataFrame:
    """(provider, invoice number) pairs used on more than one core invoice.
    Repeated rows of one invoice count once; values compare exactly."""
    pairs = (
        providers.where(F.col("ruc_proveedor").isNotNull() & F.col("nro_factura_std").isNotNull())
        .select("ruc_proveedor", F.col("nro_factura_std").alias("nro_factu"), "factura_id")
        .distinct()
    )
    return (
        pairs.groupBy("ruc_proveedor", "nro_factu")
        .agg(F.count(F.lit(1)).alias("invoices"), sorted_ids("factura_id").alias("factura_ids"))
        .where(F.col("invoices") > 1)
    )
