"""Invoices billed far above what their provider usually bills.

The amounts of each provider and year are summed up in a quantile sketch.
Sketches of any years merge into one, so a limit needs no second look at old
invoices, and a new year adds its own sketch to the stored ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

# Size of a sketch; at this size ranks are off by less than 0.2 percentage points.
SKETCH_SIZE = 4096


def provider_amounts(t: Tables) -> DataFrame:
    """``ruc_proveedor``, ``factura_id``, ``monto`` and ``year`` of creation of each
    invoice with an amount, once under each of its providers."""
    providers = t.factura_proveedor.select("factura_id", "ruc_proveedor").dropna().distinct()
    invoices = t.factura.where("monto is not null").select(F.col("id").alias("factura_id"), "monto", F.year("created_at").alias("year"))
    return providers.join(invoices, "factura_id")


def amount_summaries(amounts: DataFrame) -> DataFrame:
    """A sketch of the amounts per provider and year; undated ones have a null year."""
    sketch = F.kll_sketch_agg_double(F.col("monto").cast("double"), F.lit(SKETCH_SIZE))
    return amounts.groupBy("ruc_proveedor", "year").agg(sketch.alias("sketch"))


def provider_limits(summaries: DataFrame, share: float = 0.99, years: Iterable[int] | None = None) -> DataFrame:
    """The amount that ``share`` of each provider's invoices don't exceed, over
    ``years`` or over everything stored."""
    if years is not None:
        summaries = summaries.where(F.col("year").isin(*years))
    merged = summaries.groupBy("ruc_proveedor").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("ruc_proveedor", F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias("provider_limit"))


def above_limits(amounts: DataFrame, limits: DataFrame) -> DataFrame:
    """Invoices whose amount exceeds the limit of their provider."""
    found = amounts.join(limits, "ruc_proveedor").where(F.col("monto").cast("double") > F.col("provider_limit"))
    return found.select("ruc_proveedor", "factura_id", "monto", "provider_limit")
