"""Invoices that repeat a service billed before, whoever asks about them.

Unlike validation, one earlier invoice is enough, and earlier means created
before (of invoices created at the same time, the smaller id comes first).
Earlier invoices are counted by their place within a key, so a key that many
invoices share isn't expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import all_not_null
from ..model import ATTENTION_RULE, ELIGIBLE_STATES
from ..session import materialize
from ..sources.tables import Tables
from .claims import core_claim_lines

KEY = list(ATTENTION_RULE.key)
ORDER = ["created_at", "factura_id"]


def billed_services(t: Tables) -> DataFrame:
    """Each service key of each eligible invoice once, with the invoice's
    creation time.  Lines with a null in the key name no service."""
    eligible = F.col("id_estado").isin(*ELIGIBLE_STATES) & F.col("created_at").isNotNull()
    return core_claim_lines(t).where(eligible & all_not_null(KEY)).select(*KEY, *ORDER).distinct()


def _shared_services(services: DataFrame) -> DataFrame:
    """Services that several invoices billed, with the number of ``earlier``
    invoices and the ``first`` one.  Places are counted within each day of
    creation and days are summed up, so no task sorts all rows of a hot key."""
    dated = services.withColumn("day", F.to_date("created_at"))
    days = dated.groupBy(*KEY, "day").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ORDER)).alias("first"))
    whole = Window.partitionBy(*KEY)
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *KEY,
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.min("first").over(whole).alias("first"),
        F.sum("n").over(whole).alias("invoices"),
    ).where("invoices > 1")
    place = F.row_number().over(Window.partitionBy(*KEY, "day").orderBy(*ORDER)) - 1
    placed = dated.withColumn("place", place).join(days, [*KEY, "day"])
    return placed.select(*KEY, *ORDER, (F.col("before") + F.col("place")).alias("earlier"), "first")


def earlier_repeats(services: DataFrame) -> DataFrame:
    """One row per invoice of ``services`` (as from ``billed_services``) that
    repeats an earlier one: ``factura_id``, ``first_id`` (the earliest) and
    ``repeats`` (how many distinct ones).

    Of an invoice's services, the one with the most earlier invoices counts by
    place.  Only the others are joined with their earlier invoices, to add those
    that don't share the first service too.
    """
    shared = materialize(_shared_services(services), "shared-services")
    repeated = shared.where("earlier > 0")
    service = F.struct(*KEY)
    found = repeated.groupBy("factura_id").agg(
        F.max(F.struct("earlier", service.alias("service"))).alias("most"), F.min("first").alias("first")
    )
    rest = repeated.join(found, "factura_id").where(service != F.col("most.service"))
    others = shared.select(*KEY, F.struct(*ORDER).alias("other"))
    pairs = rest.drop("first", "earlier").join(others, KEY).where(F.col("other") < F.struct(*ORDER))
    pairs = pairs.select("factura_id", "most.service.*", F.col("other.factura_id").alias("other_id")).distinct()
    counted = shared.select(*KEY, F.col("factura_id").alias("other_id"))
    added = pairs.join(counted, [*KEY, "other_id"], "left_anti").groupBy("factura_id").agg(F.count(F.lit(1)).alias("added"))
    return found.join(added, "factura_id", "left").select(
        "factura_id",
        F.col("first.factura_id").alias("first_id"),
        (F.col("most.earlier") + F.coalesce("added", F.lit(0))).cast("bigint").alias("repeats"),
    )
