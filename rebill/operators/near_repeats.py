"""Repeats that no exact rule finds: shifted service dates and mistyped numbers.

Both compare claim lines of eligible invoices, whenever they were created.
Neighbouring values are found by equality, so Spark joins by key and never
compares all lines of a provider or patient with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import ELIGIBLE_STATES
from ..session import materialize
from ..sources.tables import Tables
from .claims import core_claim_lines


def eligible_lines(t: Tables) -> DataFrame:
    """Claim lines without authorisations of invoices in an eligible state."""
    return core_claim_lines(t, False).where(F.col("id_estado").isin(*ELIGIBLE_STATES))


def shifted_date_pairs(lines: DataFrame, most_days: int = 7) -> DataFrame:
    """Pairs of invoices with equal payer, provider, patient and amount whose
    service dates are 1 to ``most_days`` apart: ``factura_id`` (the smaller),
    ``other_id`` and ``days``, the smallest distance.

    Dates fall into buckets one day longer than the greatest distance, so the
    later date of a pair is in the earlier one's bucket or the next.  Pairs that
    share a date as well are left to the exact rules.
    """
    key = ["codigo_iafa", "ruc_proveedor", "codigo_afiliado", "monto"]
    days = lines.select(*key, F.unix_date("fch_atencion").alias("day"), "factura_id").dropna().distinct()
    days = materialize(days, "service-days")
    bucket = F.floor(F.col("day") / (most_days + 1))
    earlier = days.select(*key, F.explode(F.array(bucket, bucket + 1)).alias("bucket"), "day", "factura_id")
    later = days.select(*key, bucket.alias("bucket"), F.col("day").alias("later"), F.col("factura_id").alias("other"))
    distance = F.col("later") - F.col("day")
    near = earlier.join(later, [*key, "bucket"]).where(distance.between(1, most_days) & (F.col("factura_id") != F.col("other")))
    ids = F.least("factura_id", "other").alias("factura_id"), F.greatest("factura_id", "other").alias("other_id")
    pairs = materialize(near.groupBy(*ids).agg(F.min(distance).cast("int").alias("days")), "shifted-dates")
    same_day = (
        pairs.join(days, "factura_id")
        .join(days.withColumnRenamed("factura_id", "other_id"), [*key, "day", "other_id"], "left_semi")
        .select("factura_id", "other_id")
    )
    return pairs.join(same_day, ["factura_id", "other_id"], "left_anti")


def _shortened(text: Column) -> Column:
    """A text as it is (place 0) and without each of its characters in turn, as
    hashes.  Two texts that differ in one character have an equal form at equal
    places, and a text with one character less is a form of the longer one."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(
        places,
        lambda i: F.struct(i.alias("place"), F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))).alias("form")),
    )
    return F.concat(F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(text).alias("form"))), without)


def mistyped_number_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of invoices with equal provider, patient, date and amount whose
    invoice numbers are one inserted, deleted or replaced character apart:
    ``factura_id`` (the smaller), ``other_id`` and the number of each."""
    key = ["ruc_proveedor", "codigo_afiliado", "fch_atencion", "monto"]
    rows = materialize(lines.select(*key, "nro_factu", "factura_id").dropna().distinct(), "invoice-numbers")
    several = rows.groupBy(*key).agg(F.min("nro_factu").alias("a"), F.max("nro_factu").alias("b")).where("a <> b")
    numbers = rows.select(*key, "nro_factu").distinct().join(several, key, "left_semi")
    forms = numbers.select(*key, "nro_factu", F.inline(_shortened(F.col("nro_factu"))))
    others = forms.withColumnsRenamed({"nro_factu": "other_nro", "place": "other_place"})
    replaced = (F.col("place") > 0) & (F.col("place") == F.col("other_place")) & (F.col("nro_factu") < F.col("other_nro"))
    deleted = (F.col("place") == 0) & (F.col("other_place") > 0)
    near = forms.join(others, [*key, "form"]).where(replaced | deleted).select(*key, "nro_factu", "other_nro").distinct()
    near = near.where(F.levenshtein("nro_factu", "other_nro") == 1)  # equal hashes are no proof
    billed = near.join(rows, [*key, "nro_factu"]).join(
        rows.withColumnsRenamed({"nro_factu": "other_nro", "factura_id": "other_id"}), [*key, "other_nro"]
    )
    first = F.struct("factura_id", F.col("nro_factu").alias("nro"))
    second = F.struct(F.col("other_id").alias("factura_id"), F.col("other_nro").alias("nro"))
    both = billed.where("factura_id <> other_id").select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    return both.select(
        "a.factura_id", F.col("b.factura_id").alias("other_id"), F.col("a.nro").alias("nro_factu"), F.col("b.nro").alias("other_nro_factu")
    ).distinct()
