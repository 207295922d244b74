"""Findings for claims reviewers, built on the matches of duplicate detection."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import sorted_ids
from ..model import BASE_KEY, DUPLICATE, EXTRA_KEY_COLUMNS, PENDING, UNIQUE
from ..sources.tables import Tables
from .components import connected_components
from .detect import KEY_SLOTS, RULE_KEY, with_rule_key


def in_state(*pairs: tuple[int, int]) -> Column:
    """Whether a validation row is in one of the given state pairs."""
    state = F.struct(F.col("estado_validacion_factura_id").cast("int"), F.col("tipo_validacion_factura_id").cast("int"))
    return state.isin(*[F.struct(F.lit(e), F.lit(k)) for e, k in pairs])


def placeholder_patients(t: Tables, one_in: int = 100) -> DataFrame:
    """Patient codes that hold at least one in ``one_in`` of all lines, so there
    are ``one_in`` of them at most."""
    total = t.liqtempo.agg(F.count(F.lit(1))).scalar()
    codes = t.liqtempo.where(F.col("codigo_afiliado").isNotNull()).groupBy("codigo_afiliado")
    return codes.agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") * one_in >= total).select("codigo_afiliado")


def hits_per_payer(rows: DataFrame) -> DataFrame:
    """Hitting rows counted per payer, pass and rule: their invoices, and those
    whose group holds another invoice too."""
    another = (F.col("first_id") != F.col("factura_id")) | (F.col("last_id") != F.col("factura_id"))
    step = ["codigo_iafa", "pass", "rule"]
    invoices = rows.groupBy(*step, "factura_id").agg(F.max(another).alias("another"))
    return invoices.groupBy(*step).agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("another").alias("with_counterpart")
    )


def decided_rows(validation: DataFrame) -> DataFrame:
    """Validation rows that carry a verdict, unique or duplicate."""
    return validation.where(in_state(UNIQUE, DUPLICATE)).select(
        "id", "factura_id", F.col("tipo_validacion_factura_id").alias("stored_type")
    )


def verdict_drift(decided: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Decided rows whose stored verdict differs from ``verdicts``, which holds
    the invoices found duplicate now."""
    unsupported = F.col("pass").isNotNull() == (F.col("stored_type") == UNIQUE[1])
    return (
        decided.join(verdicts, "factura_id", "left")
        .where(unsupported)
        .select("id", "factura_id", "stored_type", "pass", "rule", "message")
    )


def billing_cases(t: Tables, chains: DataFrame) -> DataFrame:
    """Invoices connected by ``chains``, one row per case: how many there are,
    how many are pending, the first one created, the amount billed and the
    amount beyond that first invoice."""
    members = connected_components(chains).select(F.col("node").alias("factura_id"), F.col("component").alias("case_id"))
    headers = t.factura.select(
        F.col("id").alias("factura_id"), "created_at", F.col("monto").cast("decimal(28,2)").alias("monto")
    )
    pending = t.factura_validaciones.where(in_state(PENDING)).select("factura_id", F.lit(True).alias("pending")).distinct()
    nothing = F.lit(0).cast("decimal(28,2)")
    known = (
        members.join(headers, "factura_id", "left")
        .join(pending, "factura_id", "left")
        .withColumn("monto", F.coalesce("monto", nothing))
    )
    # Smallest struct: dated before undated, then by date, then by id.
    first = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "factura_id", "monto"))
    cases = known.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count("pending").alias("pending"), first.alias("first"), F.sum("monto").alias("total")
    )
    return cases.select(
        "case_id",
        "invoices",
        "pending",
        F.col("first.factura_id").alias("first_invoice"),
        F.col("total").cast("decimal(28,2)").alias("amount"),
        (F.col("total") - F.col("first.monto")).cast("decimal(28,2)").alias("excess_amount"),
    )


def plain_spelling(name: str, value: Column) -> Column:
    """A key column without what people write in different ways: blanks at
    either end, A-Z against a-z, and leading zeros of numeric tax types.  An
    empty value becomes null, which matches nothing."""
    if name in ("fch_atencion", "monto"):
        return value
    plain = F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)
    if name == "tipo_impuesto":
        plain = F.regexp_replace(plain, "^0+(?=[0-9]+$)", "")
    return F.nullif(plain, F.lit(""))


def _plain_keys(steps: DataFrame) -> DataFrame:
    """Distinct (plain rule key, key as written, invoice) of tagged rows."""
    written = with_rule_key(steps)
    as_written = F.struct(*BASE_KEY, *KEY_SLOTS).alias("written")
    plain = [plain_spelling(c, F.col(c)).alias(c) for c in BASE_KEY + EXTRA_KEY_COLUMNS]
    kept = written.select("rule", "factura_id", as_written, *plain)
    return with_rule_key(kept).select(*RULE_KEY, "written", "factura_id").distinct()


def repeats_in_plain_spelling(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Other invoices whose rule key equals that of a candidate row in plain
    spelling, per invoice and rule; a single history row is enough.  ``exact``
    tells whether some pair agrees as written.  Both sides are tagged rows."""
    others = _plain_keys(history.where(F.col("factura_id").isNotNull())).withColumnsRenamed(
        {"factura_id": "other", "written": "other_written"}
    )
    pairs = _plain_keys(candidates).join(others, list(RULE_KEY)).where(F.col("factura_id") != F.col("other"))
    return pairs.groupBy("factura_id", "rule").agg(
        sorted_ids("other").alias("counterparts"), F.max(F.col("written") == F.col("other_written")).alias("exact")
    )
