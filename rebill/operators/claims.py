"""Conform the base tables of both systems to claim lines.

A claim line is one invoice header x settlement line x provider row (x
authorisation row, when the rule needs the order number).  Repeated partner
rows multiply lines on purpose: a claim line is a bag, and duplicate rules
count rows, not invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import in_years, ledger_patient, order_number, sql_in, sql_in_window, sql_in_years
from ..model import CLAIM_COLUMNS, ELIGIBLE_STATES, HEADER, SNAPSHOT_STATES, Rule, Settings
from ..sources.tables import Tables

LINE_COLUMNS = (
    "factura_id",
    "line_id",
    "id_estado",
    "line_estado",
    "created_at",
    "line_created_at",
    "fecha_envio_iafa",
    "codigo_iafa",
    "ruc_proveedor",
    "nro_factu",
    "codigo_afiliado",
    "fch_atencion",
    "nro_solben",
    "monto",
    "tipo_impuesto",
)

CANDIDATE_COLUMNS = CLAIM_COLUMNS + ("id_estado",)


def core_lines_with_orders(t: Tables) -> DataFrame:
    """One row per header x settlement line x provider row, with ``orders``:
    one struct per authorisation row of the line holding its resolved order
    number (``nro_solben``), repeats kept, empty when the line has none.

    Exploding ``orders`` gives the claim lines with the authorisation join;
    ignoring it gives the lines without.  Both views come from one scan and
    one join pipeline.  Authorisations are folded per line (a line has a
    handful), joined on the line id, and the result joined to header and
    provider rows, both on the invoice id, so those two joins share one
    partitioning.
    """
    lines = t.liqtempo.select(
        F.col("id").cast("bigint").alias("line_id"),
        F.col("factura_id").cast("bigint"),
        F.col("codigo_iafa").cast("string"),
        F.col("codigo_afiliado").cast("string"),
        F.col("fecha").cast("date").alias("fch_atencion"),
        F.col("tipo_impuesto_id").cast("string").alias("tipo_impuesto"),
        F.col("id_estado").cast("int").alias("line_estado"),
        F.col("created_at").cast("timestamp_ntz").alias("line_created_at"),
    )
    auth = t.liqtempo_solben.groupBy(F.col("liqtempo_id").cast("bigint").alias("line_id")).agg(
        F.collect_list(
            F.struct(order_number(F.col("code_solben"), F.col("nro_autoriza")).cast("string").alias("nro_solben"))
        ).alias("orders")
    )
    lines = lines.join(auth, "line_id", "left").withColumn(
        "orders", F.coalesce("orders", F.array().cast("array<struct<nro_solben:string>>"))
    )
    header = t.factura.select(
        F.col("id").cast("bigint").alias("factura_id"),
        F.col("id_estado").cast("int"),
        F.col("monto").cast("decimal(18,2)"),
        F.col("created_at").cast("timestamp_ntz"),
        F.col("fecha_envio_iafa").cast("date"),
    )
    provider = t.factura_proveedor.select(
        F.col("factura_id").cast("bigint"),
        F.col("ruc_proveedor").cast("string"),
        F.col("nro_factura_std").cast("string").alias("nro_factu"),
    )
    joined = header.join(lines, "factura_id", "inner").join(provider, "factura_id", "inner")
    return joined.select(*[c for c in LINE_COLUMNS if c != "nro_solben"], "orders")


def with_authorisation(lines: DataFrame) -> DataFrame:
    """Claim lines with the authorisation join: one row per order entry."""
    cols = [c for c in lines.columns if c != "orders"]
    exploded = lines.select(*cols, F.explode("orders").alias("_o")).withColumn("nro_solben", F.col("_o.nro_solben"))
    return exploded.select(*[c for c in LINE_COLUMNS if c in cols or c == "nro_solben"])


def core_claim_lines(t: Tables, with_authorisation_join: bool = True) -> DataFrame:
    """Core invoices as claim lines (inner joins; a bag).  Without the
    authorisation join a line appears once per provider row, with or without
    authorisations."""
    if with_authorisation_join:
        return with_authorisation(core_lines_with_orders(t))
    # An empty table drops out of the plan, so authorisations are neither read nor joined.
    return core_lines_with_orders(t.replace(liqtempo_solben=t.liqtempo_solben.limit(0))).drop("orders")


def lines_for_rule(t: Tables, rule: Rule) -> DataFrame:
    return core_claim_lines(t, rule.uses_authorisation)


def request_ids(requests: DataFrame, operation: str) -> DataFrame:
    """Distinct invoice ids named by requests of one operation."""
    return (
        requests.where(F.col("operation") == F.lit(operation))
        .select(F.col("factura_id").cast("bigint"))
        .where(F.col("factura_id").isNotNull())
        .distinct()
    )


def requested_ids(t: Tables) -> DataFrame:
    return request_ids(t.solicitudes_validacion, "validate")


def largest_request(requests: DataFrame) -> DataFrame:
    """Distinct invoice ids of the validation request that names the most; of
    equal ones, that with the smallest request id."""
    named = requests.where(F.col("operation") == "validate").select("request_id", "factura_id").dropna().distinct()
    sizes = named.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.orderBy(F.desc("n"), "request_id").limit(1)
    return named.join(largest, "request_id", "left_semi").select("factura_id")


def requested_id_report(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each requested id once, whether the invoice exists and whether it has
    a validation row."""
    ids = requested_ids(t) if ids is None else ids
    known = t.factura.select(F.col("id").alias("factura_id")).distinct().withColumn("known", F.lit(True))
    with_row = (
        t.factura_validaciones.select("factura_id").distinct().withColumn("has_validation_row", F.lit(True))
    )
    return (
        ids.join(known, "factura_id", "left")
        .join(with_row, "factura_id", "left")
        .select(
            "factura_id",
            F.coalesce("known", F.lit(False)).alias("known"),
            F.coalesce("has_validation_row", F.lit(False)).alias("has_validation_row"),
        )
    )


def candidates(lines: DataFrame, ids: DataFrame, validation: DataFrame) -> DataFrame:
    """Lines of the given invoices that have at least one validation row.

    Semi-joins keep the bag intact: two validation rows or a repeated id do
    not multiply lines.  No state or date filter applies here.  An ``orders``
    column is kept when present.
    """
    cols = [c for c in CANDIDATE_COLUMNS + ("orders",) if c in lines.columns]
    return (
        lines.join(ids.select("factura_id"), "factura_id", "left_semi")
        .join(validation.select("factura_id"), "factura_id", "left_semi")
        .select(*cols)
    )


def live_condition(rule: Rule, settings: Settings) -> str:
    """SQL condition for a claim line to be live history of ``rule``: an
    eligible state and a creation time in the live window, read from the
    header or from the line as the rule says."""
    start, end = settings.live_window()
    if rule.live_filter == HEADER:
        state, created = "id_estado", "created_at"
    else:
        state, created = "line_estado", "line_created_at"
    return f"({sql_in(state, ELIGIBLE_STATES)} AND {sql_in_window(created, start, end)})"


def live_filter(rule: Rule, settings: Settings) -> Column:
    return F.expr(live_condition(rule, settings))


def live_history(lines: DataFrame, rule: Rule, settings: Settings) -> DataFrame:
    cols = [c for c in CLAIM_COLUMNS if c in lines.columns]
    return lines.where(live_filter(rule, settings)).select(*cols)


def core_snapshot_condition(years) -> str:
    """SQL condition for a core line to be archived: sent to the payer or the
    regulator in a listed year."""
    return f"({sql_in('id_estado', SNAPSHOT_STATES)} AND {sql_in_years('fecha_envio_iafa', years)})"


def core_snapshot_filter(years) -> Column:
    return F.expr(core_snapshot_condition(years))


def core_extract(lines: DataFrame, years) -> DataFrame:
    """Core snapshot rows: invoices sent to the payer or regulator, by year of
    sending (not the service year)."""
    return lines.where(core_snapshot_filter(years)).select(
        *CLAIM_COLUMNS, F.year("fecha_envio_iafa").cast("int").alias("snapshot_year")
    )


def ledger_extract(liquidacion: DataFrame, years) -> DataFrame:
    """First-time ledger settlements of the listed processing years, in the
    claim-line layout.  Values are copied unchanged."""
    return liquidacion.where((F.col("frecuencia") == 0) & in_years(F.col("proceso"), years)).select(
        F.col("core_factura_id").cast("bigint").alias("factura_id"),
        F.col("cliente").cast("string").alias("codigo_iafa"),
        F.col("ruc").cast("string").alias("ruc_proveedor"),
        F.col("nro_factu").cast("string"),
        ledger_patient(F.col("cliente"), F.col("cod_titula"), F.col("categoria")).alias("codigo_afiliado"),
        F.col("fch_atencion").cast("date"),
        F.col("nro_soli").cast("string").alias("nro_solben"),
        F.col("tot_clini").cast("decimal(18,2)").alias("monto"),
        F.col("tipo_impuesto").cast("string"),
        F.year("proceso").cast("int").alias("snapshot_year"),
    )
