"""Jobs over a folder of base tables.

Each job takes a session and the folder holding the base tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write take
their output folder from the session's checkpoint root, unless one is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ..functions.columns import all_not_null, sorted_ids
from ..functions.messages import hit_message
from ..model import (
    AMOUNT_RULE,
    ATTENTION_RULE,
    BASE_KEY,
    CORE,
    CORE_SNAPSHOT_PASS,
    INVOICE_RULE,
    LEDGER,
    LEDGER_SNAPSHOT_PASS,
    LIVE_PASS,
    PASSES,
    PENDING,
    SOURCES,
    TAX_TYPE_RULE,
    Pass,
    Rule,
    Settings,
)
from ..operators import amounts, audits, claims, components, detect, findings, near_repeats, reports, risk, settlements, state
from ..operators.verdict_history import verdict_periods
from ..session import materialize, run_folder
from ..sources import csv_reports
from ..sources.snapshots import SnapshotStore
from ..streaming import reports as report_stream
from ..streaming import requests as request_stream
from ..streaming import screening as screening_stream
from ..sources.tables import Tables, stream_source
from . import validation

DEFAULT = Settings()

# Declared types of the duplicate report when it is read back from CSV.
REPORT_SCHEMA = StructType(
    [
        StructField("codigo_afiliado", StringType()),
        StructField("monto", DecimalType(18, 2)),
        StructField("nro_solben", StringType()),
        StructField("ruc_proveedor", StringType()),
        StructField("count", LongType()),
    ]
)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.read(spark, tables_dir)


# --- claim lines and extracts -------------------------------------------------


def core_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core invoices conformed to claim lines, with the resolved order number."""
    return claims.core_claim_lines(tables(spark, tables_dir), True)


def core_claim_lines_no_auth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines without the authorisation join, as the amount rule uses them."""
    return claims.core_claim_lines(tables(spark, tables_dir), False)


def requested_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requested invoice ids, whether each exists and has a validation row."""
    t = tables(spark, tables_dir)
    if claims.requested_ids(t).isEmpty():
        raise ValueError("the list of invoice ids is empty")
    return claims.requested_id_report(t)


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate lines for rules 1 to 3."""
    t = tables(spark, tables_dir)
    return claims.candidates(claims.core_claim_lines(t, True), claims.requested_ids(t), t.factura_validaciones)


def candidates_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate lines for rule 4 (no authorisation join)."""
    t = tables(spark, tables_dir)
    return claims.candidates(claims.core_claim_lines(t, False), claims.requested_ids(t), t.factura_validaciones)


def _live(spark: SparkSession, tables_dir: str, rule: Rule, settings: Settings) -> DataFrame:
    t = tables(spark, tables_dir)
    return claims.live_history(claims.lines_for_rule(t, rule), rule, settings)


def live_history_invoice(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live history of the invoice rule (header state and creation date)."""
    return _live(spark, tables_dir, INVOICE_RULE, settings)


def live_history_line(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live history of the attention and tax-type rules (line state and date)."""
    return _live(spark, tables_dir, ATTENTION_RULE, settings)


def live_history_amount(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live history of the amount rule (no authorisation join)."""
    return _live(spark, tables_dir, AMOUNT_RULE, settings)


def core_extract(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Core snapshot rows of the listed years of sending."""
    t = tables(spark, tables_dir)
    return claims.core_extract(claims.core_claim_lines(t, True), settings.years)


def ledger_extract(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ledger snapshot rows of the listed processing years."""
    return claims.ledger_extract(tables(spark, tables_dir).liquidacion, settings.years)


# --- one rule on live history ---------------------------------------------------


def live_rule_hits(spark: SparkSession, tables_dir: str, rule: Rule, settings: Settings = DEFAULT) -> DataFrame:
    """Requested invoices hit by one rule on live history: n and counterparts."""
    t = tables(spark, tables_dir)
    return validation.rule_hits(spark, t, claims.requested_ids(t), rule, replace(settings, passes=(LIVE_PASS,)))


def dup_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1: the same invoice number, order and amount billed again."""
    return live_rule_hits(spark, tables_dir, INVOICE_RULE)


def dup_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 2: the same service, order and amount under any invoice number."""
    return live_rule_hits(spark, tables_dir, ATTENTION_RULE)


def dup_tax_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3: the same service, order and tax type at any amount."""
    return live_rule_hits(spark, tables_dir, TAX_TYPE_RULE)


def dup_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 4: the same service, amount and tax type under any order number."""
    return live_rule_hits(spark, tables_dir, AMOUNT_RULE)


def key_groups(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rule 2 key groups of live history restricted to candidate keys, with
    their row count and distinct invoice ids (groups of every size)."""
    t = tables(spark, tables_dir)
    key = list(ATTENTION_RULE.key)
    cand = claims.candidates(claims.core_claim_lines(t, True), claims.requested_ids(t), t.factura_validaciones)
    cand_keys = cand.where(all_not_null(key)).select(*key).distinct()
    history = claims.live_history(claims.core_claim_lines(t, True), ATTENTION_RULE, settings).where(
        all_not_null(key)
    )
    per_invoice = (
        history.join(cand_keys, key, "left_semi").groupBy(*key, "factura_id").agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_invoice.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("factura_id").isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("n"),
        sorted_ids("factura_id").alias("factura_ids"),
    )


# --- all passes -------------------------------------------------------------------


def detection(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> validation.Detection:
    t = tables(spark, tables_dir)
    return validation.detect_invoices(spark, t, claims.requested_ids(t), settings)


def all_step_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of the requested invoices over all passes and rules."""
    return detection(spark, tables_dir).hits_with_counterparts


def hit_messages(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Explanation text of every hitting candidate line, each once."""
    t = tables(spark, tables_dir)
    lines = materialize(validation.candidate_lines(t, claims.requested_ids(t)), "candidates")
    _, m = validation.detect_for_lines(spark, t, lines, settings)
    return (
        m.rows.select(
            "factura_id", "pass", "rule", hit_message(detect.source_of_pass_sql()).alias("message")
        ).distinct()
    )


def winning_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit deciding each invoice's verdict, with all its counterparts."""
    return detection(spark, tables_dir).winners.select(
        "factura_id", "pass", "rule", "message", "flag_core", "flag_ledger", "counterparts"
    )


def self_duplicate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices flagged only by their own repeated lines: no link will be stored."""
    found = detection(spark, tables_dir)
    return found.verdicts.join(found.pairs, "factura_id", "left_anti").select("factura_id", "pass", "rule", "hits")


def step_hit_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Invoices hit in each of the twelve steps, zero included."""
    hits = detection(spark, tables_dir, settings).hits
    steps = spark.createDataFrame(
        [(p.number, r.number) for p in settings.passes for r in settings.rules], "pass int, rule int"
    )
    counts = hits.groupBy("pass", "rule").agg(F.countDistinct("factura_id").alias("invoices"))
    return steps.join(counts, ["pass", "rule"], "left").select(
        "pass", "rule", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices")
    )


def _invoice_amounts(t: Tables) -> DataFrame:
    return t.factura.select(F.col("id").alias("factura_id"), "monto")


def winning_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices decided by each step and their billed amount (each invoice once)."""
    t = tables(spark, tables_dir)
    w = validation.detect_invoices(spark, t, claims.requested_ids(t), DEFAULT).verdicts
    return (
        w.join(_invoice_amounts(t), "factura_id", "left")
        .groupBy("pass", "rule")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("monto").cast("decimal(28,2)").alias("amount"))
    )


def provider_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider, the requested invoices found duplicate and their amount."""
    t = tables(spark, tables_dir)
    w = validation.detect_invoices(spark, t, claims.requested_ids(t), DEFAULT).verdicts.select("factura_id")
    return (
        audits.invoice_providers(t)
        .join(w, "factura_id", "left_semi")
        .join(_invoice_amounts(t), "factura_id", "left")
        .groupBy("ruc_proveedor")
        .agg(
            F.count(F.lit(1)).alias("duplicate_invoices"),
            F.sum("monto").cast("decimal(28,2)").alias("amount"),
        )
    )


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queued request: distinct invoices, those with a validation row and,
    for validate requests, those found duplicate."""
    t = tables(spark, tables_dir)
    hit = validation.detect_invoices(spark, t, claims.requested_ids(t), DEFAULT).verdicts.select(
        "factura_id", F.lit(True).alias("_hit")
    )
    with_row = t.factura_validaciones.select("factura_id").distinct().withColumn("_row", F.lit(True))
    q = t.solicitudes_validacion
    first = q.groupBy("request_id", "operation").agg(F.min("requested_at").alias("first_requested_at"))
    ids = (
        q.select("request_id", "operation", "factura_id")
        .distinct()
        .join(with_row, "factura_id", "left")
        .join(hit, "factura_id", "left")
        .groupBy("request_id", "operation")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.count("_row").alias("n_with_row"),
            F.count("_hit").alias("_n_hit"),
        )
    )
    return first.join(ids, ["request_id", "operation"]).select(
        "request_id",
        "operation",
        "first_requested_at",
        "n_ids",
        "n_with_row",
        F.when(F.col("operation") == "validate", F.col("_n_hit")).cast("bigint").alias("n_hit"),
    )


# --- state transitions ------------------------------------------------------------


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def mark_in_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation table after marking requested pending rows in process."""
    t = tables(spark, tables_dir)
    s = state.transition(
        t.factura_validaciones, _now(), requested=claims.requested_ids(t), mark_duplicate=False, mark_unique=False
    )
    return state.state_view(s)


def mark_duplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation table after in-process marking and recording winning hits."""
    t = tables(spark, tables_dir)
    ids = claims.requested_ids(t)
    w = validation.detect_invoices(spark, t, ids, DEFAULT).verdicts
    s = state.transition(t.factura_validaciones, _now(), requested=ids, winners=w, mark_unique=False)
    return state.state_view(s)


def mark_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final validation table of one run (without writing it)."""
    t = tables(spark, tables_dir)
    ids = claims.requested_ids(t)
    w = validation.detect_invoices(spark, t, ids, DEFAULT).verdicts
    return state.state_view(state.transition(t.factura_validaciones, _now(), requested=ids, winners=w))


def link_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link pairs one validation finds and how many are not stored yet."""
    t = tables(spark, tables_dir)
    pairs = validation.detect_invoices(spark, t, claims.requested_ids(t), DEFAULT).pairs
    found = state.found_links(pairs, t.factura_validaciones)
    stored = (
        t.factura_validacion_duplicados.select("factura_id", "factura_validacion_id")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    return (
        found.join(stored, ["factura_id", "factura_validacion_id"], "left")
        .agg(F.count(F.lit(1)).alias("found"), F.count(F.when(F.col("_stored").isNull(), F.lit(1))).alias("new"))
    )


def reset_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation table after resetting the invoices of reset requests."""
    t = tables(spark, tables_dir)
    return state.state_view(state.reset(t.factura_validaciones, claims.request_ids(t.solicitudes_validacion, "reset"), _now()))


# --- validation runs that write ---------------------------------------------------


def _run(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    settings: Settings = DEFAULT,
    ids: DataFrame | None = None,
    out_dir: str | None = None,
) -> validation.ValidationRun:
    t = tables(spark, tables_dir)
    ids = claims.requested_ids(t) if ids is None else ids
    return validation.run_validation(spark, t, ids, settings, out_dir or run_folder(spark, job), _now())


def validate_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the requested invoices against all passes; write the new
    validation table and append the new links."""
    return state.state_view(_run(spark, tables_dir, "validate", out_dir=out_dir).state)


def duplicate_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The links one validation appends (stored pairs left out)."""
    run = _run(spark, tables_dir, "validate", out_dir=out_dir)
    return run.links.select("factura_id", "factura_validacion_id")


def final_state_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation rows by state after one validation run."""
    run = _run(spark, tables_dir, "validate", out_dir=out_dir)
    return run.state.groupBy("estado_validacion_factura_id", "tipo_validacion_factura_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("spark_process"), F.lit(1))).alias("in_process")
    )


def _pending_ids(t: Tables) -> DataFrame:
    return t.factura_validaciones.where(findings.in_state(PENDING)).select("factura_id").distinct()


def validate_all_pending(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: validate every invoice that has a pending validation row."""
    pending = _pending_ids(tables(spark, tables_dir))
    return state.state_view(_run(spark, tables_dir, "validate-pending", ids=pending, out_dir=out_dir).state)


def validate_live_only(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the requested invoices against live history only."""
    s = validation.pass_subset(DEFAULT, [1])
    return state.state_view(_run(spark, tables_dir, "validate-live", settings=s, out_dir=out_dir).state)


def reset_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reset job: invoices of reset requests go back to pending; the new
    validation table is written, links are left as they are."""
    t = tables(spark, tables_dir)
    ids = claims.request_ids(t.solicitudes_validacion, "reset")
    if ids.isEmpty():
        raise ValueError("the list of invoice ids is empty")
    out = f"{out_dir or run_folder(spark, 'reset')}/state"
    state.reset(t.factura_validaciones, ids, _now()).write.mode("overwrite").parquet(out)
    return state.state_view(spark.read.parquet(out))


# --- snapshots ----------------------------------------------------------------------


def snapshot_store(spark: SparkSession, location: str | None = None) -> SnapshotStore:
    """The store at ``location``, or a new one for this run."""
    return SnapshotStore(spark, location or run_folder(spark, "snapshots"))


def _core_loader(t: Tables):
    lines = claims.core_claim_lines(t, True)
    return lambda years: claims.core_extract(lines, years)


def _ledger_loader(t: Tables):
    return lambda years: claims.ledger_extract(t.liquidacion, years)


def _loader(t: Tables, source: str):
    return _core_loader(t) if source == CORE else _ledger_loader(t)


def load_snapshots(spark: SparkSession, t: Tables, store: SnapshotStore, source: str, years) -> list[int]:
    return store.load(source, years, _loader(t, source))


def refresh_snapshots(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    years: Sequence[int] = DEFAULT.years,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Bring the snapshots at ``store`` in line with the tables: only years whose
    rows differ are written again.  Lists what changed per source and year."""
    t, snapshots = tables(spark, tables_dir), snapshot_store(spark, store)
    changes = [snapshots.refresh(source, years, _loader(t, source)) for source in sources]
    return detect.union_parts(changes)


def load_core_snapshot(
    spark: SparkSession, tables_dir: str, store: str | None = None, years: Sequence[int] = DEFAULT.years
) -> DataFrame:
    """Store the core snapshot of the listed years and read the source back."""
    snapshots = snapshot_store(spark, store)
    load_snapshots(spark, tables(spark, tables_dir), snapshots, CORE, years)
    return snapshots.read(CORE)


def load_ledger_snapshot(
    spark: SparkSession, tables_dir: str, store: str | None = None, years: Sequence[int] = DEFAULT.years
) -> DataFrame:
    """Store the ledger snapshot of the listed years and read the source back."""
    snapshots = snapshot_store(spark, store)
    load_snapshots(spark, tables(spark, tables_dir), snapshots, LEDGER, years)
    return snapshots.read(LEDGER)


def reload_snapshot_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping loads (2019-2022, then 2021-2025) store each year once."""
    store = snapshot_store(spark)
    t = tables(spark, tables_dir)
    load_snapshots(spark, t, store, CORE, range(2019, 2023))
    load_snapshots(spark, t, store, CORE, range(2021, 2026))
    return store.read(CORE)


def _both_loaded(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> SnapshotStore:
    store = snapshot_store(spark)
    t = tables(spark, tables_dir)
    for source in (CORE, LEDGER):
        load_snapshots(spark, t, store, source, settings.years)
    return store


def drop_source_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both sources, drop the ledger, and list what remains."""
    store = _both_loaded(spark, tables_dir)
    store.drop(LEDGER)
    return store.partition_counts()


def count_snapshot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored per source after loading both snapshots."""
    return _both_loaded(spark, tables_dir).count()


def maintain_snapshot_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Yearly upkeep of a lasting store: load both sources, load core again
    with newer years, replace the ledger by the two years still needed, and
    list what is stored.  Each step opens the store by its location alone."""
    store = store or run_folder(spark, "snapshots")
    t = tables(spark, tables_dir)
    load_snapshots(spark, t, snapshot_store(spark, store), CORE, range(2019, 2023))
    load_snapshots(spark, t, snapshot_store(spark, store), LEDGER, range(2019, 2026))
    load_snapshots(spark, t, snapshot_store(spark, store), CORE, range(2021, 2026))
    snapshot_store(spark, store).drop(LEDGER)
    load_snapshots(spark, t, snapshot_store(spark, store), LEDGER, (2021, 2024))
    return snapshot_store(spark, store).partition_counts()


def validate_with_store(
    spark: SparkSession, t: Tables, ids: DataFrame, store: SnapshotStore, passes: Sequence[Pass], out_dir: str
) -> validation.ValidationRun:
    """Validate ``ids`` against every stored snapshot year, and live history if
    ``passes`` has it.  A source with nothing stored is a skipped pass."""
    skipped = tuple(p.number for p in passes if p != LIVE_PASS and store.history(p.source)[1])
    kept = tuple(p for p in passes if p.number not in skipped)
    settings = replace(DEFAULT, passes=kept) if kept else None
    return validation.run_validation(
        spark, t, ids, settings, out_dir, _now(), snapshots=store.read(), skipped_passes=skipped
    )


def validate_snapshots_only(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the requested invoices against the stored snapshots only."""
    store = _both_loaded(spark, tables_dir)
    t = tables(spark, tables_dir)
    passes = (CORE_SNAPSHOT_PASS, LEDGER_SNAPSHOT_PASS)
    out_dir = out_dir or run_folder(spark, "validate-snapshots")
    return state.state_view(validate_with_store(spark, t, claims.requested_ids(t), store, passes, out_dir).state)


def validate_id_list(
    spark: SparkSession,
    tables_dir: str,
    ids: Sequence[int] | None = None,
    store: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate a list of invoice ids against live history and the snapshots
    stored at ``store``; write the new validation table and new links.

    Without ``ids`` the list is that of the largest validation request in the
    queue; without ``store`` both snapshots are loaded into a new one first.
    """
    t = tables(spark, tables_dir)
    if ids is None:
        listed = claims.largest_request(t.solicitudes_validacion)
    else:
        listed = spark.createDataFrame([(int(i),) for i in ids], "factura_id bigint")
    snapshots = snapshot_store(spark, store) if store else _both_loaded(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "validate-ids")
    return state.state_view(validate_with_store(spark, t, listed, snapshots, PASSES, out_dir).state)


# --- audits -------------------------------------------------------------------------


def _audit(spark: SparkSession, tables_dir: str, passes) -> DataFrame:
    t = tables(spark, tables_dir)
    hits = validation.audit_hits(spark, t, replace(DEFAULT, passes=passes))
    return hits.select("factura_id", "rule", "n", "counterparts")


def history_self_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible core invoice, requested or not, tested against live
    history with all four rules."""
    return _audit(spark, tables_dir, (LIVE_PASS,))


def cross_source_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible core invoice tested against the ledger snapshot: claims
    settled in both systems."""
    return _audit(spark, tables_dir, (LEDGER_SNAPSHOT_PASS,))


def ledger_self_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rule-2 key groups repeated inside the ledger snapshot itself."""
    key = list(ATTENTION_RULE.key)
    ledger = claims.ledger_extract(tables(spark, tables_dir).liquidacion, settings.years)
    per_invoice = (
        ledger.where(F.col("factura_id").isNotNull() & all_not_null(key))
        .groupBy(*key, "factura_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_invoice.groupBy(*key)
        .agg(F.sum("rows").cast("bigint").alias("n"), sorted_ids("factura_id").alias("factura_ids"))
        .where(F.col("n") > 1)
    )


def _live_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.key_group_sizes(live_history_line(spark, tables_dir))


def largest_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred largest rule-2 key groups of live history."""
    return audits.largest_groups(_live_groups(spark, tables_dir), 100)


def group_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of rule-2 key group sizes in live history."""
    return audits.group_size_histogram(_live_groups(spark, tables_dir))


def line_integrity_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data-quality counts over the raw claim tables, written to a quality table."""
    out = f"{out_dir or run_folder(spark, 'quality')}/line_integrity"
    audits.line_integrity(tables(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def link_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts over the stored duplicate links."""
    return audits.link_integrity(tables(spark, tables_dir))


def duplicate_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of repeated billing: connected components of stored links."""
    t = tables(spark, tables_dir)
    edges = components.link_edges(t.factura_validacion_duplicados, t.factura_validaciones)
    return components.connected_components(edges).select(
        F.col("node").alias("factura_id"), "component", "size"
    )


def provider_volume_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct invoices and patients per provider."""
    return audits.provider_volume_sketch(tables(spark, tables_dir))


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending validation rows by month of invoice creation."""
    return audits.pending_backlog(tables(spark, tables_dir))


def stale_in_process_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows left marked in process."""
    return audits.stale_in_process(tables(spark, tables_dir))


def late_billing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices created 200 days or more after their first service, per
    provider and payer, to audit late re-billing."""
    return audits.late_billing(tables(spark, tables_dir))


def hot_patient_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient codes holding at least 1% of all lines, such as placeholder
    patients, with their invoices, payers and providers."""
    return audits.hot_patient_codes(tables(spark, tables_dir))


def tax_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax types written in more than one form for one code, per source."""
    return audits.tax_code_variants(tables(spark, tables_dir))


def duplicate_risk_labels(spark: SparkSession, t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Invoices with verdicts only, labelled 1 if validating them on the current
    data finds a duplicate, else 0."""
    validated = risk.decided_invoices(t.factura_validaciones)
    hits = validation.detect_invoices(spark, t, validated, settings).verdicts.select(
        "factura_id", F.lit(1.0).alias("_hit")
    )
    return validated.join(hits, "factura_id", "left").select(
        "factura_id", F.coalesce("_hit", F.lit(0.0)).alias("label")
    )


def duplicate_risk_model(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Score every pending invoice by its likelihood of being found duplicate,
    with a model learnt from all decided ones."""
    t = tables(spark, tables_dir)
    labels = materialize(duplicate_risk_labels(spark, t, settings), "risk-labels")
    return risk.risk_scores(risk.invoice_features(t), labels, risk.pending_invoices(t.factura_validaciones))


# --- reports ------------------------------------------------------------------------


def export_duplicate_report(
    spark: SparkSession, tables_dir: str, output: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Keys of the incoming ledger batch that occur more than once in ledger
    history plus the batch, written as CSV and read back."""
    t = tables(spark, tables_dir)
    history = claims.ledger_extract(t.liquidacion, settings.years)
    output = output or f"{run_folder(spark, 'report')}/duplicates_csv"
    csv_reports.write_csv_report(reports.duplicate_report(t.atenciones_lote, history), output)
    return csv_reports.read_csv_parts(spark, output, REPORT_SCHEMA)


def invoice_number_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Batch invoice numbers a provider already has more than once in ledger history."""
    t = tables(spark, tables_dir)
    return reports.invoice_number_report(t.atenciones_lote, claims.ledger_extract(t.liquidacion, settings.years))


def core_invoice_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers one provider used on more than one core invoice."""
    return reports.invoice_number_collisions(tables(spark, tables_dir).factura_proveedor)


# --- streams --------------------------------------------------------------------------


def duplicate_report_stream(spark: SparkSession, tables_dir: str, root: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The duplicate report kept current while the batch arrives as a stream."""
    t = tables(spark, tables_dir)
    history = claims.ledger_extract(t.liquidacion, settings.years)
    root = root or run_folder(spark, "report-stream")
    report_stream.run_report_stream(
        spark, history=history, root=root, **stream_source(spark, tables_dir, "atenciones_lote")
    )
    return report_stream.current_report(spark, root)


def validate_request_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consume the request queue as a stream and return the validation table
    after the last request."""
    paths = request_stream.run_request_stream(
        spark,
        tables(spark, tables_dir),
        root=root or run_folder(spark, "request-stream"),
        settings=DEFAULT,
        now=_now(),
        **stream_source(spark, tables_dir, "solicitudes_validacion"),
    )
    return state.state_view(request_stream.latest_state(spark, paths))


def screen_new_invoices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Flag every invoice on arrival that repeats a service already billed."""
    root = root or run_folder(spark, "screening-stream")
    screening_stream.run_screening_stream(
        spark, tables(spark, tables_dir), root=root, **stream_source(spark, tables_dir, "factura")
    )
    return screening_stream.current_flags(spark, root)


def late_billing_hits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Late invoices per provider and payer, with those found duplicate."""
    t = tables(spark, tables_dir)
    late = materialize(audits.late_invoices(t), "late-invoices")
    found = validation.detect_invoices(spark, t, late.select("factura_id"), settings)
    return audits.late_billing_hits(t, late, found.verdicts, found.pairs)


# --- findings for claims reviewers ------------------------------------------------------


def placeholder_patient_hits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hits of requested invoices whose key uses a placeholder patient code, per
    payer, pass and rule: matches that the code alone may have caused."""
    t = tables(spark, tables_dir)
    # A hundred codes at most, so they can be sent to every task.
    codes = F.broadcast(findings.placeholder_patients(t))
    lines = validation.candidate_lines(t, claims.requested_ids(t)).join(codes, "codigo_afiliado", "left_semi")
    _, m = validation.detect_for_lines(spark, t, materialize(lines, "candidates"), settings)
    return findings.hits_per_payer(m.rows)


def verdict_drift_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored verdicts that validating the decided invoices anew does not
    support.  No table is changed."""
    t = tables(spark, tables_dir)
    decided = findings.decided_rows(t.factura_validaciones)
    lines = materialize(validation.candidate_lines(t, decided.select("factura_id").distinct()), "candidates")
    _, m = validation.detect_for_lines(spark, t, lines, settings)
    return findings.verdict_drift(decided, detect.verdicts(detect.step_hits(m, settings.passes)))


def rebilling_cases(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Pending invoices grouped with the invoices they repeat, and the amount
    billed beyond the first invoice of each group."""
    t = tables(spark, tables_dir)
    lines = materialize(validation.candidate_lines(t, _pending_ids(t)), "candidates")
    _, m = validation.detect_for_lines(spark, t, lines, settings)
    return findings.billing_cases(t, m.chains)


def missed_repeats(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Requested invoices without any hit that still repeat another invoice:
    matched by a single history row, or hidden by how codes are written."""
    t = tables(spark, tables_dir)
    lines = materialize(validation.candidate_lines(t, claims.requested_ids(t)), "candidates")
    _, m = validation.detect_for_lines(spark, t, lines, settings)
    missed = materialize(lines.join(m.rows.select("factura_id").distinct(), "factura_id", "left_anti"), "missed")
    keys = missed.select(*[findings.plain_spelling(c, F.col(c)).alias(c) for c in BASE_KEY]).dropna().distinct()
    history = validation.history_steps(
        t, settings, keys=keys, spelling=findings.plain_spelling, many_keys=validation.is_large(missed)
    )
    steps = detect.candidate_steps(validation.for_copies(missed), settings.rules)
    return findings.repeats_in_plain_spelling(steps, history)


def shifted_date_repeats(spark: SparkSession, tables_dir: str, most_days: int = 7) -> DataFrame:
    """Pairs of invoices that bill the same patient, provider and amount a few
    days apart, which rules with exact dates miss."""
    return near_repeats.shifted_date_pairs(near_repeats.eligible_lines(tables(spark, tables_dir)), most_days)


def unusual_amounts(spark: SparkSession, tables_dir: str, store: str | None = None, share: float = 0.99) -> DataFrame:
    """Invoices billed above what ``share`` of their provider's invoices reach.
    Summaries per provider and year are written to ``store``, a new folder."""
    billed = amounts.provider_amounts(tables(spark, tables_dir))
    store = store or run_folder(spark, "amount-summaries")
    amounts.amount_summaries(billed).write.parquet(store)
    # Written, as every row of a provider is held against the same limit.
    limits = materialize(amounts.provider_limits(spark.read.parquet(store), share), "amount-limits")
    return amounts.above_limits(billed, limits)


def verdict_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which verdict each requested invoice had between which requests."""
    t = tables(spark, tables_dir)
    found = validation.detect_invoices(spark, t, claims.requested_ids(t), DEFAULT).verdicts
    return verdict_periods(t.factura_validaciones, t.solicitudes_validacion, found)


# --- core against ledger ----------------------------------------------------------------


def reconcile_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices sent to payers against their ledger settlements."""
    return settlements.reconcile(tables(spark, tables_dir))


def recover_ledger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with missing core invoice ids filled in from its content."""
    return settlements.recover_ids(tables(spark, tables_dir))
