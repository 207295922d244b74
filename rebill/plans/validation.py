"""Validation of requested invoices against every history pass.

Candidate queries never read the validation state, so no step depends on an
earlier step's writes: the twelve sequential steps of a validation reduce to
one union of hits and one arg-max per invoice.  History is read once per
source, tagged with its steps and aggregated once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import all_not_null
from ..model import BASE_KEY, CORE_SNAPSHOT, LEDGER_SNAPSHOT, LIVE, Settings
from ..operators import claims, detect
from ..operators import state as st
from ..operators.detect import HistoryIndex, Matches, Tag
from ..session import materialize
from ..sources.files import exists
from ..sources.tables import Tables, dealt

log = logging.getLogger(__name__)

# From this many candidate lines on, history is matched in parts that are written.
LARGE_REQUEST = 200_000
# History rows that one task filters and copies per step.
ROWS_PER_TASK = 50_000
# From this many claim lines on, the joins that build them are dealt out by row count.
LARGE_TABLE = 2_000_000
# Claim lines that one task of such a join sorts.
LINES_PER_TASK = 200_000


def is_large(lines: DataFrame) -> bool:
    """Whether written candidate ``lines`` are too many to match in one plan."""
    return lines.count() >= LARGE_REQUEST


def for_copies(lines: DataFrame) -> DataFrame:
    """Written candidate ``lines`` to be copied per rule and counted in the task
    that reads them.  Files hold ever more lines as tables grow, so many lines are
    dealt to tasks by their number."""
    return lines.repartition(lines.count() // ROWS_PER_TASK + 1, "factura_id") if is_large(lines) else lines


def join_tasks(lines: DataFrame) -> int | None:
    """Tasks for joining claim ``lines`` with what belongs to them.  Spark sizes
    tasks by compressed bytes, of which sorted rows take many times the memory,
    once for each table joined."""
    rows = lines.count()
    return rows // LINES_PER_TASK + 1 if rows >= LARGE_TABLE else None


def _with_keys(
    frame: DataFrame,
    keys: DataFrame,
    columns: dict[str, str],
    spelling: Callable[[str, Column], Column],
    tasks: int | None = None,
) -> DataFrame:
    """Rows of ``frame`` whose key is in ``keys``; ``columns`` maps the key's
    column names to those of ``frame``.  With ``tasks`` both are dealt to that many."""
    wanted = dealt(keys.select(*[F.col(k).alias(f"_{k}") for k in columns]), tasks).distinct()
    spelt = {k: spelling(k, F.col(c)) for k, c in columns.items()}
    if tasks is not None:
        frame = frame.repartition(tasks, *spelt.values())
    return frame.join(wanted, [value == F.col(f"_{k}") for k, value in spelt.items()], "left_semi")


def _as_written(name: str, value: Column) -> Column:
    return value


def _core_for_keys(t: Tables, keys: DataFrame | None, spelling: Callable[[str, Column], Column]) -> Tables:
    """The core tables, restricted to lines that can have one of ``keys``.  Lines
    carry three of the four key columns.  Those that stay are written, as they
    filter the other tables before the join."""
    if keys is None:
        return t
    line_key = {"codigo_iafa": "codigo_iafa", "codigo_afiliado": "codigo_afiliado", "fch_atencion": "fecha"}
    lines = materialize(_with_keys(t.liqtempo, keys, line_key, spelling, join_tasks(t.liqtempo)), "history-lines")
    return t.for_lines(lines, join_tasks(lines))


def history_steps(
    t: Tables,
    settings: Settings,
    snapshots: DataFrame | None = None,
    keys: DataFrame | None = None,
    spelling: Callable[[str, Column], Column] = _as_written,
    core_lines: DataFrame | None = None,
    many_keys: bool = False,
) -> DataFrame:
    """The rows of all ``history_parts``."""
    return detect.union_parts(history_parts(t, settings, snapshots, keys, spelling, core_lines, many_keys))


def history_parts(
    t: Tables,
    settings: Settings,
    snapshots: DataFrame | None = None,
    keys: DataFrame | None = None,
    spelling: Callable[[str, Column], Column] = _as_written,
    core_lines: DataFrame | None = None,
    many_keys: bool = False,
) -> list[DataFrame]:
    """All history rows tagged with the (pass, rule) steps they serve, one part
    per source.  No pass is in two parts, so each can be aggregated by itself.

    Live history and the core snapshot come from one scan of the core claim
    lines, whose authorisations ride along in an array: rules that need the
    order number take one copy per authorisation, rule 4's live history one
    copy per line.  When ``snapshots`` (the stored snapshot table) is given,
    passes 2 and 3 read it, pruned by source, instead of the base tables.
    ``keys`` (the candidates' base keys) filters every source before its rows
    are copied per step.  Spark broadcasts a small key set and shuffles a large
    one, so the filter holds for requests of any size.  ``spelling`` (of a key
    column's name and value) is applied to history before it is compared with
    ``keys``; the rows returned are as written.  ``core_lines`` are the core claim
    lines, where the caller has them already.  With ``many_keys`` the number of
    tasks follows from the rows of each source, as copies per step take several
    times the memory that Spark expects of a shuffled row.
    """

    def keep(frame: DataFrame, stored: DataFrame) -> DataFrame:
        if keys is None:
            return frame
        tasks = stored.count() // ROWS_PER_TASK + 1 if many_keys else None
        return _with_keys(frame, keys, {c: c for c in BASE_KEY}, spelling, tasks)

    core_tags: list[Tag] = []
    parts: list[DataFrame] = []
    for p in settings.passes:
        if p.history == LIVE:
            core_tags += [
                Tag(p.number, r.number, claims.live_condition(r, settings), r.uses_authorisation) for r in settings.rules
            ]
        elif p.history == CORE_SNAPSHOT and snapshots is None:
            cond = claims.core_snapshot_condition(settings.years)
            core_tags += [Tag(p.number, r.number, cond, True) for r in settings.rules]
        elif p.history in (CORE_SNAPSHOT, LEDGER_SNAPSHOT):
            if snapshots is not None:
                frame = stored = snapshots.where(F.col("source") == p.source)
            else:
                frame, stored = claims.ledger_extract(t.liquidacion, settings.years), t.liquidacion
            parts.append(detect.tag_steps(keep(frame, stored), [Tag(p.number, r.number) for r in settings.rules]))
        else:
            raise ValueError(f"unknown history {p.history!r}")
    if core_tags:
        core = t
        if core_lines is None:
            core = _core_for_keys(t, keys, spelling)
            core_lines = claims.core_lines_with_orders(core)
        parts.append(detect.tag_steps(keep(core_lines, core.liqtempo), core_tags))
    cols = ["pass", "rule", "factura_id", *BASE_KEY, "nro_factu", "nro_solben", "monto", "tipo_impuesto"]
    return [p.select(*cols) for p in parts]


def candidate_keys(candidates: DataFrame) -> DataFrame:
    """Distinct base keys of the candidates, to filter history with."""
    return candidates.where(all_not_null(BASE_KEY)).select(*BASE_KEY).distinct()


@dataclass(frozen=True)
class Detection:
    """Outcome of detection for a set of candidate invoices.

    ``hits``: one row per (factura_id, pass, rule) with a hit.
    ``pairs``: one row per (factura_id, other), with the steps that found it.
    ``verdicts``: one row per hit invoice.
    Arrays of counterparts are added only where they are asked for.
    """

    hits: DataFrame
    pairs: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        return detect.verdicts(self.hits)

    @property
    def hits_with_counterparts(self) -> DataFrame:
        return detect.with_step_counterparts(self.hits, self.pairs)

    @property
    def winners(self) -> DataFrame:
        """Verdicts with the counterparts of all hits."""
        return detect.with_all_counterparts(self.verdicts, self.pairs)


def candidate_lines(t: Tables, ids: DataFrame) -> DataFrame:
    """Candidate lines of the given invoices, authorisations in ``orders``.
    The core tables are restricted to the invoices first."""
    own = t.for_invoices(ids, join_tasks(t.liqtempo))
    return claims.candidates(claims.core_lines_with_orders(own), ids, t.factura_validaciones)


def detect_for_lines(
    spark: SparkSession,
    t: Tables,
    lines: DataFrame,
    settings: Settings,
    snapshots: DataFrame | None = None,
    restrict: bool = True,
    write_index: bool = False,
) -> tuple[DataFrame, Matches]:
    """Match candidate lines (authorisations in ``orders``) against history.

    With ``write_index`` the history aggregated per key and invoice is
    written once to the checkpoint folder, so verdicts and pairs written by
    separate actions read it instead of recomputing it.  (Within one action
    the shared aggregation is computed once anyway.)

    For a large request that aggregate is always written, source by source and
    without the keys that can't be hit: a task then holds the rows of one
    source, and what follows reads a small part of history.
    """
    cands = detect.with_rule_key(detect.candidate_steps(lines, settings.rules), settings.rules)
    keys = candidate_keys(lines) if restrict else None
    if restrict and is_large(lines):
        parts = history_parts(t, settings, snapshots, materialize(keys, "candidate-keys"), many_keys=True)
        counted = [detect.history_index(detect.with_rule_key(p, settings.rules)).invoices for p in parts]
        written = [materialize(detect.repeated_keys(c), "history-index") for c in counted]
        cands = cands.repartition(lines.count() // ROWS_PER_TASK + 1, *detect.RULE_KEY)
        return cands, detect.match(cands, detect.with_counts(detect.union_parts(written)))
    history = history_steps(t, settings, snapshots, keys)
    keep = (lambda df: materialize(df, "history-index")) if write_index else None
    index: HistoryIndex = detect.history_index(detect.with_rule_key(history, settings.rules), keep)
    return cands, detect.match(cands, index)


def detect_invoices(
    spark: SparkSession,
    t: Tables,
    ids: DataFrame,
    settings: Settings,
    snapshots: DataFrame | None = None,
    write_index: bool = False,
) -> Detection:
    """All hits and counterpart pairs of the given invoices.
    Set ``write_index`` when hits and pairs will be written separately."""
    # Candidate lines are read twice (key filter and matching): write them once, which also cuts the lineage of the request.
    lines = materialize(candidate_lines(t, ids), "candidates")
    _, m = detect_for_lines(spark, t, lines, settings, snapshots, write_index=write_index)
    return Detection(detect.step_hits(m, settings.passes), m.pairs)


def rule_hits(spark: SparkSession, t: Tables, ids: DataFrame, rule, settings: Settings) -> DataFrame:
    """Invoices of ``ids`` hit by one rule on live history: the largest
    matching group size ``n`` and the sorted counterparts."""
    live = replace(settings, passes=tuple(p for p in settings.passes if p.history == LIVE), rules=(rule,))
    lines = materialize(candidate_lines(t, ids), "candidates")
    _, m = detect_for_lines(spark, t, lines, live)
    hits = detect.step_hits(m, live.passes, with_message=False)
    return detect.with_step_counterparts(hits, m.pairs).select("factura_id", "n", "counterparts")


def audit_hits(spark: SparkSession, t: Tables, settings: Settings) -> DataFrame:
    """Every core line whose header state is eligible, requested or not,
    tested with each rule against the selected passes; one row per
    (factura_id, pass, rule) with n and counterparts."""
    _, m = detect_for_lines(spark, t, claims.core_lines_with_orders(t), settings, restrict=False)
    return detect.with_step_counterparts(detect.step_hits(m, settings.passes, with_message=False), m.pairs)


def pass_subset(settings: Settings, numbers: Sequence[int]) -> Settings:
    return replace(settings, passes=tuple(p for p in settings.passes if p.number in numbers))


@dataclass(frozen=True)
class ValidationRun:
    """What one validation wrote: the new validation table, the links it
    appended, and the hits behind them."""

    state: DataFrame
    links: DataFrame
    hits: DataFrame
    pairs: DataFrame
    skipped_passes: tuple[int, ...] = ()


def passes_without_history(t: Tables, settings: Settings) -> list[int]:
    """Passes over the ledger when it is missing or has no row of the listed
    years.  They are skipped, which is logged."""
    numbers = [p.number for p in settings.passes if p.history == LEDGER_SNAPSHOT]
    try:
        if not numbers or not claims.ledger_extract(t.liquidacion, settings.years).isEmpty():
            return []
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    log.warning("the ledger has no history; passes %s are skipped", numbers)
    return numbers


def _write_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_validation(
    spark: SparkSession,
    t: Tables,
    ids: DataFrame,
    settings: Settings | None,
    out_dir: str,
    now,
    snapshots: DataFrame | None = None,
    links_path: str | None = None,
    skipped_passes: tuple[int, ...] = (),
) -> ValidationRun:
    """Validate ``ids`` and write the outcome below ``out_dir``.

    Hits and counterpart pairs are written once and read back, so the new
    state and the new links come from the same detection even if an executor
    is lost in between.  The new validation table goes to ``out_dir/state``,
    never over the table being read; the new links go to
    ``out_dir/new_links`` and are appended to the link table at
    ``links_path`` (default ``out_dir/links``), which starts as the stored
    links; a run repeated into the same table adds nothing.  ``settings`` of None means
    every pass was skipped: no invoice hits, pending ones become unique.
    """
    ids = ids.select(F.col("factura_id").cast("bigint")).where(F.col("factura_id").isNotNull()).distinct()
    if ids.isEmpty():
        raise ValueError("the list of invoice ids is empty")
    links_path = links_path or f"{out_dir}/links"

    # Others see which rows are being validated before any verdict exists.
    marked = st.transition(t.factura_validaciones, now, requested=ids, mark_duplicate=False, mark_unique=False)
    marked.write.mode("overwrite").parquet(f"{out_dir}/in_process")
    if settings is not None and snapshots is None:
        missing = passes_without_history(t, settings)
        skipped_passes = tuple(sorted({*skipped_passes, *missing}))
        passes = tuple(p for p in settings.passes if p.number not in missing)
        settings = replace(settings, passes=passes) if passes else None
    if settings is not None:
        det = detect_invoices(spark, t, ids, settings, snapshots, write_index=True)
        hits = _write_read(det.hits, f"{out_dir}/hits")
        pairs = _write_read(det.pairs, f"{out_dir}/pairs")
    else:
        hits = spark.createDataFrame([], "factura_id bigint, pass int, rule int, message string, n bigint")
        pairs = spark.createDataFrame([], "factura_id bigint, other bigint, steps int")
    new_state = st.transition(t.factura_validaciones, now, requested=ids, winners=detect.verdicts(hits))
    state = _write_read(new_state, f"{out_dir}/state")
    found = st.found_links(pairs, t.factura_validaciones)
    # The link table starts as the stored links; a repeated run finds its own links there.
    if not exists(spark, f"{links_path}/_SUCCESS"):
        t.factura_validacion_duplicados.write.mode("overwrite").parquet(links_path)
    fresh = st.stamped_links(st.new_links(found, spark.read.parquet(links_path)), now)
    appended = _write_read(fresh, f"{out_dir}/new_links")
    appended.write.mode("append").parquet(links_path)
    return ValidationRun(state, appended, hits, pairs, skipped_passes)
