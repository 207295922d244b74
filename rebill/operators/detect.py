"""Duplicate detection: every (pass, rule) step in one plan.

A *step* is one rule tested against one body of history.  Instead of running
twelve separate joins and aggregations, each history row is tagged with the
steps it belongs to (one scan of every source), its rule key is written into
a fixed set of key columns, and a single aggregation over
``(pass, rule, key)`` serves every step.  Key columns a rule does not use hold
a constant, so grouping by the fixed columns is grouping by the rule key.

Verdicts need only row counts per key; invoice ids are expanded into
(candidate, counterpart) pairs only for keys that hit.  A pair is one row, with
a bit for each step that found it, until a query asks for arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import all_not_null, sorted_ids, sql_in
from ..functions.messages import hit_message
from ..model import BASE_KEY, CORE, ELIGIBLE_STATES, EXTRA_KEY_COLUMNS, LEDGER, PASSES, RULES, Pass, Rule

STEP = ("pass", "rule")
KEY_SLOTS = tuple(f"k_{c}" for c in EXTRA_KEY_COLUMNS)
RULE_KEY = ("rule",) + BASE_KEY + KEY_SLOTS
MATCH_KEY = ("pass",) + RULE_KEY

_TYPES = {"nro_factu": "string", "nro_solben": "string", "monto": "decimal(18,2)", "tipo_impuesto": "string"}
# Value held by a key slot that the row's rule does not use.
_UNUSED = {"nro_factu": "", "nro_solben": "", "monto": "0", "tipo_impuesto": ""}


@dataclass(frozen=True)
class Tag:
    """A row belongs to step (pass_no, rule_no) when the SQL predicate
    ``condition`` holds.

    With ``per_order`` the row is copied once per entry of its ``orders``
    array (its authorisation rows), taking that entry's order number; without
    it the row is copied once, as it is.
    """

    pass_no: int
    rule_no: int
    condition: str = "true"
    per_order: bool = False


def step_bit(pass_no: str = "pass", rule_no: str = "rule") -> Column:
    """The bit that stands for a step in a pair's ``steps``."""
    return F.expr(f"shiftleft(1, ({pass_no} - 1) * {len(RULES)} + {rule_no} - 1)")


def by_step(pairs: DataFrame) -> DataFrame:
    """One row per pair and step that found it, with ``pass`` and ``rule``."""
    steps = [F.when(F.col("steps").bitwiseAND(1 << i) != 0, F.lit(i)) for i in range(len(PASSES) * len(RULES))]
    each = pairs.select("factura_id", "other", F.explode(F.array_compact(F.array(*steps))).alias("_step"))
    number = F.expr(f"_step div {len(RULES)} + 1").cast("int")
    return each.select("factura_id", number.alias("pass"), (F.col("_step") % len(RULES) + 1).alias("rule"), "other")


_STEP_TYPE = "array<struct<p:int,r:int,o:string>>"


def tag_steps(frame: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    """One copy of each row per step whose condition holds, with ``pass``,
    ``rule`` and ``nro_solben`` columns.  Rows in no step are dropped before
    they are copied.  The copies are one generated array expression, so
    tagging costs a single pass over the rows."""
    if not tags:
        raise ValueError("no step to tag")
    own_order = "nro_solben" if "nro_solben" in frame.columns else "CAST(NULL AS STRING)"
    conditions, arrays = [], []
    for t in tags:
        cond = f"coalesce({t.condition}, false)"
        conditions.append(cond)
        step = f"'p', {int(t.pass_no)}, 'r', {int(t.rule_no)}"
        if t.per_order:
            copies = f"transform(orders, o -> named_struct({step}, 'o', o.nro_solben))"
        else:
            copies = f"array(named_struct({step}, 'o', {own_order}))"
        arrays.append(f"IF({cond}, {copies}, CAST(array() AS {_STEP_TYPE}))")
    steps = arrays[0] if len(arrays) == 1 else "concat(" + ", ".join(arrays) + ")"
    cols = [c for c in frame.columns if c not in STEP + ("orders", "nro_solben")]
    return (
        frame.where(F.expr(" OR ".join(conditions)))
        .select(*cols, F.explode(F.expr(steps)).alias("_step"))
        .select(
            *cols,
            F.col("_step.p").alias("pass"),
            F.col("_step.r").alias("rule"),
            F.col("_step.o").alias("nro_solben"),
        )
    )


def with_rule_key(frame: DataFrame, rules: Iterable[Rule] = RULES, drop_incomplete: bool = True) -> DataFrame:
    """Write each row's rule key into the fixed key slots.

    With ``drop_incomplete`` rows with a null part of their rule key are
    dropped: a null never equals anything, so such rows can never match.
    """
    rules = tuple(rules)
    slots = []
    for c in EXTRA_KEY_COLUMNS:
        users = [r.number for r in rules if c in r.extra]
        unused = f"CAST('{_UNUSED[c]}' AS {_TYPES[c]})"
        value = f"CAST({c} AS {_TYPES[c]})" if c in frame.columns else f"CAST(NULL AS {_TYPES[c]})"
        slot = f"CASE WHEN {sql_in('rule', users)} THEN {value} ELSE {unused} END" if users else unused
        slots.append(F.expr(slot).alias(f"k_{c}"))
    out = frame.select("*", *slots)
    if drop_incomplete:
        out = out.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in BASE_KEY + KEY_SLOTS)))
    return out


@dataclass(frozen=True)
class HistoryIndex:
    """History aggregated per step key.

    ``invoices``: rows per (step key, invoice id).  Rows without an id never
    count and are left out.
    ``counts``: per step key, ``n`` = its rows, and the smallest and largest
    invoice id (``first_id``, ``last_id``).
    """

    invoices: DataFrame
    counts: DataFrame


def history_index(history: DataFrame, keep=None) -> HistoryIndex:
    """Aggregate keyed history.  Partial (map-side) aggregation folds a hot
    key before the shuffle, so a placeholder patient costs one row per task.
    ``keep`` (a function of a DataFrame) may materialise the per-invoice
    aggregate, which both the verdicts and the counterpart pairs read."""
    # Joins on pass and rule would add these conditions to one use of the aggregate only.
    known = history.where(all_not_null(("factura_id", *STEP)))
    invoices = known.groupBy(*MATCH_KEY, "factura_id").agg(F.count(F.lit(1)).alias("rows"))
    return with_counts(invoices if keep is None else keep(invoices))


def with_counts(invoices: DataFrame) -> HistoryIndex:
    """The index of history that is already counted per key and invoice."""
    counts = invoices.groupBy(*MATCH_KEY).agg(
        F.sum("rows").cast("bigint").alias("n"),
        F.min("factura_id").alias("first_id"),
        F.max("factura_id").alias("last_id"),
    )
    return HistoryIndex(invoices, counts)


def repeated_keys(invoices: DataFrame) -> DataFrame:
    """History counted per key and invoice, without the keys of a single row,
    which nothing can hit."""
    n = F.sum("rows").over(Window.partitionBy(*MATCH_KEY))
    return invoices.withColumn("_n", n).where(F.col("_n") > 1).drop("_n")


def candidate_steps(lines: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Eligible candidate lines tagged with every rule they are tested with.

    ``lines`` carry their authorisations in ``orders``: rules that need the
    order number take one copy per authorisation, the others one copy per
    line.  Candidates are the same in every pass, so they carry no pass: the
    join with the history counts supplies it.
    """
    tags = [Tag(0, r.number, "true", r.uses_authorisation) for r in rules]
    return tag_steps(lines.where(F.col("id_estado").isin(*ELIGIBLE_STATES)), tags).drop("pass")


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def source_of_pass_sql(passes: Sequence[Pass] = PASSES, column: str = "pass") -> str:
    """SQL text naming the source system of the pass in ``column``."""
    branches = " ".join(f"WHEN {p.number} THEN '{p.source}'" for p in passes)
    return f"CASE {column} {branches} END"


def source_of_pass(passes: Sequence[Pass] = PASSES, column: str = "pass") -> Column:
    return F.expr(source_of_pass_sql(passes, column))


@dataclass(frozen=True)
class Matches:
    """Hitting candidate rows and their counterpart pairs.

    ``rows``: one row per hitting candidate line and step, with ``n``.
    ``pairs``: each (factura_id, other) once, where ``other`` is a different
    invoice in a group the candidate hit; ``steps`` has the ``step_bit`` of every
    step with such a group.
    ``chains``: edges (a, b) that connect the same invoices as ``pairs`` do, but
    one per member of a group, not one per pair.
    """

    rows: DataFrame
    pairs: DataFrame
    chains: DataFrame


def match(candidates: DataFrame, index: HistoryIndex) -> Matches:
    """Candidate rows hit where their step key holds more than one history row
    with an invoice id.  ``candidates`` must be tagged with their rule and
    keyed; a candidate row meets the counts of every pass at once."""
    cand = candidates.select(*RULE_KEY, *[c for c in candidates.columns if c not in MATCH_KEY])
    rows = cand.join(index.counts.where(F.col("n") > 1), list(RULE_KEY), "inner")
    hit_keys = rows.select(*MATCH_KEY, F.col("factura_id").alias("cand")).distinct()
    # Reading ``rows`` keeps this aggregate equal to that of the counts, so Spark runs both once.
    others = index.invoices.where(F.col("rows") > 0).select(*MATCH_KEY, F.col("factura_id").alias("other"))
    pairs = (
        hit_keys.join(others, list(MATCH_KEY), "inner")
        .where(F.col("cand") != F.col("other"))
        .groupBy(F.col("cand").alias("factura_id"), "other")
        .agg(F.bit_or(step_bit()).alias("steps"))
    )
    # A candidate is linked to every other invoice of its group, so linking each
    # member to the group's smallest history id connects the same invoices.
    groups = rows.select(*MATCH_KEY, "first_id").distinct()
    members = others.join(groups, list(MATCH_KEY), "inner").select(F.col("other").alias("a"), F.col("first_id").alias("b"))
    chains = members.unionByName(rows.select(F.col("factura_id").alias("a"), F.col("first_id").alias("b")))
    return Matches(rows, pairs, chains.where(F.col("a") != F.col("b")).distinct())


def step_hits(matches: Matches, passes: Sequence[Pass] = PASSES, with_message: bool = True) -> DataFrame:
    """One row per (factura_id, pass, rule) with a hit: the greatest message
    of its hitting rows and the largest group size."""
    rows = matches.rows
    aggs = [F.max("n").alias("n")]
    if with_message:
        rows = rows.withColumn("message", hit_message(source_of_pass_sql(passes)))
        aggs.insert(0, F.max("message").alias("message"))
    return rows.groupBy("factura_id", "pass", "rule").agg(*aggs)


def _with_counterparts(hits: DataFrame, pairs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Adds the distinct counterpart ids of each row of ``hits``, ascending."""
    counterparts = pairs.groupBy(*key).agg(sorted_ids("other").alias("counterparts"))
    return hits.join(counterparts, list(key), "left").withColumn(
        "counterparts", F.coalesce("counterparts", F.array().cast("array<bigint>"))
    )


def with_step_counterparts(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Step hits with the counterparts found in their own step."""
    return _with_counterparts(hits, by_step(pairs), ("factura_id", "pass", "rule"))


def with_all_counterparts(verdicts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Verdicts with the counterparts of all hits of their invoice."""
    return _with_counterparts(verdicts, pairs, ("factura_id",))


def verdicts(hits: DataFrame) -> DataFrame:
    """The last hit of each invoice in (pass, rule) order decides its verdict;
    flags follow that hit's source.  No counterparts are needed for it."""
    source = source_of_pass()
    last = hits.groupBy("factura_id").agg(
        F.max(F.struct("pass", "rule", "message")).alias("w"),
        F.count(F.lit(1)).alias("hits"),
    )
    return (
        last.select("factura_id", "w.pass", "w.rule", "w.message", "hits")
        .withColumn("flag_core", F.when(source == CORE, 1).otherwise(0).cast("int"))
        .withColumn("flag_ledger", F.when(source == LEDGER, 1).otherwise(0).cast("int"))
    )
