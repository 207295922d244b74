"""Explanation text stored on an invoice found duplicate.

The text names the rule, the candidate's key values, the history source and
the provider.  It is compiled to one ``concat`` expression, so it runs inside
generated code instead of a per-row formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import RULES, Rule
from .columns import sql_string

# Label printed before each key value, in the order values are printed.
KEY_LABELS = (
    ("codigo_iafa", "Misma IAFAS"),
    ("ruc_proveedor", "IPRESS"),
    ("nro_factu", "Nro. factura"),
    ("codigo_afiliado", "paciente"),
    ("fch_atencion", "fecha de atención"),
    ("nro_solben", "Nro. orden"),
    ("monto", "importe"),
    ("tipo_impuesto", "mismo tipo de impuesto"),
)
# Title of a message; the rule number follows.
TITLE = "Duplicidad Caso"
# Closing part: the history source, then the provider again.
SOURCE_LABEL = "Registrado en"
CLINIC_LABEL = "clínica"
# Rules whose value list ends with a full stop; the others end with a comma.
FULL_STOP_RULES = (1, 2)


def _text(c: str) -> str:
    # Dates cast to yyyy-MM-dd and decimal(18,2) to plain digits with two
    # decimals; strings stay verbatim.
    return f"CAST({c} AS STRING)"


def rule_message_sql(rule: Rule, source: str) -> str:
    """SQL text of the message of one rule; ``source`` is SQL text naming
    the history."""
    key = set(rule.key)
    shown = [(c, label) for c, label in KEY_LABELS if c in key]
    parts = [sql_string(f"{TITLE} {rule.number}: ")]
    for i, (c, label) in enumerate(shown):
        parts += [sql_string(f"{label} "), _text(c)]
        if i < len(shown) - 1:
            parts.append(sql_string(", "))
        else:
            parts.append(sql_string(". " if rule.number in FULL_STOP_RULES else ", "))
    parts += [sql_string(f"{SOURCE_LABEL} "), source, sql_string(f", {CLINIC_LABEL} "), _text("ruc_proveedor")]
    return "concat(" + ", ".join(parts) + ")"


def hit_message_sql(source: str, rule_column: str = "rule", rules: tuple[Rule, ...] = RULES) -> str:
    branches = " ".join(f"WHEN {rule.number} THEN {rule_message_sql(rule, source)}" for rule in rules)
    return f"CASE {rule_column} {branches} END"


def hit_message(source: str, rule_column: str = "rule", rules: tuple[Rule, ...] = RULES) -> Column:
    """Message for rows that carry their rule number in ``rule_column``;
    ``source`` is SQL text naming the history of the row."""
    return F.expr(hit_message_sql(source, rule_column, rules))
