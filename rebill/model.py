"""Domain constants and configuration objects shared by every job.

Rules, passes and state codes are plain values so that a new rule or a new
history source is configuration, not code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Invoice states whose claims take part in duplicate detection:
# 9 approved, 10 observed, 13 settled, 15 packaged, 16 to be sent to the payer,
# 17 sent to the regulator, 18 sent to the provider.
ELIGIBLE_STATES = (9, 10, 13, 15, 16, 17, 18)

# Header states whose invoices are archived in the core snapshot:
# 16 sent to the payer, 17 sent to the regulator.
SNAPSHOT_STATES = (16, 17)

# Validation state pairs (estado_validacion_factura_id, tipo_validacion_factura_id).
PENDING = (1, 1)
UNIQUE = (2, 2)
DUPLICATE = (2, 3)

# Message stored on invoices that were validated and found unique.
UNIQUE_MESSAGE = "Factura unica"
# Message stored on invoices put back to pending.
RESET_MESSAGE = ""

CORE = "core"
LEDGER = "ledger"
SOURCES = (CORE, LEDGER)

# The four columns every rule key starts with.
BASE_KEY = ("codigo_iafa", "ruc_proveedor", "codigo_afiliado", "fch_atencion")
# Columns a rule may add to the base key, in the order messages print them.
EXTRA_KEY_COLUMNS = ("nro_factu", "nro_solben", "monto", "tipo_impuesto")

# Claim-line columns of history rows, in output order.
CLAIM_COLUMNS = (
    "factura_id",
    "codigo_iafa",
    "ruc_proveedor",
    "nro_factu",
    "codigo_afiliado",
    "fch_atencion",
    "nro_solben",
    "monto",
    "tipo_impuesto",
)

# Which live-history filter a rule uses: the invoice header or the line itself.
HEADER = "header"
LINE = "line"


@dataclass(frozen=True)
class Rule:
    """A composite-key duplicate rule.

    ``extra`` lists the columns added to ``BASE_KEY``.  ``live_filter`` says
    whether live history filters state and creation date on the invoice header
    or on the line, and ``uses_authorisation`` whether claim lines are joined
    to their authorisation rows (which supplies the order number).
    """

    number: int
    name: str
    extra: tuple[str, ...]
    live_filter: str
    uses_authorisation: bool

    @property
    def key(self) -> tuple[str, ...]:
        return BASE_KEY + self.extra


INVOICE_RULE = Rule(1, "invoice", ("nro_factu", "nro_solben", "monto"), HEADER, True)
ATTENTION_RULE = Rule(2, "attention", ("nro_solben", "monto"), LINE, True)
TAX_TYPE_RULE = Rule(3, "tax_type", ("nro_solben", "tipo_impuesto"), LINE, True)
AMOUNT_RULE = Rule(4, "amount", ("monto", "tipo_impuesto"), LINE, False)

RULES = (INVOICE_RULE, ATTENTION_RULE, TAX_TYPE_RULE, AMOUNT_RULE)
RULES_BY_NUMBER = {r.number: r for r in RULES}

LIVE = "live"
CORE_SNAPSHOT = "core_snapshot"
LEDGER_SNAPSHOT = "ledger_snapshot"


@dataclass(frozen=True)
class Pass:
    """One body of history that every rule is tested against.

    ``history`` names where the rows come from (live core data, the core
    snapshot or the ledger snapshot); ``source`` is the system named in
    messages and source flags.
    """

    number: int
    history: str
    source: str


LIVE_PASS = Pass(1, LIVE, CORE)
CORE_SNAPSHOT_PASS = Pass(2, CORE_SNAPSHOT, CORE)
LEDGER_SNAPSHOT_PASS = Pass(3, LEDGER_SNAPSHOT, LEDGER)
PASSES = (LIVE_PASS, CORE_SNAPSHOT_PASS, LEDGER_SNAPSHOT_PASS)


def default_years() -> tuple[int, ...]:
    return tuple(range(2019, 2026))


@dataclass(frozen=True)
class Settings:
    """Run parameters of a validation.

    ``as_of`` fixes "now": live history holds rows created in its calendar
    year and the one before.  ``years`` are the snapshot years read or
    loaded.  ``passes`` and ``rules`` select the steps to run, in order.
    The defaults describe the bundled data, whose books close on 2026-03-31
    and whose archive spans 2019 to 2025.
    """

    as_of: dt.date = dt.date(2026, 3, 31)
    years: tuple[int, ...] = field(default_factory=default_years)
    passes: tuple[Pass, ...] = PASSES
    rules: tuple[Rule, ...] = RULES

    def __post_init__(self) -> None:
        if not self.years:
            raise ValueError("the list of snapshot years is empty")
        if not self.passes:
            raise ValueError("no history pass selected")
        for p in self.passes:
            if p.source not in SOURCES:
                raise ValueError(f"unknown source {p.source!r}")

    def live_window(self) -> tuple[dt.datetime, dt.datetime]:
        """Start (inclusive) and end (exclusive) of live history."""
        y = self.as_of.year
        return dt.datetime(y - 1, 1, 1), dt.datetime(y + 1, 1, 1)


def check_source(name: str) -> str:
    if name not in SOURCES:
        raise ValueError(f"unknown source {name!r}; expected one of {SOURCES}")
    return name
